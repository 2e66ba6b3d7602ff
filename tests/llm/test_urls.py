"""Test URL rules, word segmentation and the URL classifier. All URLs are fictional."""

import math
from itertools import combinations, pairwise

from stayvalue.llm import queries
from stayvalue.llm.urls import count_words, classify_urls, segment_names
from tests.compare import assert_same_rows
from tests.llm.corpus import create_documents_df, add_conflicting_columns
from tests.rows import create_df

RULES_SCHEMA = "host string, path string, verdict string"
WORD_COUNTS_SCHEMA = "word string, count long"
SPAM_WORDS = "lucky spin bonus win cash vegas".split()
BENIGN_WORDS = "garden library school recipe museum weather".split()
NEUTRAL_WORDS = "best daily online world test".split()


def create_pages_df(spark, rows):
    return add_conflicting_columns(create_df(spark, "page_id long, url string", rows))


def vocabulary(spark):
    return create_df(
        spark,
        WORD_COUNTS_SCHEMA,
        [
            (word, 1_000)
            for word in [*SPAM_WORDS, *BENIGN_WORDS, *NEUTRAL_WORDS, "specialist"]
        ],
    )


def test_counts_words_across_all_documents(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, "The cat, the CAT9cat"),
            (2, "café " + "x" * 21),
            (3, None),
            (None, "the"),
        ],
    )
    assert_same_rows(count_words(docs_df), [("the", 3), ("cat", 3)])


def test_segmentation_finds_maximum_likelihood_split(spark, rng):
    word_counts = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.randint(1, 500)
        for _ in range(25)
    }
    names = {
        "".join(rng.choices("abcd", [5, 5, 5, 1], k=rng.randint(1, 9)))
        for _ in range(80)
    }

    def log_likelihood(words):
        return sum(
            math.log(
                word_counts.get(word, 10.0 ** -len(word))
                / (sum(word_counts.values()) + 2)
            )
            for word in words
        )

    names_df = create_df(
        spark, "name string", [(name,) for name in [*names, *names, "", None]]
    )
    segmentations = segment_names(
        names_df, create_df(spark, WORD_COUNTS_SCHEMA, list(word_counts.items()))
    ).collect()
    assert sorted(name for name, _ in segmentations) == sorted(names)
    for name, words in segmentations:
        candidate_splits = (
            positions
            for num_splits in range(len(name))
            for positions in combinations(range(1, len(name)), num_splits)
        )
        best_score = max(
            log_likelihood(
                [name[start:end] for start, end in pairwise([0, *positions, None])]
            )
            for positions in candidate_splits
        )
        assert "".join(words) == name and math.isclose(
            log_likelihood(words), best_score
        )


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/" + "ab/" * 50_000 + "c" * 5_000
    cases = [
        (
            "http://Example.COM/en/1?x=/y#z",
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/fr/\n://com/", "net", "/fr/\n://com/", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("http://tie.test/", "tie.test", "/", "tie.test", "block"),
        ("http://a.com" + long_path, "a.com", long_path, "com/", "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = [(page_id, *case) for page_id, case in enumerate(cases)] + [
        (0, *cases[0]),
        (0, *cases[1]),
        (None, *cases[2]),
    ]
    edge_case_rules = [
        ("Tie.test", None, "allow"),
        ("tie.test", "", "block"),
        (None, "/", "block"),
        ("com", "/en", None),
    ]
    rules_df = create_df(spark, RULES_SCHEMA, queries.URL_RULES * 2 + edge_case_rules)
    classified_df = classify_urls(
        create_pages_df(spark, [row[:2] for row in rows]), rules_df, vocabulary(spark)
    )
    assert_same_rows(
        classified_df.drop("block_score"),
        [(page_id, *expected_values) for page_id, _, *expected_values in rows],
    )


def test_model_generalises_to_held_out_hosts_with_shared_words(spark, rng):
    def generate_url(words):
        domain_name = "".join(
            rng.sample(rng.sample(words, 2) + rng.sample(NEUTRAL_WORDS, 1), 3)
        )
        return f"https://{domain_name}.test/{rng.choice(words + NEUTRAL_WORDS)}/{rng.randint(1, 99)}"

    true_labels = ["block" if i % 5 == 0 else "allow" for i in range(300)]
    rows = [
        (
            page_id,
            generate_url(SPAM_WORDS if label == "block" else BENIGN_WORDS),
            label if page_id < 280 else None,
        )
        for page_id, label in enumerate(true_labels)
    ]
    pages_df = create_df(spark, "page_id long, url string, known string", rows)
    classified_df = classify_urls(
        pages_df,
        create_df(spark, RULES_SCHEMA, []),
        vocabulary(spark),
        label_col="known",
    )
    assert_same_rows(classified_df.select("page_id", "verdict"), enumerate(true_labels))


def test_blocklist_matches_whole_words_only_and_is_overridden_by_rules(spark):
    hosts = [
        "bestcasinobonus.test",
        "gardenspecialist.test",
        "casino.com",
        *(f"{word}.test" for word in BENIGN_WORDS),
    ]
    pages_df = create_pages_df(
        spark, [(page_id, f"http://{host}/") for page_id, host in enumerate(hosts)]
    )
    classified_df = classify_urls(
        pages_df, create_df(spark, RULES_SCHEMA, queries.URL_RULES), vocabulary(spark)
    )
    assert [
        row.host for row in classified_df.filter("verdict = 'block'").collect()
    ] == ["bestcasinobonus.test"]


def test_handles_empty_tables(spark):
    assert (
        classify_urls(
            create_pages_df(spark, []),
            create_df(spark, RULES_SCHEMA, []),
            create_df(spark, WORD_COUNTS_SCHEMA, []),
        ).collect()
        == []
    )


def test_query_applies_rules_to_every_page(spark, sample):
    classified_rows = queries.url_verdicts(spark, sample.folder).collect()
    assert (
        len(classified_rows)
        == queries.read_table(spark, sample.folder, "pages").count()
    )
    for row in classified_rows:
        host_rules = [
            rule for rule in queries.URL_RULES if f".{row.host}".endswith(f".{rule[0]}")
        ]
        model_fallback = (None, "block" if row.block_score > 0.5 else "allow")
        matching_rules = [
            (host + path, verdict)
            for host, path, verdict in host_rules
            if row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, key=lambda rule: len(rule[0]), default=model_fallback
        )
