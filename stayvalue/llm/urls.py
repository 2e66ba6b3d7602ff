"""Classify URLs as allowed or blocked, by rule where one matches and otherwise by the words in the URL.

Host names concatenate words, as in ``cheapcasinobonus``. The Viterbi algorithm segments them into the most likely
words under a unigram model, and multinomial naive Bayes scores the host and path words. The vocabulary, rules
and model are all DataFrames, so none has a size limit. Each is materialised before it is joined, which lets
Spark broadcast it if it is small and otherwise apply skew join handling to frequent words or hosts.
"""

import math
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.llm.batches import map_text_batches, quoted_col, sanitize_text
from stayvalue.llm.words import PUNCTUATION, TokenizedTexts
from stayvalue.sources.folders import materialize, replace_materialized

MAX_WORD_LENGTH = 20
# Maximum length of a DNS label. Longer runs of letters are split into multiple names.
MAX_NAME_LENGTH = 63
NAMES_PER_BATCH = 512
# Words typical of gambling, adult, drug-selling, loan-spam and piracy sites.
BLOCK_WORDS = tuple(
    "casino poker roulette blackjack jackpot slots betting sportsbook porn porno xxx hentai escort escorts camgirls "
    "viagra cialis pills payday warez keygen".split()
)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://`` and the path. Both are empty if there is no ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def strip_html_tags(html: Column) -> Column:
    """Replace HTML tags with spaces, which approximates the page text well enough for word counts."""
    return F.regexp_replace(html, r"<[^<>]*+>", " ")


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the ``count`` of each lowercased ``word`` that could occur in a host name (up to ``MAX_WORD_LENGTH`` letters)."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        counts = TokenizedTexts(
            batch["text"], PUNCTUATION + string.digits.encode(), lower=True
        ).words.value_counts()
        words, counts = counts.filter(
            pc.match_substring_regex(counts.field(0), f"^[a-z]{{1,{MAX_WORD_LENGTH}}}$")
        ).flatten()
        return {"word": words.cast(pa.string()), "count": counts}

    partial_counts = map_text_batches(
        docs.select(sanitize_text(quoted_col(text_col)).alias("text")),
        count_batch,
        "word string, count long",
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _viterbi(name: str, vocab_matches: list[dict], total_count: int) -> list[str]:
    """Return the most likely segmentation of a name. Out-of-vocabulary words are ten times less likely per letter."""
    costs = {
        (word["start"], word["end"]): -math.log(word["count"]) for word in vocab_matches
    }
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        candidates = (
            (costs.get((start, end), (end - start) * math.log(10)), start)
            for start in range(end)
        )
        best.append(
            min(
                (best[start][0] + math.log(total_count) + cost, start)
                for cost, start in candidates
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct non-empty ``name`` into ``words``. Ties are broken in favour of the longer last word."""
    unigrams = materialize(
        word_counts.filter("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        "words",
    )
    total_count = (unigrams.agg(F.sum("count")).first()[0] or 0) + 2

    @F.arrow_udf("array<string>")
    def segment(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            for start in range(0, len(columns[0]), NAMES_PER_BATCH):
                rows = zip(
                    *(
                        column.slice(start, NAMES_PER_BATCH).to_pylist()
                        for column in columns
                    ),
                    strict=True,
                )
                yield pa.array(
                    [
                        _viterbi(name, vocab_matches, total_count)
                        for name, vocab_matches in rows
                    ],
                    pa.list_(pa.string()),
                )

    return (
        names.filter("name <> ''")
        .select("name")
        .distinct()
        .selectExpr("name", "explode(sequence(0, length(name) - 1)) AS start")
        .selectExpr(
            "*",
            f"explode(sequence(start + 1, least(start + {MAX_WORD_LENGTH}, length(name)))) AS end",
        )
        .withColumn("word", F.expr("substring(name, start + 1, end - start)"))
        .join(unigrams, "word", "left")
        .groupBy("name")
        .agg(
            F.expr(
                "collect_list(IF(count > 0, struct(start, end, count), NULL)) AS known"
            )
        )
        .select("name", segment("name", "known").alias("words"))
    )


def _match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``row`` and the best-matching ``rule`` and ``verdict`` for each URL that matches a rule."""
    valid_rules = rules.filter("host <> '' AND verdict IN ('allow', 'block')")
    valid_rules = materialize(
        valid_rules.select(
            _ascii_lower(F.col("host")).alias("domain"),
            F.expr("coalesce(path, '') AS prefix"),
            "verdict",
        ),
        "rules",
    )
    max_labels = (
        valid_rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    )
    domain_suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -num_labels)
                for num_labels in range(1, max_labels + 1)
            )
        )
    )
    return (
        urls.select("row", "path", F.explode(domain_suffixes).alias("domain"))
        .join(valid_rules, "domain")
        .filter("startswith(path, prefix)")
        .withColumn("rule", F.concat("domain", "prefix"))
        .groupBy("row")
        .agg(
            F.max(
                F.struct(F.length("rule"), F.length("domain"), "verdict", "rule")
            ).alias("best")
        )
        .select("row", "best.rule", "best.verdict")
    )


def _build_bags_of_words(
    urls: DataFrame, word_counts: DataFrame, block_words: Sequence[str]
) -> DataFrame:
    """Return the host and path ``words`` of each ``row``, with ``block`` as its training label."""
    text = _ascii_lower(F.concat_ws(" ", "host", "path"))
    names = urls.select(
        "row",
        "label",
        F.explode(
            F.regexp_extract_all(text, F.lit(f"[a-z]{{1,{MAX_NAME_LENGTH}}}"), 0)
        ).alias("name"),
    )
    seed_words = F.array(*map(F.lit, block_words)).cast("array<string>")
    seed_counts = urls.sparkSession.range(1).select(F.explode(seed_words), F.lit(1))
    segmented = materialize(
        segment_names(names, word_counts.select("word", "count").union(seed_counts)),
        "names",
    )
    bags = (
        names.join(segmented, "name")
        .groupBy("row", "label")
        .agg(F.flatten(F.collect_list("words")).alias("words"))
    )
    is_blocked = F.coalesce(
        F.col("label") == "block", F.arrays_overlap("words", seed_words)
    )
    return replace_materialized(
        segmented, bags.select("row", "words", is_blocked.alias("block")), "bags"
    )


def _fit_naive_bayes(bags: DataFrame, smoothing: float) -> tuple[DataFrame, float]:
    """Return each ``word``'s log-likelihood ratio for the block class as ``evidence``, and the prior log odds."""
    class_counts = bags.selectExpr(
        "count_if(block) AS blocked",
        "count_if(NOT block) AS allowed",
        "coalesce(sum(size(words)) FILTER (WHERE block), 1) AS blocked_words",
        "coalesce(sum(size(words)) FILTER (WHERE NOT block), 1) AS allowed_words",
    ).first()
    # Scale pseudo-counts by class size so that rare words are not biased towards the minority class.
    smoothing_term = smoothing / (
        class_counts.blocked_words + class_counts.allowed_words
    )
    blocked_likelihood = (
        F.count_if("block") / class_counts.blocked_words + smoothing_term
    )
    allowed_likelihood = (
        F.count_if(~F.col("block")) / class_counts.allowed_words + smoothing_term
    )
    # Cast to decimal so that sums do not depend on row order.
    log_likelihood_ratio = (
        F.log(blocked_likelihood / allowed_likelihood)
        .cast("decimal(18, 12)")
        .alias("evidence")
    )
    weights = (
        bags.select("block", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(log_likelihood_ratio)
    )
    return materialize(weights, "weights"), math.log(
        (class_counts.blocked + 1) / (class_counts.allowed + 1)
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    word_counts: DataFrame,
    *,
    block_words: Sequence[str] = BLOCK_WORDS,
    label_col: str | None = None,
    block_threshold: float = 0.5,
    smoothing: float = 1.0,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``block_score`` per row.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence, with ties going to the longer host and then to block.
    Rules without a host or a valid verdict are ignored, and a null path matches every path. ``word_counts`` has the
    schema returned by ``count_words``.

    The model is trained on all URLs, including duplicates. A URL is a positive example if its ``label_col`` is
    ``block`` or, when unlabelled, if its words include one of ``block_words``. Rules are not used as labels because
    they describe a page's location, not its content. ``block_score`` is the predicted probability of the block
    class, and a URL with no matching rule is blocked if it exceeds ``block_threshold``.

    A null URL, or one without ``://``, has an empty host and path. Like any URL without letters, it scores the prior.
    """
    label = quoted_col(label_col) if label_col else F.lit(None).cast("string")
    parsed = pages.select(
        quoted_col(id_col).alias("page_id"),
        *parse_host_and_path(quoted_col(url_col)),
        label.alias("label"),
    )
    # Materialise so that the non-deterministic row ids stay stable across downstream reads.
    urls = materialize(
        parsed.withColumn("row", F.monotonically_increasing_id()), "urls"
    )
    bags = _build_bags_of_words(urls, word_counts, block_words)
    weights, prior = _fit_naive_bayes(bags, smoothing)
    weighted_words = bags.select("row", F.explode("words").alias("word")).join(
        weights, "word"
    )
    url_evidence = weighted_words.groupBy("row").agg(
        F.sum("evidence").cast("double").alias("evidence")
    )
    score = (1 + F.tanh((F.coalesce("evidence", F.lit(0.0)) + prior) / 2)) / 2
    verdict = F.coalesce(
        "verdict", F.when(score > block_threshold, "block").otherwise("allow")
    )
    return (
        urls.join(_match_url_rules(urls, rules), "row", "left")
        .join(url_evidence, "row", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            verdict.alias("verdict"),
            score.alias("block_score"),
        )
    )
