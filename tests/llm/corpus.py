"""Small synthetic corpora and pure-Python reference implementations."""

import hashlib
import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score predicted kept component_id n_words n_tokens spans digest slot bits doc row label tile count text_hash "
    "host path rule verdict token_ids sequence category vector a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "  Two\u00a0words\u2003joined  \n\n",
    "nul\x00inside \x1c\x85 control",
    "İ ſ K é e\u0301 日本語のテキスト 🙂👩‍👩‍👧",
    "it's <|endoftext|> we'll  <|endoftext|>  x,y.z 1,000.5 ... a .b",
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words, nearly all of them unique."""
    return [
        "".join(rng.choices("abdeéiklmnorstu", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_replacements: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_replacements`` of them replaced at random."""
    indices = set(rng.sample(range(len(words)), num_replacements))
    return [
        generate_words(rng, 1)[0] if i in indices else word
        for i, word in enumerate(words)
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        )
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of ids and texts, with extra columns that collide with internal names."""
    return add_conflicting_columns(
        create_df(spark, "doc_id long, text string", list(rows)).repartition(3)
    )


def build_rows_with_edge_cases(texts: list[str]) -> list[tuple[int | None, str | None]]:
    """Assign ids to the texts and add edge-case texts, a duplicate row, a duplicate id and a null id."""
    rows = list(enumerate(texts + EDGE_CASE_TEXTS, start=-2))
    return [*rows, rows[1], (rows[2][0], texts[-1]), (None, texts[0])]


def find_connected_components(
    ids: Iterable[int | None], edges: Iterable[tuple[int, int]]
) -> dict[int | None, int | None]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
