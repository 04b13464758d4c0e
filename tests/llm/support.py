"""Synthetic corpora and reference implementations for testing the operators."""

import random
import string
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row",
    "document",
    "vertex",
    "score",
    "hash",
    "label",
    "content",
    "matches",
    "found",
    "odd. name",
)

# Tokenisation and normalisation edge cases: diacritics, case folding, whitespace, special tokens, non-Latin scripts.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a\x1cb\x85c\xa0d\u180ee f\u3000g\u200bh\x00i",
    "It's 2024, they'll   say: \"DON'T!!!\"  \n\n  ok ",
    "ΟΔΟΣ İstanbul ǅ ẞ Straße é Å Å ﬁ",
    "<|endoftext|>a <|startoftext|> <|ENDOFTEXT|><|endoftext|",
    "日本語のテキスト 한국어 Привет, мир مرحبا 👩\u200d👩\u200d👧 ½ ٣ 𝒜",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa ................... 1111111111",
]


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a corpus with a few partitions and extra columns that collide with the operators' internal names."""
    docs_df = table(spark, "doc_id long, text string", list(rows)).coalesce(3)
    return docs_df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def random_text(seed: int, num_words: int) -> str:
    """Generate random words deterministically. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def reference_connected_components(
    vertices: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each vertex to the smallest vertex in its connected component."""
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {vertex: min(component) for vertex, component in components.items()}
