"""Sample texts and test helpers. All texts, including the garbled ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.session import create_local_df

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ru", "ten", "sha", "vo", "ni", "pe", "dal"),
    "bb": ("zür", "gex", "wöl", "bry", "quä", "fjo", "uss", "hyc", "irk", "ötz"),
    "cc": ("да", "ми", "ро", "сту", "вен", "ко", "жи", "лы", "бра", "чу"),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "12 345 ... !!",
    "nul\x00byte \x1c \x85 no\xa0break wide　space",
    "ΟΔΟΣ İstanbul é ﬁn 漢字かな 🎵👩‍👩‍👧 it's WE'LL",
    "line\nline\n\nline\r\n  \n  \n",
]


def words(rng: random.Random, count: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, word_count: int, language: str = "aa") -> str:
    return " ".join(words(rng, word_count, language))


def generate_garbled_text(rng: random.Random, noise_type: int) -> str:
    """Generate prose corrupted with one of four types of noise."""
    clean_words = words(rng, rng.randint(60, 120))
    return [
        " ".join(word + rng.choice(["###", "$$$", "&&&"]) for word in clean_words),
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " | ".join(clean_words),
        " ".join(word for word in clean_words[:4] for _ in range(25)),
    ][noise_type % 4]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)))


def table(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_df(spark, rows, ddl).repartition(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column, nulls first."""
    return sorted(df.collect(), key=lambda row: (row[0] is not None, row[0]))


def reference_connected_components(
    node_count: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label nodes 0 to ``node_count - 1`` with the smallest ID in their connected component."""
    component_ids = list(range(node_count))
    for left, right in edges:
        low, high = sorted((component_ids[left], component_ids[right]))
        if low != high:
            component_ids = [low if value == high else value for value in component_ids]
    return component_ids
