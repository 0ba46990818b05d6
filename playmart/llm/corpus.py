"""Reader for a text corpus stored as Parquet tables, and conventions shared by corpus jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class Corpus:
    """Reads corpus tables from ``<folder>/<name>.parquet``, each a file or a directory."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents."""
        return self._read("labels")

    @property
    def embeddings(self) -> DataFrame:
        return self._read("embeddings")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids held out from language identification training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
