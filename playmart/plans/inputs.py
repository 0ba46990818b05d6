"""Input helpers that let the ``queries`` modules run jobs directly from a dataset directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import star
from playmart.session import run_concurrently
from playmart.sources.archives import ArchivedFolder, restore_files, temporary_tree
from playmart.sources.datasets import Dataset
from playmart.sources.warehouse import Warehouse


def play_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songplay fact without materializing it, so reports benefit from column pruning."""
    dataset = Dataset(spark, data_dir)
    return star.songplay(dataset.events, dataset.catalogue).rows


@contextmanager
def raw_folders(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, ArchivedFolder]]:
    """Yield a temporary directory of restored log files and a song archive restored on read."""
    dataset = Dataset(spark, data_dir)
    with temporary_tree(spark) as logs_dir:
        yield restore_files(dataset.log_lines, logs_dir), ArchivedFolder(
            dataset.song_files
        )


@contextmanager
def whole_raw_folders(spark: SparkSession, data_dir: str) -> Iterator[list[str]]:
    """Like :func:`raw_folders`, but restore all files up front so each load can select a subset."""
    dataset = Dataset(spark, data_dir)
    with temporary_tree(spark) as logs_dir, temporary_tree(spark) as songs_dir:
        yield run_concurrently(
            spark,
            [
                partial(restore_files, dataset.log_lines, logs_dir),
                partial(restore_files, dataset.song_files, songs_dir),
            ],
        )


def bucketed_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a scratch warehouse with one bucket per shuffle partition."""
    return Warehouse.scratch(
        spark, buckets=int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
