"""Spark session setup and helpers for shared scratch storage and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# These settings only affect performance and disk usage. Results never depend on session config.
SPARK_TUNING_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark averages shuffle block sizes above 2000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_REPARTITION_ROWS_PER_TASK = 50_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("playmart").config(
        map={**SPARK_TUNING_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.search(r"(-?\d+)([kmgtp]?)", threshold).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="playmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{checkpoint_root(spark)}/playmart-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, *, as_table: bool = False) -> DataFrame:
    """Compute ``rows`` once and save the result to shared storage so it survives executor loss.

    A checkpoint inherits the optimizer's size estimate, which grows across iterative joins until
    planning stalls. ``as_table`` writes Parquet instead, so the actual file size is used.
    """
    spark = rows.sparkSession
    if not as_table:
        checkpoint_root(spark)
        return rows.checkpoint()
    path = scratch_folder(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *, as_table: bool = False, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute aggregate ``metrics`` over all rows in the same pass."""
    observation = Observation()
    exprs = (metric.alias(name) for name, metric in metrics.items())
    return (
        materialize(rows.observe(observation, *exprs), as_table=as_table),
        observation.get,
    )


def spread(rows: DataFrame, *keys: str, in_ranges: bool = False) -> DataFrame:
    """Repartition by ``keys`` into at least one partition per core before expensive per-row work.

    Spark sizes tasks by input volume, so a small input would otherwise run as a single task. This
    triggers a count, so ``rows`` should be stored or materialized. ``in_ranges`` uses range
    partitioning to co-locate adjacent keys, such as paths in the same directory.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = min(
        rows.count() // _REPARTITION_ROWS_PER_TASK, shuffle_partitions
    )
    repartition = rows.repartitionByRange if in_ranges else rows.repartition
    return repartition(
        max(target_partitions, spark.sparkContext.defaultParallelism), *keys
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so straggler tasks do not leave executors idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
