"""Run a job on each micro-batch of a stream with exactly-once semantics.

A job is a function ``(store, load_no, batch)``. Retries are idempotent: Spark's checkpoint replays
the same rows, the store assigns the same load number, and completed loads are skipped.

Jobs keep their state in the table store, partitioned by event day, rather than in Spark's state
store. Events can arrive arbitrarily late, so a watermark would drop rows, and without one executor
state would grow without bound. With daily partitions, a batch only processes the days it affects.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.schemas import STAGING_EVENTS
from playmart.sources import files
from playmart.sources.archives import restore_files
from playmart.sources.raw_files import stream_lines
from playmart.sources.store import Store

Job = Callable[[Store, int, DataFrame], object]

REPLAY_BATCHES = 3


def start(
    name: str, stream: DataFrame, store: Store, job: Job, *, interval: str | None = None
) -> StreamingQuery:
    """Start ``job`` on ``stream``, resuming from the checkpoint for ``name`` if one exists.

    Args:
        interval: Processing-time trigger interval, such as ``"1 minute"``. If omitted, the query
            processes all available input and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        job(store, store.load_number(f"stream-{name}-{batch_id}"), batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.folder}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )


def stream_events(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream events from the Parquet files under ``folder`` using the staging schema."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(STAGING_EVENTS.ddl).parquet(folder)


@contextmanager
def replay_events(
    events: DataFrame, batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Replay stored events from a temporary copy in about ``batches`` micro-batches."""
    spark = events.sparkSession
    with _temporary_parquet_copy(
        events, batches * spark.sparkContext.defaultParallelism
    ) as folder:
        yield stream_events(spark, folder, _files_per_batch(spark, folder, batches))


@contextmanager
def trickle_events(events: DataFrame, batches: int) -> Iterator[DataFrame]:
    """Like :func:`replay_events`, but in at least ``batches`` micro-batches, given enough rows."""
    spark = events.sparkSession
    with _temporary_parquet_copy(events, batches, math.floor) as folder:
        yield stream_events(
            spark, folder, _files_per_batch(spark, folder, batches, math.floor)
        )


@contextmanager
def replay_log_files(
    lines: DataFrame, batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Restore archived log lines to files and stream them in about ``batches`` micro-batches."""
    spark = lines.sparkSession
    with files.temporary_folder(spark) as folder:
        restore_files(lines, folder)
        yield stream_lines(spark, folder, _files_per_batch(spark, folder, batches))


@contextmanager
def _temporary_parquet_copy(
    events: DataFrame, file_count: int, rounded=math.ceil
) -> Iterator[str]:
    rows_per_file = max(rounded(events.count() / file_count), 1)
    with files.temporary_folder(events.sparkSession) as folder:
        events.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        yield folder


def _files_per_batch(
    spark: SparkSession, folder: str, batches: int, rounded=math.ceil
) -> int:
    return max(rounded(files.size(spark, folder).files / batches), 1)
