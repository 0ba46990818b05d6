"""Execution helpers for corpus operators: intermediate tables and Arrow-based Python UDFs."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from playmart.sources import files

PersistFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Number of rows converted to Python objects at a time.
_ROWS_PER_BATCH = 256


@contextmanager
def workspace(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function that persists a DataFrame as Parquet in the shared checkpoint directory.

    The tables survive executor loss and are deleted on exit, so materialize any result that must
    outlive the context. A step's shuffle files are cleaned up as soon as its table is written.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    with files.temporary_folder(spark) as temp_dir:

        def persist(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield persist
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def as_valid_text(column: str) -> Column:
    """Return a text column with nulls coalesced to empty strings and malformed UTF-8 replaced."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def as_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add or replace columns ``names`` with the fields of ``struct``, evaluated once per row."""
    rename_map = {temp_column_name(): name for name in names}
    expanded = df.select("*", inline(array(struct)).alias(*rename_map))
    return expanded.drop(*names).withColumnsRenamed(rename_map)


def with_python_columns(
    df: DataFrame,
    source: Column,
    ddl: str,
    make_row_fn: Callable[[], Callable[..., tuple]],
) -> DataFrame:
    """Add the columns defined by ``ddl``, computed in Python from each value of ``source``.

    ``make_row_fn`` runs once per task and returns the function to apply to each value. Only
    ``source`` is sent from the JVM to the Python workers.
    """
    schema = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = make_row_fn()
        for values in batches:
            for chunk in _slice_batch(values):
                yield pa.array(map(row_fn, chunk.to_pylist()), arrow_type)

    _prepare_workers(df.sparkSession)
    return with_struct_fields(
        df, arrow_udf(process_batches, schema)(source), schema.names
    )


def map_batches(
    df: DataFrame,
    ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, ddl)


def map_partition(
    df: DataFrame, ddl: str, func: Callable[[Iterator[tuple]], Iterable[tuple]]
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples, serialized in Arrow batches."""
    arrow_type = to_arrow_type(StructType.fromDDL(ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for chunk in _slice_batch(batch)
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        results = iter(func(input_rows))
        while output_rows := list(islice(results, 16 * _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, arrow_type))

    return map_batches(df, ddl, process_batches)


def _slice_batch(batch):
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _prepare_workers(spark: SparkSession) -> None:
    """Add the repository root to the workers' ``PYTHONPATH`` and limit the Arrow batch size.

    Several copies of each batch are held off-heap. A user-configured batch size is preserved.
    """
    spark.conf.set(_BATCH_BYTES_CONF, spark.conf.get(_BATCH_BYTES_CONF, "4m"))
    environment = spark.sparkContext.environment
    python_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
