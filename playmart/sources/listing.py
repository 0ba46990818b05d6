"""Distributed file listing and reading on the executors.

Spark lists its input on a single machine and skips names that start with ``_`` or ``.``. This
module avoids both limitations. It supports Arrow's file systems: local, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections import deque
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from playmart.operators.joins import union_all
from playmart.session import materialize_with_metrics, create_local_df, spread
from playmart.sources import files

RESTORED_MARKER = "_RESTORED"
UNFINISHED_SUFFIX = "._COPYING_"
LISTINGS_PER_FOLDER = 256

# Non-data names to skip: markers, checksums and in-progress output from other tools.
_NOT_DATA = re.compile(
    rf"{RESTORED_MARKER}|_SUCCESS|_temporary|_spark_metadata|\.DS_Store|\..*\.crc"
    rf"|.*{re.escape(UNFINISHED_SUFFIX)}",
    re.DOTALL,
)
_BLOCK_BYTES = 8 << 20


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return the Arrow URI for a directory, mapping Hadoop's s3a scheme to s3."""
    return quote(files.qualify_path(spark, folder), safe="/:@").replace(
        "s3a://", "s3://", 1
    )


def list_files(
    spark: SparkSession,
    folder: str,
    start: str = "",
    listings: int = LISTINGS_PER_FOLDER,
) -> DataFrame:
    """List the ``stored_path`` (relative to ``folder``) and ``size`` of each file under ``start``.

    ``start`` is empty or a subdirectory ending in a slash. A task makes up to ``listings`` list
    calls per input directory and returns unvisited subdirectories, which are repartitioned for the
    next pass.
    """
    uri = arrow_uri(spark, folder)
    ddl = "stored_path string, size bigint"

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for start_dir in (
            path for batch in batches for path in batch["stored_path"].to_pylist()
        ):
            pending = deque([start_dir])
            sizes = {}
            remaining_calls = listings
            while pending and remaining_calls:
                parent = pending.popleft()
                remaining_calls = remaining_calls - 1
                for entry in fs.get_file_info(FileSelector(f"{root}/{parent}")):
                    if _NOT_DATA.fullmatch(entry.base_name):
                        continue
                    if entry.type == FileType.Directory:
                        pending.append(f"{parent}{entry.base_name}/")
                    else:
                        sizes[parent + entry.base_name] = entry.size
            sizes |= dict.fromkeys(pending, -1)
            columns = [
                pa.array(sizes.keys(), pa.string()),
                pa.array(sizes.values(), pa.int64()),
            ]
            yield pa.record_batch(columns, ["stored_path", "size"])

    is_dir = col("size") < 0
    file_dfs = [create_local_df(spark, [], ddl)]
    pending_df = create_local_df(spark, [(start, -1)], ddl)
    has_pending = files.is_folder(spark, f"{folder}/{start}")
    while has_pending:
        entries_df, metrics = materialize_with_metrics(
            pending_df.mapInArrow(walk, ddl), folders=count_if(is_dir)
        )
        file_dfs.append(entries_df.filter(~is_dir))
        if has_pending := metrics["folders"]:
            pending_df = spread(entries_df.filter(is_dir), "stored_path")
    return union_all(file_dfs)


def read_contents(files_df: DataFrame, folder: str) -> DataFrame:
    """Return each listed file's ``stored_path`` and its full contents as ``record``."""
    return _read(files_df, folder, lambda stream: [[stream.read()]])


def read_listed_lines(files_df: DataFrame, folder: str) -> DataFrame:
    """Return each file's lines in order, with ``stored_path``. Empty files yield one empty line."""

    def iter_line_batches(stream: pa.NativeFile) -> Iterator[list[bytes]]:
        buffer = stream.read(_BLOCK_BYTES).removeprefix(BOM_UTF8)
        while block := stream.read(_BLOCK_BYTES):
            *lines, partial_line = buffer.split(b"\n")
            yield lines
            buffer = partial_line + block
        yield buffer.removesuffix(b"\n").split(b"\n")

    return _read(files_df, folder, iter_line_batches)


def _read(files_df: DataFrame, folder: str, record_reader) -> DataFrame:
    uri = arrow_uri(files_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        paths, records, buffered_bytes = [], [], 0
        for path in (
            path for batch in batches for path in batch["stored_path"].to_pylist()
        ):
            with fs.open_input_stream(f"{root}/{path}") as stream:
                for chunk in record_reader(stream):
                    paths += [path] * len(chunk)
                    records += chunk
                    buffered_bytes += sum(map(len, chunk)) + len(chunk) * len(path)
                    if buffered_bytes >= _BLOCK_BYTES:
                        yield pa.record_batch({"stored_path": paths, "record": records})
                        paths, records, buffered_bytes = [], [], 0
        if paths:
            yield pa.record_batch({"stored_path": paths, "record": records})

    sorted_df = spread(files_df, "stored_path", in_ranges=True).sortWithinPartitions(
        "stored_path"
    )
    records_df = sorted_df.mapInArrow(
        read_partition, "stored_path string, record binary"
    )
    return records_df.withColumn("record", col("record").cast("string"))
