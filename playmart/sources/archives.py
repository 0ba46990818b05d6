"""Restore archived raw records to their original directory of files.

Millions of small files are best stored as a table. Restoring them allows a delivery to be replayed
through exactly the same ingestion path as the original load.
"""

from __future__ import annotations

import itertools
import math
import operator
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lag,
    lead,
    lit,
    raise_error,
    repeat,
    spark_partition_id,
    when,
)

from playmart.functions.columns import floor_to
from playmart.operators.joins import union_all
from playmart.session import materialize, run_concurrently, create_local_df, spread
from playmart.sources import files
from playmart.sources.listing import RESTORED_MARKER, UNFINISHED_SUFFIX, arrow_uri
from playmart.sources.names import encode_stored_name

LINES_PER_PART = 100_000
FILES_PER_PORTION = 100_000
# A single chunk's short jobs leave cores idle, so a second chunk runs concurrently.
MAX_CONCURRENT_CHUNKS = 2

_FILES_REMOVED_IN_TURN = 20_000
_DISTRIBUTED_DIR_LEVELS = 3


@dataclass(frozen=True)
class ArchivedFolder:
    """A directory of small files, archived as ``records`` and restored in chunks for reading.

    Each file uses an inode and a full block, and is slow to delete once flushed to disk. Chunking
    limits how many files exist at once, so most are deleted before they are flushed.
    """

    records: DataFrame

    def read(self, reader: Callable[[str], DataFrame]) -> DataFrame:
        """Union the results of ``reader`` on each restored chunk. A file is in exactly one chunk."""

        def read_chunk(records: DataFrame) -> DataFrame:
            with temporary_tree(spark) as folder:
                return materialize(
                    reader(restore_files(records, folder)), as_table=True
                )

        def read_chunks(staged_df: DataFrame, offset: int) -> list[DataFrame]:
            chunk_ids = range(offset, num_chunks, MAX_CONCURRENT_CHUNKS)
            return [
                read_chunk(staged_df.filter(col("portion") == i)) for i in chunk_ids
            ]

        spark = self.records.sparkSession
        num_chunks = math.ceil(self.records.count() / FILES_PER_PORTION)
        if num_chunks <= 1:
            return read_chunk(self.records)
        df = self.records.repartitionByRange(num_chunks, "file_path")
        with files.temporary_table(
            df.withColumn("portion", spark_partition_id())
        ) as staged_df:
            tasks = [
                partial(read_chunks, staged_df, i) for i in range(MAX_CONCURRENT_CHUNKS)
            ]
            return union_all(
                itertools.chain.from_iterable(run_concurrently(spark, tasks))
            )


@contextmanager
def temporary_tree(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path for :func:`restore_files` and delete it recursively on exit.

    A single thread takes minutes to delete millions of files, so executors delete large trees.
    """

    def clear_dirs(
        batches: Iterator[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        """Delete each directory's files. Delete subdirectories if ``recursive``, else yield them."""
        fs, root = FileSystem.from_uri(uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            subdirs = []
            with suppress(FileNotFoundError):
                if recursive:
                    fs.delete_dir_contents(root + path)
                for entry in fs.get_file_info(FileSelector(root + path)):
                    if entry.type == FileType.Directory:
                        subdirs.append(f"{path}/{entry.base_name}")
                    else:
                        fs.delete_file(entry.path)
            yield pa.record_batch({"path": pa.array(subdirs, pa.string())})

    with files.temporary_folder(spark) as folder:
        uri = arrow_uri(spark, folder)
        marker = f"{folder}/{RESTORED_MARKER}"
        yield folder
        count = (
            int(files.read_text(spark, marker).split()[0])
            if files.exists(spark, marker)
            else 0
        )
        if count > _FILES_REMOVED_IN_TURN:
            dirs_df = create_local_df(spark, [("",)], "path string")
            for level in range(_DISTRIBUTED_DIR_LEVELS + 1):
                clear_level = partial(
                    clear_dirs, recursive=level == _DISTRIBUTED_DIR_LEVELS
                )
                partitioned_df = dirs_df.repartition(
                    spark.sparkContext.defaultParallelism, "path"
                )
                dirs_df = partitioned_df.mapInArrow(clear_level, "path string")
            dirs_df.count()


def restore_files(
    records: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> str:
    """Write records (``file_path``, ``line_no``, ``record``) as files under a new ``folder``.

    Paths are encoded so that they stay inside the folder and round-trip unchanged. Long files are
    written in parts by multiple tasks; see :mod:`~playmart.sources.names`. Missing line numbers
    become blank lines. Each part is streamed to a temporary file and renamed, so task retries are
    idempotent.
    """
    spark = records.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    uri = arrow_uri(spark, folder)

    def concat_lines(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Scalar]]:
        """Return the name and concatenated lines of each file in the batch."""
        runs = pc.run_end_encode(batch["name"])
        lines = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"])
        return zip(runs.values.to_pylist(), pc.binary_join(lines, ""))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        segments = itertools.chain.from_iterable(map(concat_lines, batches))
        files_written = 0
        current_dir = None
        for name, file_segments in itertools.groupby(segments, operator.itemgetter(0)):
            if (parent := posixpath.dirname(f"{root}/{name}")) != current_dir:
                current_dir = parent
                temp_path = f"{parent}/.{uuid.uuid4().hex}{UNFINISHED_SUFFIX}"
                fs.create_dir(parent)
            with fs.open_output_stream(temp_path) as stream:
                stream.writelines(text.as_buffer() for _, text in file_segments)
            fs.move(temp_path, f"{root}/{name}")
            files_written += 1
        yield pa.record_batch({"files": pa.array([files_written], pa.int64())})

    parts_df = _split_into_parts(records, lines_per_part)
    (count,) = (
        parts_df.mapInArrow(write_partition, "files bigint").agg(F.sum("files")).first()
    )
    files.write_text(spark, f"{folder}/{RESTORED_MARKER}", f"{count or 0} files\n")
    return folder


def _split_into_parts(records: DataFrame, lines_per_part: int) -> DataFrame:
    """Return each record's part file ``name`` and ``text`` with line breaks, in write order."""
    path = col("file_path")
    line_no = col("line_no")
    error = raise_error(concat(lit("cannot restore a line before the first of "), path))
    line_offset = floor_to(line_no - 1, lines_per_part)
    parts_df = records.select(
        when(line_no < 1, error)
        .otherwise(encode_stored_name(path, line_offset))
        .alias("name"),
        (line_no - line_offset).cast("int").alias("line_no"),
        "record",
    )
    window = Window.partitionBy("name").orderBy("line_no")
    newlines = repeat(lit("\n"), line_no - lag(line_no, 1, 1).over(window))
    is_trailing_blank = lead(line_no).over(window).isNull() & (col("record") == "")
    text = concat(newlines, when(is_trailing_blank, "\n").otherwise(col("record")))
    return spread(parts_df, "name", in_ranges=True).select("name", text.alias("text"))
