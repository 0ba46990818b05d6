"""Read raw files as records with a relative ``file_path`` and the ``record`` text.

All files are included regardless of name, except marker and checksum files from other tools.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct, substr

from playmart.operators.sequences import RunningSum, sliced_window
from playmart.session import materialize, create_local_df
from playmart.sources import files, listing, names
from playmart.sources.archives import ArchivedFolder

LINES_SCHEMA = (
    "file_path string, piece struct<after_line: bigint, byte: bigint>, record string"
)

_LINE_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
# Matches paths that Spark's readers skip or cannot open.
_HIDDEN_PATH_PATTERN = r"(\A|/)[._]|:"
_WILDCARDS = {"*": "[^/]*", "?": "[^/]"}


@dataclass(frozen=True)
class RawFiles:
    """Files whose path relative to ``folder`` starts with ``prefix`` and matches ``pattern``.

    The prefix is a literal string and may end mid-segment. The pattern is a regular expression.
    """

    folder: str
    prefix: str = ""
    pattern: str = ""

    @classmethod
    def at(cls, spark: SparkSession, location: Location) -> RawFiles:
        """Resolve ``location`` as a directory, a file, a glob (``*``, ``?``), or else a prefix."""
        if isinstance(location, RawFiles):
            return location
        if files.is_folder(spark, location):
            return cls(location)
        is_file = files.exists(spark, location)
        literal, *rest = [location] if is_file else re.split(r"([*?])", location)
        folder, slash, prefix = literal.rpartition("/")
        pattern = "".join(
            _WILDCARDS.get(part) or re.escape(part) for part in [prefix, *rest]
        )
        return cls(
            folder + slash or ".",
            prefix,
            rf"\A{pattern}(/|\z)" if is_file or rest else "",
        )

    @property
    def start(self) -> str:
        """The prefix's leading directories that need no escaping. Only this subtree is listed."""
        return re.match(r"([A-Za-z0-9][\w=-]{0,49}/)*", self.prefix)[0]

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``stored_path`` matches this source, and add ``file_path``."""
        is_restored = files.exists(
            df.sparkSession, f"{self.folder}/{listing.RESTORED_MARKER}"
        )
        path = names.decode_original_path(col("stored_path"), is_restored)
        if self.prefix or self.pattern:
            df = df.filter(path.startswith(self.prefix) & path.rlike(self.pattern))
        return df.withColumn("file_path", path)

    def listed(self, spark: SparkSession) -> DataFrame:
        """Return each file's ``stored_path`` and ``size`` using a distributed listing."""
        return self.select(listing.list_files(spark, self.folder, self.start)).drop(
            "file_path"
        )


Location = str | RawFiles
WholeFileSource = Location | ArchivedFolder


def require_exists(spark: SparkSession, location: WholeFileSource) -> None:
    """Raise ``FileNotFoundError`` unless ``location`` is a directory or matches any file."""
    if isinstance(location, ArchivedFolder):
        return
    source = RawFiles.at(spark, location)
    has_filter = source.prefix or source.pattern
    if (
        not files.is_folder(spark, source.folder)
        or has_filter
        and source.listed(spark).isEmpty()
    ):
        raise FileNotFoundError(location)


def read_lines(spark: SparkSession, location: Location) -> DataFrame:
    """Read one record per line from every file. An empty file yields one blank line.

    Large files are split across tasks, and ``piece`` holds the start offset of each split. The few
    files that Spark's reader skips are each read by a single task.
    """
    source = RawFiles.at(spark, location)
    if not files.is_folder(spark, root := f"{source.folder}/{source.start}"):
        return create_local_df(spark, [], LINES_SCHEMA)
    df = _filter_visible_lines(
        spark.read.options(**_LINE_OPTIONS).text(files.escape_glob(root)), source
    )
    skipped_df = source.listed(spark).filter(is_hidden() | (col("size") == 0))
    return (
        df if skipped_df.isEmpty() else df.union(read_listed_lines(skipped_df, source))
    )


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream lines from files arriving under ``folder``, except those matching :func:`is_hidden`."""
    reader = spark.readStream.options(
        **_LINE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _filter_visible_lines(
        reader.schema("value string").text(folder), RawFiles(folder)
    )


def is_hidden() -> Column:
    """Return a predicate matching any ``stored_path`` that Spark's built-in readers skip."""
    return col("stored_path").rlike(_HIDDEN_PATH_PATTERN)


def read_listed_lines(files_df: DataFrame, source: RawFiles) -> DataFrame:
    """Read lines like :func:`read_lines`, from a subset of the files listed by ``source``."""
    lines_df = listing.read_listed_lines(files_df, source.folder)
    return _as_lines(lines_df.withColumn("byte", lit(0).cast("bigint")), source)


def read_whole_files(spark: SparkSession, location: WholeFileSource) -> DataFrame:
    """Read each file as a single record, regardless of its line count.

    Listing and reading run on the executors, so this scales to any number of files. The output is
    rebalanced to avoid small files in the target table.
    """

    def read_location(file_location: Location) -> DataFrame:
        source = RawFiles.at(spark, file_location)
        contents_df = listing.read_contents(source.listed(spark), source.folder)
        return source.select(contents_df).select("file_path", "record")

    df = (
        location.read(read_location)
        if isinstance(location, ArchivedFolder)
        else read_location(location)
    )
    return df.hint("rebalance")


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Replace ``piece`` with a 1-based ``line_no`` per file, without shuffling a file to one task.

    ``lines_df`` must be unfiltered and still in its original read order.
    """
    indexed_df = lines_df.select(
        "*", "piece.*", monotonically_increasing_id().alias("_read")
    )
    keys = ["file_path", "after_line"]
    return (
        sliced_window(
            materialize(indexed_df), keys, ["_read"], col("byte"), line_no=RunningSum(1)
        )
        .withColumn("line_no", col("after_line") + col("line_no"))
        .drop("piece", "after_line", "byte", "_read")
    )


def _filter_visible_lines(text_df: DataFrame, source: RawFiles) -> DataFrame:
    """Keep lines from the source's non-hidden files. Path-only filters let Spark prune files."""
    folder = files.qualify_path(text_df.sparkSession, source.folder).rstrip("/") + "/"
    path = substr(names.unquote(col("_metadata.file_path")), lit(len(folder) + 1))
    lines_df = text_df.select(path, "_metadata.file_block_start", "value")
    return _as_lines(
        lines_df.toDF("stored_path", "byte", "record").filter(~is_hidden()), source
    )


def _as_lines(lines_df: DataFrame, source: RawFiles) -> DataFrame:
    split_start = struct(
        names.part_line_offset(col("stored_path")).alias("after_line"), "byte"
    )
    return source.select(lines_df).select(
        "file_path", split_start.alias("piece"), "record"
    )
