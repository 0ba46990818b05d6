"""Exact substring deduplication of a corpus using blockwise suffix sorting.

A suffix array of the whole corpus would take several times its size, so it is built one bucket at
a time, and only for buckets that can contain duplicates.

1. Suffixes are bucketed by their *anchor* (minimizer): the substring with the minimum hash within
   their first ``min_bytes`` bytes. Suffixes with the same prefix share a bucket. So do most
   adjacent suffixes, which are therefore shuffled as one *run*: a start offset and a count.
2. Buckets whose anchor occurs only once in the corpus are skipped. For the others, the *passage*
   covered by each run is extracted from its text, once per distinct passage.
3. Tasks sort the suffixes of these passages in blocks of bounded size, using a
   :class:`~playmart.llm.suffix_sort.SuffixSorter`. Adjacent equal prefixes are duplicates.
4. A bucket with too many runs for a block is split recursively using longer anchors, until the
   anchor is the whole prefix. Nothing is capped or sampled.

Passages are identified by 128-bit digests; all other comparisons use the raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count_if,
    least,
    lit,
    md5,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from playmart.llm.execution import (
    PersistFn,
    as_utf8_bytes,
    map_partition,
    temp_column_name,
    with_python_columns,
    workspace,
)
from playmart.llm.hashing import GOLDEN_RATIO_64
from playmart.llm.suffix_sort import PERIOD, SuffixSorter
from playmart.operators.joins import lookup
from playmart.session import materialize

MAX_BUCKET_RUNS = 1000

_BLOCK_BYTES = 1 << 20
_SUFFIXES_PER_BATCH = 1 << 15
# The number of candidate anchors is divided by this factor each time a bucket is split.
_NARROWING_FACTOR = 20
_RESULT_SCHEMA = (
    "spans array<struct<start: long, end: long>>, kept_bytes binary, kept_text string"
)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, max_bucket_runs: int = MAX_BUCKET_RUNS
) -> DataFrame:
    """Remove every substring of ``text`` of at least ``min_bytes`` that occurs more than once.

    Matches never cross document boundaries, but may be in the same or different documents and may
    overlap. All occurrences are removed. These columns are added or overwritten:

    - ``spans``: the merged removed ranges in order, as UTF-8 offsets from ``start`` (inclusive) to
      ``end`` (exclusive);
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining bytes as text, without any characters split by a span.

    Every row is kept and treated as a separate document, even with a null or duplicate ``doc_id``,
    so duplicate rows match each other. Null text is treated as empty. ``max_bucket_runs`` bounds
    task memory and does not affect the result.
    """
    if min_bytes <= PERIOD:
        raise ValueError(f"min_bytes must be greater than {PERIOD}")
    key_col = temp_column_name()
    ranges_col = temp_column_name()
    doc_key = concat_ws(
        ":", xxhash64("text").cast("string"), col("doc_id").cast("string")
    )
    keyed = docs.withColumn(key_col, unhex(md5(doc_key)))
    texts = keyed.select(key_col, as_utf8_bytes("text"), lit(1)).toDF(
        "id", "text", "copies"
    )
    with workspace(docs.sparkSession) as persist:
        starts = _find_repeated_suffix_ranges(
            texts, min_bytes, min_bytes * 3 // 4, max_bucket_runs, persist
        )
        ranges = starts.groupBy("id").agg(
            sort_array(collect_list(array("first", "count")))
        )
        ranges = materialize(ranges.toDF(key_col, ranges_col), as_table=True)
    joined = lookup(keyed, ranges.hint("shuffle_hash"), [key_col], "left")
    source = struct(
        as_utf8_bytes("text").alias("text"), col(ranges_col).alias("starts")
    )
    remove_spans = partial(_remove_repeated_spans, length=min_bytes)
    return with_python_columns(
        joined, source, _RESULT_SCHEMA, lambda: remove_spans
    ).drop(key_col, ranges_col)


def deduplicate_passages(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove duplicate passages from ``text`` and drop the rows that become blank as a result."""
    row_col = temp_column_name()
    nested = docs.select(struct("*").alias(row_col), "doc_id", "text")
    is_unchanged = size("spans") == 0
    deduped = remove_repeats(nested, min_bytes).filter(
        is_unchanged | col("kept_text").rlike(r"\S")
    )
    text = when(is_unchanged, col("text")).otherwise(col("kept_text"))
    return deduped.select(col(row_col).withField("text", text).alias(row_col)).select(
        f"{row_col}.*"
    )


def _find_repeated_suffix_ranges(
    texts: DataFrame, length: int, choices: int, max_runs: int, persist: PersistFn
) -> DataFrame:
    """Return ranges (``id``, ``first``, ``count``) of suffixes whose first ``length`` bytes recur.

    ``copies`` is each text's multiplicity. ``choices`` is the number of candidate anchors per suffix.
    """
    schema = "id binary, first long, count int, bucket long, digest binary, copies int, anchors int"
    runs = persist(
        map_partition(
            texts, schema, partial(_split_into_runs, length=length, choices=choices)
        )
    )
    bucket_stats = runs.groupBy("bucket").agg(
        F.sum(col("anchors") * col("copies")).alias("occurrences"),
        ((F.count("*") > max_runs) & lit(choices > 1)).alias("crowded"),
    )
    candidate_buckets = bucket_stats.filter("occurrences > 1").select(
        "bucket", "crowded"
    )
    runs = persist(lookup(runs.drop("anchors"), candidate_buckets, ["bucket"]))
    passages = persist(_extract_distinct_passages(texts, runs, length))

    blocks = passages.filter("NOT crowded").drop("crowded").repartition("bucket")
    matches = map_partition(
        blocks.sortWithinPartitions("bucket"),
        "id binary, first long, count int",
        partial(_sort_blocks, length=length),
    )
    skewed = passages.filter("crowded").select("id", "text", "copies")
    if skewed.count():
        next_choices = max(choices // _NARROWING_FACTOR, 1)
        matches = matches.union(
            _find_repeated_suffix_ranges(
                skewed, length, next_choices, max_runs, persist
            )
        )
    matches = matches.toDF("digest", "offset", "count")
    matched_runs = lookup(runs.select("id", "first", "digest"), matches, ["digest"])
    return _merge_adjacent_ranges(
        matched_runs.selectExpr("id", "first + offset AS first", "count")
    )


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges to limit the fan-out of later joins."""
    end = col("first") + col("count")
    window = Window.partitionBy("id").orderBy("first")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("after_gap", col("first") > prev_max_end)
        .withColumn("gaps", count_if("after_gap").over(window))
        .groupBy("id", "gaps")
        .agg(
            F.min("first").alias("first"), (F.max(end) - F.min("first")).alias("count")
        )
        .drop("gaps")
    )


def _extract_distinct_passages(
    texts: DataFrame, runs: DataFrame, length: int
) -> DataFrame:
    """Return one row per distinct passage in ``runs``, with its digest as the ``id``."""
    # Counts above two make no difference. Use min so that a retried task picks the same location.
    distinct_runs = runs.groupBy("digest", "bucket", "crowded", "count").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        F.min(struct("id", "first")).alias("place"),
    )
    request = struct("bucket", "crowded", "digest", "copies", "place.first", "count")
    requests = distinct_runs.groupBy("place.id").agg(
        collect_list(request).alias("requests")
    )

    def slice_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, text_requests in rows:
            for *metadata, first, count in map(dict.values, text_requests):
                yield *metadata, text[first : first + count + length - 1]

    schema = "bucket long, crowded boolean, id binary, copies int, text binary"
    # Requests grow with the corpus, so never broadcast them. A hash join avoids sorting the texts.
    joined = lookup(texts, requests.hint("shuffle_hash"), ["id"])
    return map_partition(joined.select("text", "requests"), schema, slice_passages)


def _split_into_runs(
    texts: Iterator[tuple], length: int, choices: int
) -> Iterator[tuple]:
    """Split each text into runs of at most ``length`` consecutive suffixes that share a bucket."""
    for text_id, text, copies in texts:
        for offset in range(0, len(text) - length + 1, _SUFFIXES_PER_BATCH):
            chunk = text[offset : offset + _SUFFIXES_PER_BATCH + length - 1]
            hashes = _hash_substrings(chunk, length - choices + 1)
            min_hashes = _sliding_window_reduce(np.minimum, hashes, 1, choices)
            same_bucket = min_hashes[1:] == min_hashes[:-1]
            starts = np.flatnonzero(np.concatenate([[True], ~same_bucket]))
            # If the anchor leaves the window but the minimum is unchanged, it occurs again.
            anchor_repeats = np.append(
                same_bucket & (hashes[: len(same_bucket)] == min_hashes[:-1]), False
            )
            anchor_counts = 1 + np.logical_or.reduceat(anchor_repeats, starts)
            bounds = pairwise([*starts.tolist(), len(min_hashes)])
            for (start, end), bucket, anchor_count in zip(
                bounds, min_hashes[starts].tolist(), anchor_counts.tolist()
            ):
                for first in range(start, end, length):
                    count = min(end - first, length)
                    digest = xxhash.xxh3_128_digest(
                        chunk[first : first + count + length - 1]
                    )
                    yield text_id, offset + first, count, bucket, digest, copies, anchor_count


def _hash_substrings(text: bytes, length: int) -> np.ndarray:
    """Return a signed 64-bit hash of every substring of ``length`` bytes, which must exceed 8."""

    def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        combined = (left * GOLDEN_RATIO_64 + right) * GOLDEN_RATIO_64
        return combined ^ (combined >> 29)

    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * GOLDEN_RATIO_64
    return _sliding_window_reduce(
        combine_hashes, words ^ (words >> 32), 8, length
    ).view(np.int64)


def _sliding_window_reduce(
    combine, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Combine sliding windows of ``width`` into windows of ``target_width`` by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _sort_blocks(passages: Iterator[tuple], length: int) -> Iterator[tuple]:
    """Batch whole buckets of passages into blocks and yield the duplicate ranges in each block."""
    block, block_bytes = {}, 0
    for _, bucket in groupby(passages, key=itemgetter(0)):
        for _, digest, copies, text in bucket:
            block[digest] = copies, text
            block_bytes += len(text)
        if block_bytes >= _BLOCK_BYTES:
            yield from _find_repeats_in_block(block, length)
            block, block_bytes = {}, 0
    if block:
        yield from _find_repeats_in_block(block, length)


def _find_repeats_in_block(
    block: dict[bytes, tuple[int, bytes]], length: int
) -> Iterator[tuple]:
    copies, texts = zip(*block.values())
    sizes = np.fromiter(map(len, texts), np.int64)
    suffix_counts = sizes - (length - 1)
    starts = np.arange(suffix_counts.sum()) + np.repeat(
        np.arange(len(texts)), suffix_counts
    ) * (length - 1)
    weights = np.repeat(np.array(copies, np.int8), sizes)

    is_duplicate = np.zeros(len(weights), bool)
    for suffixes, is_group_start in SuffixSorter(
        b"".join(texts), starts, length
    ).buckets():
        group_ids = np.cumsum(is_group_start)
        is_duplicate[suffixes] = (
            np.bincount(group_ids, weights[suffixes])[group_ids] > 1
        )

    range_starts, range_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    offsets = np.cumsum(sizes) - sizes
    text_idx = np.searchsorted(offsets, range_starts, side="right") - 1
    digests = map(list(block).__getitem__, text_idx.tolist())
    return zip(
        digests,
        (range_starts - offsets[text_idx]).tolist(),
        (range_ends - range_starts).tolist(),
    )


def _remove_repeated_spans(
    row: dict, length: int
) -> tuple[list[tuple[int, int]], bytes, str]:
    """Merge duplicate suffix ranges into byte spans and return them with the remaining content."""
    text, spans = row["text"], []
    for start, count in row["starts"] or ():
        end = start + count + length - 1
        if spans and start <= spans[-1][1]:
            start, prev_end = spans.pop()
            end = max(end, prev_end)
        spans.append((start, end))
    gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
    segments = [text[left[1] : right[0]] for left, right in gaps]
    return (
        spans,
        b"".join(segments),
        "".join(segment.decode(errors="ignore") for segment in segments),
    )
