"""Packing of documents into training sequences using best-two-fit bin packing.

Each sequence is filled greedily, longest chunk first. Its shortest chunk is then swapped for the
best-fitting pair of unpacked chunks, repeating while that reduces the unused space (based on
Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm", 1991).

Chunks of equal length are interchangeable, so planning only needs a length histogram, which has at
most ``capacity`` entries for any corpus. The plan is a few thousand layouts, each with a sequence
count. Spark then ranks the chunks and joins each rank to its placement. The result is the same as
packing the whole corpus at once, with no space wasted at partition boundaries.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playmart.llm.bpe import encoder_for
from playmart.llm.execution import (
    map_partition,
    as_valid_text,
    temp_column_name,
    workspace,
)
from playmart.llm.ordering import with_row_index
from playmart.llm.vocabulary import Vocabulary, is_latin, read_definition, token_bytes
from playmart.session import materialize, create_local_df

# tiktoken's regular expressions fail on a run of about a million similar characters.
_MAX_TIKTOKEN_TEXT_LENGTH = 200_000
_PLACEMENT_SCHEMA = (
    "length long, first long, last long, each long, sequence long, offset long"
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, separator: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append the ``separator`` id and chunk to at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length``, ``ids_crc32`` and
    ``token_ids`` (little-endian unsigned 32-bit integers). Only a document's first chunk can be
    partial. Null text is treated as empty and yields a single separator. Each row is its own
    document, even with a null or duplicate id. Other columns are ignored.
    """
    definition = read_definition(tokenizer)

    def chunk_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = _build_encoder(definition)
        for doc_id, text in rows:
            token_ids = np.append(encode(text), separator).astype("<u4")
            chunk_ends = range(
                (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
            )
            for chunk_index, end in enumerate(chunk_ends):
                start = max(end - capacity, 0)
                chunk_bytes = token_ids[start:end].tobytes()
                yield doc_id, chunk_index, start, end - start, zlib.crc32(
                    chunk_bytes
                ), chunk_bytes

    texts = docs.select("doc_id", as_valid_text("text").alias("text"))
    chunk_schema = (
        "piece int, start long, length long, ids_crc32 long, token_ids binary"
    )
    return map_partition(
        texts, f"doc_id {texts.dtypes[0][1]}, {chunk_schema}", chunk_partition
    )


def pack(chunks: DataFrame, capacity: int = 2048, seed: int = 0) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Sequences are numbered from 0 and filled contiguously from offset 0. ``seed`` determines how
    chunks of equal length are assigned. Duplicate rows are placed separately. Existing
    ``sequence_id`` and ``offset`` columns are overwritten, and other columns are preserved. Raises
    ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark = chunks.sparkSession
    length = col("length")
    rank_col = temp_column_name()
    slot_col = temp_column_name()
    with workspace(spark) as persist:
        chunks = persist(chunks)
        counts = dict(
            chunks.groupBy(when(length.between(1, capacity), length)).count().collect()
        )
        if None in counts:
            raise ValueError(
                f"{counts[None]} pieces are not of a length from 1 to {capacity}"
            )
        order_by = [length, xxhash64(lit(seed), "doc_id", "piece"), "doc_id", "piece"]
        ranked = with_row_index(
            chunks, order_by, rank_col, lambda df: materialize(df, as_table=True)
        )

    # Safe to broadcast: the slot count depends on capacity, not corpus size (see plan_layouts).
    slots = create_local_df(
        spark, list(_plan_placements(counts, capacity)), _PLACEMENT_SCHEMA
    )
    slots = broadcast(slots.select(struct("*").alias(slot_col)))
    slot = col(slot_col)
    assigned = ranked.join(
        slots, (length == slot.length) & col(rank_col).between(slot.first, slot.last)
    )
    relative_rank = col(rank_col) - slot.first
    position_cols = {
        "sequence_id": slot.sequence + call_function("div", relative_rank, slot.each),
        "offset": slot.offset + relative_rank % slot.each * slot.length,
    }
    return assigned.withColumns(position_cols).drop(rank_col, slot_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and chunk ``doc_ids`` and ``lengths``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "token_ids")))
    token_ids = aggregate(
        chunks["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed_chunks.groupBy("sequence_id").agg(
        chunks["doc_id"].alias("doc_ids"),
        chunks["length"].alias("lengths"),
        token_ids.alias("token_ids"),
    )


def plan_layouts(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Run best-two-fit on the length histogram ``counts``, yielding (layout, sequence count) pairs.

    A layout is reused until one of its lengths has too few chunks to reproduce it. That length
    then has less than a sequence's worth remaining, so there are at most about
    ``capacity * log(capacity)`` layouts, regardless of the counts.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    while remaining.any():
        layout, surplus = _fill_sequence(remaining.copy(), capacity)
        num_sequences = 1 + min(
            int(surplus[length]) // per_sequence
            for length, per_sequence in layout.items()
        )
        for length, per_sequence in layout.items():
            remaining[length] -= per_sequence * num_sequences
        yield layout, num_sequences


def _fill_sequence(
    remaining: np.ndarray, free_space: int
) -> tuple[Counter, np.ndarray]:
    """Fill one sequence and return its layout and the count of never-selected chunks per length."""
    selected: list[int] = []
    while len(candidates := np.flatnonzero(remaining[: free_space + 1])):
        longest = int(candidates[-1])
        num_chunks = min(int(remaining[longest]), free_space // longest)
        selected += [longest] * num_chunks
        remaining[longest] -= num_chunks
        free_space -= longest * num_chunks
    surplus = remaining.copy()
    while free_space:
        shortest = min(selected)
        pair = _find_best_fit_pair(remaining, free_space + shortest)
        if sum(pair) <= shortest:
            break
        selected.remove(shortest)
        selected += pair
        np.subtract.at(remaining, pair, 1)
        surplus = np.minimum(surplus, remaining)
        remaining[shortest] += 1
        free_space -= sum(pair) - shortest
    return Counter(sorted(selected, reverse=True)), surplus


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the two unpacked lengths that best fill ``free_space``; ties go to the most even pair."""
    lengths = np.flatnonzero(remaining[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = np.where((shorter < longer) | (remaining[shorter] > 1), shorter + longer, 0)
    if not sums.any():
        return []
    best_index = np.flatnonzero(sums == sums.max())[-1]
    return [int(longer[best_index]), int(shorter[best_index])]


def _plan_placements(counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield the rank range assigned to each length in each layout, with chunks ranked by length."""
    next_rank, total = {}, 0
    for length in sorted(counts):
        next_rank[length], total = total, total + counts[length]
    sequence_id = 0
    for layout, num_sequences in plan_layouts(counts, capacity):
        offset = 0
        for length, per_sequence in layout.items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            yield length, first_rank, next_rank[
                length
            ] - 1, per_sequence, sequence_id, offset
            offset += per_sequence * length
        sequence_id += num_sequences


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Build an encoder matching :mod:`~playmart.llm.bpe`, using faster tiktoken where both agree."""
    vocabulary = Vocabulary(definition)
    merge_ids = [vocabulary.ids[left + right] for left, right in vocabulary.merges]
    tiktoken_compatible = merge_ids == sorted(merge_ids) and not (
        vocabulary.normalizes or vocabulary.word_end
    )
    ranks = {token_bytes(token): token_id for token, token_id in vocabulary.ids.items()}
    fast_encoder = tiktoken_compatible and tiktoken.Encoding(
        "packing",
        pat_str=vocabulary.pattern,
        mergeable_ranks=ranks,
        special_tokens=vocabulary.special,
    )

    def encode(text: str) -> np.ndarray:
        if fast_encoder and len(text) <= _MAX_TIKTOKEN_TEXT_LENGTH and is_latin(text):
            return fast_encoder.encode_to_numpy(text, allowed_special="all")
        return np.frombuffer(encoder_for(definition).encode(text), "<u4")

    return encode
