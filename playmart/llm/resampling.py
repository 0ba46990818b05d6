"""Select documents similar to a target distribution using importance resampling.

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's weight
is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the
top k samples k documents without replacement, in proportion to their weights (Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from playmart.llm.execution import (
    PersistFn,
    as_utf8_bytes,
    map_partition,
    with_python_columns,
    workspace,
)
from playmart.llm.hashing import hash_ngrams, hash_words
from playmart.llm.ordering import with_row_index

BUCKETS = 10_000
MAX_TARGET_DOCS = 200_000

_TOKEN_PATTERN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
# The target model is smoothed with the raw model as a prior, worth this many n-grams per bucket.
_PRIOR_PER_BUCKET = 4


def resample_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_target_docs: int = MAX_TARGET_DOCS,
    share: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Run :func:`resample`, targeting the documents with a ``quality`` of 1 in ``labels``.

    The target model is fitted on at most ``max_target_docs`` of them, whose ids are broadcast,
    and the raw model on all documents. ``share`` defaults to the positive rate among labelled
    documents plus its standard error, since dropping good text is the costlier error, or to 1 if
    no document is labelled. Labels with a null id or quality are ignored, and a document with
    conflicting labels counts as negative.
    """
    doc_labels = labels.filter(col("quality").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(bool_and(col("quality") == 1).alias("good"))
    with workspace(docs.sparkSession) as persist:
        doc_labels = persist(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        if share is None:
            total, positives = doc_labels.agg(count("*"), count_if("good")).first()
            share = (
                positives / total
                + math.sqrt(positives * (total - positives) / total**3)
                if total
                else 1.0
            )
        target = (
            doc_labels.filter("good").orderBy(xxhash64("doc_id")).limit(max_target_docs)
        )
        flagged_docs = docs.select("doc_id", "text").join(
            broadcast(target), "doc_id", "left"
        )
        log_ratios = fit_log_ratios(flagged_docs, col("good"))
    return resample(docs, log_ratios, min(share, 1.0), seed)


def fit_log_ratios(
    docs: DataFrame, is_target: Column, buckets: int = BUCKETS
) -> np.ndarray:
    """Return each hash bucket's log probability ratio between the target rows and all ``docs``.

    Both are counted in one pass, pre-aggregated per partition. Without target rows, all values are 0.
    """

    def count_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        raw_counts, target_counts = np.zeros((2, buckets), np.int64)
        for text, in_target in rows:
            features = _hash_ngram_features(text, buckets)
            np.add.at(raw_counts, features, 1)
            if in_target:
                np.add.at(target_counts, features, 1)
        nonzero = np.flatnonzero(raw_counts)
        return zip(
            nonzero.tolist(),
            raw_counts[nonzero].tolist(),
            target_counts[nonzero].tolist(),
        )

    texts = docs.select(
        as_utf8_bytes("text").alias("text"), is_target.alias("in_target")
    )
    counts = map_partition(texts, "bucket int, raw long, target long", count_features)
    raw, target = np.ones(buckets), np.zeros(buckets)
    for bucket, raw_count, target_count in (
        counts.groupBy("bucket").sum("raw", "target").collect()
    ):
        raw[bucket] += raw_count
        target[bucket] = target_count
    raw /= raw.sum()
    target += _PRIOR_PER_BUCKET * buckets * raw
    return np.log(target / target.sum() / raw)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, share: float, seed: int = 0
) -> DataFrame:
    """Add ``log_weight`` and a ``kept`` flag that is true for a ``share`` of the rows, rounded up.

    The noise is a hash of ``seed``, ``doc_id`` and ``text``, so the sample is independent of
    partitioning and retries, and duplicate rows get the same flag. Null and empty texts have log
    weight 0. No rows are dropped, and existing columns with these names are overwritten. Only the
    noisy weights are sorted: the texts are scored twice to avoid shuffling them.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")

    def score_text(text: bytes) -> tuple[float]:
        return (log_ratios[_hash_ngram_features(text, len(log_ratios))].sum(),)

    scored = with_python_columns(
        docs, as_utf8_bytes("text"), "log_weight double", lambda: score_text
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    priority = col("log_weight") - log(-log(uniform))
    with workspace(docs.sparkSession) as persist:
        threshold = _find_priority_threshold(
            persist(scored.select(priority.alias("priority"))), share, persist
        )
    return scored.withColumn("kept", priority >= threshold)


def _find_priority_threshold(
    priorities: DataFrame, share: float, persist: PersistFn
) -> float:
    """Return the exact minimum ``priority`` within the top ``share`` of rows."""
    sample_size = math.ceil(round(share * priorities.count(), 6))
    if not sample_size:
        return math.inf
    ranked = with_row_index(priorities, [desc("priority")], "rank", persist)
    return (
        ranked.filter(col("rank") == sample_size - 1).agg(F.min("priority")).first()[0]
    )


def _hash_ngram_features(text: bytes, buckets: int) -> np.ndarray:
    """Return the hash bucket of each unigram and bigram. Tokens are words or runs of symbols.

    All bigrams of two identical tokens share a bucket, so repetition is detected for any word.
    """
    tokens = hash_words(_TOKEN_PATTERN.findall(text))
    bigrams = np.where(tokens[:-1] == tokens[1:], 0, hash_ngrams(tokens, 2))
    return (np.concatenate([tokens, bigrams]) % buckets).astype(np.intp)
