from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from playmart.llm.corpus import Corpus
from playmart.llm.resampling import fit_log_ratios, resample, resample_by_labels
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_garbled_text,
    generate_prose,
    table,
)

LABELS_DDL = "doc_id long, quality int"


def test_sampling_is_proportional_to_weights(spark):
    # With a single hash bucket, a one-word text has three times the weight of an empty text.
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'word', '') AS text"
    )
    sampled = resample(docs_df, np.log([3.0]), 0.025).filter("kept").collect()
    assert len(sampled) == 1000
    assert sum(row.text == "word" for row in sampled) == pytest.approx(750, abs=45)


def test_sample_depends_on_seed_not_partitioning(spark):
    docs_df = documents(spark, ["same"] * 100)
    uniform_log_ratios = np.zeros(8)
    sampled = collect_sorted_by_id(resample(docs_df, uniform_log_ratios, 0.07))
    assert sum(row.kept for row in sampled) == 7
    assert (
        collect_sorted_by_id(resample(docs_df.coalesce(1), uniform_log_ratios, 0.07))
        == sampled
    )
    assert (
        collect_sorted_by_id(resample(docs_df, uniform_log_ratios, 0.07, seed=1))
        != sampled
    )


def test_garbled_text_ranks_below_clean_text_even_when_appended_to_long_document(spark):
    rng = random.Random(15)
    texts = [generate_prose(rng, 90) for _ in range(600)] + [
        generate_garbled_text(rng, kind) for kind in range(100)
    ]
    log_ratios = fit_log_ratios(
        documents(spark, texts), col("doc_id") < 300, buckets=1000
    )
    actual = collect_sorted_by_id(resample(documents(spark, texts), log_ratios, 6 / 7))
    assert [row.kept for row in actual] == [True] * 600 + [False] * 100
    long_text = generate_prose(rng, 100_000)
    clean, corrupted = collect_sorted_by_id(
        resample(
            documents(spark, [long_text, f"{long_text} {texts[-1]}"]), log_ratios, 0.5
        )
    )
    assert clean.kept and not corrupted.kept


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_handles_edge_case_rows(spark, share):
    rows = [(None, text, "old") for text in EDGE_CASE_TEXTS[1:] * 2]
    docs_df = table(spark, rows, "doc_id long, text string, kept string")
    labels_df = table(spark, [(None, 1), (1, None)], LABELS_DDL)
    actual = resample_by_labels(docs_df, labels_df, share=share).collect()
    assert len(actual) == len(rows) and sum(row.kept for row in actual) == share * len(
        rows
    )
    assert all(math.isclose(row.log_weight, 0, abs_tol=1e-9) for row in actual)


def test_keeps_all_documents_without_labels(spark):
    empty_labels_df = table(spark, [], LABELS_DDL)
    actual = resample_by_labels(
        documents(spark, EDGE_CASE_TEXTS), empty_labels_df
    ).collect()
    assert [row.kept for row in actual] == [True] * len(EDGE_CASE_TEXTS)
    assert resample_by_labels(documents(spark, []), empty_labels_df).collect() == []


def test_held_out_accuracy(spark, data_root):
    corpus = Corpus(spark, str(data_root / "sf0.01"))
    sampled_df = resample_by_labels(
        corpus.documents, corpus.labels.filter("doc_id % 3 > 0")
    )
    held_out_df = sampled_df.join(corpus.labels.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.2
