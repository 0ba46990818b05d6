from __future__ import annotations

import random

import duckdb
import pytest

from playmart.llm import queries
from playmart.llm.corpus import Corpus
from playmart.llm.quality_rules import BAD, GOOD, fit_label_model, score_quality
from playmart.registry import load_sql
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_garbled_text,
    generate_prose,
    table,
)


def test_text_counts_match_reference_sql(spark, data_root, tmp_path):
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "a b c d e x a b c d e",
        "#*$%&|<>^-\\",
    ]
    texts += [
        "".join(rng.choices("ab \n", [3, 1, 6, 1], k=rng.randrange(200)))
        for _ in range(80)
    ]
    texts += [generate_garbled_text(rng, kind) for kind in range(4)] + [
        generate_prose(rng, 15_000) * 2
    ]
    texts += [
        row.text
        for row in Corpus(spark, str(data_root / "sf0.001")).documents.collect()
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as connection:
        connection.read_parquet(str(tmp_path / "documents.parquet/*.parquet")).to_view(
            "documents"
        )
        expected = connection.sql(load_sql("text_counts"))
        result_df = queries.rule_quality(spark, str(tmp_path)).select(expected.columns)
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_label_model_learns_accuracies_without_labels(spark):
    rng = random.Random(12)
    accuracies = (0.97, 0.9, 0.8, 0.7, 0.5)

    def simulate_votes(label: int) -> list[int]:
        return [
            (rng.random() < 0.8) * (label if rng.random() < p else -label)
            for p in accuracies
        ]

    rows = [
        (simulate_votes(GOOD if rng.random() < 0.6 else BAD),) for _ in range(20_000)
    ]
    model = fit_label_model(table(spark, rows, "votes array<int>"), len(accuracies))
    assert [model.accuracy(rule) for rule in range(5)] == pytest.approx(
        accuracies, abs=0.05
    )
    assert model.good_share == pytest.approx(0.6, abs=0.05)
    assert model.evidence(0, BAD) < 10 * -abs(model.evidence(4, BAD))


def test_rejects_garbled_text_but_tolerates_single_bad_vote(spark):
    rng = random.Random(13)
    clean_texts = [generate_prose(rng, rng.randint(30, 200)) for _ in range(300)]
    long_words = " ".join(
        word for word in generate_prose(rng, 400).split() if len(word) > 7
    )
    texts = [
        long_words,
        *clean_texts,
        *(generate_garbled_text(rng, kind) for kind in range(48)),
    ]
    first, *others = collect_sorted_by_id(score_quality(documents(spark, texts)))
    assert first.votes.count(BAD) == 1 and first.kept
    assert [row.kept for row in others] == [True] * 300 + [False] * 48


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, text, "old") for text in EDGE_CASE_TEXTS * 2]
    actual = score_quality(
        table(spark, rows, "doc_id long, text string, n_words string")
    ).collect()
    assert [(row.base_failed, row.kept) for row in actual] == [(True, False)] * len(
        rows
    )
    assert all(0 <= row.p_good <= 1 for row in actual)
    assert score_quality(documents(spark, [])).collect() == []


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(14)
    actual = score_quality(
        documents(spark, [generate_prose(rng, 50) for _ in range(100)])
    ).collect()
    assert all(row.kept for row in actual)


def test_predictions_match_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = queries.rule_quality(spark, data_dir).join(
        Corpus(spark, data_dir).labels, "doc_id"
    )
    predictions_df = scored_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    keep_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05
