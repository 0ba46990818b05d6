from __future__ import annotations

import random

import pytest

import corpus_pipeline
from playmart.llm.execution import workspace
from playmart.llm.licenses import scan_licenses
from playmart.llm.quality_rules import measure
from playmart.llm.sharding import assign_shards
from playmart.sources import files
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_garbled_text,
    generate_prose,
    table,
)

DDL = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, rows, labels) -> str:
    table(spark, rows, DDL).write.parquet(str(folder / "documents.parquet"))
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(16)
    clean_texts = {
        n: (generate_prose(rng, 150, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 300)
    }
    shared_passage = generate_prose(rng, 51)
    injected_texts = {
        700: (None, "aa"),
        701: ("1234 !!!", "aa"),
        702: clean_texts[0],
        703: (clean_texts[2][0] + " kalo", "aa"),
        704: (
            f"{generate_prose(rng, 80)} {shared_passage} {generate_prose(rng, 80)}",
            "aa",
        ),
        705: (f"{shared_passage} {generate_prose(rng, 100)}", "aa"),
    }
    garbled_texts = {
        800 + n: (generate_garbled_text(rng, n % 3), "aa") for n in range(100)
    }
    texts = clean_texts | injected_texts | garbled_texts
    rows = [
        (n, text, lang, "web", len(text or "")) for n, (text, lang) in texts.items()
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, [(n, int(n not in garbled_texts)) for n in texts]
    )

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = []
    with workspace(spark) as materialize:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = materialize(stage(spark, docs, corpus_dir))
            assert result.dtypes == docs.dtypes
            stage_outputs.append({row.doc_id: row for row in result.collect()})
            docs = result
    language_filtered, quality_filtered, deduplicated, spans_removed = stage_outputs
    assert set(texts) - set(language_filtered) == {700, 701}
    assert (
        set(language_filtered) - set(quality_filtered) <= set(garbled_texts)
        and len(set(garbled_texts) & set(quality_filtered)) <= 10
    )
    assert set(quality_filtered) - set(deduplicated) == {702, 703}
    assert {n for n in deduplicated if spans_removed[n] != deduplicated[n]} == {
        704,
        705,
    }
    for row in spans_removed.values():
        assert shared_passage[:40] not in row.text and row.n_chars == len(row.text)

    corpus_pipeline.main([corpus_dir, f"{corpus_dir}/sequences"])
    sequences = spark.read.parquet(f"{corpus_dir}/sequences").collect()
    assert {doc_id for sequence in sequences for doc_id in sequence.doc_ids} == set(
        spans_removed
    )
    assert all(
        len(row.token_ids) == 4 * sum(row.lengths) <= 4 * 2048 for row in sequences
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_column_name_conflicts(
    spark, tmp_path, name, stage
):
    conflicting_columns = (
        "score",
        "rejected",
        "kept",
        "row",
        "spans",
        "length",
        "good",
        "node",
    )
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1)]
    rows = [
        (n, text, "aa", None, None, *conflicting_columns)
        for n, text in zip(ids, reversed(EDGE_CASE_TEXTS))
    ]
    docs = table(
        spark,
        rows * 2,
        ", ".join([DDL, *(f"`{column}` string" for column in conflicting_columns)]),
    )
    result = stage(
        spark, docs, write_corpus(spark, tmp_path, [], [(None, 1), (1, None), (2, 1)])
    )
    actual = result.collect()
    assert actual
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == docs.dtypes and all(
            row[5:] == conflicting_columns for row in actual
        )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(
        spark, tmp_path, [(n, "kalo", "aa", "web", 4) for n in range(4)], []
    )
    checkpoint_dir = str(tmp_path / "stages")
    calls = []

    def run_first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id > 0")

    def run_second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            "doc_id < 3" if len(calls) > 2 else "isnull(raise_error('stopped'))"
        )

    stages = [
        ("first", run_first_stage),
        ("second", run_second_stage),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    argv = [corpus_dir, f"{corpus_dir}/sequences", "--stages", checkpoint_dir]
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    assert sorted(spark.read.parquet(f"{corpus_dir}/sequences").first().doc_ids) == [
        1,
        2,
    ]
    results = corpus_pipeline.run_with_checkpoints(spark, corpus_dir, checkpoint_dir)
    assert [df.count() for df in results.values()] == [3, 2, 2]
    assert calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="another job"):
        corpus_pipeline.run_with_checkpoints(
            spark, f"{corpus_dir}/other", checkpoint_dir
        )
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "operator", [scan_licenses, measure, lambda docs: assign_shards(docs, 2)]
)
def test_license_quality_and_shard_plans_avoid_python_udfs_and_cross_joins(
    spark, data_root, operator
):
    result = operator(spark.read.parquet(str(data_root / "sf0.001/documents.parquet")))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_workspace_is_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace(spark) as materialize:
        written_files = materialize(spark.range(3)).inputFiles()
        raise ZeroDivisionError
    assert written_files and not any(
        files.exists(spark, path) for path in written_files
    )
