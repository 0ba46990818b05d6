from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql.functions import expr

from playmart.llm import language, queries
from playmart.llm.corpus import Corpus
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    documents,
    generate_prose,
    table,
)

DDL = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(2)
    rows = [
        (n, generate_prose(rng, 80, lang), lang)
        for n, lang in enumerate([*SYLLABLES, "bb"] * 15)
    ]
    invalid_rows = [(None, None, "xx"), (1, "42", "xx"), (2, "ka", None)]
    return table(spark, [*rows, *rows[:9], *invalid_rows], DDL)


@pytest.fixture(scope="module")
def dictionaries(training):
    return language.train_dictionaries(
        training, docs_per_language=10, dictionary_bytes=4000
    )


def test_dictionaries_are_bounded_and_independent_of_partitioning(
    training, dictionaries
):
    assert list(dictionaries) == ["bb", "aa", "cc"]
    assert all(2000 < len(content) <= 4000 for content in dictionaries.values())
    assert language.train_dictionaries(training.coalesce(1), 10, 4000) == dictionaries


def test_prediction_uses_full_text(spark, dictionaries):
    rng = random.Random(3)
    texts = [generate_prose(rng, 40, lang) for lang in SYLLABLES]
    texts += [
        generate_prose(rng, 2000, "aa") + " " + generate_prose(rng, 60_000, "bb"),
        generate_prose(rng, 40, "cc").upper(),
    ]
    predictions = collect_sorted_by_id(
        language.identify(documents(spark, texts), dictionaries)
    )
    assert [row.lang_pred for row in predictions] == ["aa", "bb", "cc", "bb", "cc"]
    assert not any(row.rejected for row in predictions)


def test_low_margin_rows_are_rejected_but_keep_prediction(spark, dictionaries):
    rng = random.Random(4)
    unknown_language_text = " ".join(
        "".join(rng.choices("αβγδεζηθικλμ", k=6)) for _ in range(200)
    )
    (row,) = language.identify(
        documents(spark, [unknown_language_text]), dictionaries
    ).collect()
    assert row.rejected and row.lang_pred in SYLLABLES
    identical_dictionaries = {"first": dictionaries["aa"], "second": dictionaries["aa"]}
    (row,) = language.identify(
        documents(spark, [generate_prose(rng, 50)]), identical_dictionaries
    ).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("first", 0, True)


def test_handles_edge_case_rows(spark, dictionaries):
    rows = [(None, text, "old") for text in EDGE_CASE_TEXTS * 2]
    docs = table(spark, rows, "doc_id long, text string, score string")
    predictions = language.identify(docs, dictionaries).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_zero_one_and_too_many_languages(spark, dictionaries):
    assert language.train_dictionaries(table(spark, [], DDL)) == {}
    assert language.identify(documents(spark, []), dictionaries).collect() == []
    assert language.identify(documents(spark, ["kalo"]), {}).first()[2:] == (
        "und",
        0,
        True,
    )
    single_dictionary = {"aa": dictionaries["aa"]}
    assert language.identify(documents(spark, ["kalo"]), single_dictionary).first()[
        2:
    ] == ("aa", 1, False)
    over_limit_docs = spark.range(language.MAX_LANGUAGES + 1).selectExpr(
        "'kalo' AS text", "id AS lang"
    )
    with pytest.raises(ValueError, match="more than"):
        language.train_dictionaries(over_limit_docs)


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = Corpus(spark, data_dir).documents.select("doc_id", "lang")
    predictions = queries.language_id(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert sum(row.rejected for row in predictions) <= 0.02 * len(predictions)


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    masked_lang = expr("IF(crc32(CAST(doc_id AS STRING)) % 5 = 0, 'zz', lang)")
    docs = Corpus(spark, data_dir).documents.withColumn("lang", masked_lang)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    masked_predictions = queries.language_id(spark, str(tmp_path))
    assert collect_sorted_by_id(masked_predictions) == collect_sorted_by_id(
        queries.language_id(spark, data_dir)
    )
