"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). All but the last return the retained documents
with the same columns as their input. The first stage drops text that is null or has no letters;
the other stages treat it as empty. Empty input produces empty output at every stage. Each operator
documents how it handles null and duplicate ids.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from playmart.llm import language, packing
from playmart.llm.corpus import BYTE_TOKENIZER, Corpus, is_held_out
from playmart.llm.execution import workspace
from playmart.llm.minhash import without_near_duplicates
from playmart.llm.repeats import deduplicate_passages
from playmart.llm.resampling import resample_by_labels
from playmart.session import build_session, materialize
from playmart.sources import files
from playmart.sources.journal import Journal

# About 35 words: well below a 50-word passage, well above a boilerplate sentence or licence line.
MIN_REPEAT_BYTES = 200


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently identified as one of the languages in ``lang``."""
    dictionaries = language.train_dictionaries(docs.filter(~is_held_out()))
    return _apply_filter(
        docs, lambda df: language.identify(df, dictionaries).filter("NOT rejected")
    )


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by their similarity to those labelled as high quality."""
    labels = Corpus(spark, sf_dir).labels
    return _apply_filter(docs, lambda df: resample_by_labels(df, labels).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% similarity, 5-word shingles)."""
    return without_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, drop documents left blank, and recompute ``n_chars``."""
    deduplicated = deduplicate_passages(docs, MIN_REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    packed = packing.pack(packing.tokenize_and_chunk(docs, BYTE_TOKENIZER))
    return packed.select(*packed.drop("token_ids").columns, "token_ids")


STAGES = [
    ("language_id", identify_language),
    ("quality_classifier", select_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), as_table=True)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage in ``folder`` and return results by stage name.

    Call again to resume an interrupted run: completed stages are loaded, not recomputed. A folder
    is tied to one immutable corpus; reusing it with a different path or different stages raises
    ``ValueError``. No files are ever deleted, including partial output from an interrupted stage.
    """
    journal = Journal(spark, f"{folder}/_finished")
    corpus_path = files.qualify_path(spark, sf_dir)
    job = {"corpus": corpus_path, "stages": [name for name, _ in STAGES]}
    state = journal.last().content or {"job": job, "tables": []}
    if state["job"] != job:
        raise ValueError(f"{folder} holds the stages of another job: {state['job']}")
    docs = Corpus(spark, sf_dir).documents
    tables = list(state["tables"])
    results = {}
    for index, (name, stage) in enumerate(STAGES):
        if index == len(tables):
            tables.append(f"{name}/{uuid.uuid4().hex}")
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{tables[index]}")
            journal.write(index, {"job": job, "tables": tables})
        results[name] = docs = spark.read.parquet(f"{folder}/{tables[index]}")
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training sequences of a corpus: ``spark-submit corpus_pipeline.py IN OUT``."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--stages", help="keep each stage in this folder, to go on after a stop"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    if args.stages:
        *_, chunks = run_with_checkpoints(spark, args.corpus, args.stages).values()
    else:
        chunks = run(spark, args.corpus)
    packing.assemble_sequences(chunks).write.parquet(args.output)


def _apply_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter ``docs`` with ``filter_fn``, isolating the input columns from any that it adds."""
    return filter_fn(docs.select("doc_id", "text", struct("*").alias("row"))).select(
        "row.*"
    )


if __name__ == "__main__":
    main()
