"""Queries that run the corpus operators with production settings on a data directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding, label). When an operator outputs
text or token ids, its query returns their digests instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, lit, octet_length, sha2, size

from playmart.llm import bpe, language, packing
from playmart.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, Corpus, is_held_out
from playmart.llm.embedding_dedup import find_near_duplicate_vectors
from playmart.llm.execution import as_utf8_bytes
from playmart.llm.licenses import scan_licenses
from playmart.llm.minhash import SimilarityConfig, find_near_duplicate_groups
from playmart.llm.quality_rules import score_quality
from playmart.llm.repeats import remove_repeats
from playmart.llm.resampling import resample_by_labels
from playmart.llm.sharding import assign_shards


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and digests of ids and decoded text."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    return bpe.round_trip(docs, WORD_TOKENIZER).select(
        "doc_id",
        bpe.token_count().alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the 80% of documents not held out."""
    docs = Corpus(spark, data_dir).documents
    dictionaries = language.train_dictionaries(docs.filter(~is_held_out()))
    return language.identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses in each document at the document, paragraph or line level."""
    return scan_licenses(Corpus(spark, data_dir).documents)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences, splitting long ones into chunks."""
    chunks = packing.tokenize_and_chunk(
        Corpus(spark, data_dir).documents, BYTE_TOKENIZER
    )
    return packing.pack(chunks.drop("token_ids"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with word bigram Jaccard similarity >= 0.8 and keep the first per group."""
    return find_near_duplicate_groups(
        Corpus(spark, data_dir).documents, SimilarityConfig(shingle_words=2)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity >= 0.98 and keep the first per group."""
    return find_near_duplicate_vectors(Corpus(spark, data_dir).embeddings)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 400-byte substring and report removal statistics per document."""
    docs = Corpus(spark, data_dir).documents.select("doc_id", "text")
    num_bytes = octet_length(as_utf8_bytes("text")).cast("long")
    return remove_repeats(docs, min_bytes=400).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, stratified by source."""
    docs = Corpus(spark, data_dir).documents.select(
        "doc_id",
        "source",
        (octet_length(as_utf8_bytes("text")).cast("long") + 1).alias("size"),
        crc32(as_utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(docs, shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and score each document's quality using rules with learned accuracies."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = score_quality(Corpus(spark, data_dir).documents)
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "p_good")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to those labeled good, and sample by that weight."""
    corpus = Corpus(spark, data_dir)
    resampled = resample_by_labels(
        corpus.documents.select("doc_id", "text"), corpus.labels
    )
    return resampled.select("doc_id", "log_weight", "kept")
