"""License detection by matching digests of canonicalized text.

Copies of a license differ in case, punctuation, line wrapping, comment markers, list markers,
copyright lines and a few spellings. Canonicalization removes these differences, so a hash join on
the digest identifies the license. Only exact matches on a whole document, paragraph or line count.
A multi-paragraph license, such as a source file header, also matches when all of its paragraphs
appear consecutively. Text with a word changed, or that merely mentions a license, does not match.

Only DataFrame functions are used, and only digests are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from playmart.llm.execution import as_valid_text
from playmart.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LICENSE_DIGESTS,
    iter_license_variants,
)
from playmart.operators.joins import lookup
from playmart.session import materialize

SCOPES = ("document", "paragraph", "line")
MAX_BROADCAST_DIGESTS = 200_000

# Maps spelling variants found in licenses to their canonical form.
_EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "organisation": "organization",
    "programme": "program",
    "whilst": "while",
    "https": "http",
    " end of terms and conditions": "",
}
# Matches a copyright line and an optional "all rights reserved" line below it. Requiring a symbol,
# year or placeholder after "copyright" excludes wrapped sentences that happen to start with it.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*+(?:copyright:?\h*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*+\d{4}).*"
    r"(?:\R[^\p{L}\p{N}\n]*+all rights reserved\W*?$)?"
)
# Line wrapping can move list markers mid-line, so match them anywhere they precede a word.
_LIST_MARKER = r"[\s(](?:[a-z]\)|\d(?<!version \d)\d?[.)])(?=\s[^\p{L}\p{N}]*+.)"
# The BSD license clause that contains the copyright holder's name.
_NAMED_HOLDER = r"neither the name of .{1,80}? nor the names of"
# Matches word separators except a single space, the common case, which needs no replacement.
_WORD_SEPARATOR = r"[^\p{L}\p{N}](?:[^\p{L}\p{N}]++|(?<! ))"
_BLANK_LINES = r"\n[^\p{L}\p{N}]*\n"


def canonical(text: Column) -> Column:
    """Normalize license text to its significant words, lowercased and joined by single spaces."""
    text = concat(lit(" "), regexp_replace(lower(text), _COPYRIGHT_LINE, ""))
    text = replace(regexp_replace(text, _LIST_MARKER, ""), lit("&"), lit(" and "))
    text = trim(regexp_replace(text, _WORD_SEPARATOR, " "))
    for variant, standard in _EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(standard))
    return regexp_replace(text, _NAMED_HOLDER, "neither the name of nor the names of")


def license_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the canonicalized text, which identifies a license."""
    return sha2(canonical(text), 256)


def default_catalogue(spark: SparkSession) -> DataFrame:
    """Return the ``license_id`` and ``text`` of common licenses and their standard notices."""
    return _create_pairs_df(spark, iter_license_variants()).toDF("license_id", "text")


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    digests: Iterable[tuple[str, str]] = LICENSE_DIGESTS,
) -> DataFrame:
    """Detect the licenses from ``catalogue`` in each (``doc_id``, ``text``) row.

    ``digests`` lists additional licenses as (id, :func:`license_digest`) pairs. Their paragraphs
    are unknown, so they only match a single whole document, paragraph or line.

    ``licenses`` holds the sorted ids of all matches. ``license_id`` is the match with the widest
    ``scope`` (document, paragraph or line), with ties broken by id; a bare "all rights reserved"
    ranks below any license. If nothing matches, as with null or empty text, the list is empty and
    the other two columns are null. Duplicate rows and null ids are preserved. Extra columns are
    ignored, as are catalogue rows with no id or no words.
    """
    catalogue = default_catalogue(docs.sparkSession) if catalogue is None else catalogue
    known_digests = materialize(_build_part_digests(catalogue, digests), as_table=True)
    if known_digests.count() <= MAX_BROADCAST_DIGESTS:
        known_digests = broadcast(known_digests)

    key_cols = ["doc_id", "text_hash"]
    keyed_docs = docs.select("doc_id", xxhash64("text"), as_valid_text("text")).toDF(
        *key_cols, "text"
    )
    indexed_digest = posexplode(_digests("texts")).alias("place", "digest")
    segments = _explode_scopes(keyed_docs).select(*key_cols, "scope", indexed_digest)
    # Consecutive parts of a license variant share the same start position, so group by it.
    start = (col("place") - col("part")).alias("start")
    runs = segments.join(known_digests, "digest").groupBy(
        *key_cols, "scope", "license_id", "wording", start
    )
    runs = runs.agg((size(collect_set("part")) == F.max("parts")).alias("entire"))
    priority = struct(col("license_id") == ALL_RIGHTS_RESERVED, "scope", "license_id")
    matches = runs.filter("entire").groupBy(*key_cols)
    matches = matches.agg(
        F.min(priority).alias("best"),
        sort_array(collect_set("license_id")).alias("licenses"),
    )
    return lookup(
        keyed_docs.select(*key_cols), matches, key_cols, "left", nulls_match=True
    ).select(
        "doc_id",
        col("best.license_id").alias("license_id"),
        get(lit(list(SCOPES)), col("best.scope")).alias("scope"),
        coalesce("licenses", array()).alias("licenses"),
    )


def _build_part_digests(
    catalogue: DataFrame, digests: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return a ``digest`` per ``part`` of each ``wording`` (a text, whole or split by paragraph)."""
    splits = array(array("text"), split("text", _BLANK_LINES))
    variants = catalogue.select("license_id", explode(splits).alias("texts")).dropna()
    variants = variants.select("license_id", _digests("texts").alias("digests"))
    precomputed = _create_pairs_df(catalogue.sparkSession, digests).toDF(
        "license_id", "hex"
    )
    all_variants = variants.union(
        precomputed.select("license_id", array(unhex("hex")))
    ).distinct()
    return all_variants.select(
        "license_id",
        xxhash64("digests").alias("wording"),
        size("digests").alias("parts"),
        posexplode("digests").alias("part", "digest"),
    )


def _create_pairs_df(
    spark: SparkSession, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    pairs_array = from_json(lit(json.dumps(list(pairs))), "array<array<string>>")
    df = spark.range(1, numPartitions=1).select(explode(pairs_array).alias("pair"))
    return df.selectExpr("pair[0]", "pair[1]")


def _explode_scopes(df: DataFrame) -> DataFrame:
    """Explode to one row per ``scope``; ``texts`` is null if no finer than the previous scope."""
    splits = {"paragraphs": split("text", _BLANK_LINES), "lines": split("text", "\n")}
    scopes = array(
        array("text"),
        when(size("paragraphs") > 1, col("paragraphs")),
        when(size("lines") > size("paragraphs"), col("lines")),
    )
    return df.withColumns(splits).select(
        "*", posexplode(scopes).alias("scope", "texts")
    )


def _digests(texts_col: str) -> Column:
    """Return the binary digest of each text in the array, in order, skipping texts with no words."""
    canonical_texts = array_remove(transform(texts_col, canonical), "")
    return transform(canonical_texts, lambda text: unhex(sha2(text, 256)))
