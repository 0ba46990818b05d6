"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary of its common words. A text compresses best
with the dictionary of its own language; when the top two are close, the prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Mapping

import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from playmart.llm.execution import as_valid_text, with_python_columns, workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Compress in blocks so that a long text does not act as its own dictionary.
_BLOCK_BYTES = 2048
_COMPRESSION_LEVEL = 6
_WORD_BUCKETS = 64
# A highly compressible prefix stops Zstandard from storing tiny blocks uncompressed.
_PRIMER = bytes(64)
_LETTER_PATTERN = regex.compile(r"\p{L}")
_ASCII_SYMBOLS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)


def train_dictionaries(
    docs: DataFrame,
    docs_per_language: int = 1000,
    dictionary_bytes: int = 32_768,
    text: str = "text",
    lang: str = "lang",
) -> dict[str, bytes]:
    """Train one compression dictionary per language, ordered by descending document count.

    Each is fitted on the full texts of at most ``docs_per_language`` documents, sampled by text
    hash, and holds the words with the highest document frequency. Duplicate texts count once; rows
    without a language or a letter are ignored. Raises ``ValueError`` for more than
    ``MAX_LANGUAGES`` languages, which bounds the data that is broadcast and collected.
    """
    labelled = docs.select(
        col(lang).cast("string").alias("lang"), as_valid_text(text).alias("text")
    )
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("draw", xxhash64("text"))
    buckets = labelled.groupBy("lang", pmod("draw", lit(docs_per_language)))
    with workspace(docs.sparkSession) as persist:
        sample_keys = buckets.agg(F.min("draw").alias("draw"), count("*").alias("docs"))
        sample_keys = persist(sample_keys.select("lang", "draw", "docs"))
        doc_counts = sample_keys.groupBy("lang").agg(F.sum("docs").alias("docs"))
        top_languages = doc_counts.orderBy(desc("docs"), "lang").take(MAX_LANGUAGES + 1)
        if len(languages := [row.lang for row in top_languages]) > MAX_LANGUAGES:
            raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")
        sample = labelled.join(
            broadcast(sample_keys), ["lang", "draw"], "left_semi"
        ).distinct()
        words_by_language = dict(
            _select_frequent_words(sample, dictionary_bytes).collect()
        )
    return {
        name: b" %b " % b" ".join(words_by_language.get(name, ())) for name in languages
    }


def identify(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text: str = "text",
) -> DataFrame:
    """Classify each full text without a shuffle, adding ``lang_pred``, ``score`` and ``rejected``.

    ``score``, from 0 to 1, is the fraction of bytes that the best dictionary saves over the second
    best, or 1 if there is only one. Rows below ``min_margin`` are ``rejected`` but keep their
    prediction. Ties are broken by word overlap with the dictionary, then by dictionary order.
    If a text is null or has no letters, or there are no dictionaries, the row is labelled ``und``
    with score 0 and rejected. All rows are preserved; existing output columns are replaced.
    """
    dictionaries = dict(dictionaries)

    def make_row_fn():
        return _Classifier(dictionaries).classify

    scored = with_python_columns(
        docs, as_valid_text(text), "lang_pred string, score double", make_row_fn
    )
    is_undetermined = (col("lang_pred") == UNDETERMINED) & (col("score") == 0)
    return scored.withColumn("rejected", is_undetermined | (col("score") < min_margin))


def _select_frequent_words(sample: DataFrame, dictionary_bytes: int) -> DataFrame:
    """Select each language's most frequent words, up to ``dictionary_bytes``.

    The most frequent come last, where they are cheapest to reference. Words are hashed into
    buckets with equal byte budgets, so no single task has to rank a whole language.
    """
    words = with_python_columns(
        sample, col("text"), "words array<binary>", lambda: _distinct_words
    )
    doc_freqs = (
        words.select("lang", explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    size = octet_length("word") + 1
    budget = dictionary_bytes // _WORD_BUCKETS
    word_hash = xxhash64("word")
    window = Window.partitionBy("lang", pmod(word_hash, lit(_WORD_BUCKETS))).orderBy(
        desc("count"), word_hash
    )
    ranked = doc_freqs.filter(size < budget).withColumn(
        "filled", F.sum(size).over(window)
    )
    sorted_words = sort_array(collect_list(struct("count", "word")))["word"]
    return ranked.filter(col("filled") < budget).groupBy("lang").agg(sorted_words)


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_ASCII_SYMBOLS_TO_SPACES).split()


def _distinct_words(text: str) -> tuple[list[bytes]]:
    return (list(set(_words(text))),)


class _Classifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self._known = {
            name: set(content.split()) for name, content in dictionaries.items()
        }
        self._compress = {
            name: _build_compressor(content) for name, content in dictionaries.items()
        }

    def classify(self, text: str) -> tuple[str, float]:
        if not self._compress or not _LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0
        words = _words(text)
        data = b" %b " % b" ".join(words)
        offsets = range(0, len(data), _BLOCK_BYTES)
        blocks = [_PRIMER + data[offset : offset + _BLOCK_BYTES] for offset in offsets]
        sizes = {
            name: sum(map(len, map(compress, blocks)))
            for name, compress in self._compress.items()
        }
        min_size, *other_sizes = sorted(sizes.values())
        candidates = [name for name, size in sizes.items() if size == min_size]
        if len(candidates) > 1:
            candidates.sort(
                key=lambda name: -len(self._known[name].intersection(words))
            )
        return candidates[0], 1 - min_size / other_sizes[0] if other_sizes else 1.0


def _build_compressor(content: bytes):
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress
