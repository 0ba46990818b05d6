from __future__ import annotations

import random
import textwrap
from pathlib import Path

import pyspark
import pytest
from pyspark.sql.functions import col, count_distinct, isnotnull, lit, struct

from playmart.llm import queries
from playmart.llm.corpus import Corpus
from playmart.llm.license_texts import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from playmart.llm.licenses import (
    canonical,
    default_catalogue,
    license_digest,
    scan_licenses,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    table,
)

# The copyright holders below are fictitious.
HOLDER = "Copyright (c) 2019-2021 Example Owner\nAll rights reserved.\n\n"


def commented(text: str) -> str:
    paragraphs = (
        textwrap.fill(part, 41, break_long_words=False) for part in text.split("\n\n")
    )
    return textwrap.indent("\n\n".join(paragraphs), " * ", lambda _: True).replace(
        "\n", "\r\n"
    )


def test_detects_every_license_regardless_of_formatting(spark):
    formatters = (
        str,
        str.upper,
        commented,
        lambda text: HOLDER + text,
        lambda text: " ".join(text.split()),
        lambda text: text.replace(
            "name of the copyright holder", "name of Example, Inc."
        ),
        lambda text: f"# © Example\n{text}".replace("icense", "icence").replace(
            "1. ", "(a) "
        ),
        lambda text: text.replace(" and ", " & ")
        .replace('"', "“")
        .replace("HOLDER", "OWNER"),
    )
    cases = [
        (license_id, formatter(text))
        for license_id, text in LICENSE_TEXTS.items()
        for formatter in formatters
    ]
    actual = collect_sorted_by_id(
        scan_licenses(documents(spark, [text for _, text in cases]))
    )
    assert [row[1:3] for row in actual] == [
        (license_id, "document") for license_id, _ in cases
    ]


def test_matches_only_complete_license_texts(spark):
    filler = generate_prose(random.Random(5), 100_000)
    cases = [
        (LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"), None, None, []),
        (f"It was not released under the MIT License. {filler}", None, None, []),
        (
            f"MIT License\n\nCopyright 2020 Example\n\n{LICENSE_TEXTS['MIT']}",
            "MIT",
            "document",
            ["MIT"],
        ),
        (f"{filler}\nReleased under the MIT licence!", "MIT", "line", ["MIT"]),
        (
            f"kalo\n\n{LICENSE_TEXTS['MPL-2.0']}\n\nmiru",
            "MPL-2.0",
            "paragraph",
            ["MPL-2.0"],
        ),
        (
            "All rights reserved.\n// SPDX-License-Identifier: MIT\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "line",
            ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED, "MIT"],
        ),
    ]
    actual = collect_sorted_by_id(
        scan_licenses(documents(spark, [case[0] for case in cases]))
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_detects_multi_paragraph_license_embedded_in_text(spark):
    def unwrap_paragraphs(text: str) -> str:
        return "\n".join(" ".join(part.split()) for part in text.split("\n\n") if part)

    headers = [
        f"/*\n{commented(HOLDER + text)}\n */\npackage kalo;"
        for text in LICENSE_TEXTS.values()
    ]
    unwrapped = [
        f"kalo\n{unwrap_paragraphs(text)}\nmiru" for text in LICENSE_TEXTS.values()
    ]
    actual = collect_sorted_by_id(scan_licenses(documents(spark, headers + unwrapped)))
    expected = [
        (license_id, scope)
        for scope in ("paragraph", "line")
        for license_id in LICENSE_TEXTS
    ]
    assert [row[1:3] for row in actual] == expected
    assert all(
        set(row.licenses) <= {row.license_id, ALL_RIGHTS_RESERVED} for row in actual
    )


def test_requires_all_paragraphs_in_order_even_with_duplicate_rows(spark):
    grant, condition, warranty = LICENSE_TEXTS["MIT"].split("\n\n")
    cases = [
        [grant, warranty],
        [grant, warranty, condition],
        [grant, "Not for kalo.", condition, warranty],
        [grant, grant, warranty],
        [grant, grant, condition, "", "Copyright 2020 Example", warranty],
    ]
    rows = [
        (n, "\n\n".join(["miru", *paragraphs])) for n, paragraphs in enumerate(cases)
    ]
    actual = collect_sorted_by_id(scan_licenses(table(spark, rows * 3)))
    assert [row.license_id for row in actual] == [None] * 12 + ["MIT"] * 3


def test_detects_apache_header_in_pyspark_source(spark):
    source = Path(pyspark.__file__).read_text(encoding="utf-8")
    assert scan_licenses(documents(spark, [source])).first()[1:3] == (
        "Apache-2.0",
        "paragraph",
    )


def test_matches_long_licenses_by_digest(spark):
    license_dir = Path("/usr/share/common-licenses")
    ids_by_filename = {
        "Apache-2.0": "Apache-2.0",
        "GPL-3": "GPL-3.0-only",
        "MPL-2.0": "MPL-2.0",
    }
    if not all((license_dir / name).exists() for name in ids_by_filename):
        pytest.skip("this system has no copies of the common licences")

    def rewrap_paragraphs(text: str) -> str:
        """Rewrap paragraphs as comments, except copyright notices, which must stay on one line."""
        parts = text.split("\n\n")
        return "\n\n".join(
            part if "Copyright " in part else commented(part) for part in parts
        )

    formatters = (
        str,
        rewrap_paragraphs,
        lambda text: text.partition("END OF TERMS AND CONDITIONS")[0],
    )
    texts = [
        formatter((license_dir / name).read_text(encoding="utf-8"))
        for name in ids_by_filename
        for formatter in formatters
    ]
    actual = [
        row[1:3] for row in collect_sorted_by_id(scan_licenses(documents(spark, texts)))
    ]
    assert actual == [
        (license_id, "document")
        for license_id in ids_by_filename.values()
        for _ in formatters
    ]


def test_custom_digest_matches_across_a_million_blank_lines(spark):
    digest = spark.range(1).select(license_digest(lit("Use it,\n\nkindly."))).first()[0]
    docs = documents(spark, ["use it" + "\n" * 1_000_000 + "KINDLY", "use it"])
    actual = collect_sorted_by_id(scan_licenses(docs, digests=[("Own", digest)]))
    assert [row.license_id for row in actual] == ["Own", None]


def test_each_canonical_text_maps_to_one_license(spark):
    grouped_by_text = default_catalogue(spark).groupBy(canonical(col("text")))
    assert (
        grouped_by_text.agg(count_distinct("license_id").alias("n"))
        .filter("n > 1")
        .collect()
        == []
    )


def test_handles_edge_case_rows_with_custom_catalogue(spark):
    entries = [
        ("Own", "Use it, kindly."),
        ("Own", "USE IT KINDLY"),
        ("Blank", "!"),
        (None, "one"),
    ]
    catalogue = table(spark, entries, "license_id string, text string")
    rows = [(1, text, "x") for text in EDGE_CASE_TEXTS] + [
        (None, "use it kindly", "x")
    ] * 2
    docs = table(spark, rows, "doc_id long, text string, digest string")
    actual = [
        tuple(row) for row in collect_sorted_by_id(scan_licenses(docs, catalogue))
    ]
    assert actual[:2] == [(None, "Own", "document", ["Own"])] * 2
    assert actual[2:] == [(1, None, None, [])] * len(EDGE_CASE_TEXTS)
    assert scan_licenses(documents(spark, []), catalogue).collect() == []


def test_query_detects_every_notice_in_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = queries.license_scan(spark, data_dir).join(
        Corpus(spark, data_dir).documents, "doc_id"
    )
    mentions_license = col("text").rlike("(?i)license|rights reserved")
    counts = dict(
        result.groupBy(struct(mentions_license, isnotnull("license_id")))
        .count()
        .collect()
    )
    assert set(counts) == {(True, True), (False, False)}
