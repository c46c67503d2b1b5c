"""Tests for license detection: canonical digests ignore cosmetic changes but not changed terms."""

import hashlib
import textwrap
from pathlib import Path

import pytest

from caregap.llm import queries
from caregap.llm.known_licenses import build_license_variants
from caregap.llm.licenses import read_catalog, scan_licenses
from tests.llm.corpora import DOCUMENTS_SCHEMA, random_text

MIT = build_license_variants()["MIT"][0]
BSD = build_license_variants()["BSD-3-Clause"][0]
MIT_AS_COMMENT = "\r\n".join(f" * {line}" for line in textwrap.wrap(MIT.upper(), 37))
MIT_BRITISH_SPELLING = (
    MIT.replace("license", "licence")
    .replace("HOLDERS", "OWNERS")
    .replace(" and ", " & ")
)
BSD_LETTERED_CLAUSES = BSD.replace("1.", "(a)").replace("2.", "b)").replace("3.", "*")

# Each case is (text, whole-text license, contained licenses). The copyright holders are fictional.
CASES = [
    (f"MIT License\n\nCopyright (c) 2019 Ada Example\n{MIT}", "MIT", ["MIT"]),
    (f"/* © 2001 Example Ltd.\r\n{MIT_AS_COMMENT}\r\n */", "MIT", ["MIT"]),
    (MIT_BRITISH_SPELLING, "MIT", ["MIT"]),
    (
        f"Copyright 2020 Example\nAll rights reserved.\n{BSD_LETTERED_CLAUSES}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (MIT.replace("free of charge", "for a fee"), None, []),
    (f"{MIT}\nThe Software shall be used for Good.", None, []),
    (
        f"{random_text(1, 50)}\n\n{MIT_AS_COMMENT}\n\n\n{random_text(2, 50)}",
        None,
        ["MIT"],
    ),
    (
        f"{random_text(1, 9)}\nreleased under the MIT LICENCE\n{random_text(2, 9)}",
        None,
        ["MIT"],
    ),
    (
        "Licensed under CC BY-NC 4.0.\n# SPDX-License-Identifier: ISC",
        None,
        ["CC-BY-NC-4.0", "ISC"],
    ),
    ("Licensed under CC BY 4.0.", "CC-BY-4.0", ["CC-BY-4.0"]),
    ("This is not released under the MIT License.", None, []),
    ("Copyright 2020 Example", None, []),
]


def test_matches_equivalent_wording_but_not_modified_terms(table):
    result = scan_licenses(
        table(DOCUMENTS_SCHEMA, enumerate(text for text, *_ in CASES))
    )
    assert [row[2:] for row in sorted(result.collect())] == [case[1:] for case in CASES]


def test_builtin_catalog_detects_long_licenses_and_headers(table):
    license_dir = Path("/usr/share/common-licenses")
    if not license_dir.is_dir():
        pytest.skip("this system keeps no license texts")
    apache, gpl, mpl = (
        (license_dir / name).read_text() for name in ("Apache-2.0", "GPL-3", "MPL-2.0")
    )
    header = next(
        part for part in gpl.split("\n\n") if "This program is free software" in part
    )
    cases = [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2020 Example"),
            "Apache-2.0",
        ),
        (apache.partition("APPENDIX")[0], "Apache-2.0"),
        (gpl.replace("https:", "http:").replace("\n", "\r\n"), "GPL-3.0-only"),
        (mpl.upper().replace("LICENSE ", "LICENCE "), "MPL-2.0"),
        (textwrap.indent(header, "# "), "GPL-3.0-or-later"),
        (gpl.replace("You may convey", "You may not convey", 1), None),
    ]
    result = scan_licenses(
        table(DOCUMENTS_SCHEMA, enumerate(text for text, _ in cases))
    )
    assert [row.text_license for row in sorted(result.collect())] == [
        name for _, name in cases
    ]


def test_edge_case_rows_have_digest_and_no_license(odd_docs, no_docs):
    rows = scan_licenses(odd_docs).collect()
    assert len(rows) == 12
    assert all(row.text_license is None and row.licenses == [] for row in rows)
    digests = {row.doc_id: row.digest for row in rows}
    assert digests[5] == digests[6] == digests[8] == hashlib.sha256().hexdigest()[:32]
    assert digests[9] == hashlib.sha256(b"one").hexdigest()[:32]
    assert scan_licenses(no_docs).count() == 0


def test_reads_catalog_from_files(spark, table, tmp_path):
    # One fictional license under two names, plus a file with no words.
    files = {"B-1.0": "Do as you like.", "A-1.0": "DO as\nyou like", "None": "--"}
    for name, text in files.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = table(DOCUMENTS_SCHEMA, [(1, "Do, as you like!"), (2, ""), (3, MIT)])
    rows = sorted(scan_licenses(docs, read_catalog(spark, str(tmp_path))).collect())
    assert [row[2:] for row in rows] == [
        ("A-1.0", ["A-1.0", "B-1.0"]),
        (None, []),
        (None, []),
    ]


def test_query_finds_all_license_notices_in_sample(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents")
    expected = docs.filter(
        "text RLIKE '(?i)(licensed|released) under|all rights reserved'"
    )
    actual = queries.document_licenses(spark, str(sample_folder)).filter(
        "size(licenses) > 0"
    )
    assert {row.doc_id for row in actual.collect()} == {
        row.doc_id for row in expected.collect()
    }
