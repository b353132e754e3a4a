"""Test that license detection ignores formatting but is sensitive to wording changes."""

import textwrap
from pathlib import Path

import pytest

from shelflift.llm import queries
from shelflift.llm.known_licenses import (
    LONG_LICENSE_DIGESTS,
    ALL_RIGHTS_RESERVED,
    known_licenses,
)
from shelflift.llm.licenses import license_digests, scan_licenses
from tests.llm.support import create_documents_df, generate_text, read_table_rows
from tests.support import index_by_key, column


def get_license_text(license_id: str) -> str:
    return next(text for name, text in known_licenses() if name == license_id)


def test_matches_formatting_and_spelling_variants_but_not_changed_wording(spark):
    # The copyright holders are fictional.
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    respelled = mit.upper().replace("SUBLICENSE", "sub-licence").replace(" AND ", " & ")
    bulleted = (
        bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace("HOLDER OR", "OWNER OR")
    )
    cases = {
        f"MIT Licence\r\n\r\n© 2020 Ada Example\r\n{textwrap.fill(respelled, 17)}": (
            ["MIT"],
            True,
        ),
        f"Copyright (c) 1999 Example\nAll rights reserved.{bulleted}": (
            ["BSD-3-Clause"],
            True,
        ),
        textwrap.indent(get_license_text("Apache-2.0"), "# ", bool)
        + "\nx = 1": (["Apache-2.0"], False),
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;": (["GPL-2.0-only"], False),
        f"{generate_text(1, 9000)}\nReleased under GPLv3.\nLicense: ISC": (
            ["GPL-3.0", "ISC"],
            False,
        ),
        mit.replace("free of charge", "for a fee"): ([], False),
        "This is not licensed under the MIT License.": ([], False),
        "Copyright 2020 Ada Example": ([], False),
        "": ([], False),
        None: ([], False),
    }
    actual = index_by_key(scan_licenses(create_documents_df(spark, cases)), "doc_id")
    assert [tuple(actual[doc_id].values())[1:] for doc_id in sorted(actual)] == list(
        cases.values()
    )


def test_detects_long_system_licenses_after_rewrapping(spark):
    license_files = sorted(Path("/usr/share/common-licenses").glob("*"))
    if not license_files:
        pytest.skip("this system ships no licence texts")
    texts = [
        file.read_text().upper().replace(" OF THE ", "\r\nOF  THE ")
        for file in license_files
    ]
    matches_df = scan_licenses(create_documents_df(spark, texts)).filter("whole_text")
    assert {name for (name,) in column(matches_df, "doc_id", "licenses").values()} == {
        *LONG_LICENSE_DIGESTS
    }


def test_custom_license_texts_replace_defaults(spark):
    docs_df = create_documents_df(spark, ["USE it,\nfreely!", "License: MIT"])
    result_df = scan_licenses(docs_df, [("Own", "Use it freely.")])
    assert column(result_df, "doc_id", "licenses") == {0: ["Own"], 1: []}


def test_known_license_digests_are_unique(spark):
    assert len(index_by_key(license_digests(spark, known_licenses()), "digest")) > 1000


def test_detects_license_notices_in_sample_corpus(spark, medium):
    license_by_phrase = {
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public": "GPL-3.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
        "MIT License": "MIT",
    }
    assert column(queries.document_licenses(spark, medium), "doc_id", "licenses") == {
        row["doc_id"]: ",".join(
            name for phrase, name in license_by_phrase.items() if phrase in row["text"]
        )
        for row in read_table_rows(medium)
    }
