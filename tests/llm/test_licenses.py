"""Tests for license detection on synthetic notices held out from the training data."""

import textwrap

import pytest

from quotemill.llm.licenses import scan_licenses, train_license_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    prose,
)

HELD_OUT_CASES = {
    "Our widgets ship with the MIT license, so enjoy.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining one copy": "MIT",
    "Code samples fall under the Apache License 2.0 unless noted.": "Apache",
    "Governed by a BSD-style license that can be found in the top folder.": "BSD",
    "You can redistribute it according to the GNU General Public License.": "GPL",
    "Covered by the GNU Lesser General Public License v2.1 or later": "LGPL",
    "The server follows the GNU Affero General Public License.": "AGPL",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "MPL",
    "Photo: A. Nobody (CC BY 2.0)": "CC-BY",
    "Content is shared as Creative Commons Attribution-ShareAlike 3.0 Unported": "CC-BY-SA",
    "Map tiles, cc by-nc-sa 3.0": "CC-BY-NC",
    "The author has waived everything through CC0.": "public-domain",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED": "all-rights-reserved",
    "© Beispiel GmbH, alle Rechte vorbehalten.": "all-rights-reserved",
    "He lost his fishing license after leaving MIT.": None,
    "The Apache helicopter is a new version of an old design.": None,
    "Licensed under the Frobnicator Shareware License.": None,
    "The general public has rights, and all of them matter.": None,
    "Sie fährt mit der Bahn.": None,
    "We reserved all the rooms.": None,
}


@pytest.fixture(scope="module")
def model():
    return train_license_model(
        make_edge_case_documents((20, "This work is of use to the public library"))
    )


def test_classifies_held_out_notices_and_rejects_hard_negatives(model):
    rows = scan_licenses(make_documents(*HELD_OUT_CASES), model).collect()
    assert {row.text: next(iter(row.licenses), None) for row in rows} == HELD_OUT_CASES


def test_line_wrapping_does_not_affect_detection(model):
    expected = {
        textwrap.fill(text, width, break_long_words=False): [family] if family else []
        for text, family in HELD_OUT_CASES.items()
        for width in range(1, 80)
    }
    rows = scan_licenses(make_documents(*expected), model).collect()
    assert {row.text: row.licenses for row in rows} == expected


def test_detects_wrapped_notices_once_without_affecting_adjacent_lines(model):
    expected = {
        "Title\n\n# under the terms of the GNU General\r\n# Public License": [
            (2, "GPL")
        ],
        "the GNU General\n\nPublic License": [],
        "See the GNU General\nPublic License.\nIcons: MIT\nLicense": [
            (0, "GPL"),
            (2, "MIT"),
        ],
        "All rights reserved.\nSee the MIT\nLicense": [
            (0, "all-rights-reserved"),
            (1, "MIT"),
        ],
        "A lesser library\nSee the GNU General Public License": [(1, "GPL")],
        "Permission is hereby granted, free of\ncost, to any person obtaining a copy": [
            (0, "MIT")
        ],
    }
    actual = {
        row.text: [
            (finding.paragraph_no, finding.family)
            for finding in row.findings
            if finding.confirmed
        ]
        for row in scan_licenses(make_documents(*expected), model).collect()
    }
    assert actual == expected


def test_isolated_license_keywords_have_low_probability(model):
    docs_df = make_documents(
        "Make a copy first", "The source of the text", "This work may take any form"
    )
    findings_df = scan_licenses(docs_df, model, min_probability=0).selectExpr(
        "inline(findings)"
    )
    assert (
        findings_df.count() == 3 and findings_df.filter("probability > 0.3").isEmpty()
    )


def test_prediction_without_template_match_is_not_confirmed(model):
    docs_df = make_documents("Licensed under the Mozilla terms, Version 2.0")
    row = scan_licenses(docs_df, model, min_probability=0).first()
    assert row.licenses == []
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("MPL", False)
    ]


def test_handles_edge_case_rows_and_notices_in_long_text(model):
    long_text = f"{prose(0, 100_000)} released under the MIT License {prose(1)}\n\nAll rights reserved."
    rows = scan_licenses(make_edge_case_documents((20, long_text)), model).collect()
    (matched_row,) = [row for row in rows if row.findings != [] or row.licenses != []]
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and matched_row.licenses == [
        "MIT",
        "all-rights-reserved",
    ]
    assert [finding.paragraph_no for finding in matched_row.findings] == [0, 2]


def test_training_and_scanning_handle_empty_input():
    assert scan_licenses(
        make_documents(), train_license_model(make_documents())
    ).isEmpty()
