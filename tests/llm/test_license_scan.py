"""Tests for license detection on synthetic notices with wording not seen in training."""

import pytest

from rxforge.llm.license_scan import Paragraphs, fit_licenses, scan_licenses
from rxforge.llm.license_templates import build_standard_templates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    numbered,
    make_edge_case_corpus,
    generate_text,
)

WRAPPED_NOTICE = """ * Permission is hereby granted, free of charge, to any person
 * obtaining a copy of this library and associated
 * documentation files (the "Library"), to deal in it without restriction."""

EXPECTED_LICENSES = {
    "Our gadget code is RELEASED UNDER THE MIT LICENSE, see below.": ["MIT"],
    WRAPPED_NOTICE: ["MIT"],
    "// SPDX-License-Identifier: Apache-2.0": ["Apache"],
    "It is licensed under the GNU General Public License v2 or later.": ["GPL"],
    "It is licensed under the GNU Lesser General Public License v2.1.": ["LGPL"],
    "Photos licensed under CC BY 3.0.": ["CC-BY"],
    "Photos licensed under CC BY-NC-SA 3.0.": ["CC-BY-NC"],
    "(c) 2031 Nobody Ltd. All rights reserved.\nText licensed under CC BY-SA.": [
        "CC-BY-SA",
        "proprietary",
    ],
    f"{generate_text(3_000, 1)} available under the BSD License {generate_text(3_000, 2)}": [
        "BSD"
    ],
    "The bar is licensed under city rules, and MIT students have reserved all tables.": [],
    "Nobody reads the Apache License.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    background = [
        *(generate_text(30, seed) for seed in range(20)),
        "Released under the MIT License.",
    ]
    return fit_licenses(numbered(spark, background))


def test_detects_license_families_without_false_positives(spark, model):
    rows = scan_licenses(numbered(spark, EXPECTED_LICENSES), model).collect()
    assert {row.text: row.licenses for row in rows} == EXPECTED_LICENSES


def test_detects_multiple_license_families_in_one_paragraph(spark, model):
    expected = {
        "Released under the MIT License, with parts licensed under the GNU GPL.": [
            "GPL",
            "MIT",
        ],
        "Text licensed under CC BY-SA and photos licensed under CC BY-NC": [
            "CC-BY-NC",
            "CC-BY-SA",
        ],
        "All rights reserved. Samples are available under the BSD License.": [
            "BSD",
            "proprietary",
        ],
        "Licensed under the ISC License; " * 2_000
        + "released under the MPL 2.0": ["ISC", "MPL"],
    }
    rows = scan_licenses(numbered(spark, expected), model).collect()
    assert {row.text: row.licenses for row in rows} == expected


def test_each_template_matches_only_its_own_family(spark, model):
    expected = {
        text: [family]
        for family, templates in build_standard_templates().items()
        for text in templates
    }
    rows = scan_licenses(numbered(spark, expected), model).collect()
    assert {row.text: row.licenses for row in rows} == expected


def test_prediction_requires_template_match(spark, model):
    docs = numbered(spark, [f"First.\nSecond\n\n{WRAPPED_NOTICE}"])
    (finding,) = scan_licenses(docs, model).first().findings
    assert (finding.paragraph, finding.family, finding.similarity) == (
        2,
        "MIT",
        17 / 19,
    )
    assert finding.template.startswith("Permission is hereby granted")
    assert scan_licenses(docs, model, min_similarity=0.95).first().licenses == []


def test_unknown_probability_is_high_but_below_one_for_non_license_text(model):
    unknown_probs = model.probabilities(
        Paragraphs.of([generate_text(50, seed) for seed in range(50, 99)])
    )[:, 0]
    assert 0.95 < unknown_probs.min() and unknown_probs.max() < 1


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_corpus(spark, "licenses", "findings")
    rows = scan_licenses(docs, fit_licenses(docs, examples_per_family=50)).collect()
    assert [row.licenses for row in rows] == [[]] * len(EDGE_CASE_ROWS)
    assert_colliding_columns_preserved(rows)
    empty_df = numbered(spark, [])
    assert (
        scan_licenses(
            empty_df, fit_licenses(empty_df, examples_per_family=50)
        ).collect()
        == []
    )
