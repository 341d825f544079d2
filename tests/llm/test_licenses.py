"""Tests for license scanning. The notices and copyright holders are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import (
    get_executed_plan,
    sort_rows,
    collect_sorted_rows,
    get_sample_extracts_dir,
)
from tillhouse.llm import queries
from tillhouse.llm.license_model import SIMILARITY_THRESHOLD, UNKNOWN, LicenseModel
from tillhouse.llm.license_templates import FAMILIES
from tillhouse.llm.licenses import scan_licenses, train_license_model

# These notices are not among the templates, so they test how well the model generalizes.
UNSEEN_NOTICES = {
    "This library is made available under the MIT License, see the file COPYING.": [
        "MIT"
    ],
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file otherwise.': [
        "Apache"
    ],
    "Quillfish is distributed under the GNU Lesser General Public License, version 2.1 or later.": [
        "LGPL"
    ],
    "The server is released under the terms of the GNU Affero General Public License.": [
        "AGPL"
    ],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["GPL"],
    "Photos on this page are licensed under CC BY-SA 3.0 unless noted.": ["CC-BY-SA"],
    "Our handbook is licensed under a Creative Commons Attribution 4.0 International License.": [
        "CC-BY"
    ],
    "The recordings are available under CC BY-NC-SA 2.5.": ["CC-BY-NC"],
    "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": [
        "BSD"
    ],
    "© 2031 Quillfish Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "Copyright Quillfish. All rights reserved. Licensed under the MIT License.": [
        "MIT",
        "proprietary",
    ],
}
UNSEEN_PROSE = [
    "She studied at MIT and later flew an Apache helicopter.",
    "Many people confuse the MIT License with the BSD License.",
    "Licensed under the Quillfish Community License, Version 2.0.",
    "All tables are reserved, and the rights of guests are posted under the clock.",
    "The film was released under a different title.",
    "A driving license is issued to the general public.",
]


@pytest.fixture(scope="module")
def model() -> LicenseModel:
    return LicenseModel(
        FAMILIES,
        [*(prose(seed, 40) for seed in range(100)), *["All rights reserved."] * 50],
    )


def get_confirmed_licenses(
    model: LicenseModel, paragraphs: list[str]
) -> list[list[str]]:
    matches = [
        p
        for p in model.predict(pa.array(paragraphs))
        if p.similarity >= SIMILARITY_THRESHOLD
    ]
    return [
        sorted(p.family.name for p in matches if p.paragraph == index)
        for index in range(len(paragraphs))
    ]


@pytest.mark.parametrize("family", FAMILIES, ids=lambda family: family.name)
def test_each_template_matches_only_its_own_family(model, family):
    assert get_confirmed_licenses(model, family.templates) == [[family.name]] * len(
        family.templates
    )


def test_detects_unseen_notices_and_ignores_incidental_mentions(model):
    assert (
        dict(
            zip(
                UNSEEN_NOTICES,
                get_confirmed_licenses(model, list(UNSEEN_NOTICES)),
                strict=True,
            )
        )
        == UNSEEN_NOTICES
    )
    assert get_confirmed_licenses(model, UNSEEN_PROSE) == [[]] * len(UNSEEN_PROSE)


def test_unknown_class_has_low_brier_score_on_unseen_paragraphs(model):
    probabilities = model.probabilities(
        pa.array([*UNSEEN_NOTICES, *UNSEEN_PROSE, prose(900, 400), ""])
    )
    is_unknown = np.arange(len(probabilities)) >= len(UNSEEN_NOTICES)
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert np.mean((probabilities[:, UNKNOWN] - is_unknown) ** 2) < 0.05


def test_scan_locates_multiline_notices_and_reports_strictest_terms(spark, model):
    mit_notice = (
        " * Permission is hereby granted, free of charge, to any person obtaining a copy\r\n"
        ' * of this software and associated documentation files (the "Software"), to deal\r\n'
        " * in the Software without restriction."
    )
    text = f"Über café 😀.\n{mit_notice}\n{prose(1, 30)}\nLicensed under CC BY-NC 4.0."
    docs = create_documents_df(spark, [(1, "Also é."), (2, text)]).coalesce(1)
    _, row = sorted(scan_licenses(docs, model).collect())
    assert (row.licenses, row.terms) == (["CC-BY-NC", "MIT"], "non_commercial")
    assert [text[finding.start : finding.end] for finding in row.findings] == [
        mit_notice,
        "Licensed under CC BY-NC 4.0.",
    ]


def test_scan_returns_one_row_per_edge_case_document_without_shuffle(spark, model):
    licensed_rows = [
        (None, f"{VERY_LONG_TEXT}\nAll rights reserved."),
        *[(3, "All rights reserved.\n" * 2)] * 2,
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            create_documents_df(spark, [*enumerate(EDGE_CASE_TEXTS), *licensed_rows])
        ),
        model,
    )
    expected = [(i, [], "unknown") for i in range(len(EDGE_CASE_TEXTS))]
    expected += [(i, ["proprietary"], "reserved") for i, _ in licensed_rows]
    assert collect_sorted_rows(result_df, "doc_id", "licenses", "terms") == sort_rows(
        expected
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_model_trains_on_empty_corpus(spark):
    model = train_license_model(create_documents_df(spark, []))
    assert (
        collect_sorted_rows(scan_licenses(create_documents_df(spark, []), model)) == []
    )
    assert get_confirmed_licenses(model, ["Released under the MIT License."]) == [
        ["MIT"]
    ]


def test_query_finds_expected_licenses_in_sample(spark):
    keywords = {
        "Apache": "apache",
        "CC-BY-NC": "by nc",
        "GPL": "gnu",
        "MIT": "mit license",
        "proprietary": "reserved",
    }
    sf_dir = get_sample_extracts_dir("sf0.1")
    normalized_rows = (
        (i, re.sub(r"\W+", " ", text.lower()))
        for i, text in read_table_rows(sf_dir, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            [family for family, keyword in keywords.items() if f" {keyword} " in text],
        )
        for doc_id, text in normalized_rows
    ]
    assert collect_sorted_rows(
        queries.license_scan(spark, sf_dir), "doc_id", "licenses"
    ) == sorted(expected)
