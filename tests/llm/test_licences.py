"""Tests for the licence classifier on notices that do not appear verbatim in its training data."""

import random

import pytest

from forecourt.llm import queries
from forecourt.llm.licences import LicenceModel
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

NOTICES = {
    "This project is made available under the MIT licence.": ["MIT"],
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software": [
        "MIT"
    ],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["Apache"],
    "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 3.": ["GPL"],
    "See the GNU Lesser General Public License for more details.": ["LGPL"],
    "You should have received a copy of the GNU Affero General Public License": [
        "AGPL"
    ],
    "// SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL"
    ],
    "Photo by someone, CC BY-SA 3.0": ["CC-BY-SA"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC"],
    "Shared under CC BY 4.0.": ["CC-BY"],
    "Copyright 2020 Example Ltd. All rights reserved.": ["proprietary"],
    "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.": [
        "Apache",
        "MIT",
    ],
    "Licensed under the Frobnitz License, Version 2.0.": [],
    "Sie fährt mit dem Zug, und er geht mit.": [],
    "The general public may apply for a fishing license.": [],
    "An Apache helicopter flew over MIT.": [],
}


@pytest.fixture(scope="module")
def model(spark, medium) -> LicenceModel:
    return LicenceModel.fit(queries.table(spark, medium, "documents"))


def test_detects_embedded_notices_without_false_positives(spark, model):
    filler = "\n".join(
        generate_text(random.Random(seed), 30).capitalize() for seed in range(50)
    )
    rows = [(i, f"{filler}\n{notice}\n{filler}") for i, notice in enumerate(NOTICES)]
    result_df = model.scan(documents(spark, rows))
    assert "Python" not in corpus.get_physical_plan(result_df)
    actual = sorted(result_df.collect())
    assert dict(zip(NOTICES, (row.licences for row in actual))) == NOTICES
    (notice,) = actual[0].notices
    assert (
        notice.paragraph == 50
        and 0.5 < notice.probability <= 1
        and notice.template_share == 1
    )


def test_out_of_vocabulary_paragraph_defaults_to_unknown(model):
    assert model.intercepts[0] == max(model.intercepts)


def test_detects_exactly_the_expected_licences_in_sample_table(spark, large, model):
    markers = {
        "Apache L": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU G": "GPL",
        "MIT L": "MIT",
        "All rights": "proprietary",
    }
    df = queries.table(spark, large, "documents")
    expected = {
        row.doc_id: [name for marker, name in markers.items() if marker in row.text]
        for row in df.collect()
    }
    assert {row.doc_id: row.licences for row in model.scan(df).collect()} == expected


def test_returns_one_result_per_edge_case_row(spark, model):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *[(1, "All rights reserved.")] * 2,
        (None, "MIT License"),
        (None, "x"),
    ]
    actual = model.scan(
        corpus.with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert len(actual) == len(rows)
    detections = sorted(
        (row.licences, row.doc_id, len(row.notices)) for row in actual if row.notices
    )
    assert detections == [
        (["MIT"], None, 1),
        (["proprietary"], 1, 1),
        (["proprietary"], 1, 1),
    ]


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], corpus.DOCUMENT_SCHEMA)
    assert LicenceModel.fit(empty_df).scan(empty_df).collect() == []
