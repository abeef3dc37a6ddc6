"""Tests for licence scanning on held-out notices. Copyright holders and non-standard licences are fictional."""

from __future__ import annotations

import textwrap

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellstrata.llm.license_model import fit_model
from cellstrata.llm.license_texts import generate_labelled_paragraphs, templates
from cellstrata.llm.licenses import ConfirmationThresholds, scan_licenses, train_model
from cellstrata.llm.queries import license_scan
from cellstrata.operators.staging import create_small_dataframe
from tests.builders import records
from tests.llm.corpora import documents, generate_text

HELD_OUT_CASES = {
    "This project is licensed under the MIT License - see the LICENSE file for details.": [
        "MIT"
    ],
    "# Copyright 2019 Quill Ltd. All rights reserved. Licensed under the Apache License, Version 2.0": [
        "Apache"
    ],
    "Quillib is distributed under the GNU Lesser General Public License, version 2.1.": [
        "LGPL"
    ],
    "Photo by A. Quill, licensed under CC BY-SA 2.0.": ["CC-BY-SA"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL"],
    "© 2024 Quill Ltd. All Rights Reserved.": ["proprietary"],
    f"{generate_text(1, 200)} Released under the MIT License. {generate_text(2, 200)}": [
        "MIT"
    ],
    "This work is licensed under the Quillware Community License, Version 2.0.": [
        "unknown"
    ],
    "He studied at MIT before he got his pilot license.": [],
    "The general public may use the commons, and all seats are reserved.": [],
    "Mit der Zeit.": [],
}


@pytest.fixture(scope="module")
def model():
    return fit_model(generate_labelled_paragraphs())


def test_held_out_accuracy_and_calibration(model):
    families, texts = zip(*generate_labelled_paragraphs(40, seed=1), strict=True)
    probabilities = model.probabilities(pa.array(texts))
    accuracy = (
        np.array(model.classes)[probabilities.argmax(axis=0)] == families
    ).mean()
    assert accuracy > 0.93 and probabilities.max(axis=0).mean() == pytest.approx(
        accuracy, abs=0.03
    )


def test_classifies_held_out_notices(spark, model):
    docs = create_small_dataframe(
        spark, [(text, text) for text in HELD_OUT_CASES], "given string, text string"
    )
    assert (
        dict(records(scan_licenses(docs, model), "given", "findings.family"))
        == HELD_OUT_CASES
    )


def test_prediction_without_matching_template_is_unknown(spark, model):
    thresholds = ConfirmationThresholds(
        templates={"MIT": ["Permission is hereby granted"]}
    )
    result_df = scan_licenses(
        documents(spark, [(1, "Released under the MIT License.")]), model, thresholds
    )
    (finding,) = result_df.first().findings
    assert (finding.family, finding.predicted, finding.template_share) == (
        "unknown",
        "MIT",
        0,
    )


def test_trains_model_from_dataframe(spark):
    texts_by_family = {"own": ["for staff only"], "none": ["hello"]}
    examples = [
        (family, f"{text} {n}")
        for n in range(40)
        for family, (text,) in texts_by_family.items()
    ]
    trained_model = train_model(
        create_small_dataframe(
            spark, [*examples, (None, None)], "family string, text string"
        )
    )
    result_df = scan_licenses(
        documents(spark, [(1, "For staff only!")]),
        trained_model,
        ConfirmationThresholds(templates=texts_by_family),
    )
    assert records(result_df, "findings.family") == [(["own"],)]


def test_handles_edge_case_rows(spark, model):
    long_text = (
        "\n".join(generate_text(n, 30) for n in range(8_000)) + "\nAll rights reserved."
    )
    repeated_notice = "All rights reserved.\n\nAll rights reserved."
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, long_text),
            (4, repeated_notice),
            (4, repeated_notice),
            (None, "\n"),
        ],
    )
    assert records(scan_licenses(docs, model), "doc_id", "findings.paragraph") == [
        (1, []),
        (2, []),
        (3, [8_000]),
        (4, [0, 2]),
        (4, [0, 2]),
        (None, []),
    ]
    assert scan_licenses(docs.limit(0), model).isEmpty()


def test_query_finds_all_sample_notices_without_false_positives(spark, sample_dir):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "All rights",
    }
    docs = pq.read_table(f"{sample_dir('sf0.1')}/documents.parquet").to_pylist()
    expected = [
        (
            doc["doc_id"],
            ",".join(
                family for family, keyword in keywords.items() if keyword in doc["text"]
            ),
        )
        for doc in docs
    ]
    assert records(
        license_scan(spark, sample_dir("sf0.1")), "doc_id", "licenses"
    ) == sorted(expected)


def test_line_wrapped_notice_produces_single_finding(spark):
    longest_templates = {
        family: max(texts, key=len) for family, texts in templates().items()
    }
    rows = [
        (family, textwrap.indent(textwrap.fill(text, 60), "# "))
        for family, text in longest_templates.items()
    ]
    result_df = scan_licenses(
        create_small_dataframe(spark, rows, "wanted string, text string")
    )
    assert {
        row.wanted: [finding.family for finding in row.findings]
        for row in result_df.collect()
    } == {family: [family] for family in longest_templates}
