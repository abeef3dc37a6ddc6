"""Tests for landing raw lines and reading them back without shuffling or staging. Edge-case values are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from cellstrata.bronze.landing import land
from cellstrata.district import BATCH_RUN_AT
from cellstrata.silver.rules import ALL_RULES, LOG_RULES
from cellstrata.sources.inputs import read_lines, require_lines
from tests.builders import build_raw_lines_df, records
from tests.plans import get_physical_plan


@pytest.mark.parametrize("rules", ALL_RULES, ids=lambda rules: rules.name)
def test_landed_lines_are_neither_shuffled_nor_staged(
    spark, tmp_path, monkeypatch, writes, rules
):
    plans, original_write = [], DataFrameWriter.csv
    monkeypatch.setattr(
        DataFrameWriter,
        "csv",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or original_write(writer, path),
    )
    edge_cases = [
        {rules.dataset.numeric[0]: value} for value in (' a;b,"c" ', "", None, "é")
    ]
    land(
        build_raw_lines_df(spark, rules, *edge_cases),
        rules.dataset,
        str(tmp_path),
        BATCH_RUN_AT,
    )
    lines = records(require_lines(spark, str(tmp_path), rules.dataset))
    assert "Exchange" not in plans[0] and not writes
    assert len(lines) == 4 and lines == records(
        read_lines(spark, str(tmp_path), rules.dataset)
    )


def test_reads_multiline_field_intact(spark, tmp_path):
    land(
        build_raw_lines_df(spark, LOG_RULES, {}, {"devicemake": "two\nlines"}),
        LOG_RULES.dataset,
        str(tmp_path),
        BATCH_RUN_AT,
    )
    lines = require_lines(spark, str(tmp_path), LOG_RULES.dataset)
    assert records(lines, "line_id", "devicemake") == [(10, "1"), (20, "two\nlines")]


def test_reads_each_file_using_its_own_header(spark, tmp_path):
    land(
        build_raw_lines_df(spark, LOG_RULES, {}),
        LOG_RULES.dataset,
        str(tmp_path),
        BATCH_RUN_AT,
    )
    (tmp_path / LOG_RULES.name / "day=2026-01-20" / "other.csv").write_text(
        "DeviceMake;line_id\nOther;7\n"
    )
    lines = require_lines(spark, str(tmp_path), LOG_RULES.dataset)
    assert records(lines, "line_id", "devicemake") == [(7, "Other"), (10, "1")]
