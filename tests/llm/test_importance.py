"""Tests for importance resampling against held-out labels and the expected sampling distribution."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cellstrata.llm.importance import (
    ResamplingConfig,
    filter_resampled,
    sample_target_examples,
    resample,
)
from cellstrata.operators.staging import create_small_dataframe
from cellstrata.sources.inputs import read_table
from tests.builders import records
from tests.llm.corpora import documents, generate_text
from tests.plans import get_physical_plan


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    resampled_df = resample(
        docs, sample_target_examples(docs, labels.where("doc_id % 2 = 0"))
    )
    held_out_df = resampled_df.join(labels.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.expr("avg(int(keep))")).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_samples_documents_in_proportion_to_weight(spark):
    docs = documents(spark, [(n, "good" if n % 2 else "poor") for n in range(40_000)])
    target = documents(spark, [(n, "good" if n % 4 else "poor") for n in range(4_000)])
    result_pdf = resample(
        docs, target, ResamplingConfig(size=800, passage_ngrams=1, pseudo_count=1e-9)
    ).toPandas()
    assert sorted(set(result_pdf.log_weight)) == pytest.approx(
        [math.log(0.5), math.log(1.5)], abs=1e-5
    )
    assert set(result_pdf[result_pdf.keep].doc_id) == set(
        result_pdf.nlargest(800, "gumbel_key").doc_id
    )
    assert (result_pdf[result_pdf.keep].doc_id % 2).mean() == pytest.approx(
        0.75, abs=0.05
    )


def test_handles_edge_case_rows_regardless_of_partitioning(spark):
    good_rows = [(n, generate_text(n, 80)) for n in range(60)]
    edge_case_rows = [
        (60, None),
        (61, ""),
        (62, " \n"),
        (None, generate_text(1, 80)),
        good_rows[0],
        (63, generate_text(63, 100_000)),
    ]
    docs = documents(
        spark,
        [
            *good_rows,
            *edge_case_rows,
            (64, "### spam " * 3_000),
            (65, "again " * 3_000),
        ],
    )
    target = documents(spark, [*good_rows, edge_case_rows[-1]])
    resampled_rows = records(resample(docs, target))
    assert [doc_id for doc_id, _, _, keep in resampled_rows if not keep] == [
        60,
        61,
        62,
        64,
        65,
    ]
    assert records(resample(docs.repartition(3), target)) == resampled_rows

    filtered_df = filter_resampled(docs, target)
    assert filtered_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert records(filtered_df, "doc_id", "keep") == [
        (row[0], "theirs") for row in resampled_rows if row[-1]
    ]


def test_handles_empty_tables(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "a word")])
    assert resample(empty_df, single_doc_df).isEmpty()
    assert records(resample(single_doc_df, empty_df), "log_weight", "keep") == [
        (0, True)
    ]
    assert records(
        resample(single_doc_df, single_doc_df, ResamplingConfig(size=0)), "keep"
    ) == [(False,)]


def test_target_examples_are_capped_and_use_only_positive_labels(spark):
    docs = documents(spark, [(n, "text") for n in range(9)])
    label_rows = [(0, 0), (1, None), (None, 1), (2, 1), (2, 1), (3, 1), (4, 1)]
    labels = create_small_dataframe(spark, label_rows, "doc_id bigint, quality int")
    assert records(sample_target_examples(docs, labels), "doc_id") == [(2,), (3,), (4,)]
    assert sample_target_examples(docs, labels.dropna(), max_examples=2).count() == 2
