"""Test bronze landing, the cell register and the flat export. The adversarial cell values are synthetic."""

from __future__ import annotations

import gzip
import math
import re
import string
from datetime import date, datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from cellstrata.bronze import campaign, queries
from cellstrata.bronze.flat_export import CLEANING_CONFIGS, export_flat
from cellstrata.bronze.landing import land
from cellstrata.district import AREA, BATCH_RUN_AT
from cellstrata.errors import JobError, MissingInputError, StructureError
from cellstrata.functions.text import MISSING_MARKERS
from cellstrata.silver.load import read_silver
from cellstrata.silver.rules import CUSTOMER_RULES, LOG_RULES, CALL_TEST_RULES
from cellstrata.sources.csv_folders import write_csv
from cellstrata.sources.datasets import DATASETS
from cellstrata.sources.inputs import read_lines
from tests.builders import build_raw_lines_df, records, silver
from tests.compare import assert_same_rows


def test_landing_preserves_cell_text(spark, tmp_path):
    rng = Random(5)
    fragments = [
        ";",
        ",",
        '"',
        '""',
        "\\",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "#",
        "é",
        "😀",
        "x",
        "null",
        "'",
    ]
    texts = [
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 5))) for _ in range(400)),
        "long" * 50_000,
    ]
    lines_df = build_raw_lines_df(
        spark,
        LOG_RULES,
        *({"devicemodel": text, "phone_number": text} for text in texts),
    )
    columns = ["bigint(line_id)", *LOG_RULES.dataset.columns]

    landed_df = land(lines_df, LOG_RULES.dataset, str(tmp_path), BATCH_RUN_AT)
    assert records(landed_df, *columns) == records(lines_df, *columns)
    assert records(
        read_lines(spark, str(tmp_path), LOG_RULES.dataset), *columns
    ) == records(lines_df, *columns)


def test_landing_overwrites_only_partitions_in_batch(spark, tmp_path):
    def land_and_collect(*timestamps):
        lines_df = build_raw_lines_df(
            spark, CALL_TEST_RULES, *({"date_of_test": ts} for ts in timestamps)
        )
        return records(
            land(lines_df, CALL_TEST_RULES.dataset, str(tmp_path), BATCH_RUN_AT),
            "day",
            "_ingested_at",
        )

    land_and_collect("2026-01-20", "21/01/2026 10:00", "21/01/2026 10:00", "no clock")
    ingested_at = "2026-02-11 00:00:00"
    assert land_and_collect("2026-01-21") == [
        (date(2026, 1, 20), ingested_at),
        (date(2026, 1, 21), ingested_at),
    ]
    file = next((tmp_path / "call_tests/day=2026-01-20").rglob("*.csv"))
    assert file.read_text().startswith("line_id;Date Of Test;Signal (dBm);")
    with pytest.raises(MissingInputError, match="call_tests"):
        land_and_collect()


def test_late_arriving_line_is_added_without_overwriting_partition(spark, tmp_path):
    initial_df = build_raw_lines_df(spark, CALL_TEST_RULES, {}, {})
    late_df = build_raw_lines_df(
        spark, CALL_TEST_RULES, {"line_id": 30, "file_day": date(2026, 1, 22)}
    )
    for batch_df in (initial_df, late_df, late_df):
        land(batch_df, CALL_TEST_RULES.dataset, str(tmp_path), BATCH_RUN_AT)
    landed_df = read_lines(spark, str(tmp_path), CALL_TEST_RULES.dataset)
    assert records(landed_df, "line_id", "day(file_day)") == [
        (10, 20),
        (20, 20),
        (30, 22),
    ]


def test_incremental_and_full_csv_loads_assign_same_line_ids(spark, tmp_path):
    header = ";".join(CUSTOMER_RULES.dataset.headers.values())
    daily_batches = {
        "2026-01-20": ["7;False", "8;False", "9;False"],
        "2026-01-21": ["9;True"],
    }
    for day, lines in daily_batches.items():
        for source in (day, "all"):
            (folder := tmp_path / source / f"cdr_customers/day={day}").mkdir(
                parents=True
            )
            (folder / "data.csv").write_text(
                "\n".join([header, *(line.replace(";", ";" * 16) for line in lines)])
            )
        land(
            read_lines(spark, str(tmp_path / day), CUSTOMER_RULES.dataset),
            CUSTOMER_RULES.dataset,
            str(tmp_path),
            BATCH_RUN_AT,
        )
    incremental_rows, full_load_rows = (
        records(
            read_silver(
                spark, str(source), CUSTOMER_RULES, ["phone_number", "churn", "line_id"]
            )
        )
        for source in (tmp_path, tmp_path / "all")
    )
    assert incremental_rows == full_load_rows and [
        churn for _, churn, _ in incremental_rows
    ] == [False, False, True]


def test_landing_handles_all_null_dates_and_rejects_missing_date_column(
    spark, tmp_path
):
    assert land(
        build_raw_lines_df(spark, CALL_TEST_RULES, {"date_of_test": None}),
        CALL_TEST_RULES.dataset,
        str(tmp_path),
        BATCH_RUN_AT,
    ).isEmpty()
    with pytest.raises(StructureError, match="date_of_test"):
        land(
            build_raw_lines_df(spark, CALL_TEST_RULES, {}).drop("date_of_test"),
            CALL_TEST_RULES.dataset,
            str(tmp_path),
            BATCH_RUN_AT,
        )


@pytest.mark.parametrize(
    "rules", [CUSTOMER_RULES, LOG_RULES, CALL_TEST_RULES], ids=lambda rules: rules.name
)
def test_silver_from_landed_files_matches_silver_from_source(
    spark, awkward_dir, tmp_path, rules
):
    land(
        read_lines(spark, awkward_dir, rules.dataset),
        rules.dataset,
        str(tmp_path / "bronze"),
        BATCH_RUN_AT,
    )
    assert_same_rows(
        read_silver(spark, str(tmp_path), rules), read_silver(spark, awkward_dir, rules)
    )


def test_reads_cell_register_from_gzip(spark, awkward_dir, tmp_path):
    lines = (
        pq.read_table(f"{awkward_dir}/cell_register.parquet")
        .sort_by("line_id")["line_text"]
        .to_pylist()
    )
    (tmp_path / "cell_register.csv.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    gzip_df = queries.cell_register_country_extract(spark, str(tmp_path))
    zero_based_df = gzip_df.withColumn("line_id", gzip_df.line_id - 1)
    assert_same_rows(
        zero_based_df, queries.cell_register_country_extract(spark, awkward_dir)
    )


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    write_csv(spark.range(5), str(tmp_path))
    assert records(write_csv(spark.range(1), str(tmp_path))) == [(0,)]
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(JobError, match="other files"):
        write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_logs_repeat_at_arbitrary_interval_until_cutoff(spark):
    repeated_df = campaign.repeat(
        silver(spark, LOG_RULES, {}),
        timedelta(days=3.3),
        5,
        datetime(2026, 1, 27, 0, 24),
    )
    assert records(repeated_df, "copy", "string(timestamp_log)") == [
        (0, "2026-01-20 10:00:00"),
        (1, "2026-01-23 17:12:00"),
        (2, "2026-01-27 00:24:00"),
    ]


def test_rescaling_zero_range_axis_returns_null(spark):
    logs_df = silver(spark, LOG_RULES, {"latitude": "10"}, {"latitude": "20"})
    relocated_df = campaign.relocate(logs_df, AREA, (0, 0), datetime(2026, 1, 1))
    assert records(relocated_df, "scaled_latitude", "scaled_longitude") == [
        (39.5, None),
        (39.9, None),
    ]


def test_flat_export_metrics_reconcile_with_source(spark, awkward_dir):
    metrics = {
        row.dataset: row[1:]
        for row in queries.flat_silver_export(spark, awkward_dir).collect()
    }
    for dataset in DATASETS:
        table = pq.read_table(
            f"{awkward_dir}/{dataset.name}.parquet", columns=dataset.columns
        )
        lines = [
            {k: v for k, v in line.items() if v not in (None, *MISSING_MARKERS)}
            for line in table.to_pylist()
        ]
        if dataset is LOG_RULES.dataset:
            lines = [
                line for line in lines if "latitude" in line and "longitude" in line
            ]
        cells = [
            line[name]
            for line in lines
            for name in CLEANING_CONFIGS[dataset.name].numeric
            if name in line
        ]
        pattern, replacement = (
            (" dBm| dB| Mbps| km/h", "") if dataset is LOG_RULES.dataset else (",", ".")
        )
        cells = [re.sub(pattern, replacement, cell) for cell in cells]
        number_re = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
        values = [
            float(c)
            for c in cells
            if number_re.fullmatch(c.strip(string.whitespace))
            and math.isfinite(float(c))
        ]

        distinct_count = len({tuple(line.items()) for line in lines})
        rows_out = {"cdr_customers": distinct_count, "call_tests": 0}.get(
            dataset.name, len(lines)
        )
        total = pytest.approx(sum(values)) if values else None
        assert metrics[dataset.name] == (
            table.num_rows,
            rows_out,
            len(values),
            len(cells) - len(values),
            total,
        )


def test_call_tests_are_exported_only_if_all_cells_parse(spark, tmp_path):
    header = ";".join(CALL_TEST_RULES.dataset.headers.values())
    (tmp_path / "call_tests.csv").write_text(
        f"{header}\n2026-01-20;-80;0,5;1e2;60;DROP;LTE;NA; 4,25;900000001\n"
    )
    metrics_df = export_flat(
        read_lines(spark, str(tmp_path), CALL_TEST_RULES.dataset),
        CALL_TEST_RULES.dataset,
        str(tmp_path / "good"),
    )
    assert records(metrics_df) == [(1, 1, 4, 0, 164.75)]
    exported = "".join(file.read_text() for file in (tmp_path / "good").rglob("*.csv"))
    assert "2026-01-20,-80,0.5,100.0,60.0,DROP,LTE,,4.25,900000001" in exported

    metrics_df = export_flat(
        build_raw_lines_df(spark, CALL_TEST_RULES, {"mos": "-"}),
        CALL_TEST_RULES.dataset,
        str(tmp_path / "bad"),
    )
    assert records(metrics_df) == [(1, 0, 4, 1, 4)] and not (tmp_path / "bad").exists()
