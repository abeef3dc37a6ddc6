"""Test CSV delivery parsing against Python's csv module. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import string
from collections.abc import Iterator
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellstrata.bronze.inspection import check_file_structure, unpivot_non_empty_cells
from cellstrata.bronze.queries import bronze_structure_check, read_bronze_files
from cellstrata.errors import MissingInputError, StructureError
from cellstrata.functions.text import MISSING_MARKERS
from cellstrata.operators.staging import create_small_dataframe
from cellstrata.silver.load import to_silver
from cellstrata.silver.queries import silver_logs_from_files
from cellstrata.silver.rules import LOG_RULES, CALL_TEST_RULES
from cellstrata.sources.archive import restore_delivery, unpack_archive
from cellstrata.sources.datasets import CALL_TESTS, DATASETS, NETWORK_LOGS, Dataset
from cellstrata.sources.deliveries import Delivery, scan_delivery
from cellstrata.sources.inputs import read_lines
from tests.builders import build_line_table, records
from tests.compare import assert_same_rows

HEADER = ";".join(CALL_TESTS.headers.values())
SCHEMA_DRIFT_FILES = {
    "bronze/call_tests/day=2026-01-20/a.csv": (
        ' MOS ;phone_number;mos;Note;_ingested_at\r\n1;"p;""1""";2;x;t\r\n\r\n3;NA\r\n'
    ),
    "bronze/call_tests/day=2026-01-20/B+ é%41.csv": '\n"Phone_Number";MOS\n six 6.1" ;4;surplus\n \n;\n"";5',
    "bronze/call_tests/day=2026-01-20/_late.csv": 'MOS;Phone_Number\n6;"two\r\n\nlines"\r\n7;after\n',
    "bronze/call_tests/../../outside:1.csv": "MOS\n8\n",
    "bronze/call_tests/day=2026-01-21/bare.csv": HEADER,
    "bronze/call_tests/day=2026-01-21/empty.csv": "",
    "bronze/call_tests/day=2026-01-21/half.csv.tmp": "MOS\n9\n",
    "bronze/call_tests_old/day=2026-01-21/a.csv": "MOS\n9\n",
}


def expected_lines(
    files: dict[str, str], dataset: Dataset
) -> Iterator[tuple[str, dict[str, str]]]:
    columns = {header.lower(): column for column, header in dataset.headers.items()}
    for path, text in sorted(files.items()):
        if (
            path.startswith(f"bronze/{dataset.name}/")
            and path.endswith(".csv")
            and text
        ):
            header, *lines = filter(
                None,
                csv.reader(io.StringIO(text, newline=""), delimiter=dataset.separator),
            )
            indices = {
                columns.get(name.strip(string.whitespace).lower()): index
                for index, name in enumerate(header)
            }
            for line in lines:
                yield path, {
                    column: line[index]
                    for column, index in indices.items()
                    if column and index < len(line)
                }


def expected_cells(files: dict[str, str], dataset: Dataset) -> list[tuple]:
    return sorted(
        (line_number, column, path, text)
        for line_number, (path, cells) in enumerate(expected_lines(files, dataset), 2)
        for column, text in cells.items()
        if text not in MISSING_MARKERS
    )


@pytest.fixture
def archive(spark):
    return create_small_dataframe(
        spark, SCHEMA_DRIFT_FILES.items(), "file_path string, file_text string"
    )


@pytest.fixture(scope="module")
def sample_files(sample_dir):
    return dict(
        zip(
            *pq.read_table(f"{sample_dir('sf0.01')}/csv_drops.parquet")
            .to_pydict()
            .values(),
            strict=True,
        )
    )


def test_each_file_is_parsed_with_its_own_header(archive):
    assert records(
        unpivot_non_empty_cells(restore_delivery(archive, CALL_TESTS))
    ) == expected_cells(SCHEMA_DRIFT_FILES, CALL_TESTS)


def test_structure_check_reports_schema_drift(archive):
    delivery = restore_delivery(archive, CALL_TESTS)
    report = {
        row.file_path.rpartition("/")[2]: row
        for row in check_file_structure(delivery, delivery.listing()).collect()
    }
    assert {name: row.data_lines for name, row in report.items()} == {
        "a.csv": 2,
        "B+ é%41.csv": 4,
        "_late.csv": 2,
        "outside:1.csv": 1,
        "bare.csv": 0,
        "empty.csv": 0,
    }
    assert [name for name, row in report.items() if row.loadable] == ["bare.csv"]
    assert (report["a.csv"].repeated_columns, report["a.csv"].unknown_headers) == (
        "mos",
        1,
    )
    assert (report["bare.csv"].absent_columns, report["empty.csv"].absent_columns) == (
        "",
        ", ".join(CALL_TESTS.columns),
    )


def test_unpack_archive_prevents_path_traversal(spark, tmp_path):
    paths = [
        "../escaped.csv",
        "/rooted.csv",
        "a/../../escaped.csv",
        "a//b.csv",
        "a/b.csv",
    ]
    archive_df = create_small_dataframe(
        spark, [(path, "x") for path in paths], "file_path string, file_text string"
    )
    unpack_archive(archive_df, str(tmp_path / "root"))
    assert (
        len(list((tmp_path / "root").rglob("*.csv")))
        == len(list(tmp_path.rglob("*.csv")))
        == len(paths)
    )


def test_multi_block_file_preserves_header_and_line_numbers(
    spark, configure, as_if_large, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    (tmp_path / "a.csv").write_text(
        "\n" * 800 + "Phone_Number;MOS\n" + "".join(f"p;{n}\n\n" for n in range(2, 600))
    )
    (tmp_path / "b.csv").write_text("\ufeffMOS\n600\n", encoding="utf-8")
    delivery = scan_delivery(spark, str(tmp_path), CALL_TESTS)
    assert delivery.blocks.size > 5
    assert records(delivery.lines(), "line_number", "mos") == [
        (n, str(n)) for n in range(2, 601)
    ]


@pytest.fixture
def scan_in_blocks(spark, configure, tmp_path):
    """Return a function that writes a CSV with multiline cells and unescaped quotes, then scans it in many blocks."""

    def write_and_scan(*extra_cells: str) -> tuple[str, Delivery]:
        rng = Random(3)
        cells = ["plain", 'six 6.1"', '"a\nb"', '"\r\n\n;""x""\n"', '";"', *extra_cells]
        lines = [";".join(rng.choices(cells, k=2)) for _ in range(400)]
        text = "\n".join(
            [
                "MOS;Phone_Number",
                '1;"' + "longer than a block\n" * 150 + '"',
                *lines,
                'closed"\n',
            ]
        )
        (tmp_path / "a.csv").write_text(text, newline="")
        configure("spark.sql.files.maxPartitionBytes", 900)
        delivery = scan_delivery(spark, str(tmp_path), CALL_TESTS)
        assert delivery.blocks.size > 5
        return text, delivery

    return write_and_scan


def test_file_with_multiline_cells_and_unescaped_quotes_is_splittable(scan_in_blocks):
    text, delivery = scan_in_blocks()
    expected = expected_cells({"bronze/call_tests/a.csv": text}, CALL_TESTS)
    assert records(unpivot_non_empty_cells(delivery).drop("file_path")) == [
        (n, column, cell) for n, column, _, cell in expected
    ]


def test_record_boundaries_match_python_csv_with_unbalanced_quotes(scan_in_blocks):
    def parse_csv(text: str) -> list[list[str]]:
        return list(
            filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
        )

    text, delivery = scan_in_blocks('"stray', '";')
    assert [
        parse_csv(record)
        for *_, record in records(delivery.records, "block", "position", "text")
    ] == [[cells] for cells in parse_csv(text)]


def test_unclosed_quote_does_not_consume_subsequent_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text('MOS;Phone_Number\n1;"open\n2;p\n\n3;p\n')
    assert records(scan_delivery(spark, str(tmp_path), CALL_TESTS).lines(), "mos") == [
        ("1",),
        ("2",),
        ("3",),
    ]


@pytest.mark.parametrize("shuffled", [False, True])
def test_lines_after_unclosed_quote_are_not_collected_into_one_list(
    spark, request, configure, monkeypatch, tmp_path, shuffled
):
    def bounded_collect_list(column, collect=F.collect_list):
        return F.when(F.size(collect(column)) <= 50, collect(column)).otherwise(
            F.raise_error("too many lines in a list")
        )

    if shuffled:
        request.getfixturevalue("as_if_large")
    # Both synthetic files open a quote at the same position, but only one closes it.
    files = {
        "a.csv": [
            "MOS;Phone_Number",
            '1;"a\nb"',
            '2;"open',
            *(f"{n};p" for n in range(1_000)),
        ],
        "b.csv": ["MOS;Phone_Number", '1;"a\nb"', '2;"open\nclosed"', "3;p"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    configure("spark.sql.files.maxPartitionBytes", 900)
    monkeypatch.setattr(F, "collect_list", bounded_collect_list)
    actual = records(
        scan_delivery(spark, str(tmp_path), CALL_TESTS).records,
        "file",
        "block",
        "position",
        "text",
    )
    assert [text for *_, text in actual] == [*files["a.csv"], *files["b.csv"]]


def test_structure_check_skips_missing_datasets(spark, tmp_path):
    files = pa.table({"file_path": ["bronze/call_tests/a.csv"], "file_text": [HEADER]})
    pq.write_table(files, tmp_path / "csv_drops.parquet")
    assert records(
        bronze_structure_check(spark, str(tmp_path)), "dataset", "loadable"
    ) == [("call_tests", True)]


def test_missing_input_error_includes_dataset_name(spark, archive, tmp_path):
    with pytest.raises(MissingInputError, match="network_logs"):
        restore_delivery(archive, NETWORK_LOGS)
    (tmp_path / "data.done").write_text("x")
    with pytest.raises(MissingInputError, match="call_tests"):
        scan_delivery(spark, str(tmp_path), CALL_TESTS)


def test_column_missing_from_all_headers_raises_schema_error(spark, tmp_path):
    (tmp_path / "call_tests.csv").write_text(
        HEADER.replace("MOS", "Score") + "\n2026-01-20\n"
    )
    with pytest.raises(StructureError, match="mos"):
        to_silver(read_lines(spark, str(tmp_path), CALL_TESTS), CALL_TEST_RULES)


def test_sample_file_cells_match_python_csv(spark, sample_dir, sample_files):
    expected = sorted(
        (dataset.name, *cell)
        for dataset in DATASETS
        for cell in expected_cells(sample_files, dataset)
    )
    assert records(read_bronze_files(spark, sample_dir("sf0.01"))) == expected


def test_sample_file_structure_matches_reference(spark, sample_dir, sample_files):
    expected = []
    for path, text in sample_files.items():
        if path.endswith(".csv"):
            dataset = next(
                dataset for dataset in DATASETS if dataset.name == path.split("/")[1]
            )
            header, *lines = filter(None, text.splitlines())
            headers = [name.strip().lower() for name in header.split(dataset.separator)]
            counts = {
                column: headers.count(name.lower())
                for column, name in dataset.headers.items()
            }
            missing = [c for c in counts if counts[c] == 0]
            duplicates = [c for c in counts if counts[c] > 1]
            unknown_count = (
                len(headers) - sum(counts.values()) - headers.count("_ingested_at")
            )
            loadable = set(missing) <= set(dataset.optional)
            expected.append(
                (
                    path,
                    dataset.name,
                    len(lines),
                    ", ".join(missing),
                    ", ".join(duplicates),
                    unknown_count,
                    loadable,
                )
            )
    assert records(bronze_structure_check(spark, sample_dir("sf0.01"))) == sorted(
        expected
    )


def test_silver_logs_from_files_match_logs_from_table(spark, sample_dir, sample_files):
    null_row = dict.fromkeys(NETWORK_LOGS.columns)
    table: pa.Table = build_line_table(
        LOG_RULES,
        [null_row | cells for _, cells in expected_lines(sample_files, NETWORK_LOGS)],
    )
    assert_same_rows(
        silver_logs_from_files(spark, sample_dir("sf0.01")),
        to_silver(spark.createDataFrame(table), LOG_RULES),
    )
