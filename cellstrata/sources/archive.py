"""Restore deliveries from an archive table with one ``file_path`` and ``file_text`` row per file."""

from __future__ import annotations

from collections.abc import Iterator
from posixpath import dirname
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cellstrata import filesystem
from cellstrata.operators.staging import create_scratch_folder
from cellstrata.sources.datasets import Dataset
from cellstrata.sources.deliveries import Delivery, decode_uri, scan_delivery

# Percent-encode characters that could allow path traversal, hide a file from Spark or break a URI.
_ESCAPES = (
    ("%", "%25"),
    (":", "%3A"),
    ("(?<=/)/|/$", "%2F"),
    (r"(?<=/)\.", "%2E"),
    ("(?<=/)_", "%5F"),
)


def filter_archived_files(archive_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the archive rows whose path is under the dataset's bronze folder."""
    return archive_df.where(F.col("file_path").startswith(f"bronze/{dataset.name}/"))


def restore_delivery(archive_df: DataFrame, dataset: Dataset) -> Delivery:
    """Extract a dataset's files to shared storage and scan them, preserving their archived paths."""
    spark = archive_df.sparkSession
    root = create_scratch_folder(spark, "delivery")
    unpack_archive(filter_archived_files(archive_df, dataset), root)
    relative_path = F.substring_index(decode_uri(), f"/{root.rpartition('/')[2]}/", -1)
    return scan_delivery(
        spark, f"{root}/bronze/{dataset.name}", dataset, path=decode_uri(relative_path)
    )


def unpack_archive(archive_df: DataFrame, root: str) -> None:
    """Write each row as a file under ``root``. Writes run on the executors and are idempotent on task retry."""
    root_uri = quote(
        filesystem.qualify_path(archive_df.sparkSession, root), safe=":/@"
    ).replace("s3a://", "s3://")

    def write_files(rows: Iterator[Row]) -> None:
        from pyarrow.fs import FileSystem

        fs, folder = FileSystem.from_uri(root_uri)
        for path, content in rows:
            fs.create_dir(dirname(folder + path))
            with fs.open_output_stream(folder + path, compression=None) as stream:
                stream.write(content)

    archive_df.select(
        _escaped_path(), F.col("file_text").cast("binary")
    ).foreachPartition(write_files)


def _escaped_path() -> Column:
    path = F.concat(F.lit("/"), "file_path")
    for pattern, replacement in _ESCAPES:
        path = F.regexp_replace(path, pattern, replacement)
    return path
