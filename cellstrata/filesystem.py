"""File utilities built on the Hadoop FileSystem API, so they work with any location Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def list_directory(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_path(spark, location)
    if not fs.exists(path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J round trip per entry.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    fs, path = _resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, location: str, text: str, overwrite: bool = False
) -> None:
    """Write a small text file. Fails if the file exists, unless ``overwrite`` is set."""
    fs, path = _resolve_path(spark, location)
    stream = fs.create(path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def usage(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the file count and total size in bytes of a directory, including subdirectories."""
    fs, path = _resolve_path(spark, location)
    summary = fs.getContentSummary(path)
    return summary.getFileCount(), summary.getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its URI scheme."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


class ManagedDirectory:
    """A directory created by the current run. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._system, self._path = _resolve_path(spark, location)
        if self._system.exists(self._path):
            raise FileExistsError(location)
        if not self._system.mkdirs(self._path):
            raise OSError(f"Cannot create {location}")

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
