"""Register warehouse tables and views in the Spark SQL catalog."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellstrata import filesystem
from cellstrata.warehouse.tables import Table, backquoted

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Temporary views registered by this process. Only these need refreshing after later writes.
_temporary_views: set[str] = set()


class Catalog:
    """Registers tables in a catalog ``database``, or as session temporary views if none is given.

    The database name is recorded under the warehouse root, so writers that are not configured with it
    also keep it up to date. Catalog tables are external, so dropping one never deletes its files.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None) -> None:
        self._spark = spark
        self._database = database
        self._recorded = f"{root}/_databases"
        # Prevents temporary view name collisions between warehouses in the same session.
        self._suffix = hashlib.sha256(root.encode()).hexdigest()[:8]
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            filesystem.write_text(
                spark, f"{self._recorded}/{database}", "", overwrite=True
            )

    def register(self, table: Table, location: str) -> str:
        """Register the table at ``location`` and return its SQL name."""
        name = self._name(table, self._database)
        if self._database is None:
            _temporary_views.add(name)
        self.follow(table, location)
        return name

    def follow(
        self,
        table: Table,
        location: str | None,
        written_partitions: Sequence[str] | None = None,
    ) -> None:
        """Update the table's catalog entries after a write, or drop them if ``location`` is None.

        For an in-place write, pass ``written_partitions`` to register only those and skip full partition discovery.
        """
        if (view := self._name(table, None)) in _temporary_views:
            if location:
                self._spark.read.schema(table.stored_ddl).parquet(
                    location
                ).createOrReplaceTempView(view)
            else:
                self._spark.catalog.dropTempView(view)
        for database in filesystem.list_directory(self._spark, self._recorded):
            name = self._name(table, database)
            if location is None:
                self._spark.sql(f"DROP TABLE IF EXISTS {name}")
            elif written_partitions is not None and self._spark.catalog.tableExists(
                name
            ):
                self._add_days(name, table, written_partitions)
            else:
                self._spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
                self._move(name, table, location)

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view. It is stored as SQL text, so it stays current when its tables are rebuilt."""
        view_type, name = (
            ("VIEW", f"`{self._database}`.{name}")
            if self._database
            else ("TEMPORARY VIEW", name)
        )
        self._spark.sql(f"CREATE OR REPLACE {view_type} {name} AS {query}")
        return self._spark.table(name)

    def _name(self, table: Table, database: str | None) -> str:
        base_name = f"{table.layer}_{table.name}"
        return (
            f"`{database}`.{base_name}" if database else f"{base_name}_{self._suffix}"
        )

    def _add_days(
        self, name: str, table: Table, partition_values: Sequence[str]
    ) -> None:
        if partition_values:
            partition_specs = " ".join(
                f"PARTITION ({table.partition} = '{value}')"
                for value in partition_values
            )
            self._spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
        self._spark.catalog.refreshTable(name)

    def _move(self, name: str, table: Table, location: str) -> None:
        """Point the catalog table at ``location``, altering it in place so that readers never find it missing."""
        sql = self._spark.sql
        storage_clause = (
            f"USING parquet PARTITIONED BY ({table.partition})"
            if table.partition
            else "USING parquet"
        )
        sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({table.stored_ddl}) {storage_clause} LOCATION {quote_sql_literal(location)}"
        )
        sql(f"ALTER TABLE {name} SET LOCATION {quote_sql_literal(location)}")
        for column, data_type in table.added:
            if column not in self._spark.table(name).columns:
                sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({backquoted(column)} {data_type})"
                )
        if table.partition:
            for (partition_dir,) in sql(f"SHOW PARTITIONS {name}").collect():
                partition_spec = f"PARTITION ({table.partition} = '{partition_dir.partition('=')[2]}')"
                sql(
                    f"ALTER TABLE {name} {partition_spec} SET LOCATION {quote_sql_literal(f'{location}/{partition_dir}')}"
                )
            sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        self._spark.catalog.refreshTable(name)


def quote_sql_literal(text: str) -> str:
    """Quote a SQL literal for statements that accept no parameters. Escapes ``$`` to prevent variable substitution."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
