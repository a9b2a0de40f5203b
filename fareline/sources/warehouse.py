"""Manage the tables and views in a catalog namespace."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareline.sources.files import FileSystemClient, literal_pattern
from fareline.sources.scratch import new_scratch_path
from fareline.sources.versions import VERSIONS_SUFFIX, Version, VersionedTable


def plain_name(name: str) -> str:
    """Validate that an identifier is safe in both SQL and paths, and return it in lowercase."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name.lower()


class Warehouse:
    """A catalog namespace, created if missing, with Parquet tables stored under its location."""

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.namespace = plain_name(namespace)
        self._files = FileSystemClient(spark)
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}"
        if location:
            spark.sql(
                f"{statement} LOCATION :folder",
                {"folder": self._files.qualified(location)},
            )
        else:
            spark.sql(statement)
        self.location = unquote(
            spark.catalog.getDatabase(self.namespace).locationUri
        ).rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty namespace in the checkpoint directory, for runs that do not specify one."""
        return cls(
            spark,
            f"fareline_{uuid.uuid4().hex[:12]}",
            new_scratch_path(spark, "warehouse"),
        )

    def table_name(self, name: str) -> str:
        """Return the namespace-qualified name of a table or view."""
        return f"{self.namespace}.{plain_name(name)}"

    def table_names(self) -> set[str]:
        """Return the names of tables registered in the catalog or fully written under the namespace location."""
        catalog_tables = self.spark.catalog.listTables(self.namespace)
        entries = self._files.matching(f"{literal_pattern(self.location)}/*")
        names = {entry.name.removesuffix(VERSIONS_SUFFIX) for entry in entries}
        committed_names = {
            name for name in names if find_table_path(self.spark, self.location, name)
        }
        return committed_names | {
            table.name
            for table in catalog_tables
            if table.tableType in ("MANAGED", "EXTERNAL")
        }

    def exists(self, name: str) -> bool:
        """Return whether a table or view with this name exists.

        A catalog without a metastore loses its entries when the application ends, so a fully
        written table that is missing from the catalog is re-registered from its directory.
        """
        if self.spark.catalog.tableExists(self.table_name(name)):
            return True
        if version := self._versions(name).current():
            self._register(name, version)
            return True
        if table_path := find_table_path(self.spark, self.location, plain_name(name)):
            self.replace_external_table(name, table_path)
        return table_path is not None

    def read(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        self.exists(name)
        return self.spark.table(self.table_name(name))

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Atomically create or replace a table and return it.

        The previous version stays current until the new one is written and passes ``check`` without raising.
        """
        versioned_table = self._versions(name)
        version = versioned_table.write_next(df, partition_by)
        if check:
            check(
                self.spark.read.schema(version.schema).parquet(
                    literal_pattern(version.folder)
                )
            )
        # This order ensures that an interruption never leaves the catalog pointing at a non-current version.
        self._forget(name)
        versioned_table.finish()
        self._register(name, version)
        return self.spark.table(self.table_name(name))

    def append_to_table(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to an existing table, matching columns by name, and return the table."""
        df.select(*self.read(name).columns).write.insertInto(self.table_name(name))
        return self.spark.table(self.table_name(name))

    def replace_managed_table(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a managed table and return it. A failed write changes nothing.

        A table whose catalog entry was lost cannot be re-registered as managed, so it falls back to ``replace_table``.
        """
        table = self.table_name(name)
        staging_table = self.table_name(f"{name}_draft_{uuid.uuid4().hex[:12]}")
        if (
            self.exists(name)
            and self.spark.catalog.getTable(table).tableType != "MANAGED"
        ):
            return self.replace_table(name, df)
        df.write.format("parquet").saveAsTable(staging_table)
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {table}")
        return self.spark.table(table)

    def replace_external_table(
        self, name: str, pattern: str, schema: StructType | None = None
    ) -> DataFrame:
        """Create or replace an external table over the Parquet files matching a path or glob, without moving them."""
        table = self.table_name(name)
        catalog = self.spark.catalog
        if not self._files.matching(pattern):
            raise FileNotFoundError(f"nothing matches {pattern}")
        self._forget(name)
        catalog.createTable(table, self._files.qualified(pattern), "parquet", schema)
        if self._files.matching(f"{pattern}/*=*"):
            catalog.recoverPartitions(table)
        return self.spark.table(table)

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it. The view is visible to every session that shares the catalog."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(name)} AS {query}")
        return self.spark.table(self.table_name(name))

    def _versions(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.location}/{plain_name(name)}")

    def _forget(self, name: str) -> None:
        table = self.table_name(name)
        catalog = self.spark.catalog
        if catalog.tableExists(table):
            if catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} is not an external table; replacing it would remove its data"
                )
            self.spark.sql(f"DROP TABLE {table}")

    def _register(self, name: str, version: Version) -> None:
        table = self.table_name(name)
        statement = f"CREATE TABLE IF NOT EXISTS {table} ({version.schema.toDDL()}) USING parquet"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(version.partition_by)})"
            if version.partition_by
            else ""
        )
        self.spark.sql(
            f"{statement} {partition_clause} LOCATION :folder",
            {"folder": version.folder},
        )
        if version.partition_by:
            self.spark.catalog.recoverPartitions(table)


def find_table_path(spark: SparkSession, location: str, name: str) -> str | None:
    """Return the path of a fully written table under a namespace location, or None, without querying the catalog."""
    if version := VersionedTable(spark, f"{location}/{name}").current():
        return version.folder
    return (
        f"{location}/{name}"
        if FileSystemClient(spark).exists(f"{location}/{name}/_SUCCESS")
        else None
    )


def publish(
    name: str,
    df: DataFrame,
    warehouse: Warehouse | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Save a DataFrame as a table and return the table. Uses a new namespace unless ``warehouse`` is given."""
    return (warehouse or Warehouse.fresh(df.sparkSession)).replace_table(
        name, df, partition_by
    )
