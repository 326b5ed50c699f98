"""Warehouse tables that share a root directory and a catalog namespace."""

import re
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from filingmill.sources.tables import RawTable, SnapshotTable
from filingmill.storage.locations import Location
from filingmill.storage.scratch import ScratchFolder

RAW_TABLE = "raw_filings"

# Unique per process, so each process can identify the namespaces it created.
_SCRATCH_PREFIX = f"scratch_{uuid.uuid4().hex[:12]}_"


class Warehouse:
    """A warehouse whose directory, namespace and tables are created on first use.

    All state is persisted in the directory, so a session with an empty catalog can resume from the previous one.
    Checks read from ``raw_location``, which has no side effects.
    """

    def __init__(self, spark: SparkSession, uri: str, namespace: str = "filings"):
        if not re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"{namespace!r} is not a plain namespace name")
        self.spark = spark
        self.location = Location(spark, uri)
        self.raw_location = self.location / RAW_TABLE
        self.namespace = namespace

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse whose files are deleted when the application exits."""
        return cls(
            spark, ScratchFolder(spark).uri, f"{_SCRATCH_PREFIX}{uuid.uuid4().hex[:12]}"
        )

    @cached_property
    def raw(self) -> RawTable:
        """The raw table of all loaded records, including duplicates."""
        return self.dated_table(RAW_TABLE)

    @cached_property
    def staging_view(self) -> str:
        """The name of the view with the latest row of each filing."""
        return self.table_name("staged_filings")

    def table_name(self, name: str) -> str:
        """Return the qualified table name, creating the namespace if needed."""
        if not self.spark.catalog.databaseExists(self.namespace):
            create_sql = (
                f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {{folder}}"
            )
            self.spark.sql(create_sql, folder=self.location.uri)
        return f"{self.namespace}.{name}"

    def dated_table(self, name: str) -> RawTable:
        """Get or create a raw table that is overwritten by date partition."""
        return RawTable(self.table_name(name), self.location / name).create_if_absent()

    def snapshot_table(
        self, name: str, schema: StructType | str, partition_by: Sequence[str] = ()
    ) -> SnapshotTable:
        """Return a versioned table in which each write is a full snapshot."""
        return SnapshotTable(self.location / name, schema, partition_by)

    def attach(self, name: str, location: Location) -> str:
        """Register existing Parquet data as an external table with an inferred schema, without copying it."""
        table_name = self.table_name(name)
        self.spark.catalog.createTable(table_name, path=location.uri, source="parquet")
        if any(not entry.is_file and "=" in entry.name for entry in location.entries()):
            self.spark.catalog.recoverPartitions(table_name)
        return table_name


def drop_scratch_warehouses(spark: SparkSession) -> None:
    """Drop this process's scratch namespaces from the catalog, which may outlive the application."""
    for (namespace,) in spark.sql(
        f"SHOW NAMESPACES LIKE '{_SCRATCH_PREFIX}*'"
    ).collect():
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")
