"""A recorded dataset: a folder of Parquet tables used in place of a live publisher, archive and warehouse.

Each package's ``queries`` module runs that package's jobs against such a folder without modifying it.
Queries that read only the raw table also accept the folder of a live warehouse.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingmill import schema
from filingmill.sources.archive import BlockArchive, FolderArchive
from filingmill.sources.publisher import ReplayPublisher
from filingmill.sources.tables import STORED_SCHEMA
from filingmill.sources.warehouse import RAW_TABLE, Warehouse
from filingmill.storage.locations import Location
from filingmill.storage.scratch import ScratchFolder

# The fixed current time for jobs on a recorded dataset, and the base URL of its recorded responses.
AS_OF = datetime(2024, 5, 1)
BASE_URL = "https://index.example/daily-index"


class Dataset:
    """Reader for a folder of ``NAME.parquet`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def raw_location(self) -> Location:
        """The location of the raw table: the live warehouse table if it exists, otherwise the recorded one."""
        live_table = Location(self.spark, self.folder) / RAW_TABLE
        return (
            live_table
            if live_table.exists()
            else Location(self.spark, self.path(RAW_TABLE))
        )

    @property
    def raw_filings(self) -> DataFrame:
        """The previously loaded raw filings, including the source position column for a live warehouse."""
        stored = self.stored_filings
        return stored.select(
            *(
                name
                for name in stored.columns
                if name in (*schema.RAW_COLUMNS, schema.POSITION)
            )
        )

    @property
    def stored_filings(self) -> DataFrame:
        """Same as ``raw_filings``, plus the partition column (if any) for ``tables.filter_by_dates``."""
        is_live = self.raw_location.uri.endswith(RAW_TABLE)
        return self.spark.read.schema(
            STORED_SCHEMA if is_live else schema.RAW_SCHEMA
        ).parquet(self.raw_location.uri)

    @property
    def run_requests(self) -> DataFrame:
        """Requests to fetch and load a date, as unvalidated user input."""
        return self._read("run_requests", schema.REQUEST_SCHEMA)

    @property
    def roster_payloads(self) -> DataFrame:
        """Poll responses from the roster service, which may include duplicates."""
        return self._read("roster_payloads", schema.POLL_SCHEMA)

    @property
    def default_roster(self) -> DataFrame:
        """The fallback roster for failed or invalid polls."""
        return self._read("default_roster", schema.ROSTER_MEMBER_SCHEMA)

    @property
    def archive(self) -> BlockArchive:
        """The archive backed by the ``index_blocks`` table."""
        return BlockArchive(self._read("index_blocks", schema.BLOCK_SCHEMA))

    @property
    def publisher(self) -> ReplayPublisher:
        """A publisher that replays the recorded responses."""
        return ReplayPublisher(
            BASE_URL,
            self._read("fetch_responses", schema.RESPONSE_SCHEMA),
            self.archive.blocks,
        )

    def new_archive_folder(self) -> FolderArchive:
        """Create an empty archive in scratch space."""
        return FolderArchive(self.spark, ScratchFolder(self.spark).uri)

    @contextmanager
    def unpacked_archive(self) -> Iterator[FolderArchive]:
        """Unpack the archived objects to files in scratch space for the duration of a ``with`` block."""
        with ScratchFolder(self.spark) as scratch:
            yield self.archive.unpack_into(FolderArchive(self.spark, scratch.uri))

    def copy_warehouse(self) -> Warehouse:
        """Create a scratch warehouse and seed its raw table with ``raw_filings``."""
        warehouse = Warehouse.scratch(self.spark)
        warehouse.raw.import_rows(self.raw_filings)
        return warehouse

    def _read(self, table: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(self.path(table))
