"""Parquet tables: a raw table overwritten by date partition, and a snapshot table overwritten in full."""

import re
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingmill.functions.text import is_digits
from filingmill.operators.layout import repartition_for_write
from filingmill.schema import POSITION, POSITION_TYPE, RAW_COLUMNS, RAW_SCHEMA
from filingmill.storage.locations import Location, VersionedDirectory

_PARTITION_COLUMN = "date_partition"
_UNDATED_PARTITION = "undated"
STORED_SCHEMA = (
    StructType([*RAW_SCHEMA])
    .add(POSITION, POSITION_TYPE)
    .add(_PARTITION_COLUMN, "string")
)


def filter_by_dates(df: DataFrame, dates: Collection[str]) -> DataFrame:
    """Filter raw rows to the given index dates, pruning partitions if the partition column is present."""
    if _PARTITION_COLUMN in df.columns:
        partitions = {
            ds if re.fullmatch("[0-9]{8}", ds) else _UNDATED_PARTITION for ds in dates
        }
        df = df.filter(F.col(_PARTITION_COLUMN).isin(partitions))
    return df.filter(F.col("index_file_date").isin(set(dates)))


class RawTable:
    """A catalog table of raw rows, partitioned by index date. Concurrent writers are not supported.

    ``index_file_date`` remains a data column because partition values cannot distinguish null from ``''``.
    Rows whose date is not eight digits share one partition, so malformed dates cannot inflate the partition count.
    """

    def __init__(self, name: str, location: Location):
        self.spark = location.spark
        self.name = name
        self.location = location

    def create_if_absent(self) -> "RawTable":
        """Register the table if it does not exist, recovering any partitions already at its location."""
        if self.spark.catalog.tableExists(self.name):
            self._require_same_folder()
            return self
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({STORED_SCHEMA.toDDL()}) "
            f"USING parquet PARTITIONED BY ({_PARTITION_COLUMN}) LOCATION {{folder}}",
            folder=self.location.create_folder().uri,
        )
        self._register(self._stored_partitions())
        return self

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the seven raw columns, optionally limited to the given dates' partitions."""
        return self.read_with_positions(dates).drop(POSITION)

    def read_with_positions(self, dates: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but include each row's source file position, or null if it was loaded without one."""
        df = self.spark.table(self.name)
        return (df if dates is None else filter_by_dates(df, dates)).select(
            *RAW_COLUMNS, POSITION
        )

    def loaded_dates(self, dates: Collection[str]) -> set[str]:
        """Return the subset of ``dates`` that have at least one row."""
        partitions_df = (
            self.spark.table(self.name)
            .select(_PARTITION_COLUMN)
            .filter(F.col(_PARTITION_COLUMN).isin(list(dates)))
        )
        return {ds for (ds,) in partitions_df.distinct().collect()}

    def import_rows(self, df: DataFrame) -> None:
        """Append externally loaded rows, repartitioning to avoid small files. Large dates span several files."""
        self._write(
            repartition_for_write(self._laid_out(df), _PARTITION_COLUMN), "append"
        )
        self._register(self._stored_partitions())

    def replace_dates(
        self, df: DataFrame, dates: Collection[str]
    ) -> tuple[set[str], int]:
        """Overwrite the partitions for ``dates`` with ``df`` and return the non-empty dates and the row count.

        New partitions are committed only after all are written, so a failed write preserves the existing data.
        A row outside ``dates`` fails the write, since it would overwrite its own date's partition too.
        """
        if malformed_dates := [ds for ds in dates if not re.fullmatch("[0-9]{8}", ds)]:
            raise ValueError(
                f"Only dates of eight digits can be replaced, not {malformed_dates}"
            )
        partition = F.col(_PARTITION_COLUMN)
        unexpected_date_error = F.raise_error(
            F.concat(
                F.lit("Got a row of a date that is not being replaced: "), partition
            )
        )
        validated_partition = F.when(partition.isin(list(dates)), partition).otherwise(
            unexpected_date_error
        )
        observation = Observation()
        metrics = [
            F.collect_set(partition).alias("dates"),
            F.count("*").alias("n_rows"),
        ]
        self._write(
            self._laid_out(df)
            .withColumn(_PARTITION_COLUMN, validated_partition)
            .observe(observation, *metrics),
            "overwrite",
        )
        written_dates = set(observation.get["dates"])
        n_rows = observation.get["n_rows"]
        self._register(written_dates)
        self.clear_dates(set(dates) - written_dates)
        return written_dates, n_rows

    def clear_dates(self, dates: Collection[str]) -> None:
        """Truncate the partitions for the given dates."""
        empty_select = (
            f"SELECT {', '.join(['NULL'] * (len(RAW_COLUMNS) + 1))} WHERE false"
        )
        for ds in (
            sorted(self._stored_partitions().intersection(dates)) if dates else ()
        ):
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} PARTITION ({_PARTITION_COLUMN} = '{ds}') {empty_select}"
            )

    def _require_same_folder(self) -> None:
        metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        registered_uris = [
            row.data_type for row in metadata if row.col_name == "Location"
        ]
        if [Location(self.spark, uri).uri for uri in registered_uris] != [
            self.location.uri
        ]:
            raise ValueError(
                f"{self.name} already stands for {registered_uris}, not for {self.location}"
            )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        ds = F.col("index_file_date")
        position = F.col(POSITION) if POSITION in df.columns else F.lit(None)
        return df.select(
            *RAW_COLUMNS,
            position.cast(POSITION_TYPE).alias(POSITION),
            F.when(is_digits(ds, 8), ds)
            .otherwise(_UNDATED_PARTITION)
            .alias(_PARTITION_COLUMN),
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        # Write by path: insertInto would ignore the dynamic partition overwrite option and drop all other dates.
        writer = (
            df.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_PARTITION_COLUMN)
        )
        # Filenames are nearly unique within a date, so dictionary encoding would only slow the write.
        writer.option("parquet.enable.dictionary#filename", "false").parquet(
            self.location.uri
        )

    def _stored_partitions(self) -> set[str]:
        return set(self.location.partition_values(_PARTITION_COLUMN))

    def _register(self, partitions: Collection[str]) -> None:
        if partitions:
            specs = " ".join(
                f"PARTITION ({_PARTITION_COLUMN} = '{value}')"
                for value in sorted(partitions)
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(self.name)


class SnapshotTable(VersionedDirectory):
    """A versioned table in which each write is a full snapshot."""

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(location)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def read(self, version: Location | None = None) -> DataFrame:
        """Read the given version directory, defaulting to the current version."""
        version_dir = version or self.require_current()
        return (
            self.location.spark.read.schema(self.schema)
            .parquet(version_dir.uri)
            .select(*self.schema.names)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return a DataFrame that reads it back."""
        with self.new_version() as version_dir:
            df.select(*self.schema.names).write.partitionBy(*self.partition_by).parquet(
                version_dir.uri
            )
        return self.read(version_dir)
