"""Idempotent ``foreachBatch`` sinks. Spark may rerun a batch on restart, so each write replaces any earlier attempt."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filingmill.storage.locations import Location


class AppendTable:
    """An append-only table with one partition per micro-batch."""

    def __init__(self, location: Location, schema: StructType | str):
        self.location = location.create_folder()
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch to its partition. Rows become visible only once the write completes."""
        output_df = batch_df.select(
            *self.schema.names, F.lit(batch_id).alias("batch_id")
        )
        writer = (
            output_df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
        )
        writer.parquet(self.location.uri)

    def read(self, start: int = 0, before: int | None = None) -> DataFrame:
        """Read the batches with IDs in ``[start, before)``, or all batches by default."""
        schema = StructType([*self.schema]).add("batch_id", "long")
        df = (
            self.location.spark.read.schema(schema)
            .parquet(self.location.uri)
            .filter(F.col("batch_id") >= start)
        )
        return (df if before is None else df.filter(F.col("batch_id") < before)).drop(
            "batch_id"
        )

    def batch_ids(self, start: int = 0, before: int | None = None) -> list[int]:
        """Return the IDs of the non-empty batches in ``[start, before)``."""
        stored_ids = map(int, self.location.partition_values("batch_id"))
        return [
            batch_id
            for batch_id in stored_ids
            if batch_id >= start and (before is None or batch_id < before)
        ]

    def n_bytes(self, start: int = 0, before: int | None = None) -> int:
        """Return the stored size in bytes of the batches in ``[start, before)``."""
        return sum(
            (self.location / f"batch_id={batch_id}").n_bytes()
            for batch_id in self.batch_ids(start, before)
        )


class UpsertTable:
    """A keyed merge-on-read table. ``merge_fn`` reduces rows, including its own earlier output, to one per key.

    Rewriting a large table for every batch would be expensive, so batches are stored as deltas and merged at read
    time. The deltas are compacted into a new snapshot once they reach half the size of the current one.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self.folded = AppendTable(location / "folded", schema)
        self.changes = AppendTable(location / "changes", schema)
        self.merge = merge_fn

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Only earlier batches are read, so retries are idempotent."""
        snapshot_id = max(self.folded.batch_ids(before=batch_id), default=0)
        if 2 * self.changes.n_bytes(snapshot_id, batch_id) < self.folded.n_bytes(
            snapshot_id, batch_id
        ):
            self.changes.append(self.merge(batch_df), batch_id)
        else:
            existing_df = self.folded.read(snapshot_id, batch_id).unionByName(
                self.changes.read(snapshot_id, batch_id)
            )
            self.folded.append(self.merge(batch_df.unionByName(existing_df)), batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot_id = max(self.folded.batch_ids(), default=0)
        df = self.folded.read(snapshot_id, snapshot_id + 1)
        return (
            self.merge(df.unionByName(self.changes.read(snapshot_id)))
            if self.changes.batch_ids(snapshot_id)
            else df
        )
