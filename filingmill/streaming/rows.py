"""Streaming jobs over raw filing rows.

Load timestamps can be weeks late or decades in the future, so no job sets a watermark and late rows are never dropped.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filingmill.operators.latest import latest_per_key
from filingmill.plans.staging import dedup_order_columns
from filingmill.quality.rules import RowRule, broken_rules
from filingmill.schema import RAW_COLUMNS, RAW_SCHEMA, extend_raw_schema
from filingmill.sources.warehouse import Warehouse
from filingmill.streaming.running import each_batch
from filingmill.streaming.sinks import AppendTable, UpsertTable


class LatestFilings:
    """Maintain the latest record for each filename, with ``n_seen``, the number of rows received for it.

    The table is as large as staging, so it doubles as the job's state to avoid a second copy in a state store.
    """

    def __init__(self, warehouse: Warehouse):
        self.folder = warehouse.location / "streams/latest_filings"
        merge_fn = partial(
            latest_per_key,
            keys=["filename"],
            order=dedup_order_columns(RAW_COLUMNS),
            also=[F.sum("n_seen").alias("n_seen")],
        )
        self.table = UpsertTable(
            self.folder, extend_raw_schema("n_seen bigint"), merge_fn
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that upserts the latest record for each filename."""
        updates_df = raw_df.select(
            *RAW_COLUMNS, F.lit(1).cast("bigint").alias("n_seen")
        )
        return each_batch(updates_df, self.table.upsert, self.folder)

    def read(self) -> DataFrame:
        """Return the latest record for each filename."""
        return self.table.read().select(*RAW_COLUMNS, "n_seen")


class FormCounts:
    """Maintain running row counts per load day and form type."""

    SCHEMA = (
        "load_day date, form_type string, n_rows bigint, last_loaded_at timestamp_ntz"
    )

    def __init__(self, warehouse: Warehouse):
        self.folder = warehouse.location / "streams/form_counts"
        # Counts increase monotonically, so the latest row for a key is the one with the highest count.
        merge_fn = partial(
            latest_per_key,
            keys=["load_day", "form_type"],
            order=["n_rows", "last_loaded_at"],
        )
        self.table = UpsertTable(self.folder, self.SCHEMA, merge_fn)

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that upserts the running counts."""
        counts_df = (
            raw_df.dropna(subset="loaded_at")
            .groupBy(F.col("loaded_at").cast("date").alias("load_day"), "form_type")
            .agg(
                F.count("*").alias("n_rows"), F.max("loaded_at").alias("last_loaded_at")
            )
        )
        return each_batch(counts_df, self.table.upsert, self.folder)

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.table.read()


class LoadSessions:
    """Sessionize each index date's rows into load runs. Inactivity longer than ``gap`` starts a new run.

    The state holds one aggregate per date and tumbling window of length ``gap``. Rows in one window always belong
    to the same run, so runs are built by merging adjacent windows, without sorting all of a date's rows in one task.
    """

    SCHEMA = "index_file_date string, slot timestamp_ntz, n_rows bigint, started_at timestamp_ntz, ended_at timestamp_ntz"

    def __init__(self, warehouse: Warehouse, gap: timedelta = timedelta(minutes=30)):
        self.folder = warehouse.location / "streams/load_runs"
        self.gap = gap
        merge_fn = partial(
            latest_per_key,
            keys=["index_file_date", "slot"],
            order=["n_rows", "started_at", "ended_at"],
        )
        self.slots = UpsertTable(self.folder, self.SCHEMA, merge_fn)

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that upserts the per-window aggregates."""
        window_start = F.window("loaded_at", f"{self.gap.total_seconds()} seconds")[
            "start"
        ].alias("slot")
        valid_df = raw_df.dropna(subset=["index_file_date", "loaded_at"])
        windowed_df = valid_df.groupBy("index_file_date", window_start).agg(
            F.count("*").alias("n_rows"),
            F.min("loaded_at").alias("started_at"),
            F.max("loaded_at").alias("ended_at"),
        )
        return each_batch(windowed_df, self.slots.upsert, self.folder)

    def read(self) -> DataFrame:
        """Return all runs, including open ones: ``index_file_date``, ``started_at``, ``ended_at`` and ``n_rows``."""
        window_spec = Window.partitionBy("index_file_date").orderBy("slot")
        idle_time = F.col("started_at") - F.lag("ended_at").over(window_spec)
        return (
            self.slots.read()
            .withColumn("opens_run", idle_time > F.lit(self.gap))
            .withColumn("run_no", F.count_if("opens_run").over(window_spec))
            .groupBy("index_file_date", "run_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_rows").alias("n_rows"),
            )
            .drop("run_no")
        )


class QualityRouting:
    """Route valid rows unchanged to ``accepted``, and invalid rows to ``rejected`` with their rule violations."""

    def __init__(self, warehouse: Warehouse, rules: Sequence[RowRule]):
        self.folder = warehouse.location / "streams/quality_routing"
        self.rules = rules
        self.accepted = AppendTable(self.folder / "accepted", RAW_SCHEMA)
        self.rejected = AppendTable(
            self.folder / "rejected", extend_raw_schema("broken_rules string")
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that validates and routes each micro-batch."""
        return each_batch(
            raw_df.withColumn("broken_rules", broken_rules(self.rules)),
            self.route,
            self.folder,
        )

    def route(self, batch_df: DataFrame, batch_id: int) -> None:
        """Split a validated micro-batch between the two tables. The source is read twice to avoid caching it."""
        self.accepted.append(batch_df.filter(F.col("broken_rules") == ""), batch_id)
        self.rejected.append(batch_df.filter(F.col("broken_rules") != ""), batch_id)

    def read(self) -> DataFrame:
        """Return the current ``n_accepted`` and ``n_rejected`` for each index date."""
        accepted_df = self.accepted.read().select(
            "index_file_date", F.lit(True).alias("accepted")
        )
        rejected_df = self.rejected.read().select(
            "index_file_date", F.lit(False).alias("accepted")
        )
        return (
            accepted_df.union(rejected_df)
            .groupBy("index_file_date")
            .agg(
                F.count_if("accepted").alias("n_accepted"),
                F.count_if(~F.col("accepted")).alias("n_rejected"),
            )
        )
