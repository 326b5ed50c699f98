"""Streaming jobs that process new index files in the archive and reload requests.

Each job's ``writer`` can be started with any trigger, for example by ``running.run_until_idle``.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filingmill.functions.dates import utc_literal
from filingmill.operators.latest import latest_per_key
from filingmill.plans.load import reload_requested
from filingmill.sources.archive import Archive, FolderArchive
from filingmill.sources.frames import distinct_dates
from filingmill.sources.warehouse import Warehouse
from filingmill.storage.scratch import materialized
from filingmill.streaming.running import each_batch
from filingmill.streaming.sinks import AppendTable


class IndexLoad:
    """Load each index file into the raw table as it arrives.

    Each micro-batch overwrites its files' date partitions, so reprocessing a batch is idempotent.
    """

    def __init__(self, warehouse: Warehouse, loaded_at: datetime | None = None):
        self.table = warehouse.raw
        self.folder = warehouse.location / "streams/index_load"
        self.loaded_at = loaded_at

    def writer(self, archive: FolderArchive) -> DataStreamWriter:
        """Return an unstarted stream writer that watches the archive for new files."""
        return each_batch(archive.arrivals(), partial(self.load, archive), self.folder)

    def load(
        self, archive: FolderArchive, new_files_df: DataFrame, batch_id: int
    ) -> None:
        """Load one micro-batch of files."""
        reload_requested(
            archive, self.table, new_files_df, self.loaded_at
        ).require_all_files()


class NewFilingAlerts:
    """Emit one alert for each filename in incoming index files that is not in ``known_filings_df``.

    The first batch seeds a bucketed table with the known filenames, and every alerted filename is appended to it.
    Only the batch is shuffled, never the history. A restarted job keeps its original ``n_buckets``.
    """

    def __init__(
        self,
        known_filings_df: DataFrame,
        warehouse: Warehouse,
        n_buckets: int | None = None,
    ):
        self.known = known_filings_df
        self.spark = warehouse.spark
        self.folder = warehouse.location / "streams/new_filings"
        self.alerts = AppendTable(
            self.folder / "alerts",
            "filename string, cik string, form_type string, index_file_date string",
        )
        n_buckets = n_buckets or self.spark.conf.get("spark.sql.shuffle.partitions")
        self.n_buckets = int(
            next(iter((self.folder / "seen").partition_values("buckets")), n_buckets)
        )
        self.seen_table = warehouse.table_name("seen_filenames")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.seen_table} (filename string, batch_id bigint) USING parquet "
            f"CLUSTERED BY (filename) INTO {self.n_buckets} BUCKETS LOCATION {{folder}}",
            folder=(self.folder / f"seen/buckets={self.n_buckets}").create_folder().uri,
        )

    def writer(self, archive: FolderArchive) -> DataStreamWriter:
        """Return an unstarted stream writer that watches the archive for new files."""
        return each_batch(archive.arrivals(), partial(self.alert, archive), self.folder)

    def alert(
        self, archive: FolderArchive, new_files_df: DataFrame, batch_id: int
    ) -> None:
        """Append the alerts for one micro-batch. A retry adds duplicates to the seen table, which is harmless."""
        if batch_id == 0:
            self._remember(self.known.select("filename").distinct(), batch_id - 1)
        records_df = archive.records(distinct_dates(new_files_df)).filter(
            F.col("filename") != ""
        )
        with materialized(
            latest_per_key(
                records_df, ["filename"], ["index_file_date", "cik", "form_type"]
            )
        ) as filings_df:
            self.alerts.append(self.unseen(filings_df, batch_id), batch_id)
        self._remember(self.alerts.read(batch_id, batch_id + 1), batch_id)

    def unseen(self, filings_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows whose filename was neither known nor alerted on before ``batch_id``."""
        history_df = (
            self.spark.table(self.seen_table)
            .filter(F.col("batch_id") < batch_id)
            .select("filename")
        )
        # Repartition the batch to match the bucketing. With any other partition count Spark might shuffle the history.
        return filings_df.repartition(self.n_buckets, "filename").join(
            history_df.hint("merge"), "filename", "left_anti"
        )

    def _remember(self, df: DataFrame, batch_id: int) -> None:
        seen_df = df.select("filename", F.lit(batch_id)).repartition(
            self.n_buckets, "filename"
        )
        seen_df.write.insertInto(self.seen_table)


class RequestedReloads:
    """Overwrite each requested date in the raw table, using the request timestamp as ``loaded_at``.

    ``outcomes`` records each request as applied, superseded (by one with an equal or later timestamp) or no_file.
    """

    SCHEMA = "request_id bigint, ds string, requested_at timestamp_ntz, outcome string"

    def __init__(self, archive: Archive, warehouse: Warehouse):
        self.archive = archive
        self.table = warehouse.raw
        self.folder = warehouse.location / "streams/requested_reloads"
        self.outcomes = AppendTable(self.folder / "outcomes", self.SCHEMA)

    def writer(self, requests_df: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer for a stream of ``request_id``, ``ds`` and ``requested_at``."""
        return each_batch(requests_df, self.serve, self.folder)

    def serve(self, requests_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Outcomes are written last, so an interrupted batch is reprocessed."""
        has_file = F.col("ds").isin(self.archive.dates())
        pending_requests = self._due(requests_df.filter(has_file), batch_id).collect()
        if pending_requests:
            load_times = F.create_map(
                *(
                    expr
                    for row in pending_requests
                    for expr in (F.lit(row.ds), utc_literal(row.requested_at))
                )
            )
            dates = [row.ds for row in pending_requests]
            records_df = self.archive.gathered(dates).records(dates)
            self.table.replace_dates(
                records_df.withColumn(
                    "loaded_at", load_times[F.col("index_file_date")]
                ),
                dates,
            )
        is_applied = F.col("request_id").isin(
            [row.request_id for row in pending_requests]
        )
        outcome = (
            F.when(is_applied, "applied")
            .when(has_file, "superseded")
            .otherwise("no_file")
        )
        self.outcomes.append(requests_df.withColumn("outcome", outcome), batch_id)

    def _due(self, requests_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest request for each date, if it is newer than every request already applied for that date."""
        applied_df = self.outcomes.read(before=batch_id).filter(
            F.col("outcome") == "applied"
        )
        last_applied_df = applied_df.groupBy("ds").agg(
            F.max("requested_at").alias("applied_at")
        )
        latest_df = latest_per_key(
            requests_df, ["ds"], ["requested_at", "request_id"]
        ).join(last_applied_df, "ds", "left")
        return latest_df.filter(
            F.col("applied_at").isNull() | (F.col("requested_at") > F.col("applied_at"))
        )
