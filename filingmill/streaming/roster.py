"""Monitor the health of the roster feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filingmill.functions.payloads import request_failed
from filingmill.roster.polls import parse_roster
from filingmill.session import allow_duplicate_json_keys
from filingmill.sources.warehouse import Warehouse
from filingmill.streaming.running import each_batch
from filingmill.streaming.sinks import UpsertTable


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task. Partial aggregation combines them before
    the shuffle instead. A row is new when its minimum and maximum batch timestamps are equal.
    """
    batch_time = F.unix_micros(F.current_timestamp())
    grouped = stream_df.withColumn("_batch_time", batch_time).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


class RosterHealth:
    """Track polls, failed requests, fallbacks and the last usable poll per day. Redelivered polls are counted once."""

    SCHEMA = "poll_day date, n_polls bigint, n_failed_requests bigint, n_fallbacks bigint, last_usable_at timestamp_ntz"

    def __init__(self, warehouse: Warehouse):
        allow_duplicate_json_keys(warehouse.spark)
        self.folder = warehouse.location / "streams/roster_health"
        self.table = UpsertTable(self.folder, self.SCHEMA, _merge_daily_counts)

    def writer(self, polls_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Polls are validated before the shuffle to keep payloads out of the state store."""
        status_df = parse_roster(polls_df).select(
            "payload_id",
            "fetched_at",
            request_failed(F.col("status_code")).alias("failed"),
            F.col("roster").isNull().alias("unusable"),
        )
        metrics_df = deduplicate_stream(status_df).select(
            F.col("fetched_at").cast("date").alias("poll_day"),
            F.lit(1).cast("bigint").alias("n_polls"),
            F.col("failed").cast("bigint").alias("n_failed_requests"),
            F.col("unusable").cast("bigint").alias("n_fallbacks"),
            F.when(~F.col("unusable"), F.col("fetched_at")).alias("last_usable_at"),
        )
        return each_batch(metrics_df, self.table.upsert, self.folder)

    def read(self) -> DataFrame:
        """Return the current metrics for each day."""
        return self.table.read()


def _merge_daily_counts(metrics_df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("n_polls", "n_failed_requests", "n_fallbacks")
    ]
    return metrics_df.groupBy("poll_day").agg(
        *sum_exprs, F.max("last_usable_at").alias("last_usable_at")
    )
