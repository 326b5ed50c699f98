"""Streaming queries that replay a stored dataset in micro-batches, restarting the job after each one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmill.quality.presets import row_rules
from filingmill.sources.dataset import AS_OF, Dataset
from filingmill.sources.warehouse import Warehouse
from filingmill.streaming.loads import IndexLoad, NewFilingAlerts, RequestedReloads
from filingmill.streaming.replay import replay_objects, replay_rows
from filingmill.streaming.roster import RosterHealth
from filingmill.streaming.rows import (
    FormCounts,
    LatestFilings,
    LoadSessions,
    QualityRouting,
)


def stream_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived files as they land in a watched folder, and return the records loaded."""
    warehouse = Warehouse.scratch(spark)
    replay_objects(Dataset(spark, data_dir).archive, IndexLoad(warehouse).writer)
    return warehouse.raw.read().drop("loaded_at")


def stream_new_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for filings in incoming files that are not in the raw table."""
    dataset = Dataset(spark, data_dir)
    job = NewFilingAlerts(dataset.raw_filings, Warehouse.scratch(spark))
    replay_objects(dataset.archive, job.writer)
    return job.alerts.read()


def stream_requested_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process run requests as a stream and summarise the resulting raw table by index date."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.copy_warehouse()
    replay_rows(
        dataset.run_requests, RequestedReloads(dataset.archive, warehouse).writer
    )
    return (
        warehouse.raw.read()
        .groupBy("index_file_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("filename").alias("n_filenames"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def stream_latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each filing, upserted from a stream of raw rows."""
    job = LatestFilings(Warehouse.scratch(spark))
    replay_rows(Dataset(spark, data_dir).raw_filings, job.writer)
    return job.read()


def stream_form_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running row counts per load day and form type."""
    job = FormCounts(Warehouse.scratch(spark))
    replay_rows(Dataset(spark, data_dir).raw_filings, job.writer)
    return job.read()


def stream_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize raw rows into load runs for each index date."""
    job = LoadSessions(Warehouse.scratch(spark))
    replay_rows(Dataset(spark, data_dir).raw_filings, job.writer)
    return job.read()


def stream_quality_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming rows and return accepted and rejected counts per index date."""
    job = QualityRouting(Warehouse.scratch(spark), row_rules(AS_OF))
    replay_rows(Dataset(spark, data_dir).raw_filings, job.writer)
    return job.read()


def stream_roster_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily poll, failure and fallback counts for the roster feed."""
    job = RosterHealth(Warehouse.scratch(spark))
    replay_rows(Dataset(spark, data_dir).roster_payloads, job.writer)
    return job.read()
