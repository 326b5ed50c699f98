"""Roster queries over a recorded dataset."""

from pyspark.sql import DataFrame, SparkSession

from filingmill.roster import polls
from filingmill.session import allow_duplicate_json_keys
from filingmill.sources.dataset import Dataset
from filingmill.sources.warehouse import Warehouse


def roster_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's head count and number of people, using the default roster for failed or invalid polls."""
    allow_duplicate_json_keys(spark)
    dataset = Dataset(spark, data_dir)
    return polls.parse_polls(dataset.roster_payloads, dataset.default_roster).drop(
        "people"
    )


def roster_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each poll's people and head count, and return one message per poll and person."""
    dataset = Dataset(spark, data_dir)
    return polls.run(
        dataset.roster_payloads, dataset.default_roster, Warehouse.scratch(spark)
    ).messages
