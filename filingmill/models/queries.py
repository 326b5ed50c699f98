"""Queries that fit and apply the models on a stored dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from filingmill.models import amendments, volume
from filingmill.plans.staging import get_valid_filings
from filingmill.sources.dataset import Dataset
from filingmill.sources.warehouse import Warehouse
from filingmill.storage.scratch import materialize


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, test_from: date = date(2023, 10, 1)
) -> DataFrame:
    """Return forecast and actual daily row counts per form type for the holdout period."""
    return volume.forecast(Dataset(spark, data_dir).raw_filings, test_from)


def amendment_risk(
    spark: SparkSession,
    data_dir: str,
    train_until: date = date(2023, 8, 31),
    start_date: date = date(2023, 10, 1),
    end_date: date = date(2023, 11, 30),
) -> DataFrame:
    """Fit and persist the amendment model, then score filings from ``start_date`` to ``end_date``."""
    filings = materialize(
        get_valid_filings(Dataset(spark, data_dir).raw_filings).drop("company_name")
    )
    examples = materialize(amendments.build_examples(filings))
    model = amendments.AmendmentModel(Warehouse.scratch(spark)).fit(
        examples, train_until
    )
    return model.score(filings, examples, start_date, end_date)
