"""Sketch-based queries over a recorded dataset."""

from pyspark.sql import DataFrame, SparkSession

from filingmill.sketches import summaries
from filingmill.sources.dataset import Dataset
from filingmill.sources.warehouse import Warehouse


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct filers and filings per date, per month and overall from stored per-date sketches."""
    sketches = summaries.DistinctCountSketches(Warehouse.scratch(spark))
    sketches.update(Dataset(spark, data_dir).raw_filings)
    return sketches.by_period()


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent filers, company names, form types and filenames in the raw table."""
    columns = ("cik", "company_name", "form_type", "filename")
    return summaries.find_frequent_values(Dataset(spark, data_dir).raw_filings, columns)


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail delay from filing to load for each form type."""
    return summaries.estimate_load_delay_quantiles(Dataset(spark, data_dir).raw_filings)


def approx_seen_filenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the archive's filenames against a stored Bloom filter of loaded filenames."""
    dataset = Dataset(spark, data_dir)
    bloom_filter = summaries.FilenameBloomFilter(Warehouse.scratch(spark))
    bloom_filter.rebuild(dataset.raw_filings)
    return bloom_filter.screen(dataset.archive.records())
