"""Queries that run the filer network jobs on a stored dataset."""

from pyspark.sql import DataFrame, SparkSession

from filingmill.network import names, submissions
from filingmill.network.submissions import JointFilerGraph
from filingmill.sources.dataset import Dataset
from filingmill.sources.warehouse import Warehouse


def submission_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table with one row per submission, including all its filers and one document path."""
    table = submissions.catalog_table(Warehouse.scratch(spark))
    return table.replace(submissions.catalog(Dataset(spark, data_dir).raw_filings))


def submitter_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing agent's share of submissions and client count."""
    return submissions.submitter_shares(Dataset(spark, data_dir).raw_filings)


def joint_filer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of filers that share at least one submission."""
    return JointFilerGraph(Dataset(spark, data_dir).raw_filings).pairs()


def joint_filer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group filers into connected components of the joint filer graph."""
    return JointFilerGraph(Dataset(spark, data_dir).raw_filings).groups()


def joint_filer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each joint filer."""
    return JointFilerGraph(Dataset(spark, data_dir).raw_filings).rank()


def late_filer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reachable filer's hop count to the nearest filer with a late filing notice."""
    return JointFilerGraph(Dataset(spark, data_dir).raw_filings).late_filer_distance()


def joint_filer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of joint filers, such as fund families or companies and their insiders."""
    return JointFilerGraph(Dataset(spark, data_dir).raw_filings).communities()


def filer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CIKs that may belong to the same entity or its successors."""
    return names.resolve_entities(Dataset(spark, data_dir).raw_filings)


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of near-duplicate company names, such as misspellings and related funds."""
    return names.find_similar_names(Dataset(spark, data_dir).raw_filings)
