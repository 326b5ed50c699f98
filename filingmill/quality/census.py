"""Compute the raw and staging metrics needed by the quality gate and rules in a single pass over the raw table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingmill.functions.hashing import sort_prefix_hash
from filingmill.functions.text import is_digits
from filingmill.plans.staging import dedup_order_columns, stage
from filingmill.quality.rules import (
    RowCountBound,
    RowRule,
    Rule,
    Unique,
    result,
    with_status,
)

Suite = Mapping[str, Sequence[Rule]]


def take(raw_df: DataFrame, suite: Suite) -> DataFrame:
    """Return one row with ``total_rows``, ``duplicate_surplus``, ``staged_rows`` and the rule suite's ``results``.

    The suite lists rules under ``raw`` and ``staging``. A single aggregation deduplicates by filename and counts
    the raw rows and their failures. Only rules that need a different grouping trigger another scan.
    """
    failure_counts = _raw_failure_counts(suite)
    staged_df = _get_latest_records(raw_df, failure_counts)
    # The staged rows are already partitioned and sorted by these keys, so the duplicate check adds no shuffle.
    occurrence = F.row_number().over(
        Window.partitionBy("lead", "filename").orderBy("filename")
    )
    tables = {"raw": raw_df, "staging": stage(raw_df)}
    n_raw = _sum_or_zero("n_rows")
    n_staged = F.count("*")

    def count_failures(target: str, rule_index: int, rule: Rule) -> Column:
        match target, rule:
            case "raw", RowRule():
                return _sum_or_zero(f"raw_{rule_index}")
            case "raw", _:
                return raw_df.agg(rule.failures(raw_df, tables)).scalar()
            case _, Unique(column="filename"):
                return F.count_if(
                    (F.col("occurrence") == 2) & F.col("filename").isNotNull()
                )
            case _, RowCountBound(other="raw"):
                return rule.excess(n_staged, n_raw)
            case _:
                return rule.failures(tables[target], tables)

    results = (
        result(rule, count_failures(target, rule_index, rule)).withField(
            "target", F.lit(target)
        )
        for target, rules in suite.items()
        for rule_index, rule in enumerate(rules)
    )
    return staged_df.withColumn("occurrence", occurrence).agg(
        n_raw.alias("total_rows"),
        (n_raw - F.count("filename")).alias("duplicate_surplus"),
        n_staged.alias("staged_rows"),
        F.array(*results).alias("results"),
    )


def rule_report(metrics_df: DataFrame) -> DataFrame:
    """Convert the rule results from ``take`` to the report format of ``rules.evaluate``."""
    return with_status(
        metrics_df.select(F.inline_outer("results")).select(
            "target", "column_name", "rule", "failures"
        )
    )


def compute_daily_deltas(raw_df: DataFrame, suite: Suite) -> DataFrame:
    """Compute the change in cumulative metrics for each index date ``ds``. Only row-level rules are supported.

    Returns ``n_rows``, ``n_staged`` and ``failures``, an array of raw rule deltas followed by staging rule deltas.
    Failures of superseded staged rows are subtracted. Rows with a null or malformed date sort first, under ``''``.
    """
    failure_counts = _raw_failure_counts(suite)
    ds = F.col("index_file_date")
    latest_df = _get_latest_records(
        raw_df.withColumn("ds", F.when(is_digits(ds, 8), ds).otherwise("")),
        failure_counts,
        "ds",
    )
    violations = F.array(
        *(rule.is_broken().cast("tinyint") for rule in suite["staging"])
    ).cast("array<tinyint>")
    # Each filename has at most one row per day here, so window partition size is bounded by the number of days.
    history_window = Window.partitionBy("lead", "filename").orderBy("ds")
    current_violations = F.max(
        F.struct("loaded_at", "index_file_date", violations.alias("broken"))
    ).over(history_window)["broken"]
    transitions_df = latest_df.withColumn("now", current_violations).withColumn(
        "before", F.lag("now").over(history_window)
    )
    deltas = (
        F.sum(F.col("now")[i] - F.zeroifnull(F.col("before")[i]))
        for i in range(len(suite["staging"]))
    )
    return transitions_df.groupBy("ds").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_if(F.col("before").isNull()).alias("n_staged"),
        F.array(*map(F.sum, failure_counts), *deltas).alias("failures"),
    )


def _raw_failure_counts(suite: Suite) -> dict[str, Column]:
    indexed_rules = enumerate(suite.get("raw", ()))
    return {
        f"raw_{i}": F.count_if(rule.is_broken())
        for i, rule in indexed_rules
        if isinstance(rule, RowRule)
    }


def _get_latest_records(
    raw_df: DataFrame, failure_counts: Mapping[str, Column], *extra_keys: str
) -> DataFrame:
    grouped = raw_df.withColumn("lead", sort_prefix_hash("filename")).groupBy(
        "lead", "filename", *extra_keys
    )
    count_exprs = (
        expr.alias(name)
        for name, expr in {"n_rows": F.count("*"), **failure_counts}.items()
    )
    latest_df = grouped.agg(
        F.max(F.struct(*dedup_order_columns(raw_df.columns))).alias("winner"),
        *count_exprs,
    )
    return (
        latest_df.select("*", "winner.*")
        .withColumn("cik", F.col("cik").cast("string"))
        .drop("winner")
    )


def _sum_or_zero(column: str) -> Column:
    return F.zeroifnull(F.sum(column))
