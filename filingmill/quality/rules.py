"""Declarative data quality rules. All row rules for a table are evaluated in a single pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmill.functions.text import is_blank

REPORT_SCHEMA = (
    "target string, column_name string, rule string, failures bigint, status string"
)


class Rule(Protocol):
    """A data quality check that counts failures in a table."""

    column: str
    name: str

    def failures(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> Column:
        """Return the failure count as an aggregate over ``df``; ``tables`` holds all tables in the suite."""


@dataclass(frozen=True, eq=False)
class RowRule:
    """A ``condition`` that every row in ``scope`` (all rows by default) must meet. Both take a Column or SQL string.

    A condition that evaluates to null is not a violation; use ``not_null`` to check for nulls.
    """

    column: str
    name: str
    condition: Column | str
    scope: Column | str = "true"

    def is_broken(self) -> Column:
        """Return a non-null boolean column that is true for rows violating the rule."""
        scope, condition = (
            F.expr(expr) if isinstance(expr, str) else expr
            for expr in (self.scope, self.condition)
        )
        return F.coalesce(scope & ~condition, F.lit(False))

    def failures(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> Column:
        return F.count_if(self.is_broken())


@dataclass(frozen=True)
class Unique:
    """A uniqueness constraint. Each duplicated non-null value is one failure, regardless of its row count."""

    column: str
    name: str = "unique"

    def failures(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> Column:
        counts = df.groupBy(F.col(self.column).alias("value")).count()
        return counts.filter(F.col("count") > 1).agg(F.count("value")).scalar()


@dataclass(frozen=True)
class RowCountBound:
    """Require no more rows than the ``other`` table, or fewer if ``strict``. Each excess row is one failure."""

    other: str
    strict: bool = False
    column: str = "*"
    name: str = "row_count"

    def failures(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> Column:
        return self.excess(F.count("*"), tables[self.other].agg(F.count("*")).scalar())

    def excess(self, n_rows: Column, n_other_rows: Column) -> Column:
        """Return the number of rows over the bound, given both row counts."""
        return F.greatest(n_rows - n_other_rows + int(self.strict), F.lit(0))


def not_null(column: str) -> RowRule:
    """Build a rule that fails on null values."""
    return RowRule(column, "not_null", F.col(column).isNotNull())


def not_empty(column: str) -> RowRule:
    """Build a rule that fails on values that are empty or contain only spaces."""
    return RowRule(column, "not_empty", ~is_blank(F.col(column)))


def broken_rules(rules: Sequence[RowRule]) -> Column:
    """Return a row's violations as sorted, comma-separated ``COLUMN:RULE`` labels, or ``''`` for a valid row."""
    labelled_rules = sorted(
        ((f"{rule.column}:{rule.name}", rule) for rule in rules),
        key=lambda pair: pair[0],
    )
    return F.concat_ws(
        ",", *(F.when(rule.is_broken(), label) for label, rule in labelled_rules)
    )


def evaluate(
    tables: Mapping[str, DataFrame], suite: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Report the failure count of every rule in ``suite``, which maps table names to their rules.

    Failing rules do not raise. Pass the report to ``gates.enforce`` to raise on failure.
    """
    reports = [
        _results(tables[target], rules, tables).select(
            F.lit(target).alias("target"), "*"
        )
        for target, rules in suite.items()
        if rules
    ]
    if not reports:
        raise ValueError("The suite has no rules")
    return with_status(reduce(DataFrame.unionByName, reports))


def result(rule: Rule, failures: Column) -> Column:
    """Build the report row for a rule as a struct."""
    return F.struct(
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.name).alias("rule"),
        failures.alias("failures"),
    )


def with_status(report: DataFrame) -> DataFrame:
    """Add a ``status`` column: ``fail`` if the rule has any failures, otherwise ``pass``."""
    return report.withColumn(
        "status", F.when(F.col("failures") > 0, "fail").otherwise("pass")
    )


def count_failures_by(
    df: DataFrame, group_col: str, rules: Sequence[RowRule]
) -> DataFrame:
    """Count ``failures`` per group and rule, alongside the group's ``n_rows``. Passing rules are omitted."""
    results = F.array(*(result(rule, F.count_if(rule.is_broken())) for rule in rules))
    counts = df.groupBy(group_col).agg(
        results.alias("results"), F.count("*").alias("n_rows")
    )
    return counts.select(group_col, F.inline("results"), "n_rows").filter(
        F.col("failures") > 0
    )


def _results(
    df: DataFrame, rules: Sequence[Rule], tables: Mapping[str, DataFrame]
) -> DataFrame:
    results = F.array(*(result(rule, rule.failures(df, tables)) for rule in rules))
    return df.groupBy().agg(results.alias("results")).select(F.inline_outer("results"))
