"""Predict the probability that a filing is amended within 30 days.

``filings`` is the output of ``staging.get_valid_filings``. Filings with the same filer, form type and day share their
features and label, so they are aggregated into one weighted example. A high-volume filer therefore contributes at
most one example per form type and day.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from filingmill.functions.filings import base_form, is_amendment
from filingmill.operators.joins import lookup_join
from filingmill.sources.frames import local_frame
from filingmill.sources.warehouse import Warehouse
from filingmill.storage.scratch import materialize

HORIZON_DAYS = 30
# Pseudo-count that smooths each form type's amendment rate towards the overall rate.
FORM_PRIOR_FILINGS = 20.0

# Log counts of the filer's originals and amendments to date: per form type (all-time and recent) and across all forms.
HISTORY_FEATURES = (
    "form_originals",
    "form_amendments",
    "recent_originals",
    "recent_amendments",
    "filer_originals",
    "filer_amendments",
)
FEATURES = ("form_log_odds", *HISTORY_FEATURES)


def build_examples(filings: DataFrame) -> DataFrame:
    """Build history features and the ``amended`` label per ``cik``, ``form_type`` and ``day`` with original filings."""
    amendment_flag = is_amendment(F.col("form_type"))
    daily_counts = filings.groupBy(
        "cik", base_form(F.col("form_type")).alias("base"), "day"
    ).agg(
        F.count_if(~amendment_flag).alias("originals"),
        F.count_if(amendment_flag).alias("amendments"),
    )

    def build_day_window(partition_cols: list[str], start: int, end: int) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy("day_no")
            .rangeBetween(start, end)
        )

    lookback_windows = {
        "filer": build_day_window(["cik"], Window.unboundedPreceding, 0),
        "form": build_day_window(["cik", "base"], Window.unboundedPreceding, 0),
        "recent": build_day_window(["cik", "base"], -HORIZON_DAYS, 0),
    }
    history_features = [
        F.log1p(F.sum(count_col).over(window)).alias(f"{scope}_{count_col}")
        for scope, window in lookback_windows.items()
        for count_col in ("originals", "amendments")
    ]
    is_amended = (
        F.coalesce(
            F.sum("amendments").over(
                build_day_window(["cik", "base"], 1, HORIZON_DAYS)
            ),
            F.lit(0),
        )
        > 0
    )
    examples = daily_counts.withColumn("day_no", F.unix_date("day")).select(
        "cik",
        F.col("base").alias("form_type"),
        "day",
        "originals",
        *history_features,
        is_amended.alias("amended"),
    )
    return examples.filter(F.col("originals") > 0)


class AmendmentModel:
    """A persisted logistic regression on the form type's amendment rate and the filer's filing history."""

    def __init__(self, warehouse: Warehouse):
        self.form_rates = warehouse.snapshot_table(
            "models/amendment_forms", "form_type string, form_log_odds double"
        )
        self.weights = warehouse.snapshot_table(
            "models/amendment_weights", "intercept double, weights array<double>"
        )

    def fit(self, examples: DataFrame, train_until: date) -> "AmendmentModel":
        """Fit the model on examples up to and including ``train_until`` and persist it.

        Labels look 30 days ahead, so scores are only free of label leakage from 30 days after ``train_until`` onwards.
        """
        train_df = examples.filter(F.col("day") <= F.lit(train_until))
        amended_sum = F.zeroifnull(F.sum(F.when(F.col("amended"), F.col("originals"))))
        unamended_sum = F.zeroifnull(F.sum("originals")) - amended_sum
        n_amended, n_unamended = train_df.agg(amended_sum, unamended_sum).first()
        base_rate = (n_amended + 1) / (n_amended + n_unamended + 2)
        overall_log_odds = math.log(base_rate / (1 - base_rate))
        odds = (amended_sum + FORM_PRIOR_FILINGS * base_rate) / (
            unamended_sum + FORM_PRIOR_FILINGS * (1 - base_rate)
        )
        form_log_odds = (F.log(odds) - overall_log_odds).alias("form_log_odds")
        self.form_rates.replace(train_df.groupBy("form_type").agg(form_log_odds))

        if n_amended and n_unamended:
            parameters = _fit_regression(self._with_form_rate(train_df))
        else:
            parameters = overall_log_odds, [0.0] * len(FEATURES)
        self.weights.replace(
            local_frame(examples.sparkSession, [parameters], self.weights.schema)
        )
        return self

    def score(
        self, filings: DataFrame, examples: DataFrame, start_date: date, end_date: date
    ) -> DataFrame:
        """Return predicted ``risk`` and observed ``amended`` for each original filing in the inclusive date range."""
        intercept, weights = self.weights.read().first()
        log_odds = sum(
            (
                F.col(name) * weight
                for name, weight in zip(FEATURES, weights, strict=True)
            ),
            F.lit(intercept),
        )
        in_period = F.col("day").between(start_date, end_date)
        join_keys = ["cik", "form_type", "day"]
        risks = self._with_form_rate(examples.filter(in_period))
        risks = materialize(
            risks.select(
                *join_keys, "amended", (1 / (1 + F.exp(-log_odds))).alias("risk")
            )
        )
        scored = lookup_join(filings.filter(in_period), risks, join_keys)
        return scored.select(
            "filename",
            "cik",
            "form_type",
            F.col("day").alias("filed_on"),
            "amended",
            "risk",
        )

    def _with_form_rate(self, examples: DataFrame) -> DataFrame:
        return lookup_join(
            examples, self.form_rates.read(), ["form_type"], "left"
        ).fillna(0.0, "form_log_odds")


def _fit_regression(train_df: DataFrame) -> tuple[float, list[float]]:
    features_df = train_df.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("amended").cast("double"),
        "originals",
    )
    model = LogisticRegression(
        labelCol="amended", weightCol="originals", regParam=1e-3, maxIter=25
    ).fit(features_df)
    return model.intercept, model.coefficients.toArray().tolist()
