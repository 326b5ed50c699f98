"""Tests that the models are accurate on held-out data and free of data leakage."""

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from filingmill.models import amendments, queries, sql, volume
from filingmill.plans.staging import get_valid_filings
from filingmill.sources.dataset import Dataset
from filingmill.storage.scratch import materialize
from tests.support import assert_matches_sql, connect_duckdb

TEST_START_DATE = date(2023, 10, 1)


def compute_error_ratio(forecast_df):
    abs_error_sums = (
        F.sum(F.abs(F.col(name) - F.col("actual_rows")))
        for name in ("predicted_rows", "baseline_rows")
    )
    return np.divide(*forecast_df.agg(*abs_error_sums).first())


@pytest.mark.parametrize(
    ("dataset", "ceiling"),
    [("sf0.001", 1.0), ("sf0.1", 0.7), ("awkward", 1.1), ("empty", None)],
)
def test_forecast_error_relative_to_mean_baseline_is_within_threshold(
    spark, datasets, dataset, ceiling
):
    forecast_df = queries.daily_volume_forecast(spark, datasets[dataset])
    assert_matches_sql(
        forecast_df.drop("predicted_rows"),
        sql.ACTUAL_AND_BASELINE_ROWS,
        datasets[dataset],
    )
    assert all(0 <= row.predicted_rows < np.inf for row in forecast_df.collect())
    assert ceiling is None or compute_error_ratio(forecast_df) <= ceiling


def test_forecast_is_robust_to_training_outlier(spark, datasets):
    raw_df = Dataset(spark, datasets["sf0.01"]).raw_filings
    outlier_df = raw_df.where("index_file_date = '20230607'").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(150)))
    )
    assert outlier_df.count() > raw_df.count() / 3
    assert (
        compute_error_ratio(
            volume.forecast(raw_df.union(outlier_df.drop("copy")), TEST_START_DATE)
        )
        < 0.7
    )


def test_forecast_ignores_test_period_row_counts(spark, datasets):
    raw_df = Dataset(spark, datasets["sf0.01"]).raw_filings
    doubled_df = raw_df.union(raw_df.where("index_file_date >= '20231001'"))
    expected, actual = (
        sorted(volume.forecast(df, TEST_START_DATE).drop("actual_rows").collect())
        for df in (raw_df, doubled_df)
    )
    assert expected == actual


@pytest.mark.parametrize("dataset", ["sf0.01", "awkward", "empty"])
def test_amendment_risk_ranks_held_out_filings(spark, datasets, dataset):
    scored_df = queries.amendment_risk(spark, datasets[dataset])
    assert_matches_sql(
        scored_df.drop("risk"), sql.AMENDMENT_OUTCOMES, datasets[dataset]
    )
    rows = scored_df.collect()
    assert all(0 <= row.risk <= 1 for row in rows)
    if dataset == "sf0.01":
        positive_scores, negative_scores = (
            np.array([row.risk for row in rows if row.amended == label])
            for label in (True, False)
        )
        roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
        assert roc_auc >= 0.78


def test_amendment_risk_has_no_leakage_from_future_filings(spark, datasets, warehouse):
    cutoff_date = date(2023, 10, 3)

    def fit_and_score(filings_df):
        examples_df = materialize(amendments.build_examples(filings_df))
        model = amendments.AmendmentModel(warehouse).fit(examples_df, date(2023, 8, 31))
        return {
            row.filename: row.risk
            for row in model.score(
                filings_df, examples_df, TEST_START_DATE, cutoff_date
            ).collect()
        }

    filings_df = materialize(
        get_valid_filings(Dataset(spark, datasets["sf0.01"]).raw_filings)
    )
    full_data_scores = fit_and_score(filings_df)
    assert len(full_data_scores) > 50
    assert fit_and_score(
        filings_df.where(F.col("day") <= F.lit(cutoff_date))
    ) == pytest.approx(full_data_scores, rel=1e-6)
