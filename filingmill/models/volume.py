"""Forecast row counts per form type and index day.

Filing volume has weekly and quarterly seasonality. The forecast multiplies a form type's level by week-of-quarter and
weekday factors, fitted first across all filings and then per form type.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingmill.quality.monitors import daily_counts
from filingmill.storage.scratch import materialize

# Pseudo-counts added to both observed and expected rows, shrinking a factor towards 1 when data is sparse.
SHARED_PRIOR_ROWS = 30.0
FORM_PRIOR_ROWS = 10.0


def forecast(raw: DataFrame, test_from: date) -> DataFrame:
    """Fit on days before ``test_from`` and forecast the remaining loaded days for each form type seen in training.

    Returns ``predicted_rows`` alongside ``actual_rows`` and ``baseline_rows``, the unweighted mean over training days.
    """
    in_training = F.col("index_day") < F.lit(test_from)
    counts = materialize(daily_counts(raw.dropna(subset="form_type"), "form_type"))
    calendar = _fit_factors(
        _build_weighted_calendar(counts, in_training), [], SHARED_PRIOR_ROWS
    )

    # The calendar fits in one small array. Explode it per form type so that days without rows are zero-filled.
    calendar_array = calendar.drop("n_rows").agg(F.collect_list(F.struct("*"))).scalar()
    form_types = counts.filter(in_training).select("form_type").distinct()
    grid = (
        form_types.withColumn("days", calendar_array)
        .select("form_type", F.inline("days"))
        .join(counts, ["index_day", "form_type"], "left")
        .fillna(0, "n_rows")
        .withColumn(
            "baseline_rows",
            F.avg(F.when(in_training, F.col("n_rows"))).over(
                Window.partitionBy("form_type")
            ),
        )
    )
    fitted = _fit_factors(grid, ["form_type"], FORM_PRIOR_ROWS)
    return fitted.filter(~in_training).select(
        "index_day",
        "form_type",
        F.col("n_rows").alias("actual_rows"),
        "baseline_rows",
        _poisson_median(F.col("expected")).alias("predicted_rows"),
    )


def _build_weighted_calendar(counts: DataFrame, in_training: Column) -> DataFrame:
    """Return one row per loaded day with its seasonal features and training ``weight`` (null on test days).

    The weight clips each daily total to within a factor of two of the median, limiting the influence of a bad load.
    """
    day, n_rows = F.col("index_day"), F.col("n_rows")
    daily_totals = counts.groupBy(day).agg(F.sum(n_rows).alias("n_rows"))
    median_rows = daily_totals.filter(in_training).agg(F.median(n_rows)).scalar()
    return daily_totals.withColumns(
        {
            "week": F.floor(F.datediff(day, F.trunc(day, "quarter")) / 7),
            "weekday": F.weekday(day),
            "weight": F.when(
                in_training,
                F.least(F.greatest(n_rows, median_rows / 2), median_rows * 2) / n_rows,
            ),
            "expected": F.lit(1.0),
        }
    )


def _fit_factors(df: DataFrame, series_cols: list[str], prior_rows: float) -> DataFrame:
    """Scale ``expected`` towards each series' weighted training counts: overall, then per week, then per weekday."""
    weight = F.col("weight")
    expected = F.col("expected")
    for season_cols, prior in (
        ([], 0.0),
        (["week"], prior_rows),
        (["weekday"], prior_rows),
    ):
        window = Window.partitionBy(*series_cols, *season_cols)
        observed_total = F.sum(F.coalesce(weight * F.col("n_rows"), F.lit(0.0))).over(
            window
        )
        expected_total = F.sum(
            F.when(weight.isNotNull(), expected).otherwise(0.0)
        ).over(window)
        df = df.withColumn(
            "expected",
            expected * F.try_divide(observed_total + prior, expected_total + prior),
        )
    return df


def _poisson_median(mean: Column) -> Column:
    """Approximate the median of a Poisson distribution, the point forecast that minimises absolute error."""
    return F.floor(mean + 1 / 3).cast("double")
