"""One-day-ahead forecasts of a song's chart points.

A ridge regression predicts the change in log points from the weekday, the song's age and its last
two changes. All features are calendar-based or lagged from earlier days.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    when,
    zeroifnull,
)

from weirhouse.analytics.charts import (
    ENTRY,
    SONG,
    previous_day_value,
    aggregate_entries,
)
from weirhouse.operators.constants import create_local_dataframe
from weirhouse.session import checkpoint
from weirhouse.sources.datasets import read_table
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse

TEST_DAYS = 7

_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
_RIDGE_PENALTY = 1e-4

# Clip changes in log points to this magnitude so that a few bad rows cannot dominate the fit.
_MAX_CHANGE = 1.0


def _clip_change(change: Column) -> Column:
    exceeds_limit = F.abs(change) > _MAX_CHANGE
    return when(exceeds_limit, signum(change) * _MAX_CHANGE).otherwise(change)


def _filter_rows_with_points(chart_rows: DataFrame) -> DataFrame:
    return chart_rows.where(col(SONG).isNotNull() & (col("pts") >= 1))


def build_examples(chart_rows: DataFrame) -> DataFrame:
    """Build labelled examples with lag features for entries that also charted the previous day."""
    entries = aggregate_entries(
        _filter_rows_with_points(chart_rows),
        F.max("pts").alias("actual_pts"),
        F.max("days_listed").alias("days_listed"),
    )
    return (
        entries.withColumn("previous_pts", previous_day_value(col("actual_pts")))
        .withColumn("previous_age", previous_day_value(col("days_listed")))
        .withColumn("change", _clip_change(log1p("actual_pts") - log1p("previous_pts")))
        .withColumn("last_change", previous_day_value(col("change")))
        .withColumn("change_before_last", previous_day_value(col("last_change")))
        .drop("days_listed")
        .dropna(subset="previous_pts")
    )


def _build_features() -> dict[str, Column]:
    age = when(col("previous_age") >= 1, col("previous_age"))
    weekday = F.weekday("chart_date")
    features = {
        **{name: weekday == index for index, name in enumerate(_WEEKDAYS)},
        "age_unknown": age.isNull(),
        "inverse_age": 1 / age,
        "inverse_root_age": 1 / sqrt(age),
        "log_age": log(age),
        "last_change": col("last_change"),
        "change_before_last": col("change_before_last"),
    }
    return {
        name: zeroifnull(feature.cast("double")) for name, feature in features.items()
    }


def train_forecast(examples: DataFrame, model_table: Table) -> Table:
    """Fit the model on ``build_examples`` output and save it as ``(feature, weight)`` rows.

    If the label has no variance, no weights are stored and the model predicts no change.
    """
    features = _build_features()
    weights = []
    if examples.agg(F.min("change") < F.max("change")).first()[0]:
        feature_vector = array_to_vector(array(*features.values())).alias("features")
        regression = LinearRegression(
            labelCol="change",
            fitIntercept=False,
            regParam=_RIDGE_PENALTY,
            solver="normal",
        )
        model = regression.fit(examples.select("change", feature_vector))
        weights = list(zip(features, model.coefficients.toArray().tolist()))
    return model_table.replace(
        create_local_dataframe(
            model_table.spark, weights, "feature string, weight double"
        )
    )


def forecast(examples: DataFrame, model_table: Table) -> DataFrame:
    """Score ``build_examples`` output with the stored model, adding ``predicted_pts``."""
    features = _build_features()
    change = sum(
        (features[name] * weight for name, weight in model_table.read().collect()),
        lit(0.0),
    )
    points = expm1(log1p("previous_pts") + _clip_change(col("predicted_change")))
    predictions = examples.withColumn("predicted_change", change)
    return predictions.withColumn("predicted_pts", greatest(points, lit(0.0)))


def backtest(
    chart_rows: DataFrame, model_table: Table, test_days: int = TEST_DAYS
) -> DataFrame:
    """Forecast the last ``test_days`` days of the data with a model trained on earlier dates."""
    last_day = _filter_rows_with_points(chart_rows).agg(F.max("chart_date")).first()[0]
    in_test_period = datediff(lit(last_day), "chart_date") < test_days
    examples = checkpoint(build_examples(chart_rows))
    train_forecast(examples.where(~in_test_period), model_table)
    predictions = forecast(examples.where(in_test_period), model_table)
    return predictions.select(*ENTRY, "previous_pts", "actual_pts", "predicted_pts")


def chart_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week of ``chart_rows`` with a stored model trained on earlier weeks."""
    model_table = Warehouse.scratch(spark).marts.table("points_forecast_model")
    return backtest(read_table(spark, data_dir, "chart_rows"), model_table)
