"""Predict the probability that a subscriber is inactive from their subscription terms and age.

The model is additive in log-odds: an intercept, an effect for each combination of plan, term and
payment method, and an effect for birth decade. Effects with few observations are shrunk towards
zero, and unseen values have no effect. Training scans the input once, then uses aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    floor,
    lit,
    log,
    struct,
    substring,
    to_json,
    when,
    year,
    zeroifnull,
)

from weirhouse.analytics.subscriptions import SUBSCRIPTION_DIMENSIONS
from weirhouse.operators.joins import lookup_join, union_all
from weirhouse.schemas import ACTIVE, INACTIVE
from weirhouse.session import checkpoint
from weirhouse.sources.datasets import read_table
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse

# Users whose uid ends in one of these suffixes are held out of training for model evaluation.
HOLDOUT_SUFFIXES = ("0", "1", "2")

# Smoothing prior: each effect is estimated with this many pseudo-observations of zero effect.
_PRIOR_ROWS = 20


def is_inactive() -> Column:
    """Return the training label, which is null if the status is neither active nor inactive."""
    status = col("subscription.status")
    return when(status == INACTIVE, True).when(status == ACTIVE, False)


def is_held_out() -> Column:
    """Check whether a user is in the holdout set. All of a user's rows fall in the same split."""
    return substring("uid", -1, 1).isin(*HOLDOUT_SUFFIXES)


def _build_features() -> dict[str, Column]:
    return {
        "terms": to_json(
            struct(*(f"subscription.{name}" for name in SUBSCRIPTION_DIMENSIONS))
        ),
        "birth_decade": (floor(year("date_of_birth") / 10) * 10).cast("string"),
    }


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def train_inactivity(users: DataFrame, model_table: Table) -> Table:
    """Fit the model on labelled ``users`` and save it as ``(feature, value, log_odds)`` rows."""
    counts = checkpoint(
        users.where(is_inactive().isNotNull())
        .groupBy(*(feature.alias(name) for name, feature in _build_features().items()))
        .agg(count("*").alias("rows"), count_if(is_inactive()).alias("inactive"))
    )
    row_count, inactive_count = (
        zeroifnull(F.sum(name)) for name in ("rows", "inactive")
    )
    overall = counts.agg(((inactive_count + 1) / (row_count + 2)).alias("chance"))
    base_rate = lit(overall.first()["chance"])
    probability = col("chance")
    term_rates = counts.groupBy("terms").agg(
        ((inactive_count + _PRIOR_ROWS * base_rate) / (row_count + _PRIOR_ROWS)).alias(
            "chance"
        )
    )
    # Estimate birth decade effects with one Newton step on the residuals of the terms-only model.
    residual = inactive_count - F.sum(col("rows") * probability)
    hessian = F.sum(col("rows") * probability * (1 - probability)) + _PRIOR_ROWS / 4
    by_decade = lookup_join(counts, term_rates, ["terms"]).groupBy(
        col("birth_decade").alias("value")
    )
    effects = {
        "base": overall.select(_log_odds(probability).alias("log_odds")),
        "terms": term_rates.select(
            col("terms").alias("value"),
            (_log_odds(probability) - _log_odds(base_rate)).alias("log_odds"),
        ),
        "birth_decade": by_decade.agg((residual / hessian).alias("log_odds")),
    }
    named_effects = (
        effect.withColumn("feature", lit(name)) for name, effect in effects.items()
    )
    return model_table.replace(
        union_all(*named_effects).select("feature", "value", "log_odds")
    )


def score_inactivity(users: DataFrame, model_table: Table) -> DataFrame:
    """Score ``users`` with the stored model, adding ``p_inactive``."""
    effects = model_table.read()
    total_log_odds = effects.where(col("feature") == "base").select("log_odds").scalar()
    scored = users.withColumns(_build_features())
    for name in _build_features():
        effect = effects.where(col("feature") == name).select(
            col("value").alias(name), col("log_odds").alias(f"{name}_effect")
        )
        scored = lookup_join(scored, effect, [name])
        total_log_odds += zeroifnull(f"{name}_effect")
    return scored.select(
        *users.columns, (1 / (1 + exp(-total_log_odds))).alias("p_inactive")
    )


def subscription_status_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``user_records`` outside the holdout set, then score every record with a uid."""
    users = read_table(spark, data_dir, "user_records").where(col("uid").isNotNull())
    model_table = Warehouse.scratch(spark).marts.table("inactivity_model")
    train_inactivity(users.where(~is_held_out()), model_table)
    return score_inactivity(users, model_table).select(
        "uid",
        is_inactive().alias("inactive"),
        is_held_out().alias("held_out"),
        "p_inactive",
    )
