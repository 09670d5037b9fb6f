"""Tests for the ML models on held-out data and degenerate training sets."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.making import to_multiset, make_df, user
from weirhouse.analytics.charts import ENTRY
from weirhouse.analytics.geography import valid_points
from weirhouse.functions.nested import flatten_structs
from weirhouse.learning import forecast, inactivity, regions
from weirhouse.schemas import SOURCE_USER_SCHEMA
from weirhouse.sources.datasets import read_table

POINT = "lat double, lng double"


@pytest.fixture
def data_dir(datasets):
    return str(datasets / "sf0.1")


def test_geo_clusters_converge_and_beat_grid_baseline(spark, any_data):
    clusters_df = regions.user_geo_clusters(spark, any_data)
    points_df = valid_points(read_table(spark, any_data, "user_records")).distinct()
    assert to_multiset(clusters_df, "uid", "lat", "lng") == to_multiset(points_df)

    clusters_pdf = clusters_df.toPandas()
    coords = clusters_pdf[["lat", "lng"]]
    centroids = (
        clusters_pdf.groupby("region_no")[["centre_lat", "centre_lng"]]
        .first()
        .to_numpy()
    )
    squared_distances = ((coords.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 8
    assert (squared_distances.argmin(axis=1) == clusters_pdf.region_no).all()
    assert (
        np.linalg.norm(
            coords.groupby(clusters_pdf.region_no).mean() - centroids, axis=1
        ).max()
        <= 0.1
    )
    grid_cells = [clusters_pdf.lat >= 35, np.minimum((clusters_pdf.lng + 130) // 15, 3)]
    grid_sse = (
        ((coords - coords.groupby(grid_cells).transform("mean")) ** 2).sum().sum()
    )
    assert squared_distances.min(axis=1).sum() <= grid_sse


@pytest.mark.parametrize("locations", [1, 3, 8, 20])
def test_nearby_points_get_one_cluster_per_location_up_to_k(spark, locations):
    points_df = make_df(
        spark, POINT, [(20.1 + n / 1000, -70.1) for n in range(locations)] * 3
    )
    centroids = regions.fit_centroids(points_df)
    cluster_sizes = to_multiset(regions.with_region(points_df, centroids), "region_no")
    assert len(centroids) == len(cluster_sizes) == min(locations, 8)


def test_new_users_are_assigned_to_nearest_stored_centroid(spark, warehouse):
    points_df = make_df(spark, POINT, [(21.0, -129.0), (49.0, -71.0)])
    model = regions.train_regions(points_df, warehouse.marts.table("centres"))
    assigned_df = regions.assign_regions(make_df(spark, POINT, [(45.0, -80.0)]), model)
    assert to_multiset(assigned_df, "centre_lat", "centre_lng") == {(49.0, -71.0): 1}


def test_inactivity_model_beats_group_mean_baseline_on_held_out_users(spark, data_dir):
    scores_pdf = inactivity.subscription_status_model(spark, data_dir).toPandas()
    assert scores_pdf.p_inactive.between(0, 1).all()
    test_pdf = scores_pdf[scores_pdf.held_out & scores_pdf.inactive.notna()]
    brier_score = ((test_pdf.p_inactive - test_pdf.inactive.astype(float)) ** 2).mean()

    users_pdf = (
        flatten_structs(read_table(spark, data_dir, "user_records"))
        .dropna(subset="uid")
        .toPandas()
    )
    assert len(scores_pdf) == len(users_pdf)
    labels = users_pdf.status.map({"Inactive": 1.0, "Active": 0.0})
    is_held_out = users_pdf.uid.str[-1:].isin(list("012"))
    group_keys = [
        users_pdf[name].fillna("?") for name in ("plan", "term", "payment_method")
    ]
    train_labels = labels.mask(is_held_out)
    baseline_scores = (
        train_labels.groupby(group_keys).transform("mean").fillna(train_labels.mean())
    )
    assert len(test_pdf) >= 1000
    assert brier_score < ((baseline_scores - labels)[is_held_out] ** 2).mean()


def test_every_row_with_uid_is_scored_and_labelled(spark, any_data):
    users_df = read_table(spark, any_data, "user_records").dropna(subset="uid")
    expected = [
        (
            uid,
            {"Inactive": True, "Active": False}.get(status),
            uid.endswith(("0", "1", "2")),
        )
        for uid, status in users_df.select("uid", "subscription.status").collect()
    ]
    scores = inactivity.subscription_status_model(spark, any_data).collect()
    assert to_multiset([row[:-1] for row in scores]) == to_multiset(expected)
    assert all(0 < row.p_inactive < 1 for row in scores)


def test_held_out_labels_do_not_affect_scores(spark, datasets, tmp_path):
    data_dir = str(datasets / "sf0.01")
    status = when(inactivity.is_held_out(), "Inactive").otherwise(
        col("subscription.status")
    )
    read_table(spark, data_dir, "user_records").withColumn(
        "subscription", col("subscription").withField("status", status)
    ).write.parquet(str(tmp_path / "user_records.parquet"))
    scores_before, scores_after = (
        to_multiset(
            inactivity.subscription_status_model(spark, input_dir),
            "uid",
            F.round("p_inactive", 9),
        )
        for input_dir in (data_dir, str(tmp_path))
    )
    assert scores_before == scores_after


def test_model_trained_without_labels_predicts_constant_score(spark, warehouse):
    users_df = make_df(
        spark,
        SOURCE_USER_SCHEMA,
        [user("a"), user("b", subscription={"plan": "Unheard of"})],
    )
    model = inactivity.train_inactivity(users_df, warehouse.marts.table("model"))
    assert to_multiset(inactivity.score_inactivity(users_df, model), "p_inactive") == {
        (0.5,): 2
    }


def test_forecast_beats_previous_day_baseline(spark, data_dir):
    forecast_pdf = forecast.chart_points_forecast(spark, data_dir).toPandas()

    def compute_log_mae(predicted):
        return (np.log1p(predicted) - np.log1p(forecast_pdf.actual_pts)).abs().mean()

    assert len(forecast_pdf) >= 1000 and forecast_pdf.chart_date.nunique() == 7
    assert (
        np.isfinite(forecast_pdf.predicted_pts).all()
        and (forecast_pdf.predicted_pts >= 0).all()
    )
    assert compute_log_mae(forecast_pdf.predicted_pts) < 0.8 * compute_log_mae(
        forecast_pdf.previous_pts
    )


def test_forecast_covers_all_final_week_entries_with_previous_day_points(
    spark, any_data
):
    points_by_entry = {}
    chart_df = read_table(spark, any_data, "chart_rows").select(*ENTRY, "pts").dropna()
    for chart, day, song, pts in chart_df.collect():
        if pts >= points_by_entry.get((chart, day, song), 1):
            points_by_entry[chart, day, song] = pts
    last_day = max(day for _, day, _ in points_by_entry)
    expected = [
        (chart, day, song, previous_pts, pts)
        for (chart, day, song), pts in points_by_entry.items()
        if (last_day - day).days < 7
        and (previous_pts := points_by_entry.get((chart, day - timedelta(1), song)))
    ]
    predictions = forecast.chart_points_forecast(spark, any_data).collect()
    assert to_multiset([row[:-1] for row in predictions]) == to_multiset(expected)
    assert all(0 <= row.predicted_pts < np.inf for row in predictions)


def test_forecast_does_not_leak_same_day_or_future_data(spark, datasets, warehouse):
    chart_df = read_table(spark, str(datasets / "sf0.01"), "chart_rows")
    forecast_date = date(2025, 3, 27)
    factor = when(col("chart_date") >= lit(forecast_date), 3).otherwise(1)
    perturbed_df = chart_df.withColumns(
        {name: col(name) * factor for name in ("pts", "days_listed")}
    )

    def get_predictions(df):
        backtest_df = forecast.backtest(df, warehouse.marts.table("model"))
        predictions_df = backtest_df.where(col("chart_date") == lit(forecast_date))
        return to_multiset(
            predictions_df, "artist_and_title", F.round("predicted_pts", 3)
        )

    assert get_predictions(chart_df) == get_predictions(perturbed_df) != {}
