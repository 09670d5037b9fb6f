"""Reports on daily song charts.

An *entry* is one song on one chart on one day. Source rows can contain duplicates and corrections,
so every report first aggregates them to the entry grain. This limits each song to one row per
chart and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    desc,
    equal_null,
    expr,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from weirhouse.functions.times import week_start
from weirhouse.operators.comovement import compare_columns
from weirhouse.operators.joins import lookup_join
from weirhouse.operators.ranking import rank_descending, top_per_group
from weirhouse.schemas import MARKET_FIELDS, MARKETS
from weirhouse.session import checkpoint
from weirhouse.sources.datasets import read_table
from weirhouse.sources.tables import Table
from weirhouse.sources.warehouse import Warehouse

SONG = "artist_and_title"
EDITION = ("chart_name", "chart_date")
ENTRY = (*EDITION, SONG)

_ARTIST_SEPARATOR = " - "


def aggregate_entries(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Group by entry and compute ``aggregates``, ignoring rows with a null song."""
    return df.where(col(SONG).isNotNull()).groupBy(*ENTRY).agg(*aggregates)


def previous_day_value(value: Column) -> Column:
    """Return ``value`` for the same chart and song on the previous calendar day, or null."""
    song_window = Window.partitionBy("chart_name", SONG).orderBy("chart_date")
    is_consecutive_day = (
        datediff("chart_date", lag("chart_date").over(song_window)) == 1
    )
    return when(is_consecutive_day, lag(value).over(song_window))


def _pivot_market_positions(df: DataFrame) -> DataFrame:
    """Return each entry's best position in each market, with one column per market code."""
    best_positions = [
        expr(
            f"min(if({field.column} >= 1, {field.column}, NULL)) AS `{field.wire_name}`"
        )
        for field in MARKET_FIELDS
    ]
    return aggregate_entries(df, *best_positions)


def store_market_positions(df: DataFrame, table: Table) -> Table:
    """Overwrite the fact table with one row per entry and charted market, partitioned by date."""
    # Range partitioning keeps the file count per date low while splitting large dates across tasks.
    # Shuffle before the unpivot multiplies the rows.
    wide_df = _pivot_market_positions(df).repartitionByRange(*ENTRY)
    positions = wide_df.unpivot(ENTRY, MARKETS, "market", "market_pos").dropna(
        subset="market_pos"
    )
    return table.replace(positions, partition_by=["chart_date"])


def market_similarity(df: DataFrame) -> DataFrame:
    """Compute the entry overlap and position correlation for each pair of markets."""
    market_pairs = compare_columns(_pivot_market_positions(df).select(*sorted(MARKETS)))
    return market_pairs.select(
        col("column_a").alias("market_a"),
        col("column_b").alias("market_b"),
        col("both").alias("shared_entries"),
        try_divide("both", "either").alias("overlap_share"),
        "correlation",
    )


def artist_leaderboard(df: DataFrame) -> DataFrame:
    """Rank artists by total points across all charts. Ties share a rank."""
    artist = trim(substring_index(SONG, _ARTIST_SEPARATOR, 1))
    with_artist_df = df.where(col(SONG).contains(_ARTIST_SEPARATOR) & (artist != ""))
    artist_totals = (
        aggregate_entries(
            with_artist_df, F.min("pos").alias("pos"), F.max("pts").alias("pts")
        )
        .groupBy(artist.alias("artist"))
        .agg(
            count_distinct(SONG).alias("songs"),
            count("*").alias("entries"),
            F.min("pos").alias("best_pos"),
            zeroifnull(F.sum("pts")).alias("points"),
        )
    )
    return rank_descending(checkpoint(artist_totals), "points", "artist_rank")


def weekly_top(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` songs by points per chart and week.

    Weeks start on Monday. Ties are broken by artist and title.
    """
    weekly_totals = (
        aggregate_entries(df.where(col("pts").isNotNull()), F.max("pts").alias("pts"))
        .groupBy("chart_name", week_start(col("chart_date")).alias("week_start"), SONG)
        .agg(
            F.sum("pts").alias("week_points"),
            count("*").cast("int").alias("days_charted"),
        )
    )
    order_by = desc("week_points"), asc(SONG)
    ranked_df = top_per_group(
        weekly_totals, ["chart_name", "week_start"], order_by, top_n, "week_pos"
    )
    return ranked_df.select(
        "chart_name", "week_start", "week_pos", SONG, "week_points", "days_charted"
    )


def find_movement_mismatches(df: DataFrame) -> DataFrame:
    """Return entries whose reported movement differs from the day-over-day position change."""
    best_row = F.min(struct("pos", isnull("pos_change"), "pos_change"))
    entries = aggregate_entries(
        df.where(col("pos").isNotNull()),
        best_row["pos"].alias("pos"),
        best_row["pos_change"].alias("reported_change"),
    )
    positions_gained = col("previous_pos").cast("long") - col("pos")
    expected_change = (
        when(positions_gained == 0, "=")
        .when(positions_gained > 0, concat(lit("+"), positions_gained.cast("string")))
        .otherwise(positions_gained.cast("string"))
    )
    return (
        entries.withColumn("previous_pos", previous_day_value(col("pos")))
        .dropna(subset="previous_pos")
        .select(
            *ENTRY,
            "pos",
            "previous_pos",
            expected_change.alias("expected_change"),
            "reported_change",
        )
        .where(~equal_null("expected_change", "reported_change"))
    )


def find_chart_streaks(df: DataFrame) -> DataFrame:
    """Find each song's streaks of consecutive chart editions.

    A day with no edition does not break a streak.
    """
    edition_window = Window.partitionBy("chart_name").orderBy(desc("chart_date"))
    editions_ago = row_number().over(edition_window) - 1
    editions = df.select(*EDITION).distinct().withColumn("editions_ago", editions_ago)
    entries = lookup_join(
        aggregate_entries(df, F.min("pos").alias("pos")), editions, EDITION
    )
    song_window = Window.partitionBy("chart_name", SONG)
    # Gaps and islands: within a streak, editions_ago decreases as the row number increases,
    # so their sum is constant and identifies the streak.
    streak_id = col("editions_ago") + row_number().over(
        song_window.orderBy("chart_date")
    )
    measures = {
        "first_date": F.min("chart_date"),
        "last_date": F.max("chart_date"),
        "editions": count("*").cast("int"),
        "best_pos": F.min("pos"),
        "still_listed": F.min("editions_ago") == 0,
    }
    streaks = (
        entries.withColumn("run", streak_id)
        .groupBy("chart_name", SONG, "run")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    streak_number = row_number().over(song_window.orderBy("first_date")).alias("run_no")
    return streaks.select("chart_name", SONG, streak_number, *measures)


def chart_market_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the market positions in ``chart_rows`` as a long-format fact table."""
    table = Warehouse.scratch(spark).marts.table("fct_market_positions")
    positions = store_market_positions(
        read_table(spark, data_dir, "chart_rows"), table
    ).read()
    return positions.select(*ENTRY, "market", "market_pos")


def chart_market_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise market similarity from ``chart_rows``."""
    return market_similarity(read_table(spark, data_dir, "chart_rows"))


def chart_artist_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the artists in ``chart_rows`` by total points."""
    return artist_leaderboard(read_table(spark, data_dir, "chart_rows"))


def chart_weekly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top ten songs for each chart in ``chart_rows``."""
    return weekly_top(read_table(spark, data_dir, "chart_rows"))


def chart_movement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incorrectly reported position changes in ``chart_rows``."""
    return find_movement_mismatches(read_table(spark, data_dir, "chart_rows"))


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaks and re-entries of each song in ``chart_rows``."""
    return find_chart_streaks(read_table(spark, data_dir, "chart_rows"))
