"""User demographics by job title, age and gender. All transformations take nested user records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, desc, when

from weirhouse.functions.text import title_case
from weirhouse.functions.times import REPORT_DAY, age
from weirhouse.operators.ranking import top_per_group
from weirhouse.sources.datasets import read_table

_BAND_YEARS = 10
_OLDEST_BAND = 100


def titles_in_title_case(users: DataFrame) -> DataFrame:
    """Return each distinct job title with its title-cased form and row count."""
    title_counts = users.select("employment.title").dropna().groupBy("title").count()
    title_cased = title_case(col("title")).alias("titled")
    return title_counts.select("title", title_cased, col("count").alias("row_count"))


def top_titles(users: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` job titles per country by distinct users, breaking ties by title."""
    user_titles = users.select("address.country", "employment.title", "uid").dropna()
    title_counts = user_titles.groupBy("country", "title").agg(
        count_distinct("uid").alias("user_count")
    )
    order_by = desc("user_count"), asc("title")
    ranked_df = top_per_group(title_counts, ["country"], order_by, top_n, "title_rank")
    return ranked_df.select("country", "title_rank", "title", "user_count")


def age_bands(users: DataFrame, as_of_date: date = REPORT_DAY) -> DataFrame:
    """Count rows per country, ten-year age band and gender, with their share of the country total."""
    age_years = age(col("date_of_birth"), as_of_date)
    age_band = when(age_years >= _OLDEST_BAND, _OLDEST_BAND).otherwise(
        age_years - age_years % _BAND_YEARS
    )
    country_total = F.sum("row_count").over(Window.partitionBy("country"))
    return (
        users.groupBy("address.country", age_band.alias("age_band"), "gender")
        .agg(count("*").alias("row_count"))
        .withColumn("country_share", col("row_count") / country_total)
    )


def title_case_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the job titles in ``user_records`` to title case."""
    return titles_in_title_case(read_table(spark, data_dir, "user_records"))


def top_titles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common job titles per country in ``raw_users``."""
    return top_titles(read_table(spark, data_dir, "raw_users"))


def age_gender_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ``raw_users`` rows by country, age band and gender."""
    return age_bands(read_table(spark, data_dir, "raw_users"))
