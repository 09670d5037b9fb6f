"""Synthetic user records for seeding a new environment or load-testing the pipeline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, struct

from weirhouse import schemas
from weirhouse.functions import text
from weirhouse.functions.draws import RowRandom
from weirhouse.functions.nested import flatten_structs
from weirhouse.functions.times import REPORT_DAY
from weirhouse.sources.datasets import read_table

MAX_AGE = 115

# Word fragments for generating fake names, places and job titles.
_NAME_PREFIXES = "Al Bren Cor Dal El Fen Gar Hal Is Jor Kel Lor Mar Nor Os Per Quin Ros Sel Tam".split()
_NAME_INFIXES = "a e i o u ar en il om ur".split()
_FIRST_NAME_SUFFIXES = "n na ra s th lie mo vin".split()
_LAST_NAME_SUFFIXES = "by dale field ford holt ley man son ton wick".split()
_CITY_SUFFIXES = "bridge burg haven mouth port stead ville".split()
_STATE_SUFFIXES = "mark moor shire vale".split()
_COUNTRY_SUFFIXES = "ania avia eland esia ia istan onia ora ovia ugal".split()
_STREET_KINDS = "Avenue Close Court Lane Road Street Terrace Way".split()
_INDUSTRIES = (
    "archive bridge canal film/radio forest harbour market orchard quarry rail".split()
)
_ROLES = "analyst clerk co-ordinator designer engineer inspector keeper manager planner".split()


def generate_users(
    spark: SparkSession,
    count: int,
    seed: int = 1,
    *,
    as_of_date: date = REPORT_DAY,
    domain: str = text.EMAIL_DOMAIN,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``count`` records in the nested source schema, each with a zero-based ``row_no``.

    Output is deterministic per seed, regardless of partitioning. Ages are as of ``as_of_date``.
    """
    if count < 1:
        raise ValueError(f"count must be at least 1, not {count}.")
    rng = RowRandom(seed, col("row_no"))
    row_numbers = spark.range(0, count, numPartitions=partitions).toDF("row_no")
    with_names = row_numbers.withColumns(
        {
            "first_name": _random_word(rng, "first name", _FIRST_NAME_SUFFIXES),
            "last_name": _random_word(rng, "last name", _LAST_NAME_SUFFIXES),
        }
    ).withColumn("username", text.username(col("first_name"), col("last_name")))
    users = with_names.withColumns(
        {
            "id": rng.integer("id", *schemas.ID_RANGE).cast("int"),
            "uid": rng.uuid4("uid"),
            "password": rng.hex_digits("password"),
            "email": text.email(col("username"), domain),
            "avatar": concat(lit("https://avatars.example/"), rng.hex_digits("avatar")),
            "gender": rng.choice("gender", schemas.GENDERS),
            "phone_number": concat_ws(
                "-", rng.digits("area", 3), rng.digits("line", 7)
            ),
            "social_insurance_number": rng.digits("insurance", 9),
            "date_of_birth": rng.birth_date("birth", as_of_date, MAX_AGE),
            "employment": _random_employment(rng),
            "address": _random_address(rng),
            "credit_card": struct(rng.digits("card", 16).alias("cc_number")),
            "subscription": _random_subscription(rng),
        }
    )
    return users.select("row_no", *schemas.SOURCE_USER_SCHEMA.names)


def _random_word(rng: RowRandom, label: str, suffixes: list[str]) -> Column:
    stems = [prefix + infix for prefix in _NAME_PREFIXES for infix in _NAME_INFIXES]
    return concat(rng.choice(label, stems), rng.choice(f"{label} ending", suffixes))


def _random_employment(rng: RowRandom) -> Column:
    industries, roles = (
        [word.title() for word in words] for words in (_INDUSTRIES, _ROLES)
    )
    title = concat_ws(" ", rng.choice("trade", industries), rng.choice("role", roles))
    return struct(title.alias("title"))


def _random_address(rng: RowRandom) -> Column:
    street = concat_ws(
        " ",
        _random_word(rng, "street", _LAST_NAME_SUFFIXES),
        rng.choice("street kind", _STREET_KINDS),
    )
    house_number = rng.integer("house", 1, 9999).cast("string")
    countries = [
        prefix + suffix for prefix in _NAME_PREFIXES for suffix in _COUNTRY_SUFFIXES
    ]
    return struct(
        _random_word(rng, "city", _CITY_SUFFIXES).alias("city"),
        street.alias("street_name"),
        concat_ws(" ", house_number, street).alias("street_address"),
        rng.digits("zip code", 5).alias("zip_code"),
        _random_word(rng, "state", _STATE_SUFFIXES).alias("state"),
        rng.choice("country", countries).alias("country"),
        struct(
            rng.uniform("lat", *schemas.LAT_RANGE).alias("lat"),
            rng.uniform("lng", *schemas.LNG_RANGE).alias("lng"),
        ).alias("coordinates"),
    )


def _random_subscription(rng: RowRandom) -> Column:
    return struct(
        rng.choice("plan", schemas.PLANS).alias("plan"),
        rng.choice("status", schemas.STATUSES).alias("status"),
        rng.choice("payment method", schemas.PAYMENT_METHODS).alias("payment_method"),
        rng.choice("term", schemas.TERMS).alias("term"),
    )


def synthetic_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate flattened users with the row count of ``user_records`` but none of its data."""
    row_count = read_table(spark, data_dir, "user_records").count()
    users = flatten_structs(generate_users(spark, max(row_count, 1)))
    return users if row_count else users.where(lit(False))
