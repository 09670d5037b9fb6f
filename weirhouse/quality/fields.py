"""Schema drift and field completeness checks for message payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    exists,
    lit,
    map_keys,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from weirhouse.functions.nested import field_types, leaf_types
from weirhouse.functions.text import leading_digits
from weirhouse.operators.constants import create_local_dataframe
from weirhouse.operators.joins import union_all
from weirhouse.operators.messages import (
    parse_selected_fields,
    record_field,
    with_mistyped_fields,
    with_parsed_record,
)
from weirhouse.operators.shapes import fields_by_shape
from weirhouse.schemas import STORED_USER_SCHEMA, chart_entry_schema
from weirhouse.sources.datasets import open_chart_log, open_user_log


def detect_schema_drift(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per observed field path and JSON type, flagging paths declared in ``schema``.

    A declared path that appears in no message gets a single row with type ``absent``.
    """
    fields = fields_by_shape(
        messages,
        count("*").alias("message_count"),
        F.min("msg_ts").alias("first_seen"),
        F.max("msg_ts").alias("last_seen"),
    )
    observed = (
        fields.where("first_of_path")
        .groupBy(array_join("names", ".").alias("field_path"), "json_type")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    paths = [(path, True) for path, _ in field_types(schema)]
    declared = create_local_dataframe(
        messages.sparkSession, paths, "field_path string, declared boolean"
    )
    return observed.join(declared, "field_path", "full").fillna(
        {"json_type": "absent", "message_count": 0, "declared": False}
    )


def compute_field_completeness(messages: DataFrame, schema: StructType) -> DataFrame:
    """Count messages where each declared leaf field is unreadable, mistyped, missing or filled.

    A leaf also counts as mistyped if any enclosing struct is. Messages are pre-aggregated by their
    populated leaves and mistyped paths, since a feed has few distinct combinations.
    """
    leaf_paths = list(leaf_types(schema))
    pattern_counts = (
        with_mistyped_fields(with_parsed_record(messages, schema), schema)
        .groupBy(
            col("record").isNull().alias("unreadable"),
            map_keys("mistyped").alias("mistyped"),
            array([record_field(path).isNotNull() for path in leaf_paths]).alias(
                "filled"
            ),
        )
        .count()
    )
    leaf_path = concat("field_path", lit("."))
    is_mistyped = exists(
        "mistyped", lambda path: leaf_path.startswith(concat(path, lit(".")))
    )
    field_status = (
        when(col("unreadable"), "unreadable")
        .when(is_mistyped, "mistyped")
        .when(col("filled")[col("leaf_no")], "filled")
        .otherwise("missing")
    )
    status_counts = [
        F.sum(when(col("fate") == status, col("count")).otherwise(0)).alias(status)
        for status in ("unreadable", "mistyped", "missing", "filled")
    ]
    # A zero-count placeholder ensures that every leaf gets a row, even for an empty log.
    placeholder = create_local_dataframe(messages.sparkSession, [(0,)], "count bigint")
    exploded_paths = posexplode(lit(leaf_paths)).alias("leaf_no", "field_path")
    per_leaf = union_all(pattern_counts, placeholder).select("*", exploded_paths)
    return (
        per_leaf.withColumn("fate", field_status)
        .groupBy("field_path")
        .agg(*status_counts)
    )


def compare_peak_parsing(messages: DataFrame) -> DataFrame:
    """Return the leading digits of each message's ``Peak``, parsed as an integer and as text."""
    as_int = parse_selected_fields(
        messages, chart_entry_schema(), ["Peak"], "message_id", "msg_value"
    )
    from_int = leading_digits(col("Peak")).alias("peak_from_int")
    as_text = parse_selected_fields(
        as_int, chart_entry_schema(peak_as_text=True), ["Peak"], "message_id", from_int
    )
    return as_text.withColumn("peak_from_text", leading_digits(col("Peak"))).drop(
        "Peak"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the user topics and the stored user schema."""
    return detect_schema_drift(
        open_user_log(spark, data_dir).read(), STORED_USER_SCHEMA
    )


def field_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts by cause for each declared field in the user and chart flows."""
    reports = {
        "user": compute_field_completeness(
            open_user_log(spark, data_dir).read(), STORED_USER_SCHEMA
        ),
        "chart": compute_field_completeness(
            open_chart_log(spark, data_dir).read(), chart_entry_schema()
        ),
    }
    return union_all(
        *(df.select(lit(flow).alias("flow"), "*") for flow, df in reports.items())
    )


def chart_peak_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which chart ``Peak`` values are preserved or lost under the declared integer type."""
    return compare_peak_parsing(open_chart_log(spark, data_dir).read())
