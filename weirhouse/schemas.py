"""Schemas for messages, user records and chart entries. Every field is nullable."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

USER_TOPIC = "dev_api_data"
CHART_TOPIC = "daily"

INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


MESSAGE_SCHEMA = _struct(
    message_id=LONG,
    topic=TEXT,
    msg_partition=INT,
    msg_offset=LONG,
    msg_ts=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

# Columns that define a message's log position and the order in which messages are applied.
LOG_POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")
TIME_ORDER_COLUMNS = ("msg_ts", "message_id")


def _user_schema(coordinates_field: str, **extra_fields: DataType) -> StructType:
    """Build the user feed schema, with fields in wire order."""
    return _struct(
        id=INT,
        uid=TEXT,
        password=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        username=TEXT,
        email=TEXT,
        avatar=TEXT,
        gender=TEXT,
        phone_number=TEXT,
        social_insurance_number=TEXT,
        date_of_birth=DateType(),
        employment=_struct(title=TEXT),
        address=_struct(
            city=TEXT,
            street_name=TEXT,
            street_address=TEXT,
            zip_code=TEXT,
            state=TEXT,
            country=TEXT,
            **{coordinates_field: _struct(lat=DoubleType(), lng=DoubleType())},
        ),
        credit_card=_struct(cc_number=TEXT),
        **extra_fields,
    )


# Schema written by producers.
SOURCE_USER_SCHEMA = _user_schema(
    "coordinates",
    subscription=_struct(plan=TEXT, status=TEXT, payment_method=TEXT, term=TEXT),
)

# Schema of the existing raw tables. It omits subscription and uses the field name "coordinate",
# which producers rarely send, so that field is nearly always null.
STORED_USER_SCHEMA = _user_schema("coordinate")

# User fields exposed to analysts. Credentials and payment details are intentionally excluded.
DIMENSION_PATHS = (
    "id",
    "uid",
    "first_name",
    "last_name",
    "email",
    "gender",
    "avatar",
    "date_of_birth",
    "employment.title",
    "address.city",
    "address.street_name",
    "address.street_address",
    "address.zip_code",
    "address.state",
    "address.country",
)
DIMENSION_COLUMNS = tuple(path.rpartition(".")[2] for path in DIMENSION_PATHS)

# Expected ranges (inclusive) and accepted values for the user feed.
ID_RANGE = (1000, 9999)
LAT_RANGE = (20, 50)
LNG_RANGE = (-130, -70)
GENDERS = ("Male", "Female", "Non-binary")
PLANS = ("Bronze", "Silver", "Gold")
STATUSES = ("Active", "Inactive")
PAYMENT_METHODS = ("Paypal", "Credit Card", "Direct Debit")
TERMS = ("Monthly", "Annual")

ACTIVE, INACTIVE = STATUSES


class ChartField(NamedTuple):
    """A chart entry field: its table column name, name in messages and data type."""

    column: str
    wire_name: str
    data_type: DataType


# National markets and chart entry fields, in wire order.
MARKETS = tuple(
    "US UK AU AT BE CA DK FI FR DE GR IE IT JP LU MX NL NZ NO PT ES SE CH".split()
)
MARKET_FIELDS = tuple(
    ChartField(f"pos_{market.lower()}", market, INT) for market in MARKETS
)
CHART_FIELDS = (
    ChartField("pos", "Pos", INT),
    ChartField("pos_change", "Pos+", TEXT),
    ChartField("artist_and_title", "Artist and Title", TEXT),
    ChartField("days_listed", "Days", INT),
    ChartField("peak", "Peak", INT),
    ChartField("pts", "Pts", INT),
    ChartField("pts_change", "Pts+", LONG),
    ChartField("total_pts", "TPts", LONG),
    *MARKET_FIELDS,
)


def chart_entry_schema(*, peak_as_text: bool = False) -> StructType:
    """Return the chart message schema.

    ``Peak`` is declared as an integer, so string values such as ``"1(x5)"`` are lost.
    Set ``peak_as_text`` to preserve them.
    """
    fields = {field.wire_name: field.data_type for field in CHART_FIELDS}
    if peak_as_text:
        fields["Peak"] = TEXT
    return _struct(**fields)
