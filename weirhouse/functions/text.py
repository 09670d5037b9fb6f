"""String expressions. All are locale-independent and propagate nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collate,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    trim,
    when,
)

EMAIL_DOMAIN = "example.com"


def lower(text: Column) -> Column:
    """Convert to lowercase using the Unicode root locale, even if the system locale is Turkish."""
    return F.lower(collate(text, "UNICODE")).cast("string")


def upper(text: Column) -> Column:
    """Convert to uppercase using the Unicode root locale."""
    return F.upper(collate(text, "UNICODE")).cast("string")


def title_case(text: Column) -> Column:
    """Capitalise after every non-letter: ``b2b cargo/kite`` becomes ``B2B Cargo/Kite``.

    ``initcap`` only capitalises after spaces.
    """

    def capitalize_token(token: Column) -> Column:
        first_char = substring(token, 1, 1)
        # Keep letters with no single-character uppercase form, such as the sharp s, unchanged.
        capital = when(length(upper(first_char)) == 1, upper(first_char)).otherwise(
            first_char
        )
        # Lowercase the whole token, because the form of a Greek sigma depends on what precedes it.
        rest = substr(lower(token), length(lower(first_char)) + 1)
        return when(token.rlike(r"^\p{L}"), concat(capital, rest)).otherwise(token)

    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(transform(tokens, capitalize_token), "")


def leading_digits(value: Column) -> Column:
    """Extract the leading digits of ``value`` as a string, which is empty if there are none."""
    return regexp_extract(value.cast("string"), "^[0-9]*", 0)


def digits_only(text: Column) -> Column:
    """Remove all non-digit characters from ``text``."""
    return regexp_replace(text, "[^0-9]+", "")


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive spaces, tabs and line breaks into one space, and trim both ends."""
    return trim(regexp_replace(text, "[ \t\r\n]+", " "))


def username(first_name: Column, last_name: Column) -> Column:
    """Build a ``<first_name>.<last_name>`` username, lowercasing only the last name."""
    return concat(first_name, lit("."), lower(last_name))


def email(local_part: Column, domain: str = EMAIL_DOMAIN) -> Column:
    """Build the email address ``<local_part>@<domain>``."""
    return concat(local_part, lit("@" + domain))
