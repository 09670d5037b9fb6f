"""Unicode normalisation via a pandas UDF, as Spark has no built-in. Apply it to distinct values."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from weirhouse.session import register_module_by_value

register_module_by_value(__name__)


def composed(text: Column) -> Column:
    """Normalise ``text`` to NFC, composing a letter and accent into one code point if possible."""
    return pandas_udf(_normalize_nfc, "string")(text)


def _normalize_nfc(series: pd.Series) -> pd.Series:
    return series.str.normalize("NFC")
