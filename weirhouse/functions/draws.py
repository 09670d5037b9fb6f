"""Deterministic pseudorandom columns.

``rand(seed)`` depends on the number of partitions. These expressions hash the seed, a label and
the row number instead, so values are stable across repartitioning and task retries. Values
generated with different labels are independent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_sub,
    datediff,
    get,
    lit,
    lpad,
    pmod,
    regexp_replace,
    shiftrightunsigned,
    split,
    translate,
    xxhash64,
)

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class RowRandom:
    """Deterministic random value generator keyed by ``seed`` and ``row_no``."""

    seed: int
    row_no: Column

    def _bits(self, label: str) -> Column:
        salt = hashlib.blake2b(f"{self.seed}:{label}".encode(), digest_size=8).digest()
        return xxhash64(lit(int.from_bytes(salt, "big", signed=True)), self.row_no)

    def _below(self, label: str, upper_bound: int | Column) -> Column:
        return pmod(self._bits(label), lit(upper_bound))

    def integer(self, label: str, low: int, high: int) -> Column:
        """Generate an integer from ``low`` to ``high``, inclusive."""
        return self._below(label, high - low + 1) + low

    def uniform(self, label: str, low: float, high: float) -> Column:
        """Generate a uniformly distributed double between ``low`` and ``high``."""
        fraction = (
            shiftrightunsigned(self._bits(label), 64 - _DOUBLE_BITS) / 2**_DOUBLE_BITS
        )
        return fraction * (high - low) + low

    def choice(self, label: str, options: Sequence[str]) -> Column:
        """Pick one of ``options``, which must not contain newlines."""
        options_array = split(lit("\n".join(options)), "\n")
        return get(options_array, self._below(label, len(options)).cast("int"))

    def digits(self, label: str, length: int) -> Column:
        """Generate a zero-padded string of ``length`` digits (at most 16)."""
        return lpad(self._below(label, 10**length).cast("string"), length, "0")

    def hex_digits(self, label: str) -> Column:
        """Generate a string of 16 lowercase hex digits."""
        return translate(lpad(F.hex(self._bits(label)), 16, "0"), "ABCDEF", "abcdef")

    def uuid4(self, label: str) -> Column:
        """Generate a version 4 UUID that is unique per row.

        Hashing a 64-bit row number is collision-free, and the UUID retains every bit of the hash.
        """
        digits = concat(
            self.hex_digits(label),
            self.choice(f"{label} variant", "89ab"),
            self.hex_digits(f"{label} filler"),
        )
        pattern = "(.{8})(.{4})(.{3})(.)(.{4})(.{11}).*"
        return regexp_replace(digits, pattern, "$1-$2-4$3-$5-$4$6")

    def birth_date(self, label: str, as_of: date, max_age: int) -> Column:
        """Generate a birth date for someone aged 0 to ``max_age`` on ``as_of``."""
        range_days = datediff(lit(as_of), add_months(lit(as_of), -12 * (max_age + 1)))
        return date_sub(lit(as_of), self._below(label, range_days).cast("int"))
