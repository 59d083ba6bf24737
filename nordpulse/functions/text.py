"""Text cleaning: decimal-comma numbers and record keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_comma(c) -> Column:
    """Decimal-comma text to a double.

    Trim white space, turn every comma into a point and read a plain decimal
    number; anything else (``1.234,5``, ``''``, ``n/a``, null) gives null.
    """
    cleaned = F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), ",", ".")
    return F.when(cleaned.rlike(_DECIMAL), cleaned.try_cast("double"))


def record_key(*parts) -> Column:
    """Join key fields with ``_``; callers validate the fields first (nulls are skipped)."""
    return F.concat_ws("_", *[_col(p) for p in parts])
