"""Whole-number keys from text or JSON numbers.

Feed payloads give ids both as JSON numbers and as text (``16``, ``"16"``,
``"16.0"``).  A key is usable when it denotes a whole number; fractional or
non-numeric text is refused rather than truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any id, with room for a fractional part to be detected.
_DECIMAL = "decimal(38,18)"


def _as_decimal(text: Column) -> Column:
    return F.trim(text.cast("string")).try_cast(_DECIMAL)


def whole_number(text: Column) -> Column:
    """bigint value of ``text`` when it denotes a whole number, else null."""
    d = _as_decimal(text)
    # Plain digits are nearly all ids; only the rest pays for decimals.
    plain = text.cast("string").rlike("^[0-9]{1,18}$")
    return F.when(plain, text.try_cast("bigint")).when(d == F.floor(d), d.try_cast("bigint"))


def number_status(text: Column) -> Column:
    """'ok', 'fractional' or 'not_numeric' for one key given as text."""
    d = _as_decimal(text)
    return (
        F.when(d.isNull(), F.lit("not_numeric"))
        .when(d != F.floor(d), F.lit("fractional"))
        .when(d.try_cast("bigint").isNull(), F.lit("not_numeric"))
        .otherwise(F.lit("ok"))
    )


def whole_number_sql(expr: str) -> str:
    """DuckDB text of ``whole_number`` for an SQL expression, used by reference SQL."""
    d = f"TRY_CAST(trim(CAST({expr} AS VARCHAR)) AS DECIMAL(38,18))"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def number_status_sql(expr: str) -> str:
    """DuckDB text of ``number_status`` for an SQL expression."""
    d = f"TRY_CAST(trim(CAST({expr} AS VARCHAR)) AS DECIMAL(38,18))"
    return (f"(CASE WHEN {d} IS NULL THEN 'not_numeric' WHEN {d} <> floor({d}) THEN 'fractional' "
            f"WHEN TRY_CAST({d} AS BIGINT) IS NULL THEN 'not_numeric' ELSE 'ok' END)")
