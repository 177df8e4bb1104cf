"""Text rules for parsing typed values out of strings, as Column expressions.

Everything here is a built-in Spark expression (regex plus ``try_cast``), so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that spreadsheet-style CSV readers treat as a missing value.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Texts accepted as booleans when inferring a column type.
BOOLEAN_TOKENS = ["True", "TRUE", "true", "False", "FALSE", "false"]

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"^[+-]?(?i:inf|infinity)$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Whitespace trimmed around typed numbers: space, tab, line breaks.
_SPACE = " \t\n\r\f\u000b"


def trimmed(c: Column) -> Column:
    return F.trim(c, F.lit(_SPACE))


def is_int_text(c: Column) -> Column:
    return trimmed(c).rlike(INT_PATTERN)


def is_decimal_text(c: Column) -> Column:
    return trimmed(c).rlike(DECIMAL_PATTERN)


def is_float_text(c: Column) -> Column:
    t = trimmed(c)
    return t.rlike(DECIMAL_PATTERN) | t.rlike(INFINITY_PATTERN)


def is_bool_text(c: Column) -> Column:
    return c.isin(BOOLEAN_TOKENS)


def parse_int(c: Column) -> Column:
    """Optional sign and digits (leading zeros allowed) to a long, else NULL.

    Values that do not fit in a long also give NULL.
    """
    t = trimmed(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))


def parse_float(c: Column, allow_infinity: bool = True) -> Column:
    """Decimal or exponent number (and optionally signed inf/infinity) to a double."""
    t = trimmed(c)
    number = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    if not allow_infinity:
        return number
    sign = F.when(F.startswith(t, F.lit("-")), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(t.rlike(INFINITY_PATTERN), sign * F.lit(float("inf"))).otherwise(number)


def parse_iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` naming a real calendar date, as a timestamp at midnight."""
    return F.when(
        c.rlike(ISO_DATE_PATTERN),
        F.try_to_date(c, "yyyy-MM-dd").cast("timestamp_ntz"),
    )


def missing_token(c: Column) -> Column:
    """Cell text with missing-value tokens turned into NULL."""
    return F.when(~c.isin(MISSING_TOKENS), c)
