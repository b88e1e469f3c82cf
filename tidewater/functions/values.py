"""Value conversions used while loading text and reporting ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: A decimal number as JSON and spreadsheets write it; excludes ``NaN``, hexadecimal and type suffixes.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def coerce(text: Column | str, data_type: str) -> Column:
    """Text to ``data_type``: an empty string gives null, an unparsable value gives null.

    Whole-number types are read as a decimal first, so that text such as
    ``1.61456E+12`` (scientific notation written by spreadsheet tools) still becomes
    an integer, while a value with a non-zero fraction or out of the type's range
    stays null. Callers tell a missing value from a rejected one by comparing the
    input with the result.
    """
    c = F.nullif(_col(text), F.lit(""))
    if data_type in ("double", "float"):
        return F.when(c.rlike(NUMBER), c).try_cast(data_type)
    if data_type in ("int", "bigint", "smallint", "tinyint"):
        as_decimal = F.when(c.rlike(NUMBER), c).try_cast("decimal(38,18)")
        whole = F.when(as_decimal == F.floor(as_decimal), as_decimal.cast("decimal(38,0)"))
        return whole.try_cast(data_type)
    return c.try_cast(data_type)


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half-up to ``scale`` places, computed exactly.

    Only whole numbers are divided, without a remainder, so nothing is rounded twice:
    201 / 200 gives 1.01 and 1004999999 / 1000000000 gives 1.0. A half rounds away from
    zero; a zero denominator gives null.
    """
    n, d = (_col(c).cast("decimal(19,0)") for c in (numerator, denominator))
    top = F.abs(n) * F.lit(2 * 10**scale).cast("decimal(12,0)") + F.abs(d)
    bottom = F.nullif(F.abs(d) * F.lit(2).cast("decimal(1,0)"), F.lit(0).cast("decimal(1,0)"))
    steps = ((top - top % bottom) / bottom).cast("double")
    return F.signum(n.cast("double")) * F.signum(d.cast("double")) * steps / F.lit(10.0**scale)


def json_path(variant: Column | str, field: str, data_type: str = "string") -> Column:
    """Top-level ``$.field`` of a parsed JSON value, cast to ``data_type`` (null if it cannot be)."""
    return F.try_variant_get(_col(variant), f"$.{field}", data_type)


def has_prefix(c: Column | str, prefix: str) -> Column:
    """True when the text starts with ``prefix`` (a prefix ``LIKE`` without wildcards)."""
    return _col(c).startswith(prefix)


def head(c: Column | str, n: int) -> Column:
    """The first ``n`` characters of a text."""
    return F.substring(_col(c), 1, n)
