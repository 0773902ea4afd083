"""Column expressions that turn delivered text into warehouse values.

All of them are built-in Spark expressions (regular expressions, ``try_`` casts and
formatted date parsing), so they run inside whole-stage code generation and never
raise on bad input: anything that does not fit becomes NULL, or in ``coerce`` mode
the nearest value a permissive database would have stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date forms, tried in order; each may carry a trailing " HH:mm:ss".
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
NAMED_MONTH_DATE = r"^\d{1,2} [A-Za-z]{3} \d{4}$"
TIME_SUFFIX = r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"

# A number: optional sign, digits with an optional fraction, optional exponent.
NUMBER = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"
LEADING_NUMBER = r"^([+-]?\d+(\.\d+)?([eE][+-]?\d+)?)"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

MODES = ("null", "coerce")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stripped(c) -> Column:
    """Text without the white space around it: spaces, tabs and line ends."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\x0c\r"))


def _try_cast(c: Column, to: str) -> Column:
    return c.try_cast(to)


def parse_mixed_date(c) -> Column:
    """Parse a date whose format varies by row; unparseable or impossible gives NULL.

    Forms: yyyy-MM-dd, M/d/yyyy (month first), d MMM yyyy (English month, any case),
    each optionally followed by a space and HH:mm:ss, which is dropped.
    """
    s = F.regexp_replace(stripped(c), TIME_SUFFIX, "")
    named = F.initcap(F.lower(s))
    return (
        F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(US_DATE), F.try_to_date(s, "M/d/yyyy"))
        .when(s.rlike(NAMED_MONTH_DATE), F.try_to_date(named, "d MMM yyyy"))
    )


def parse_timestamp_text(c) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` timestamp without zone, else NULL."""
    s = _col(c)
    return F.when(
        s.rlike(TIMESTAMP_TEXT),
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz"),
    )


def is_number(c) -> Column:
    return stripped(c).rlike(NUMBER)


def _bound(precision: int, scale: int) -> str:
    whole = "9" * (precision - scale)
    return whole + ("." + "9" * scale if scale else "")


def conform_decimal(c, precision: int, scale: int, mode: str = "null") -> Column:
    """Text to DECIMAL(precision, scale), rounding half up to the scale.

    Null mode: invalid text or a value beyond the column's range gives NULL. Coerce
    mode: invalid text takes its longest leading number, else 0, and values beyond
    the range take the nearest bound.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    s = stripped(c)
    target = f"decimal({precision},{scale})"
    valid = s.rlike(NUMBER)
    if mode == "null":
        return F.when(valid, _try_cast(s, target))
    lead = F.regexp_extract(s, LEADING_NUMBER, 1)
    text = F.when(valid, s).when(lead != "", lead).otherwise(F.lit("0"))
    hi = F.lit(_bound(precision, scale)).cast(target)
    negative = text.startswith("-")
    fitted = _try_cast(text, target)
    return (
        F.when(s.isNull(), F.lit(None).cast(target))
        .when(fitted.isNotNull(), fitted)
        .when(negative, -hi)
        .otherwise(hi)
    )


def conform_int(c, mode: str = "null") -> Column:
    """Text to INT, rounding half up to a whole number (12.5 gives 13)."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    s = stripped(c)
    whole = _try_cast(conform_decimal(s, 38, 0, "null"), "int")
    if mode == "null":
        return whole
    lead = F.regexp_extract(s, LEADING_NUMBER, 1)
    text = F.when(s.rlike(NUMBER), s).when(lead != "", lead).otherwise(F.lit("0"))
    rounded = _try_cast(text, "decimal(38,0)")
    fitted = _try_cast(rounded, "int")
    return (
        F.when(s.isNull(), F.lit(None).cast("int"))
        .when(fitted.isNotNull(), fitted)
        .when(text.startswith("-"), F.lit(-2147483648))
        .otherwise(F.lit(2147483647))
    )


def conform_text(c, length: int | None) -> Column:
    """Empty text is NULL; longer text is cut to ``length`` characters. No trimming."""
    s = _col(c)
    s = F.when(s != "", s)
    return F.substring(s, 1, length) if length else s
