"""Value clean-up expressions: NaN handling and text tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so comparisons treat both as missing.

    Spark orders NaN above every number, so ``NaN >= 0.8`` would be true.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True for NULL or NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


#: Decimal digits with an optional sign, point and exponent; Java's suffixes and hexadecimal forms are no numbers here.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _stripped(token: Column | str) -> Column:
    """A token without the white space around it."""
    return F.regexp_replace(F.col(token) if isinstance(token, str) else token, r"^\s+|\s+$", "")


def token_to_double(token: Column | str) -> Column:
    """A text token read as a double: trimmed, exponents allowed.

    NULL, an empty token, 'nan' in any case or a non-number gives NULL.
    """
    t = _stripped(token)
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def token_to_long(token: Column | str) -> Column:
    """A text token read as a 64-bit integer, never through a double."""
    t = _stripped(token)
    return t.try_cast("bigint")


def decimal_places(token: Column | str) -> Column:
    """Characters written after the dot of a token, ignoring any exponent.

    White space is trimmed first; no dot, NULL or 'nan' counts 0.
    """
    t = _stripped(token)
    mantissa = F.split(t, "[eE]", 2).getItem(0)
    frac = F.regexp_extract(mantissa, r"\.(.*)$", 1)
    return F.coalesce(F.length(frac), F.lit(0)).cast("int")
