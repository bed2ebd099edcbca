"""Parsing of the text-typed numeric fields of the exam files.

Scores arrive as text with a decimal comma (``45,3``), sometimes a point,
padding spaces or junk such as ``-`` and ``45,,2``. Everything here is a
built-in Spark expression, so parsing stays inside whole-stage codegen and
never raises under ANSI mode: unreadable text becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A score is digits with at most one ',' or '.' followed by digits. ("$" would also
# match before a final line break.)
SCORE_PATTERN = r"^[0-9]+([.,][0-9]+)?\z"
# A calibration parameter may also carry a leading minus sign.
PARAM_PATTERN = r"^-?[0-9]+([.,][0-9]+)?\z"
# Integer codes in the item file: digits only.
INT_PATTERN = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trimmed(c: str | Column) -> Column:
    # Only spaces are trimmed; other whitespace counts as junk.
    return F.trim(_col(c))


def is_score_number(c: str | Column) -> Column:
    """True when the trimmed text is a score, false for junk, null for null."""
    return _trimmed(c).rlike(SCORE_PATTERN)


def score_number(c: str | Column) -> Column:
    """Score text as a double; ',' is the decimal point; junk and null give null."""
    t = _trimmed(c)
    return F.when(t.rlike(SCORE_PATTERN), F.regexp_replace(t, ",", ".").try_cast("double"))


def is_param_number(c: str | Column) -> Column:
    """True when the trimmed text is a (possibly negative) decimal number."""
    return _trimmed(c).rlike(PARAM_PATTERN)


def param_number(c: str | Column) -> Column:
    """Calibration parameter text as a double; unreadable text and null give null."""
    t = _trimmed(c)
    return F.when(t.rlike(PARAM_PATTERN), F.regexp_replace(t, ",", ".").try_cast("double"))


def int_text(c: str | Column) -> Column:
    """Trimmed digit text as an int; anything else (or overflow) gives null."""
    t = _trimmed(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def canonical_code(c: str | Column) -> Column:
    """A code with surrounding spaces removed and letters upper-cased."""
    return F.upper(F.trim(_col(c)))


def age_band(c: str | Column) -> Column:
    """Age bands '<25', '25-29', '30-39', '40+'; a null age gives a null band."""
    a = _col(c)
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < 25, "<25")
        .when(a < 30, "25-29")
        .when(a < 40, "30-39")
        .otherwise("40+")
    )
