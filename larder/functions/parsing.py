"""Lenient parsers that turn export text into typed values.

Exports deliver every value as text. These expressions read that text into
numbers, dates, instants and flags without ever failing a job: anything that
does not have the expected shape becomes NULL. All of them are built-in
Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.columns import as_column

# A plain decimal number: optional sign, digits with an optional fraction,
# or a bare fraction. No exponent, no thousands separator, no suffix.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# Calendar date text, exactly yyyy-MM-dd. Patterns end in \z, the true end of
# the text, so a trailing line break never matches.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Date and time of day, with a space or a T between them.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Spellings of a true and a false stock flag.
TRUE_SPELLINGS = ["True", "true", "1"]
FALSE_SPELLINGS = ["False", "false", "0"]


def number_text(col: str | Column) -> Column:
    """Text number (trimmed) to DOUBLE; any other text, '' or NULL gives NULL."""
    c = F.trim(as_column(col))
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def decimal_text(col: str | Column, precision: int = 38, scale: int = 10) -> Column:
    """Text number (trimmed) to an exact DECIMAL; other text gives NULL."""
    c = F.trim(as_column(col))
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def int_text(col: str | Column) -> Column:
    """Integer text or an integer-valued decimal ('18', '18.0') to INT.

    '18.5', text out of the INT range and any other text give NULL. Going
    through DECIMAL keeps '18.0' readable, which a direct INT cast rejects.
    """
    d, whole = decimal_text(col, 38, 10), number_text(col)
    return F.when((d == F.floor(d)) & (whole == F.floor(whole)), d.try_cast("int"))


def flag_bool(col: str | Column) -> Column:
    """Stock flag text to BOOLEAN: True/true/1 true, False/false/0 false, else NULL."""
    c = as_column(col)
    return F.when(c.isin(TRUE_SPELLINGS), F.lit(True)).when(
        c.isin(FALSE_SPELLINGS), F.lit(False)
    )


def flag_int(col: str | Column) -> Column:
    """Stock flag text to INT 1 or 0, NULL for anything else."""
    return flag_bool(col).cast("int")


def date_text(col: str | Column) -> Column:
    """yyyy-MM-dd text naming a real day to DATE; other text gives NULL."""
    c = as_column(col)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def instant_text(col: str | Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' (space or T) read as a UTC instant; else NULL.

    The text is given an explicit +00:00 offset, so the result does not
    depend on the session time zone.
    """
    c = as_column(col)
    normalised = F.concat(F.regexp_replace(c, "T", " "), F.lit("+00:00"))
    return F.when(
        c.rlike(INSTANT_PATTERN),
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def instant_date(col: str | Column) -> Column:
    """UTC calendar date of an instant text accepted by :func:`instant_text`."""
    c = as_column(col)
    return F.when(instant_text(c).isNotNull(), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


# Event time text: date, T, time of day and up to six fraction digits.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"


def event_instant(col: str | Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss[.ffffff]' event time text as a UTC instant; other text NULL."""
    c = as_column(col)
    normalised = F.concat(F.regexp_replace(c, "T", " "), F.lit("+00:00"))
    return F.when(
        c.rlike(EVENT_TIME_PATTERN),
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")),
    )
