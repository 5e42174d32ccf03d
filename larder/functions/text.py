"""Text normalisers used when cleaning exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.columns import as_column


def lowercase(col: str | Column) -> Column:
    """Lower-case text, spaces kept; NULL stays NULL."""
    return F.lower(as_column(col))


def title_case(col: str | Column) -> Column:
    """Upper-case the first letter of each white-space separated word, lower-case the rest.

    '-' and '_' do not start a word, so 'kestrel-bay' gives 'Kestrel-bay'.
    Spark's ``initcap`` only knows the space, so it gets one word at a time.
    """
    words = F.split(as_column(col), r"(?<=\s)")
    return F.array_join(F.transform(words, F.initcap), "")


def is_missing_text(col: str | Column) -> Column:
    """True for SQL NULL or the empty string; text of spaces is a value."""
    c = as_column(col)
    return c.isNull() | (c.cast("string") == F.lit(""))
