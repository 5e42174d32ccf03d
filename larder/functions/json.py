"""JSON helpers for event encoding and decoding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import as_column, named


def row_to_json(cols: Sequence[str | Column]) -> Column:
    """One JSON object per row with every column, NULLs kept as JSON null."""
    return F.to_json(F.struct(*[as_column(c) for c in cols]), {"ignoreNullFields": "false"})


def json_field(col: str | Column, name: str, default: str) -> Column:
    """A top-level field of a JSON text, or ``default`` when absent or null."""
    return F.coalesce(F.get_json_object(as_column(col), f"$.{name}"), F.lit(default))


# What lies before a bare number (whole strings, and text without digits), then the number.
# Each match starts where the one before ended, so it never starts within a string.
# Possessive quantifiers keep the match in a loop, so a long text can't exhaust the stack.
BARE_NUMBER = r'(?s)\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)'
# A second opening bracket: the object may hold an object or a list.
NESTED = r"(?s)^[^{]*[{].*[\[{]"


def select_text_fields(df: DataFrame, body: str, fields: Mapping[str, str], keep: Sequence[str]) -> DataFrame:
    """Top-level fields of a JSON object text, each as the text it was sent as, beside the columns ``keep``.

    ``fields`` gives the field behind each new column. Names of fields compare exactly,
    so those that differ only in case are told apart. A string is its content, an object
    or list its JSON text, and null or an absent field NULL.

    Parsing a number and writing it again changes it (``100.10`` to ``100.1``, ``1e3``
    to ``1000.0``), so bare numbers are put in quotes first; only text that may hold an
    object or list is also parsed as it is.
    """
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in fields.values())
    by_place = ", ".join(f"f{i}: string" for i in range(len(fields)))

    def parsed(text: Column) -> Column:
        return F.from_json(text, schema).cast(f"struct<{by_place}>")

    quoted = parsed(F.regexp_replace(body, BARE_NUMBER, '$1"$2"'))
    plain = F.when(F.col(body).rlike(NESTED), parsed(F.col(body)))
    # A step of its own, so that each text is parsed once and not once per field.
    both = df.select(quoted.alias("_quoted"), plain.alias("_plain"), *map(named, keep))

    def value(i: int) -> Column:
        text = F.col(f"_quoted.f{i}")
        return F.when(text.rlike(r"^[\[{]"), F.coalesce(F.col(f"_plain.f{i}"), text)).otherwise(text)

    return both.select(*[value(i).alias(c) for i, c in enumerate(fields)], *map(named, keep))
