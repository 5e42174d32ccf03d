"""Loading headered CSV without a declared schema: each column's type comes from all its values.

Every value is mapped to the set of types it fits, as bits, and the sets of a column are
intersected. That is one aggregate over all columns, in one pass, and partial results
combine in any order. Values may hold quotes and line breaks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import named
from larder.functions.parsing import date_text, instant_text

# Quotes within a value are doubled, and outer spaces are part of it.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

WHOLE = r"^-?[0-9]+\z"
DECIMAL = r"^-?([0-9]+([.][0-9]+)?|[.][0-9]+)\z"
TIME_OF_DAY = r"^.{10}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
ANY = "string"


# In the order in which they are preferred; the place of a type is its bit.
TYPES = ("bigint", "double", "boolean", "date", "timestamp")


def _fitting_types(value: Column) -> Column:
    """The bits of all types that a trimmed value fits; the first test it passes decides, so most values need few."""
    bits = lambda *types: sum(1 << TYPES.index(t) for t in types)
    day = date_text(F.substring(value, 1, 10)).isNotNull()
    return (
        F.when(value.rlike(WHOLE) & value.try_cast("bigint").isNotNull(), bits("bigint", "double"))
        .when(value.rlike(DECIMAL), bits("double"))
        .when(F.lower(value).isin("true", "false"), bits("boolean"))
        .when((F.length(value) == 10) & day, bits("date", "timestamp"))
        .when((F.length(value) == 19) & value.rlike(TIME_OF_DAY) & day, bits("timestamp"))
        .otherwise(0)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Store text columns as headered CSV, a file per partition."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with every value as text; an empty value is NULL.

    As values may hold line breaks, each file is read in one task: keep files to the size
    of a partition, as :func:`write_csv` does.
    """
    return spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)


def column_types(df: DataFrame) -> DataFrame:
    """``column_name`` and ``inferred_type`` of each text column of ``df``: the first type that all its values fit.

    NULL and blank values fit anything, and a column without others is ``string``.
    """

    def common(column: str) -> Column:
        value = F.trim(named(column))
        kept = F.bit_and(F.when(value != "", _fitting_types(value)))
        first = F.coalesce(*[F.when(kept.bitwiseAND(1 << i) > 0, F.lit(t)) for i, t in enumerate(TYPES)], F.lit(ANY))
        return F.struct(F.lit(column).alias("column_name"), first.alias("inferred_type"))

    return df.agg(F.array(*map(common, df.columns)).alias("types")).select(F.inline("types"))


def typed(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """``df`` with its text columns read as the given types; times are UTC."""

    def read(column: str, kind: str) -> Column:
        value = F.trim(named(column))
        if kind == ANY:
            return named(column)
        if kind == "timestamp":
            return instant_text(F.when(F.length(value) == 10, F.concat(value, F.lit(" 00:00:00"))).otherwise(value))
        return F.when(value != "", value).cast(kind)

    return df.select(*[read(c, types[c]).alias(c) for c in df.columns])


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with the type of each column found from its values, in a pass before the one that reads them."""
    text = read_csv_text(spark, path)
    return typed(text, {r["column_name"]: r["inferred_type"] for r in column_types(text).collect()})  # a row per column
