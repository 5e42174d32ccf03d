"""Grouped and global aggregates used by the reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table; each count is its own global aggregate."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def conditional_count(predicate: Column) -> Column:
    """Rows where the predicate is TRUE; NULL counts as not matching."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))
