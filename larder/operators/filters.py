"""Row filters: NULL keys, invalid orders and predicate deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.parsing import number_text


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is not NULL; an empty-string key is a value and stays."""
    return df.filter(F.col(key).isNotNull())


def invalid_order(order_id: str = "order_id", amount: str = "total_amount") -> Column:
    """TRUE for an order with no id or an amount that reads as a number below 0.

    A NULL, empty or non-numeric amount alone does not make an order invalid.
    """
    return F.col(order_id).isNull() | F.coalesce(number_text(amount) < 0, F.lit(False))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is TRUE; a NULL result keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))
