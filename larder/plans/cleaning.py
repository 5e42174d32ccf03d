"""Silver cleaning of the five entities.

Every function here is a lazy ``DataFrame -> DataFrame`` step that works on
batch and streaming frames alike: it drops rows without a key, types the
text columns, normalises case and stamps the processing date. Deduplication
is a separate step because batch and streaming runs keep the first version
of a key in different ways.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.entities import CUSTOMERS, DELIVERIES, ORDER_ITEMS, ORDERS, PRODUCTS
from larder.functions import (
    date_text,
    flag_bool,
    instant_date,
    instant_text,
    int_text,
    lowercase,
    number_text,
    title_case,
)
from larder.operators.filters import delete_where, drop_null_keys, invalid_order
from larder.operators.lineage import stamp_processing_date


def _order_types() -> dict:
    return {
        "order_date": date_text("order_date"),
        "status": lowercase("status"),
        "total_amount": number_text("total_amount"),
    }


def _types_present(df: DataFrame, types: dict) -> DataFrame:
    """Apply the typing expressions whose column the frame has."""
    return df.withColumns({c: e for c, e in types.items() if c in df.columns})


def type_orders(df: DataFrame) -> DataFrame:
    """Amount to DOUBLE, date to DATE and status lower-cased, in place."""
    return _types_present(df, _order_types())


def purge_invalid_orders(df: DataFrame) -> DataFrame:
    """Drop orders with no id or with an amount that reads below zero."""
    return delete_where(df, invalid_order())


def type_customers(df: DataFrame) -> DataFrame:
    return df.withColumn("city", title_case("city"))


def type_products(df: DataFrame) -> DataFrame:
    return _types_present(df, _product_types())


def type_order_items(df: DataFrame) -> DataFrame:
    return _types_present(df, _item_types())


def type_deliveries(df: DataFrame) -> DataFrame:
    """Minutes to INT, distance and rating to DOUBLE, pickup and drop to dates.

    The times are kept as UTC instants in ``pickup_ts`` and ``drop_ts``;
    ``pickup_time`` and ``drop_time`` hold their calendar dates.
    """
    return df.withColumns(
        {
            "pickup_time": instant_date("pickup_time"),
            "drop_time": instant_date("drop_time"),
            "delivery_minutes": int_text("delivery_minutes"),
            "distance_km": number_text("distance_km"),
            "rating": number_text("rating"),
            "pickup_ts": instant_text("pickup_time"),
            "drop_ts": instant_text("drop_time"),
        }
    )


def keep_one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key; of differing versions of a key the smallest row is kept.

    Exports repeat a key as exact copies, where any copy will do. Taking the
    minimum of the row (columns compared in order, NULL first) also makes
    the choice repeatable when versions do differ. It is an aggregate with a
    map-side partial step, so a key repeated many times is reduced before
    it is shuffled.
    """
    rest = [c for c in df.columns if c != key]
    if not rest:
        return df.select(key).distinct()
    smallest = F.min(F.struct(*[F.col(c) for c in rest])).alias("_row")
    return (
        df.groupBy(key)
        .agg(smallest)
        .select(key, *[F.col("_row").getField(c).alias(c) for c in rest])
        .select(*df.columns)
    )


def _keep(all_columns: Sequence[str], key: str, columns: Sequence[str] | None, needs: Sequence[str] = ()) -> list[str]:
    """Columns a cleaning step reads: the key, what it filters on, and what was asked for.

    Reports ask only for the columns they use, so the export scan reads
    those and nothing else.
    """
    wanted = set(all_columns if columns is None else columns) | {key, *needs}
    return [c for c in all_columns if c in wanted]


def clean_orders(raw: DataFrame, dedup: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    """Silver orders: no NULL ids, no negative amounts, typed, one row per order id.

    ``columns`` narrows the output to the order columns a caller needs (the
    id and the amount are always read, as the purge tests them).
    """
    cols = _keep(ORDERS.columns, ORDERS.key, columns, ("total_amount",))
    df = type_orders(purge_invalid_orders(raw.select(*cols)))
    if dedup:
        df = keep_one_per_key(df, ORDERS.key)
    return stamp_processing_date(df)


def clean_customers(raw: DataFrame, dedup: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Silver customers: no NULL ids and a title-cased city; repeats stay unless asked."""
    cols = _keep(CUSTOMERS.columns, CUSTOMERS.key, columns)
    df = drop_null_keys(raw.select(*cols), CUSTOMERS.key)
    if "city" in cols:
        df = type_customers(df)
    if dedup:
        df = keep_one_per_key(df, CUSTOMERS.key)
    return stamp_processing_date(df)


def clean_products(raw: DataFrame, dedup: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    cols = _keep(PRODUCTS.columns, PRODUCTS.key, columns)
    df = drop_null_keys(raw.select(*cols), PRODUCTS.key)
    df = _types_present(df, _product_types())
    if dedup:
        df = keep_one_per_key(df, PRODUCTS.key)
    return stamp_processing_date(df)


def clean_order_items(raw: DataFrame, dedup: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    cols = _keep(ORDER_ITEMS.columns, ORDER_ITEMS.key, columns)
    df = drop_null_keys(raw.select(*cols), ORDER_ITEMS.key)
    df = _types_present(df, _item_types())
    if dedup:
        df = keep_one_per_key(df, ORDER_ITEMS.key)
    return stamp_processing_date(df)


def _product_types() -> dict:
    return {
        "category": lowercase("category"),
        "unit_price": number_text("unit_price"),
        "in_stock": flag_bool("in_stock"),
    }


def _item_types() -> dict:
    return {
        "quantity": int_text("quantity"),
        "unit_price": number_text("unit_price"),
        "line_total": number_text("line_total"),
    }


def _delivery_types() -> dict:
    return {
        "delivery_minutes": int_text("delivery_minutes"),
        "distance_km": number_text("distance_km"),
        "rating": number_text("rating"),
    }


CLEAN_DELIVERY_COLUMNS = (
    "delivery_id", "order_id", "agent_id", "agent_name", "city",
    "pickup_time", "drop_time", "pickup_ts", "drop_ts",
    "delivery_minutes", "distance_km", "rating",
)


def clean_deliveries(raw: DataFrame, dedup: bool = True, columns: Sequence[str] | None = None) -> DataFrame:
    if columns is None:
        df = type_deliveries(drop_null_keys(raw.select(*DELIVERIES.columns), DELIVERIES.key))
        df = df.select(*CLEAN_DELIVERY_COLUMNS)
    else:
        cols = _keep(DELIVERIES.columns, DELIVERIES.key, columns)
        df = drop_null_keys(raw.select(*cols), DELIVERIES.key)
        df = _types_present(df, _delivery_types())
    if dedup:
        df = keep_one_per_key(df, DELIVERIES.key)
    return stamp_processing_date(df)


CLEANERS = {
    "orders": clean_orders,
    "customers": clean_customers,
    "products": clean_products,
    "order_items": clean_order_items,
    "deliveries": clean_deliveries,
}


def order_columns(df: DataFrame) -> DataFrame:
    """The nine order columns of a silver orders frame, without stamps."""
    return df.select(*[F.col(c) for c in ORDERS.columns])
