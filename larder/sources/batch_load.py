"""Batch loads: an export read with its declared schema, typed, and written as Parquet.

Each load reads its export once. Rows read and rows kept are counted with
``observe`` while the write runs, so there is no separate counting scan.
Loads keep repeated rows and change no case: they only drop rows without a
key and type the columns. The first failing entity stops a multi-entity run.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.entities import ALL_ENTITIES, BY_NAME, Entity
from larder.functions import date_text, flag_int, instant_text, int_text, number_text
from larder.operators.filters import drop_null_keys
from larder.operators.lineage import stamp_load
from larder.operators.transforms import apply_transforms
from larder.sources.exports import read_export


def _load_orders(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"order_date": date_text("order_date"), "total_amount": number_text("total_amount")}
    )


def _load_customers(df: DataFrame) -> DataFrame:
    return df.withColumn("signup_date", date_text("signup_date"))


def _load_products(df: DataFrame) -> DataFrame:
    return df.withColumns({"unit_price": number_text("unit_price"), "in_stock": flag_int("in_stock")})


def _load_order_items(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "quantity": int_text("quantity"),
            "unit_price": number_text("unit_price"),
            "line_total": number_text("line_total"),
        }
    )


def _load_deliveries(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "pickup_time": instant_text("pickup_time"),
            "drop_time": instant_text("drop_time"),
            "delivery_minutes": int_text("delivery_minutes"),
            "distance_km": number_text("distance_km"),
            "rating": number_text("rating"),
        }
    )


# Named transforms a load may apply, in the order its configuration lists them.
TRANSFORMS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "type_orders": _load_orders,
    "type_customers": _load_customers,
    "type_products": _load_products,
    "type_order_items": _load_order_items,
    "type_deliveries": _load_deliveries,
    "stamp_load": stamp_load,
}

# Per entity: the transforms applied after rows without a key are dropped.
LOAD_CONFIG: Mapping[str, tuple[str, ...]] = {
    "orders": ("type_orders", "stamp_load"),
    "customers": ("type_customers", "stamp_load"),
    "products": ("type_products", "stamp_load"),
    "order_items": ("type_order_items", "stamp_load"),
    "deliveries": ("type_deliveries", "stamp_load"),
}


def typed_load(raw: DataFrame, entity: Entity, config: Mapping[str, Sequence[str]] = LOAD_CONFIG) -> DataFrame:
    """The load's output rows: keyed rows with the entity's configured transforms applied."""
    return apply_transforms(drop_null_keys(raw, entity.key), config[entity.name], TRANSFORMS)


@dataclass(frozen=True)
class LoadResult:
    entity: str
    rows_read: int
    rows_written: int

    @property
    def rows_dropped(self) -> int:
        return self.rows_read - self.rows_written


def load_entity(
    spark: SparkSession, src: str, dst: str, entity: Entity, fmt: str = "parquet"
) -> LoadResult:
    """Load one export into typed Parquet at ``dst``, replacing what was there."""
    read_obs = Observation(f"read_{entity.name}")
    kept_obs = Observation(f"kept_{entity.name}")
    raw = read_export(spark, src, entity, fmt).observe(read_obs, F.count(F.lit(1)).alias("n"))
    out = typed_load(raw, entity).observe(kept_obs, F.count(F.lit(1)).alias("n"))
    out.write.mode("overwrite").parquet(dst)
    return LoadResult(entity.name, int(read_obs.get["n"]), int(kept_obs.get["n"]))


def load_all(
    spark: SparkSession,
    sources: Mapping[str, str],
    destinations: Mapping[str, str],
    entities: Sequence[Entity] = ALL_ENTITIES,
    fmt: str = "parquet",
) -> list[LoadResult]:
    """Run the loads in order; an exception stops the run before later entities."""
    return [
        load_entity(spark, sources[e.name], destinations[e.name], BY_NAME[e.name], fmt)
        for e in entities
    ]


def load_report(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    """Per-entity counts of a load run: rows_read = rows_written + rows_dropped."""
    return spark.createDataFrame(
        [(r.entity, r.rows_read, r.rows_written, r.rows_dropped) for r in results],
        "entity string, rows_read bigint, rows_written bigint, rows_dropped bigint",
    )
