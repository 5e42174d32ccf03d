"""The five entities of the order platform and the shape of their exports.

Each export arrives as text columns. An :class:`Entity` names the export's
columns, its key, the feed that streams it, and the table the export is
stored under. Cleaning, loading, profiling and streaming all read these
specs, so a column is named in one place only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class Entity:
    name: str
    key: str
    columns: tuple[str, ...]
    export_table: str

    @property
    def text_schema(self) -> StructType:
        """The export as the source system writes it: every column text."""
        return StructType([StructField(c, StringType(), True) for c in self.columns])

    @property
    def feed(self) -> str:
        return self.name


ORDERS = Entity(
    name="orders",
    key="order_id",
    columns=(
        "order_id",
        "customer_id",
        "order_date",
        "order_time",
        "status",
        "total_amount",
        "delivery_minutes",
        "payment_method",
        "city",
    ),
    export_table="raw_orders",
)

CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    columns=("customer_id", "name", "city", "signup_date", "membership_tier", "email", "phone"),
    export_table="raw_customers",
)

PRODUCTS = Entity(
    name="products",
    key="product_id",
    columns=("product_id", "product_name", "category", "unit_price", "unit", "supplier_name", "in_stock"),
    export_table="raw_products",
)

ORDER_ITEMS = Entity(
    name="order_items",
    key="item_id",
    columns=("item_id", "order_id", "product_id", "quantity", "unit_price", "line_total"),
    export_table="raw_order_items",
)

DELIVERIES = Entity(
    name="deliveries",
    key="delivery_id",
    columns=(
        "delivery_id",
        "order_id",
        "agent_id",
        "agent_name",
        "city",
        "pickup_time",
        "drop_time",
        "delivery_minutes",
        "distance_km",
        "rating",
    ),
    export_table="raw_deliveries",
)

# Load order of the batch job and of the daily refresh.
ALL_ENTITIES: tuple[Entity, ...] = (ORDERS, CUSTOMERS, PRODUCTS, ORDER_ITEMS, DELIVERIES)
BY_NAME = {e.name: e for e in ALL_ENTITIES}

# Time fields events add to an entity's export columns. Replayed export rows
# carry event_timestamp; live app orders carry event_time and ingest_date.
EVENT_TIME_FIELDS = {
    "orders": ("event_timestamp", "event_time"),
    "customers": ("event_timestamp",),
    "products": ("event_timestamp",),
    "order_items": ("event_timestamp",),
    "deliveries": ("event_timestamp",),
}

# Fields the live ordering app adds to some order events (from mid-2024 on).
# Bronze orders always carry them, NULL on events that lack them.
APP_ORDER_FIELDS = ("coupon_code", "channel", "notes")

# Fields an event may carry that bronze replaces with its own lineage.
REPLACED_EVENT_FIELDS = ("ingest_date",)

# The four lineage columns every bronze table must carry.
LINEAGE_COLUMNS = ("_source", "_ingest_ts", "_file_name", "_run_id")

# All columns a bronze row has beside its data.
BRONZE_STAMPS = ("_source", "_ingest_ts", "_file_name", "_file_path", "_run_id", "_landed_at", "ingest_date")


def declared_feed_fields(feed: str) -> list[str]:
    """The fields a feed is known to carry, in the order bronze lays them out."""
    extra = APP_ORDER_FIELDS if feed == "orders" else ()
    return list(BY_NAME[feed].columns) + list(EVENT_TIME_FIELDS[feed]) + list(extra)
