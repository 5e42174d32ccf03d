"""Business reports over cleaned (and, where stated, raw) orders, lines and deliveries.

Every report aggregates before it windows or sorts, so the expensive part is
a partial-then-final hash aggregate and the window only sees one row per
group. Money is summed exactly (see :mod:`larder.functions.money`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import (
    date_text,
    event_instant,
    month_start,
    money,
    money_avg,
    money_sum,
    number_text,
    percentage,
)
from larder.operators.aggregates import conditional_count
from larder.operators.joins import join_orders_customers
from larder.operators.windows import lag_change, rank_desc_within, rank_within, running_total, top_k_per_group
from larder.plans.cleaning import clean_orders, order_columns, purge_invalid_orders

SLA_MINUTES = 15
DELIVERED = "DELIVERED"


def city_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and mean order value per city, every status included.

    An order with no amount is counted but left out of the sum and the mean.
    """
    return orders.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_revenue"),
        money_avg("total_amount").alias("avg_order_value"),
    )


def city_revenue_priced(orders: DataFrame) -> DataFrame:
    """City revenue over orders that have an amount, largest revenue first."""
    priced = orders.filter(F.col("total_amount").isNotNull())
    return city_revenue(priced).orderBy(F.col("total_revenue").desc(), F.col("city").asc_nulls_last())


def product_performance(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and revenue per product category, largest revenue first.

    Lines are first summed per product, which turns a product on a tenth of
    all lines into one row per partition before any shuffle; only then are
    the per-product sums joined to the catalogue (inner: unknown or NULL
    products drop out) and rolled up to categories.
    """
    per_product = items.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(money("line_total")).alias("revenue"),
    )
    catalogue = products.select("product_id", "category")
    joined = per_product.join(catalogue, "product_id", "inner")
    return (
        joined.groupBy("category")
        .agg(
            F.sum("units").alias("total_units_sold"),
            F.sum("revenue").cast("double").alias("total_revenue"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
    )


def delivery_sla(deliveries: DataFrame, minutes: int = SLA_MINUTES) -> DataFrame:
    """Per city: deliveries, those within ``minutes`` (NULL minutes miss) and the percentage."""
    return (
        deliveries.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("total_deliveries"),
            conditional_count(F.col("delivery_minutes") <= minutes).alias("within_sla"),
        )
        .withColumn("sla_percentage", percentage("within_sla", "total_deliveries"))
    )


def running_city_revenue(orders: DataFrame) -> DataFrame:
    """Monthly revenue per city and its running total, months ascending with NULL last."""
    monthly = orders.groupBy("city", month_start("order_date").alias("month")).agg(
        F.sum(money("total_amount")).alias("revenue")
    )
    running = running_total(["city"], F.col("month").asc_nulls_last(), "revenue")
    return monthly.select(
        "city",
        "month",
        F.col("revenue").cast("double").alias("monthly_revenue"),
        running.cast("double").alias("running_total"),
    )


def top_customers_by_orders(orders: DataFrame, k: int = 3) -> DataFrame:
    """Top k (customer, city) pairs per city by order count, ties included."""
    counts = orders.groupBy("customer_id", "city").agg(F.count(F.lit(1)).alias("order_count"))
    return top_k_per_group(counts, ["city"], "order_count", k, rank_col="city_rank").select(
        "city", "customer_id", "order_count", "city_rank"
    )


def customer_spend_rank(raw_orders: DataFrame, raw_customers: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spend per (customer, name, order city) on the raw exports, ranked within the city.

    Orders are summed per (customer, city) before the join, so the join sees
    one row per pair instead of one per order; a repeated customer row then
    multiplies the pair's sum by the number of copies, exactly as joining
    every order would. The rank within a city is computed without putting a
    whole city in one task (see :func:`rank_desc_within`); one city holds a
    third of all orders.
    """
    if partitions is None:
        partitions = int(raw_orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_pair = raw_orders.groupBy("customer_id", "city").agg(
        F.sum(money(number_text("total_amount"))).alias("spend"),
        F.count(number_text("total_amount")).alias("priced"),
    )
    customers = raw_customers.select("customer_id", "name")
    joined = join_orders_customers(per_pair, customers)
    per_group = joined.groupBy("customer_id", "name", "city").agg(
        F.sum("spend").alias("spend"), F.sum("priced").alias("priced")
    )
    total = F.when(F.col("priced") > 0, F.col("spend")).cast("double")
    ranked = per_group.select("customer_id", "name", "city", total.alias("total_order_amount"))
    return rank_desc_within(ranked, "city", "total_order_amount", "city_rank", partitions)


def monthly_order_change(raw_orders: DataFrame) -> DataFrame:
    """Orders per month of the raw export and the change from the previous month with rows."""
    monthly = raw_orders.groupBy(month_start(date_text("order_date")).alias("month")).agg(
        F.count("order_id").alias("order_count")
    )
    return lag_change(
        monthly, F.col("month").asc_nulls_last(), "order_count", "prev_month_count", "change"
    ).orderBy(F.col("month").asc_nulls_last())


def frequent_customers(
    raw_orders: DataFrame, min_orders: int = 4, min_delivered: int = 0, status: str = DELIVERED
) -> DataFrame:
    """Customers with at least ``min_orders`` orders on the raw export, most first."""
    per_customer = raw_orders.groupBy("customer_id").agg(
        F.count("order_id").alias("total_orders"),
        conditional_count(F.col("status") == status).alias("delivered_count"),
    )
    return per_customer.filter(
        (F.col("total_orders") >= min_orders) & (F.col("delivered_count") >= min_delivered)
    ).orderBy(F.col("total_orders").desc(), F.col("customer_id").asc_nulls_last())


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers per month of first order, and how many ordered in the data's latest month.

    One aggregate gives each customer's first and last order month; a second
    folds customers into (first month, last month) pairs, a table of at most
    months x months rows. The latest month overall is the largest last month
    of that small table, so the orders are read and shuffled only once. The
    NULL customer forms its own group and counts 0 in both columns.
    """
    per_customer = orders.groupBy("customer_id").agg(
        month_start(F.min("order_date")).alias("first_month"),
        month_start(F.max("order_date")).alias("last_month"),
    )
    pairs = per_customer.groupBy("first_month", "last_month").agg(
        F.count("customer_id").alias("customers")
    )
    everything = Window.partitionBy()
    latest = F.max("last_month").over(everything)
    flagged = pairs.withColumn("active", F.coalesce(F.col("last_month") == latest, F.lit(False)))
    return (
        flagged.groupBy(F.col("first_month").alias("acquisition_month"))
        .agg(
            F.sum("customers").alias("customers_acquired"),
            F.sum(F.when(F.col("active"), F.col("customers")).otherwise(F.lit(0))).alias("still_active"),
        )
        .orderBy(F.col("acquisition_month").asc_nulls_last())
    )


def payment_method_share(orders: DataFrame) -> DataFrame:
    """Orders, revenue and share of all revenue per payment method.

    The overall revenue is a window sum over the per-method rows (one row per
    payment method), so the orders are aggregated only once.
    """
    per_method = orders.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(money("total_amount")).alias("revenue"),
    )
    overall = F.sum("revenue").over(Window.partitionBy())
    return per_method.select(
        "payment_method",
        "total_orders",
        F.col("revenue").cast("double").alias("total_revenue"),
        percentage("revenue", overall).alias("revenue_pct"),
    )


def delivered_orders(bronze_orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Bronze orders whose status text equals ``status`` exactly, with customer and amount."""
    return bronze_orders.filter(F.col("status") == status).select(
        "order_id", "customer_id", "total_amount"
    )


def order_preview(raw_orders: DataFrame, n: int = 5) -> DataFrame:
    """The n clean orders with the smallest ids (code-point order), ascending.

    The ids are found from two columns; only the rows that carry them are then read
    in full and cleaned.
    """
    ids = purge_invalid_orders(raw_orders.select("order_id", "total_amount")).select("order_id").distinct().orderBy("order_id").limit(n)
    shown = raw_orders.join(F.broadcast(ids), "order_id", "left_semi")  # n ids
    return order_columns(clean_orders(shown)).orderBy("order_id")


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per customer: orders, total and mean spend, and first and last order dates.

    One aggregate over cleaned orders; the NULL customer is one group.
    """
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("total_amount").alias("total_spend"),
        money_avg("total_amount").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def delivery_agent_performance(deliveries: DataFrame, minutes: int = SLA_MINUTES) -> DataFrame:
    """Per delivery agent: deliveries, mean minutes and rating, and the share within the SLA."""
    return (
        deliveries.groupBy("agent_id", "agent_name")
        .agg(
            F.count(F.lit(1)).alias("total_deliveries"),
            F.avg("delivery_minutes").alias("avg_minutes"),
            conditional_count(F.col("delivery_minutes") <= minutes).alias("within_sla"),
            F.avg("rating").alias("avg_rating"),
        )
        .withColumn("sla_percentage", percentage("within_sla", "total_deliveries"))
        .select("agent_id", "agent_name", "total_deliveries", "within_sla", "sla_percentage",
                "avg_minutes", "avg_rating")
    )


MICROS_PER_DAY = 86_400_000_000


def late_order_events(lines: DataFrame, late_days: int = 1) -> DataFrame:
    """How late live order events land: per UTC month of landing, events and late events.

    Live app orders carry ``event_time``; an event is late when it landed
    ``late_days`` days or more after that time. One row per landing month
    with live events: their count, the late ones, the late share (percent,
    two places) and the largest delay in whole days.
    """
    tz = lines.sparkSession.conf.get("spark.sql.session.timeZone")
    live = lines.filter(F.col("feed") == "orders").select(
        "landed_at", event_instant(F.get_json_object("body", "$.event_time")).alias("event_ts")
    ).filter(F.col("event_ts").isNotNull())
    delay = F.unix_micros("landed_at") - F.unix_micros("event_ts")
    landed_month = F.trunc(F.to_date(F.to_utc_timestamp("landed_at", tz)), "month")
    per_month = live.groupBy(landed_month.alias("landed_month")).agg(
        F.count(F.lit(1)).alias("live_events"),
        conditional_count(delay >= late_days * MICROS_PER_DAY).alias("late_events"),
        F.max(delay).alias("max_delay"),
    )
    return per_month.select(
        "landed_month",
        "live_events",
        "late_events",
        percentage("late_events", "live_events").alias("late_pct"),
        F.floor(F.col("max_delay") / MICROS_PER_DAY).cast("int").alias("max_days_late"),
    ).orderBy("landed_month")


def product_revenue_rank(items: DataFrame, products: DataFrame) -> DataFrame:
    """Products ranked by revenue within their category, ties sharing a rank.

    Lines are summed per product before the join, so the window sees one row
    per product of the catalogue (a table that does not grow with orders).
    """
    per_product = items.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        F.sum(money("line_total")).alias("revenue"),
    )
    catalogue = products.select("product_id", "product_name", "category")
    joined = per_product.join(catalogue, "product_id", "inner")
    ranked = joined.select(
        "category", "product_id", "product_name", "units_sold",
        F.col("revenue").cast("double").alias("revenue"),
    )
    return ranked.withColumn("category_rank", rank_within(["category"], "revenue", nulls_last=True))


def revenue_gap(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Why revenue by order and revenue by product differ: seven rows of ``cause``, ``records`` and ``amount``.

    The first row is what all orders are worth, the last what all lines of known
    products are worth, and the five between lead from one to the other. Lines are summed per
    order before they meet the orders, and one aggregate gives all rows.
    """
    known = products.select("product_id").distinct().withColumn("known", F.lit(True))
    worth = F.coalesce(money("line_total"), F.lit(0).cast("decimal(38,10)"))
    lines = items.select("order_id", "product_id", worth.alias("worth")).join(known, "product_id", "left")
    unknown = F.col("known").isNull()
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("worth").alias("lines_worth"),
        conditional_count(unknown).alias("strays"),
        F.sum(F.when(unknown, F.col("worth")).otherwise(0)).alias("strays_worth"),
    )
    own = orders.select(F.col("order_id").alias("id"), money("total_amount").alias("paid"))
    both = own.join(per_order, own["id"] == per_order["order_id"], "full_outer")

    ordered, listed, priced = F.col("id").isNotNull(), F.col("lines").isNotNull(), F.col("paid").isNotNull()
    one, lines_worth, paid = F.lit(1), F.col("lines_worth"), F.col("paid")
    # Cause, the rows it concerns, what each counts for, and what each is worth.
    causes = [
        ("order_revenue", ordered, one, paid),
        ("orders_without_lines", ordered & ~listed, one, -paid),
        ("orders_without_amount", ordered & listed & ~priced, one, lines_worth),
        ("charges_beyond_lines", ordered & listed & priced, one, lines_worth - paid),
        ("lines_without_order", ~ordered, F.col("lines"), lines_worth),
        ("lines_without_product", listed, F.col("strays"), -F.col("strays_worth")),
        ("product_revenue", listed, F.col("lines") - F.col("strays"), lines_worth - F.col("strays_worth")),
    ]
    sums = both.agg(*[F.sum(F.when(rows, n)).alias(f"n{i}") for i, (_, rows, n, _) in enumerate(causes)],
                    *[F.sum(F.when(rows, amount)).alias(f"a{i}") for i, (_, rows, _, amount) in enumerate(causes)])
    filled = lambda name, kind: F.coalesce(F.col(name).cast(kind), F.lit(0).cast(kind))
    rows = [F.struct(F.lit(c[0]).alias("cause"), filled(f"n{i}", "bigint").alias("records"), filled(f"a{i}", "double").alias("amount")) for i, c in enumerate(causes)]
    return sums.select(F.inline(F.array(*rows)))
