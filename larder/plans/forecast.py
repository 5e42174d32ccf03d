"""Forecast of the units each product sells next month, from its monthly sales.

The forecast is a smoothed level: after each month it moves by a share of the
difference between what was sold and the level. The share is the one that would have
forecast the months so far best, recent months counting more, over all products. A share
of 1 repeats the last month. The same method, given earlier months only, forecasts the
last month too, which shows how far to trust it.

Each product's months are one short array, so all products are smoothed in parallel and
only one error per share comes back to choose from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.dates import month_label, month_start
from larder.functions.parsing import date_text, int_text

SHARES = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 1.0)
#: What an error counts a month later.
FADING = 0.8


def monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Units per ``product_id`` and ``month`` (its first day), from the raw exports.

    Exact copies of a line count once. A line's month is that of its order's earliest
    readable date; lines without one, without a product or without a readable quantity
    are no sales.
    """
    dates = orders.select("order_id", date_text("order_date").alias("order_date")).dropna()
    months = dates.groupBy("order_id").agg(month_start(F.min("order_date")).alias("month"))
    sold = items.filter("order_id IS NOT NULL AND product_id IS NOT NULL").distinct().withColumn("units", int_text("quantity").cast("bigint"))
    sales = sold.filter("units IS NOT NULL").join(months, "order_id")
    return sales.groupBy("product_id", "month").agg(F.sum("units").alias("units"))


def _smoothed(units: Column, share: float) -> Column:
    """The level after the months in ``units`` (``level``), and the faded squared errors of its forecasts (``error``)."""
    start = F.struct(F.coalesce(F.try_element_at(units, F.lit(1)), F.lit(0.0)).alias("level"), F.lit(0.0).alias("error"))

    def month(state: Column, sold: Column) -> Column:
        miss = sold - state["level"]
        return F.struct((state["level"] + miss * share).alias("level"), (state["error"] * FADING + miss * miss).alias("error"))

    return F.aggregate(units, start, month)


def _best_share(series: DataFrame, units: Column) -> float:
    errors = series.agg(*[F.sum(_smoothed(units, s)["error"]) for s in SHARES]).first()
    return min(zip(errors, SHARES))[1]


def product_demand_forecast(sales: DataFrame) -> DataFrame:
    """Expected units next month per product, with what sold last month and what was forecast for it.

    ``sales`` are stored :func:`monthly_sales`; the last month is the latest one in them,
    and months without sales count as 0.
    """
    first, last = sales.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "units")))  # at most an entry a month
    series = sales.groupBy("product_id").agg(by_month.alias("sold"))
    series = series.select("product_id", F.transform(months, lambda m: F.coalesce(F.col("sold")[m], F.lit(0)).cast("double")).alias("units"))
    every, earlier = F.col("units"), F.slice("units", 1, F.greatest(F.size("units") - 1, F.lit(0)))
    if first is None:  # no sales, so no rows
        best = best_before = SHARES[-1]
    else:
        best, best_before = _best_share(series, every), _best_share(series, earlier)
    forecast = lambda units, share: F.greatest(_smoothed(units, share)["level"], F.lit(0.0))
    return series.select(
        "product_id",
        month_label(F.add_months(F.lit(last).cast("date"), 1)).alias("forecast_month"),
        forecast(every, best).alias("expected_units"),
        F.element_at("units", -1).cast("bigint").alias("last_month_units"),
        forecast(earlier, best_before).alias("backtest_units"),
    )
