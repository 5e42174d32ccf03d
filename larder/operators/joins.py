"""Joins of the order model. Spark picks broadcasts itself, from measured sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_items_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join of order lines to products on product_id; unknown products drop out."""
    return items.join(products, "product_id", "inner")


def join_orders_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join that fetches the customer's name; NULL ids never match.

    A customer id repeated in the customer table joins each of its rows.
    """
    return orders.join(customers.select("customer_id", "name"), "customer_id", "inner")


def enrich_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Left join lines to product name, category and list price; unknown products keep NULLs.

    A small catalogue is broadcast, so a line's hot product costs nothing extra;
    otherwise adaptive execution splits a skewed product's partition.
    """
    catalogue = products.select("product_id", "product_name", "category", "unit_price")
    lines = items.select("item_id", "order_id", "product_id", "quantity", "line_total")
    return lines.join(catalogue, "product_id", "left").select(
        "item_id", "order_id", "product_id", "quantity", "line_total",
        "product_name", "category", "unit_price",
    )

