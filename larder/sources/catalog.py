"""Registering stored layers as named tables of the session catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` unless it is there; an existing one keeps its location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def register_tables(
    spark: SparkSession, database: str, tables: Mapping[str, str], database_location: str | None = None
) -> DataFrame:
    """Create ``database`` if needed, register each Parquet folder as a table, list them.

    Tables are external: dropping one leaves its files in place. Partition
    folders (``name=value``) are discovered when the table is registered.
    """
    create_database(spark, database, database_location)
    for name, path in tables.items():
        full = f"{_quote(database)}.{_quote(name)}"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
        try:
            spark.catalog.recoverPartitions(f"{database}.{name}")
        except Exception as exc:  # an unpartitioned table has no partitions to recover
            if "NOT_A_PARTITIONED_TABLE" not in str(exc) and "not partitioned" not in str(exc).lower():
                raise
    return spark.sql(f"SHOW TABLES IN {_quote(database)}")
