"""Result tables of the session catalog, written and read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources.catalog import create_database


def materialize_table(df: DataFrame, database: str, name: str, path: str) -> DataFrame:
    """Create or replace the named table from a query's result, and read it back by name.

    The rows are stored under ``path``, a new folder, so replacing a table leaves the
    files of its earlier version to readers that still use them.
    """
    create_database(df.sparkSession, database, f"{path}-database")
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"{database}.{name}")
    return table_scan(df.sparkSession, database, name)


def table_scan(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A catalog table by name."""
    return spark.read.table(f"{database}.{name}")
