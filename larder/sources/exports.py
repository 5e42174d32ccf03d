"""Reading the source systems' exports and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.entities import Entity


def read_export(spark: SparkSession, path: str, entity: Entity, fmt: str = "parquet") -> DataFrame:
    """Read an export with its declared all-text schema (no inference pass).

    ``fmt`` is ``parquet`` for columnar exports or ``csv`` for headered CSV.
    Only the declared columns are read, so a wide file prunes to them.
    """
    reader = spark.read.schema(entity.text_schema)
    if fmt == "csv":
        return _csv_options(reader).csv(path)
    return reader.parquet(path)


def _csv_options(reader):
    """Headered CSV kept as written: padding spaces stay, a malformed row gives NULLs."""
    return (
        reader.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def csv_scan_strings(spark: SparkSession, path: str, entity: Entity, missing_ok: bool = False) -> DataFrame:
    """Headered CSV with every value as text; a missing file gives no rows when allowed."""
    try:
        return _csv_options(spark.read.schema(entity.text_schema)).csv(path)
    except Exception as exc:  # analysis error for a path that does not exist
        if missing_ok and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], entity.text_schema)
        raise
