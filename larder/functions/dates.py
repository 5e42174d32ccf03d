"""Calendar helpers: month buckets, labels and run clocks."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from larder.functions.columns import as_column


def month_start(col: str | Column) -> Column:
    """First day of the month of a DATE, as a DATE (NULL stays NULL)."""
    return F.trunc(as_column(col), "month")


def month_label(col: str | Column) -> Column:
    """A DATE's month as 'yyyy-MM' text."""
    return F.date_format(as_column(col), "yyyy-MM")


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def utc_text(spark: SparkSession, col: Column, pattern: str) -> Column:
    """Render an instant in UTC whatever the session time zone is."""
    return F.date_format(F.to_utc_timestamp(col, session_time_zone(spark)), pattern)


def event_time_text(spark: SparkSession, col: Column | None = None) -> Column:
    """Instant (default: now) as UTC 'yyyy-MM-ddTHH:mm:ss.SSSSSS' text."""
    ts = F.current_timestamp() if col is None else col
    return utc_text(spark, ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
