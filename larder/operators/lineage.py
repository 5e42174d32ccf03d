"""Lineage and load stamps added to every layer's rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def new_run_id() -> str:
    """One id for a whole run, shared by every entity it loads.

    Made on the driver so that it is the same on every row; SQL ``uuid()``
    would give each row its own.
    """
    return str(uuid.uuid4())


def add_lineage(
    df: DataFrame,
    *,
    source: str,
    entity: str,
    run_id: str,
    file_path: Column | None = None,
    ingest_ts: Column | None = None,
) -> DataFrame:
    """Add _source, _ingest_ts, _file_name (the entity), _file_path, _run_id and ingest_date."""
    ts = F.current_timestamp() if ingest_ts is None else ingest_ts
    return df.withColumns(
        {
            "_source": F.lit(source),
            "_ingest_ts": ts,
            "_file_name": F.lit(entity),
            "_file_path": F.lit(None).cast("string") if file_path is None else file_path,
            "_run_id": F.lit(run_id),
            "ingest_date": F.to_date(ts),
        }
    )


def stamp_load(df: DataFrame, now: Column | None = None) -> DataFrame:
    """Add ``ingestion_timestamp``: the load's start time, one value for every row."""
    return df.withColumn("ingestion_timestamp", F.current_timestamp() if now is None else now)


def stamp_processing_date(df: DataFrame, today: Column | None = None) -> DataFrame:
    """Add ``processing_date``: the date of the run that cleaned the row."""
    return df.withColumn("processing_date", F.current_date() if today is None else today)
