"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.workspace import shared_root

WHITESPACE = " \n"
#: Texts that a worker holds at once in all the forms that a step makes of them.
GROUP_TEXTS = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run under the shared folder that every executor reaches."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` as Parquet and read it back, which cuts its lineage and fixes its rows."""
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of at most ``GROUP_TEXTS``, which bounds what a worker makes of them at once."""
    return (batch.slice(at, GROUP_TEXTS) for batch in batches for at in range(0, len(batch), GROUP_TEXTS))


def slices(text: str, limit: int = 1 << 20):
    """Cut a long text at spaces or line ends into parts of about ``limit`` characters.

    Only the white space at a cut is left out; a run without white space stays whole.
    """
    start = 0
    while len(text) - start > limit:
        cut = max(text.rfind(c, start + 1, start + limit) for c in WHITESPACE)
        if cut < 0:
            later = [p for c in WHITESPACE if (p := text.find(c, start + limit)) >= 0]
            if not later:
                break
            cut = min(later)
        yield text[start:cut]
        start = cut + 1
    yield text[start:]
