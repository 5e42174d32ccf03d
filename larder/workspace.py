"""Where jobs keep their tables, checkpoints and scratch output.

On a cluster every executor must see the same storage, so the root is the
shared folder the cluster names in ``spark.checkpoint.dir``. Each job run
takes a fresh sub-folder of it and never removes anything it did not create.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint folder when it was set with
    ``setCheckpointDir``. Raises when neither is set: a machine-local
    temporary folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


@dataclass(frozen=True)
class Layout:
    """Locations of one deployment's layers under a base folder."""

    base: str

    def bronze(self, feed: str) -> str:
        return f"{self.base}/bronze/{feed}"

    def silver(self, entity: str) -> str:
        return f"{self.base}/silver/{entity}"

    def gold(self, name: str) -> str:
        return f"{self.base}/gold/{name}"

    def processed(self, entity: str) -> str:
        return f"{self.base}/processed/{entity}"

    def checkpoint(self, name: str) -> str:
        return f"{self.base}/_checkpoints/{name}"

    def schema_store(self, feed: str) -> str:
        return f"{self.base}/_schemas/{feed}"

    def scratch(self, name: str) -> str:
        return f"{self.base}/_scratch/{name}-{uuid.uuid4().hex[:8]}"


def new_layout(spark: SparkSession, prefix: str = "larder") -> Layout:
    """A fresh base folder under the shared root for one run of a job."""
    return Layout(f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}")


def ensure_table(spark: SparkSession, path: str, schema, partition_by: tuple[str, ...] = ()) -> None:
    """Create an empty Parquet table at ``path`` unless one is there; existing files stay.

    Appending no rows creates the folder, so readers with a declared schema
    find the table from the first run on. For a partitioned table the empty
    append writes no data file at all, which keeps the folder's partition
    layout uniform.
    """
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
