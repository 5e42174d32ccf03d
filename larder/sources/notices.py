"""File-arrival notifications: which files landed, where, and how large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def landing_file_audit(notices: DataFrame) -> DataFrame:
    """One row per record of each notice: bucket, folder, file name and size.

    The folder is the object key up to its last ``/`` and the file name the
    part after it; keys are split exactly as written. A notice delivered
    twice under a new id gives its rows again under that id.
    """
    records = notices.select("notice_id", F.explode("records").alias("r"))
    key = F.col("r.s3.object.key")
    file_name = F.substring_index(key, "/", -1)
    directory = F.regexp_extract(key, r"^(.*)/[^/]*$", 1)
    return records.select(
        "notice_id",
        F.col("r.s3.bucket.name").alias("bucket"),
        directory.alias("directory"),
        file_name.alias("file_name"),
        F.col("r.s3.object.size").cast("bigint").alias("size_bytes"),
    )


# Columns of Spark's binaryFile source; the content column is never selected,
# so file contents are not read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_file_stream_audit(spark, landing: str) -> DataFrame:
    """Newly landed files as a stream: folder, name and size from the listing, contents unread."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(landing)
    )
    return files.select(
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("directory"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
    )
