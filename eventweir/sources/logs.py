"""Message and notification logs stored as directories of Parquet files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventweir.filesystem import Location
from eventweir.session import parallelism

SPLIT_BYTES = 128 << 20

# Once decoded and cached, messages take about 15 times their size on disk.
SMALL_SPLIT_BYTES = 8 << 20

# Each row group is read by one task, so small row groups allow parallel reads of just a few files.
ROW_GROUP_BYTES = 4 << 20

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


def batch_bytes(spark: SparkSession) -> int:
    """Return a batch size that gives each task one full split and fits in the executor cache."""
    return parallelism(spark) * SPLIT_BYTES


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the session's file split size to keep decoded partitions small.

    File streams read the setting on every batch, so keep the context open while the query runs.
    Contexts may overlap without blocking: only the one that lowered the setting restores it.
    """
    original_size = spark.conf.get(_SPLIT_SETTING)
    if (
        spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(original_size)
        <= SMALL_SPLIT_BYTES
    ):
        yield
        return
    spark.conf.set(_SPLIT_SETTING, SMALL_SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_size)


def read_log(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Recursively read the Parquet files under ``path`` as a stream.

    ``max_bytes_per_batch`` splits a backlog into batches. Each batch reads at least one file.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def replay_in_batches(
    df: DataFrame, batch_col: Column, path: str
) -> Iterator[DataFrame]:
    """Replay retained rows into the log at ``path``, ordered by the integer column ``batch_col``.

    Each iteration publishes the next batch and yields the log as a stream for a job to consume.
    The rows are read and written once, regardless of the number of batches.
    """
    log_dir = Location(df.sparkSession, path)
    staging_dir = log_dir.staging()
    writer = df.withColumn("wave", batch_col).write.option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    writer.partitionBy("wave").parquet(staging_dir.path)
    partition_dirs = (name for name in staging_dir.names() if name.startswith("wave="))
    for batch_number in sorted(
        int(name.removeprefix("wave=")) for name in partition_dirs
    ):
        (staging_dir / f"wave={batch_number}").move_to(log_dir / f"wave={batch_number}")
        yield read_log(df.sparkSession, path, df.schema)
