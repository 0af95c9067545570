"""Split a batch into size-bounded parts that are cached and written one at a time.

A few upload notices can reference terabytes, and backfill input can be any size. The split plan is
persisted before the first part is written, so a resumed run produces the same parts even if the
buckets, options or cluster have changed. Tables skip parts they have already committed.

Within a part, partition size is also bounded, since every write reads each partition from cache.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)

from eventweir.filesystem import Location
from eventweir.operators.sequence import with_row_offset
from eventweir.session import stored
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.buckets import (
    FILE_SPLIT_BYTES,
    split_files,
    match_files,
    read_lines,
    validate_uploads,
)
from eventweir.sources.logs import ROW_GROUP_BYTES, SPLIT_BYTES, batch_bytes

# Maximum bytes of text to decode per task, and the per-row overhead added to the payload size.
TASK_TEXT_BYTES = 64 << 20
_ROW_BYTES = 32


class BatchPart(NamedTuple):
    rows: DataFrame
    batch: Batch


def staging_folder(warehouse: Warehouse, batch: Batch) -> Location:
    """Return the folder that holds the state needed to resume a batch."""
    return Location(
        warehouse.spark, warehouse.path(f"parts/{batch.writer}/{batch.number}")
    )


def split_rows(
    df: DataFrame, warehouse: Warehouse, batch: Batch, part_bytes: int | None = None
) -> list[BatchPart]:
    """Split a stored ``df`` into parts of about ``part_bytes`` (default: one input split per task).

    Input that needs multiple parts is copied to staging once, so each part scans only its own rows.
    """
    limit = part_bytes or batch_bytes(warehouse.spark)
    folder = staging_folder(warehouse, batch) / "rows"
    if not folder.exists():
        _stage_parts(df, limit, folder)
    reader = df.sparkSession.read.schema(df.schema)
    return [
        BatchPart(reader.parquet((folder / name).path), batch / name.replace("=", ""))
        for name in folder.names()
        if name.startswith("rows=")
    ] or [BatchPart(df, batch)]


def rebalance_payloads(messages: DataFrame) -> DataFrame:
    """Repartition messages to at most ``TASK_TEXT_BYTES`` of ``payload`` per task.

    Partition sizes are measured first, and rows are shuffled only if the source produces oversized
    partitions, as a broker or a file with large row groups does.
    """
    size = coalesce(octet_length("payload"), lit(0)).cast("long") + _ROW_BYTES
    row_sizes = messages.select(spark_partition_id().alias("task"), size.alias("size"))
    partition_sizes = row_sizes.groupBy("task").agg(F.sum("size").alias("size"))
    total_bytes, max_partition_bytes = partition_sizes.agg(
        F.sum("size"), F.max("size")
    ).first()
    if not total_bytes or max_partition_bytes <= TASK_TEXT_BYTES:
        return messages
    return messages.repartition(math.ceil(2 * total_bytes / TASK_TEXT_BYTES))


def read_uploads(
    inputs: DataFrame,
    warehouse: Warehouse,
    batch: Batch,
    strict: bool = True,
    part_bytes: int | None = None,
) -> list[BatchPart]:
    """Expand the uploads in ``inputs`` into their files' lines, in parts of about ``part_bytes``.

    Uploads are rows with a non-null ``root``. All other rows are live messages and go into the
    first part. A part can exceed the limit by less than one file split.
    """
    if "root" not in inputs.columns:
        return [BatchPart(rebalance_payloads(inputs), batch)]
    is_upload = col("root").isNotNull()
    matched = validate_uploads(
        match_files(inputs.where(is_upload).drop("payload")), strict
    )
    limit = lit(part_bytes or batch_bytes(warehouse.spark))
    warehouse.matched_files.append(matched.withColumn("part_bytes", limit), batch)

    files = warehouse.matched_files.read_batch(batch)
    first, *rest = (
        validate_uploads(lines, strict) for lines in _read_lines_in_parts(files)
    )
    if "payload" in inputs.columns:
        live_messages = inputs.where(~is_upload).select(
            "message_id", "publish_time", "payload"
        )
        first = rebalance_payloads(live_messages).unionByName(
            first, allowMissingColumns=True
        )
    remaining_parts = (
        BatchPart(lines, batch / f"files{i}") for i, lines in enumerate(rest, 1)
    )
    return [BatchPart(first, batch), *remaining_parts]


def _read_lines_in_parts(files: DataFrame) -> list[DataFrame]:
    size = col("text_bytes")
    splits = split_files(files, least("part_bytes", lit(FILE_SPLIT_BYTES)))
    total_bytes, max_split_bytes, limit = splits.agg(
        F.sum(size), F.max(size), F.max("part_bytes")
    ).first()
    parts = [splits]
    if total_bytes and total_bytes > limit:
        assignments = with_row_offset(splits, splits.columns, "before", size)
        assignments = stored(
            assignments.withColumn("part", floor(col("before") / limit)), "pieces"
        )
        part_ids = sorted(
            row.part for row in assignments.select("part").distinct().collect()
        )
        parts = [
            assignments.where(col("part") == i).drop("before", "part") for i in part_ids
        ]
    repartition_threshold = (
        FILE_SPLIT_BYTES if total_bytes and max_split_bytes > FILE_SPLIT_BYTES else None
    )
    text_bytes = min(total_bytes, limit + max_split_bytes) if total_bytes else 0
    return [
        read_lines(part.drop("part_bytes"), repartition_threshold, text_bytes)
        for part in parts
    ]


def _stage_parts(df: DataFrame, limit: int, folder: Location) -> None:
    """Create ``folder``, with one partition directory per part if there are multiple parts."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if estimated_bytes <= limit:
        return folder.make_folder()
    # Spark reports a huge size when it has no estimate, so cap it at one input split per partition.
    num_splits = max(df.rdd.getNumPartitions(), 1)
    num_parts = math.ceil(min(estimated_bytes, num_splits * SPLIT_BYTES) / limit)
    if num_parts == 1:
        return folder.make_folder()
    parts_per_split = math.ceil(num_parts / num_splits)
    part_id = (
        spark_partition_id() * parts_per_split
        + monotonically_increasing_id() % parts_per_split
    ) % num_parts
    temp_folder = Location(df.sparkSession, folder.path.rpartition("/")[0]).staging()
    writer = df.withColumn("rows", part_id).write.option(
        "parquet.block.size", ROW_GROUP_BYTES
    )
    writer.partitionBy("rows").parquet(temp_folder.path)
    return temp_folder.move_to(folder)
