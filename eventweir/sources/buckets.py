"""Match uploads to files and read their lines, entirely on the executors."""

from __future__ import annotations

import math
import re
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    format_string,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from eventweir.filesystem import Location
from eventweir.functions.text import split_lines
from eventweir.operators.merging import union_by_name
from eventweir.operators.notices import is_finished_upload, upload_columns
from eventweir.session import materialize, parallelism
from eventweir.sources import bucket_io

cloudpickle.register_pickle_by_value(bucket_io)

FILE_SPLIT_BYTES = 16 << 20

# Used to estimate a file's uncompressed size, which is unknown until it is read.
COMPRESSION_RATIO = 5

_COMPRESSED_EXTENSIONS = [
    ext for exts, _ in bucket_io.COMPRESSIONS.values() for ext in exts
]


def notices_to_uploads(notices: DataFrame, root: str) -> DataFrame:
    """Convert batch or streaming notices to ``schemas.UPLOADS`` for files under ``root``."""
    uri = Location(notices.sparkSession, root).uri()
    is_finished = is_finished_upload().alias("is_finished")
    return notices.select(*upload_columns(), lit(uri).alias("root"), is_finished)


def match_files(uploads: DataFrame) -> DataFrame:
    """Return one row per finished upload and file matching its ``target``.

    Adds ``file_path`` and ``file_size``. An unmatched target yields one row with both null.
    Unless a target ``is_literal``, ``*`` matches any sequence of characters except ``/``.
    """
    finished = uploads.where("is_finished").repartition(
        parallelism(uploads.sparkSession)
    )
    schema = _extend_schema(uploads, "file_path string, file_size bigint")
    return finished.mapInArrow(bucket_io.list_matches, schema).drop(
        "is_literal", "is_finished"
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List ``path`` and ``modified_at`` of all files under ``root``, breadth-first on executors."""
    list_folders = partial(bucket_io.list_folders, Location(spark, root).uri())
    directories = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    levels = []
    while not directories.isEmpty():
        entries = directories.repartition(parallelism(spark)).mapInArrow(
            list_folders, "path string, is_file boolean, modified_at timestamp"
        )
        levels.append(materialize(entries))
        directories = levels[-1].where(~col("is_file")).select("path")
    return union_by_name(levels).where("is_file").drop("is_file")


def split_files(
    files: DataFrame, piece_bytes: int | Column = FILE_SPLIT_BYTES
) -> DataFrame:
    """Return one row per split (``piece``) of each matched file, with estimated ``text_bytes``.

    Compressed files are not splittable, so each is a single split regardless of size.
    """
    size = coalesce("file_size", lit(0))
    compressed = col("file_path").rlike(
        rf"(?i)({'|'.join(map(re.escape, _COMPRESSED_EXTENSIONS))})\z"
    )
    num_splits = when(compressed, 1).otherwise(
        greatest(ceil(size / piece_bytes), lit(1))
    )
    text_bytes = when(compressed, size * COMPRESSION_RATIO).otherwise(
        ceil(size / num_splits)
    )
    sized_files = files.withColumns({"pieces": num_splits, "text_bytes": text_bytes})
    return sized_files.withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))


def read_lines(
    splits: DataFrame, spread_above: int | None = FILE_SPLIT_BYTES, text_bytes: int = 0
) -> DataFrame:
    """Read the output of :func:`split_files` as one ``payload`` per line, with its ``compression``.

    Each split is fetched and decompressed once. Blocks of splits over ``spread_above`` bytes are
    then repartitioned across all tasks. A null payload marks a missing or corrupt file.
    Pass the total ``text_bytes`` of all splits to scale the task count instead of the task size.
    """
    num_tasks = max(
        parallelism(splits.sparkSession), math.ceil(text_bytes / FILE_SPLIT_BYTES)
    )
    block = col("block")

    def read_blocks(df: DataFrame) -> DataFrame:
        # Salt with the partition ID to avoid skew when many notices reference the same file.
        salted = df.withColumn("origin", spark_partition_id())
        repartitioned = salted.repartition(
            num_tasks, "file_path", "piece", "origin"
        ).drop("origin")
        schema = _extend_schema(df, "compression string, block binary")
        return repartitioned.mapInArrow(bucket_io.read_pieces, schema)

    if spread_above is None:
        blocks = read_blocks(splits)
    else:
        is_large = col("text_bytes") > spread_above
        shuffled_blocks = read_blocks(splits.where(is_large)).repartition(
            num_tasks, block
        )
        blocks = read_blocks(splits.where(~is_large)).union(shuffled_blocks)
    lines = split_lines(make_valid_utf8(block.cast("string")))
    return (
        blocks.where(block.isNull() | (length(block) > 0))
        .withColumn("payload", explode_outer(lines))
        .drop("root", "file_size", "pieces", "piece", "text_bytes", "block")
    )


def validate_uploads(df: DataFrame, strict: bool) -> DataFrame:
    """Validate matched files or their lines.

    An upload is invalid if it has no target (``incomplete``), matches no file (``unmatched``) or
    references a corrupt file (``damaged``). If ``strict``, an invalid upload fails the job.
    Otherwise its placeholder row, which holds no line, has the reason in ``problem``.
    """
    problem = when(col("target").isNull(), "incomplete")
    problem = problem.when(col("file_path").isNull(), "unmatched")
    if "payload" in df.columns:
        problem = problem.when(col("payload").isNull(), "damaged")
    if not strict:
        return df.withColumn("problem", problem)
    error_message = format_string(
        "notice %d is %s: %s", "message_id", problem, "target"
    )
    return df.where(assert_true(problem.isNull(), error_message).isNull())


def read_announced_lines(
    notices: DataFrame, root: str, strict: bool = True
) -> DataFrame:
    """Read the lines of all files in ``notices``, each with its notice's ID and publish time.

    This uses a single query plan. Jobs that write tables use :mod:`eventweir.loading.parts`.
    """
    return validate_uploads(
        read_lines(split_files(match_files(notices_to_uploads(notices, root)))), strict
    )


def write_files(files: DataFrame, root: str) -> int:
    """Write each ``file_text`` to its ``file_path`` under ``root`` and return the file count.

    Text is compressed if its path ends in ``.gz``; binary content is written unchanged.
    """
    write = partial(bucket_io.write_texts, Location(files.sparkSession, root).uri())
    return (
        files.select("file_path", "file_text")
        .mapInArrow(write, "file_path string")
        .count()
    )


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
