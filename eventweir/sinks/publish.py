"""Producer APIs for publishing typed events as live messages or bulk files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from eventweir.filesystem import Location
from eventweir.functions.times import utc_day
from eventweir.functions.wire import encode_event_payload
from eventweir.operators.notices import upload_attributes
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.buckets import list_files
from eventweir.transport import LogTransport, Transport

UNDATED = "undated"


def publish_messages(
    events: DataFrame,
    warehouse: Warehouse,
    batch: Batch,
    transport: Transport | None = None,
) -> None:
    """Publish one live message per typed event, by default to the warehouse's log."""
    messages = events.select(encode_event_payload().alias("payload"))
    (transport or LogTransport(warehouse)).send_messages(messages, batch)


def export_files(
    events: DataFrame,
    warehouse: Warehouse,
    bucket: str,
    batch: Batch,
    transport: Transport | None = None,
) -> None:
    """Upload typed events as JSON Lines files, then publish a notice for each file.

    Files are written to ``<bucket>/<writer>-<number>/<day>/``, where the day is the UTC date of
    ``event_time`` or ``undated``. They are committed atomically before any notice is published.
    Either step is skipped if an earlier attempt at this batch completed it.
    """
    spark = warehouse.spark
    prefix = f"{bucket}/{batch.writer}-{batch.number}"
    export_dir = Location(spark, f"{warehouse.bucket_root}/{prefix}")
    if not export_dir.exists():
        staging_dir = Location(spark, warehouse.root).staging()
        _write_day_folders(events, staging_dir)
        staging_dir.move_to(export_dir)

    files = list_files(spark, export_dir.path).where(col("path").contains("/part-"))
    target = concat(lit(f"{prefix}/"), "path")
    notices = files.select(upload_attributes(target).alias("attributes"))
    (transport or LogTransport(warehouse)).send_notices(notices, batch)


def _write_day_folders(events: DataFrame, output_dir: Location) -> None:
    day = coalesce(utc_day("event_time").cast("string"), lit(UNDATED))
    lines = events.select(encode_event_payload(), day.alias("day"))
    # Rebalance to write each small partition as one file and split large ones across tasks.
    lines.hint("rebalance", "day").write.partitionBy("day").text(
        output_dir.path, lineSep="\n"
    )
    for name in output_dir.names():
        if name.startswith("day="):
            (output_dir / name).move_to(output_dir / name.removeprefix("day="))
