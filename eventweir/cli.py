"""Ingest JSON event streams into a warehouse, and run jobs on stored tables."""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from eventweir import plans
from eventweir.filesystem import Location
from eventweir.loading.backfill import backfill
from eventweir.loading.maintenance import compact_raw
from eventweir.loading.records import (
    PROGRESS,
    LoadOptions,
    merge_sources,
    producer_clock,
    publish_clock,
)
from eventweir.session import build_session
from eventweir.sinks.publish import publish_messages
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.folder import WatchedFolder
from eventweir.streaming.ingest import Ingestion, drain
from eventweir.transport import open_transport

CLOCKS = {"publish": publish_clock, "producer": producer_clock}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse ``arguments`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    parsed = _build_parser().parse_args(arguments)
    parsed.command(parsed)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="eventweir", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    root_args = argparse.ArgumentParser(add_help=False)
    root_args.add_argument("root", help="the warehouse's folder")
    file_args = argparse.ArgumentParser(add_help=False)
    file_args.add_argument(
        "--bucket-root", help="where announced files lie (default: with the logs)"
    )
    file_args.add_argument(
        "--skip-unusable-notices", action="store_true", help="record them and go on"
    )
    broker_args = argparse.ArgumentParser(add_help=False)
    broker_args.add_argument(
        "--broker", help="kafka://<servers> or a folder of records (default: logs)"
    )
    load_args = argparse.ArgumentParser(add_help=False)
    load_args.add_argument("--source", required=True, help="the folder to read")
    load_args.add_argument(
        "--batch", type=int, default=0, help="a new number loads the source anew"
    )

    publish_parser = subparsers.add_parser(
        "publish", parents=[root_args, load_args, broker_args], help=_publish.__doc__
    )
    publish_parser.set_defaults(command=_publish)

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[root_args, file_args, broker_args], help=_ingest.__doc__
    )
    ingest_parser.add_argument(
        "--watch", help="read the files that land in this folder instead"
    )
    ingest_parser.add_argument(
        "--interval", help="keep running, with a batch every '30 seconds' or so"
    )
    ingest_parser.add_argument(
        "--max-bytes-per-batch", type=int, help="default: 128 MB per task"
    )
    ingest_parser.set_defaults(command=_ingest)

    subparsers.add_parser(
        "drain", parents=[root_args], help=_drain.__doc__
    ).set_defaults(command=_drain)

    backfill_parser = subparsers.add_parser(
        "backfill", parents=[root_args, load_args, file_args], help=_backfill.__doc__
    )
    backfill_parser.add_argument(
        "--clock", choices=CLOCKS, default="producer", help="the rollups' time"
    )
    backfill_parser.set_defaults(command=_backfill)

    compact_parser = subparsers.add_parser(
        "compact", parents=[root_args], help=_compact.__doc__
    )
    compact_parser.set_defaults(command=_compact)

    lookup_parser = subparsers.add_parser(
        "lookup", parents=[root_args], help=_lookup.__doc__
    )
    lookup_parser.add_argument("row_key", help="the event's id")
    lookup_parser.set_defaults(command=_lookup)

    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help=_run.__doc__)
    run_parser.add_argument(
        "job", choices=plans.jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    run_parser.add_argument("data_dir", help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="a new folder for the result (default: show some rows)"
    )
    run_parser.set_defaults(command=_run)
    return parser


def _publish(arguments: argparse.Namespace) -> None:
    """Publish the typed events of a Parquet table as live messages."""
    warehouse = Warehouse(_get_spark_session(), arguments.root)
    events = warehouse.spark.read.parquet(arguments.source)
    transport = open_transport(warehouse, arguments.broker)
    publish_messages(events, warehouse, _batch("publish", arguments), transport)


def _ingest(arguments: argparse.Namespace) -> None:
    """Stream messages and files referenced by notifications into the warehouse's tables."""
    warehouse = Warehouse(_get_spark_session(), arguments.root)
    options = _build_load_options(arguments)
    if arguments.broker:
        options = replace(options, outputs=options.outputs | {PROGRESS})
    watch_dir = arguments.watch
    job = Ingestion(
        warehouse,
        options,
        inputs=watch_dir
        and WatchedFolder(warehouse.spark, watch_dir, warehouse.path("uploads")),
        interval=arguments.interval,
        max_bytes_per_batch=arguments.max_bytes_per_batch,
        transport=open_transport(warehouse, arguments.broker),
    )
    try:
        job.wait()
    except KeyboardInterrupt:
        job.stop()


def _drain(arguments: argparse.Namespace) -> None:
    """Flush the open windows of a stopped ingestion and terminate it permanently."""
    drain(Warehouse(_get_spark_session(), arguments.root))


def _backfill(arguments: argparse.Namespace) -> None:
    """Backfill a warehouse's tables from another warehouse's logs in one batch run."""
    spark = _get_spark_session()
    source = Warehouse(spark, arguments.source)
    options = replace(
        _build_load_options(arguments), window_clock=CLOCKS[arguments.clock]
    )
    inputs = merge_sources(
        source.messages.retained(), source.notices.retained(), source, options
    )
    target = Warehouse(spark, arguments.root)
    if not backfill(inputs, target, _batch("backfill", arguments), options):
        print(f"skipped: {source.root} was already loaded as batch {arguments.batch}")


def _compact(arguments: argparse.Namespace) -> None:
    """Compact the raw and cell tables, and print the obsolete directories."""
    warehouse = Warehouse(_get_spark_session(), arguments.root)
    compact_raw(warehouse)
    warehouse.cells.compact()
    print(
        *warehouse.raw.retired_folders(), *warehouse.cells.retired_folders(), sep="\n"
    )


def _lookup(arguments: argparse.Namespace) -> None:
    """Print the current cells of one event."""
    cells = Warehouse(_get_spark_session(), arguments.root).cells.row(arguments.row_key)
    for cell in sorted(cells.collect()):
        print(f"{cell.family}:{cell.qualifier}\t{cell.value}")


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in plans.jobs().items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a built-in job on a directory of input tables."""
    result = plans.jobs()[arguments.job](_get_spark_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _batch(command: str, arguments: argparse.Namespace) -> Batch:
    """Build a batch with a per-source writer ID, so another source is not mistaken for a retry."""
    source = Location(_get_spark_session(), arguments.source).qualified()
    return Batch(
        f"{command}-{hashlib.sha256(source.encode()).hexdigest()[:16]}", arguments.batch
    )


def _build_load_options(arguments: argparse.Namespace) -> LoadOptions:
    strict = not arguments.skip_unusable_notices
    return LoadOptions(strict_notices=strict, bucket_root=arguments.bucket_root)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
