"""Ingestion and analysis of JSON event streams on Apache Spark."""

from eventweir.loading.backfill import backfill
from eventweir.loading.records import (
    LoadOptions,
    merge_sources,
    producer_clock,
    publish_clock,
)
from eventweir.session import build_session
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.folder import WatchedFolder
from eventweir.streaming.ingest import Ingestion, drain
from eventweir.transport import open_transport

__all__ = [
    "Batch",
    "Ingestion",
    "LoadOptions",
    "Warehouse",
    "WatchedFolder",
    "backfill",
    "build_session",
    "drain",
    "merge_sources",
    "open_transport",
    "producer_clock",
    "publish_clock",
]
