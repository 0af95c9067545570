"""Ingestion job that loads live messages and uploaded files into all four outputs.

The job chains two streaming queries::

    messages ----------+                   +-> raw, cells, dead letters
                       +-> [records query] +
    notices -> lines --+                   +-> tallies -> [rollups query] -> rollups

The records query is stateless and parses each payload once. The rollups query keeps open windows in
state, but reads only one partial count per batch, event name and window, so its cost does not grow
with message volume.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from eventweir.filesystem import Location
from eventweir.loading.records import (
    ROLLUPS,
    LoadOptions,
    load_batch,
    merge_sources,
    write_rollups,
)
from eventweir.operators.rollups import close_windows
from eventweir.session import parallelism, setting
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.folder import WatchedFolder
from eventweir.sources.logs import batch_bytes, small_splits
from eventweir.streaming.batches import start_foreach_batch
from eventweir.transport import LogTransport, Transport

DRAIN_BATCH = Batch("drain")

_POLL_SECONDS = 1


class Ingestion:
    """An ingestion job that starts in the background as soon as it is created.

    ``inputs`` is a watched folder, a message stream or the result of :func:`merge_sources`. It
    defaults to the messages and notifications from ``transport``, which in turn defaults to the
    warehouse's logs. ``max_bytes_per_batch`` limits both the messages and the files loaded at a
    time; its default scales with the cluster.

    The job processes the entire backlog before closing any window, so backlog records are never
    late, regardless of batch boundaries. It then stops, or keeps triggering every ``interval``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        options: LoadOptions = LoadOptions(),
        inputs: DataFrame | WatchedFolder | None = None,
        interval: str | None = None,
        max_bytes_per_batch: int | None = None,
        transport: Transport | None = None,
    ):
        if _drain_marker(warehouse).exists():
            raise RuntimeError(
                f"{warehouse.root} was drained; its windows cannot be opened again"
            )
        max_bytes = max_bytes_per_batch or batch_bytes(warehouse.spark)
        options = replace(options, part_bytes=options.part_bytes or max_bytes)
        self._watchers = []
        if isinstance(inputs, WatchedFolder):
            self._watchers = [inputs.follow]
            inputs = inputs.stream()
        elif inputs is None:
            messages, notices = (transport or LogTransport(warehouse)).streams(
                max_bytes
            )
            inputs = merge_sources(messages, notices, warehouse, options)
        self.warehouse = warehouse
        self.options = options
        self.inputs = inputs
        self.queries: list[StreamingQuery] = []
        self._lock = threading.Lock()
        self._stopping = False
        pool = ThreadPoolExecutor(max_workers=1, thread_name_prefix="ingestion")
        self._outcome = pool.submit(self._run, interval)
        pool.shutdown(wait=False)

    def wait(self, timeout: float | None = None) -> None:
        """Block until the job terminates, re-raising its exception if it failed."""
        self._outcome.result(timeout)

    def stop(self) -> None:
        """Stop immediately. Open windows remain in the checkpoint for the next run."""
        self._stop_queries()
        self.wait()

    def _run(self, interval: str | None) -> None:
        stages = [self._start_records]
        if ROLLUPS in self.options.outputs:
            stages.append(
                lambda interval: _start_rollups(self.warehouse, self.options, interval)
            )
        try:
            with small_splits(self.inputs.sparkSession):
                for stage in stages:
                    self._run_together([stage], None)
            if interval:
                self._run_together([*self._watchers, *stages], interval)
        except StreamingQueryException:
            # A batch interrupted by stop() can fail with any error; it is replayed on restart.
            if not self._stopping:
                raise
        finally:
            self._stop_queries()

    def _run_together(
        self, stages: list[Callable[[str | None], StreamingQuery]], interval: str | None
    ) -> None:
        with self._lock:
            if self._stopping:
                return
            self.queries = []
            for start_query in stages:
                self.queries.append(start_query(interval))
        while not any(query.awaitTermination(_POLL_SECONDS) for query in self.queries):
            continue

    def _start_records(self, interval: str | None) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            load_batch(batch_df, self.warehouse, batch, self.options)

        return start_foreach_batch(
            self.inputs, write_batch, self.warehouse.checkpoint("records"), interval
        )

    def _stop_queries(self) -> None:
        with self._lock:
            self._stopping = True
            for query in self.queries:
                query.stop()


def drain(warehouse: Warehouse, options: LoadOptions = LoadOptions()) -> None:
    """Flush the open windows of a stopped ingestion job and prevent it from restarting.

    The windows are written as :data:`DRAIN_BATCH`, so draining is idempotent.
    """
    _drain_marker(warehouse).make_folder()
    _start_rollups(warehouse, options, None).awaitTermination()
    checkpoint = Location(warehouse.spark, warehouse.checkpoint("rollups"))
    if not (checkpoint / "commits").names():
        return
    state_df = warehouse.spark.read.format("statestore").load(checkpoint.path)
    open_windows = state_df.select(
        "key.event", "key.timestamp", col("value.sum").alias("total")
    )
    write_rollups(open_windows, warehouse, DRAIN_BATCH)


def _start_rollups(
    warehouse: Warehouse, options: LoadOptions, interval: str | None
) -> StreamingQuery:
    def write_batch(rollups: DataFrame, batch: Batch) -> None:
        write_rollups(rollups, warehouse, batch)

    partial_counts = warehouse.tallies.stream()
    closed_windows = close_windows(
        partial_counts, options.window_seconds, options.delay_seconds
    )
    num_partitions = options.state_partitions or max(
        parallelism(warehouse.spark) // 8, 4
    )
    with setting(warehouse.spark, "spark.sql.shuffle.partitions", str(num_partitions)):
        return start_foreach_batch(
            closed_windows, write_batch, warehouse.checkpoint("rollups"), interval
        )


def _drain_marker(warehouse: Warehouse) -> Location:
    return Location(warehouse.spark, warehouse.checkpoint("drained"))
