"""Alerts on spikes in message decoding failures."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct

from eventweir.functions.times import MINUTE, period_start
from eventweir.operators.decode import decode, is_valid
from eventweir.operators.merging import add_up, keep_last
from eventweir.session import cached
from eventweir.sinks.table import Batch
from eventweir.sinks.warehouse import Warehouse
from eventweir.streaming.batches import read_matching_ranges
from eventweir.streaming.job import StreamJob

WINDOW_SECONDS = 10 * MINUTE


class RejectAlerts(StreamJob):
    """Flags windows with at least ``min_rejects`` rejects and a reject rate above ``max_share``.

    Each batch re-evaluates the windows it affects, so late messages can raise an alert, clear it,
    or change which publisher has the most rejects.
    """

    name = "reject_alerts"

    def __init__(
        self, warehouse: Warehouse, min_rejects: int = 3, max_share: float = 0.1
    ):
        super().__init__(warehouse)
        self.min_rejects = min_rejects
        self.max_share = max_share
        self.counts = self._keyed_table(
            "counts",
            "window_start timestamp, publisher string, inputs bigint, rejects bigint",
            partial(add_up, keys=["window_start", "publisher"]),
        )
        self.verdicts = self._keyed_table(
            "verdicts",
            "window_start timestamp, inputs bigint, rejects bigint, reject_share double, "
            "worst_publisher string, alert boolean",
            partial(keep_last, keys=["window_start"], order=["inputs"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode(stream).select(
            period_start("publish_time", WINDOW_SECONDS).alias("window_start"),
            coalesce("publisher", lit("(unknown)")).alias("publisher"),
            lit(1).alias("inputs"),
            (~is_valid()).cast("int").alias("rejects"),
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(self.counts.merge(batch_df)) as batch_counts:
            self.counts.upsert(batch_counts, batch)
            affected_counts = self.counts.merge(
                read_matching_ranges(self.counts, batch_counts, "window_start")
            )
        self.verdicts.upsert(self._judge(affected_counts), batch)

    def result(self) -> DataFrame:
        return self.verdicts.current().where("alert").drop("alert")

    def _judge(self, counts: DataFrame) -> DataFrame:
        rejects = col("rejects")
        reject_rate = rejects / col("inputs")
        should_alert = (rejects >= self.min_rejects) & (reject_rate > self.max_share)
        return (
            counts.groupBy("window_start")
            .agg(
                min_by("publisher", struct(-rejects, "publisher")).alias(
                    "worst_publisher"
                ),
                F.sum("inputs").alias("inputs"),
                F.sum(rejects).alias("rejects"),
            )
            .withColumns({"reject_share": reject_rate, "alert": should_alert})
        )
