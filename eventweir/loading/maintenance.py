"""Rewrite stored tables to deduplicate rows and purge the events of deleted accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, lit, map_values, size

from eventweir.functions.text import ascii_lower
from eventweir.functions.times import utc_day
from eventweir.operators.cells import current_value
from eventweir.operators.merging import add_up
from eventweir.operators.skew import lookup_join
from eventweir.schemas import DAY
from eventweir.session import materialize
from eventweir.sinks.warehouse import Warehouse


def compact_raw(warehouse: Warehouse) -> None:
    """Deduplicate the raw table and switch it to partitioning by event date."""

    def deduplicate(df: DataFrame) -> DataFrame:
        # Rebalancing coalesces a small daily partition into one file and splits a large one.
        return (
            df.distinct().withColumn(DAY, utc_day("event_time")).hint("rebalance", DAY)
        )

    warehouse.raw.rewrite(deduplicate, day_of="event_time")


def purge_unknown_users(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Delete the events of users missing from ``accounts``, and return deletion counts per user.

    User id matching ignores ASCII case. A row of the cell table is deleted with all its versions if
    its current user cell refers to an unknown user. Events without a user are kept. The old files
    remain until the tables' ``retired_folders()`` are deleted.
    """
    user_key = ascii_lower(col("user_uuid"))
    cell_rows = materialize(
        warehouse.cells.read()
        .groupBy("row_key")
        .agg(
            current_value("UserUUID").alias("user_uuid"),
            F.sum(size(array_compact(map_values("cells")))).alias("cell_versions"),
        )
        .select("row_key", user_key.alias("_owner"), "cell_versions")
    )
    raw_counts = warehouse.raw.read().select(
        user_key.alias("_owner"), lit(1).alias("raw_rows")
    )
    cell_counts = cell_rows.select("_owner", lit(1).alias("row_keys"), "cell_versions")
    counts = raw_counts.unionByName(cell_counts, allowMissingColumns=True).where(
        col("_owner") != ""
    )
    known_users = accounts.select(user_key.alias("_owner"))
    report = materialize(
        add_up(counts, ["_owner"]).join(known_users, "_owner", "left_anti")
    )

    unknown_users = report.select("_owner")
    purge_keys = lookup_join(cell_rows, unknown_users, ["_owner"], "left_semi").select(
        "row_key"
    )
    warehouse.raw.rewrite(
        lambda df: lookup_join(
            df.withColumn("_owner", user_key), unknown_users, ["_owner"], "left_anti"
        )
    )
    warehouse.cells.rewrite(
        lambda cells: lookup_join(cells, purge_keys, ["row_key"], "left_anti")
    )
    return report.withColumnRenamed("_owner", "user_uuid").fillna(0)
