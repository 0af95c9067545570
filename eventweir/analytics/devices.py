"""Groups of accounts that are connected through shared devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, try_variant_get

from eventweir.functions.json_values import as_identifier
from eventweir.operators.components import connected_components, with_min_neighbour
from eventweir.operators.decode import identifier, valid_records
from eventweir.operators.skew import lookup_join
from eventweir.session import materialize


def extract_device_links(messages: DataFrame) -> DataFrame:
    """Extract distinct ``user_uuid`` and ``device_id`` pairs from valid records."""
    device_id = try_variant_get(col("record")["Metadata"], "$.device.id", "variant")
    return (
        valid_records(messages)
        .where(device_id.isNotNull())
        .select(
            identifier("UserUUID").alias("user_uuid"),
            as_identifier(device_id).alias("device_id"),
        )
        .dropna()
        .distinct()
    )


def group_linked_accounts(links: DataFrame) -> DataFrame:
    """Return each account's connected component, with the component's account and device counts.

    The group id is the lowest user id in the component. Accounts on a device are linked to its
    lowest user id instead of pairwise, so even a device shared by all adds one edge per account.
    """
    device_edges = links.select(
        col("device_id").alias("node"), col("user_uuid").alias("neighbour")
    )
    account_edges = materialize(
        with_min_neighbour(device_edges).select(
            col("neighbour").alias("user_uuid"), "least"
        )
    )
    # Attribute each device to its lowest user id so it is counted once per group.
    device_counts = account_edges.groupBy("user_uuid").agg(
        count_if(col("user_uuid") == col("least")).alias("devices")
    )
    components = connected_components(account_edges).toDF("user_uuid", "group_id")
    members = device_counts.join(components, "user_uuid", "left").withColumn(
        "group_id", coalesce("group_id", "user_uuid")
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_users"), F.sum("devices").alias("group_devices")
    )
    return lookup_join(members, group_sizes, ["group_id"]).select(
        "user_uuid", "group_id", "group_users", "group_devices"
    )
