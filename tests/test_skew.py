"""Tests that skew-aware operators match the built-in ones and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
)

from eventweir.operators import sequence, skew
from eventweir.operators.components import connected_components
from eventweir.operators.sequence import SequencedRows
from eventweir.session import setting
from tests.compare import collect_sorted
from tests.tables import make_df

NUM_PARTITIONS = 8


@pytest.fixture(autouse=True)
def fixed_parallelism(monkeypatch):
    for module in (sequence, skew):
        monkeypatch.setattr(module, "parallelism", lambda spark: NUM_PARTITIONS)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with many keys, including two hot keys whose rows share one time value."""
    row_id = col("id")
    key = when(row_id % 3 == 0, -1).when(row_id % 5 == 0, -2).otherwise(row_id % 97)
    return spark.range(3000).select(
        key.alias("key"),
        when(key < 0, 0).otherwise(row_id % 11).alias("time"),
        "id",
        when(row_id % 7 > 0, F.hash("id")).alias("value"),
    )


def build_sequenced(df):
    return SequencedRows.of(
        df, ["key"], ["time", "id"], skew.detect_hot_keys(df, ["key"])
    )


def get_max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_detects_only_hot_keys(skewed):
    is_hot_key = skew.detect_hot_keys(skewed, ["key"])
    assert collect_sorted(skewed.where(is_hot_key).select("key").distinct()) == [
        (-2,),
        (-1,),
    ]
    assert skew.detect_hot_keys(skewed, ["id"]) is None


def test_skew_aware_windows_match_builtin_windows(skewed):
    window = Window.partitionBy("key").orderBy("time", "id")
    expected_df = skewed.withColumns(
        {
            "before": lag(struct("value")).over(window),
            "low": F.min("value").over(window),
            "place": count("*").over(window),
            "all": F.sum("id").over(Window.partitionBy("key")),
        }
    )
    sequenced = build_sequenced(skewed).measure(
        before=sequence.lag_struct("value"),
        low=sequence.running_min(col("value")),
        place=sequence.position(),
        all=sequence.total(col("id")),
    )
    assert collect_sorted(
        sequenced.rows().selectExpr("to_json(struct(*))")
    ) == collect_sorted(expected_df.selectExpr("to_json(struct(*))"))

    # This filter is selective enough to leave some slices empty.
    is_sampled = col("place") % 400 == 1
    lead_df = (
        sequenced.where(is_sampled).measure(after=sequence.lead_struct("id")).rows()
    )
    assert collect_sorted(
        lead_df.select("id", col("after.id").alias("after"))
    ) == collect_sorted(
        expected_df.where(is_sampled).select(
            "id", lead("id").over(window).alias("after")
        )
    )


def test_hot_key_is_partitioned_evenly_despite_tied_times(skewed):
    sliced_df = build_sequenced(skewed).sliced
    assert get_max_partition_rows(sliced_df) < 2 * sliced_df.count() / NUM_PARTITIONS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_lookup_join_matches_builtin_join(
    spark, skewed, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    lookup_df = make_df(
        spark, "key bigint, tag string", [(-1, "a"), (-1, "b"), (5, None), (None, "c")]
    )
    joined_df = skew.lookup_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(-2, 97).toDF("key").hint("merge")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = skew.salted_join(
            skewed, lookup_df, ["key"], skew.detect_hot_keys(skewed, ["key"])
        )
        assert (
            get_max_partition_rows(joined_df)
            < 1000
            <= get_max_partition_rows(skewed.join(lookup_df, "key"))
        )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, leaf) for leaf in range(2000, 3000)),
        (7, 7),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )
