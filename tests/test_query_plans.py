"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from eventweir import plans
from eventweir.analytics.traffic import count_events_per_minute
from eventweir.sources.dataset import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "decode_messages",
        "conform_raw_records",
        "record_cell_writes",
        "payload_field_profile",
    ],
)
def test_each_payload_is_parsed_once_in_the_jvm(spark, awkward_dir, plan_of, job):
    plan = plan_of(plans.jobs()[job](spark, awkward_dir))
    # Only edge cases, such as payloads with very long numbers, reach the fallback parse.
    main_plan, fallback_count = re.subn(
        r"THEN \S*parseJson\(regexp_replace\(.*? ELSE", "", plan
    )
    assert main_plan.count("parseJson") == 1 and fallback_count <= 1
    assert main_plan.count("as map<string,string>") <= 1
    assert "Python" not in plan


def test_string_cast_uses_whole_stage_codegen(spark, awkward_dir, plan_of):
    plan = plan_of(plans.jobs()["record_cell_writes"](spark, awkward_dir))
    [cast_node] = (
        line for line in plan.splitlines() if "as map<string,string>" in line
    )
    assert re.search(r"\*\(\d+\) Project", cast_node)


def test_event_counts_use_partial_aggregation_and_one_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(count_events_per_minute(read_table(spark, awkward_dir, "messages")))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "ReadSchema: struct<publish_time:timestamp,payload:string>" in plan
    assert "map<string,string>" not in plan


@pytest.mark.parametrize("job", ["top_users_per_event", "sample_dead_letters"])
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of, job):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(plans.jobs()[job](spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "job", ["file_load_report", "traffic_spikes", "forecast_hourly_traffic"]
)
def test_glob_matching_and_global_aggregates_avoid_cross_joins(
    spark, awkward_dir, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(plans.jobs()[job](spark, awkward_dir))
    )
