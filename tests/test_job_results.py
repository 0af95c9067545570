"""Compare every exact job with its reference SQL query, and run every job on empty tables."""

import pytest

from eventweir import plans
from eventweir.plans import sql
from tests import plain_rules
from tests.compare import assert_same_table, collect_sorted, run_sql, sql_rows
from tests.tables import write_dataset


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("job", sql.list_sql_jobs())
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(sql.load_job_sql(job), data_dir)
    assert expected.num_rows > 0
    assert_same_table(plans.jobs()[job](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("job", plans.jobs())
def test_job_runs_on_empty_tables(spark, empty_dir, job):
    rows = collect_sorted(plans.jobs()[job](spark, empty_dir))
    has_reference_sql = job in sql.list_sql_jobs()
    assert rows == (
        collect_sorted(run_sql(sql.load_job_sql(job), empty_dir))
        if has_reference_sql
        else []
    )


def test_dead_letters_contain_every_rejection_with_full_payload(spark, data_dir):
    dead_letters = plans.ingestion.ingest_dead_letters(spark, data_dir).toArrow()
    assert collect_sorted(
        dead_letters, "timestamp", "stage", "reason", "payload", "event_name"
    ) == sql_rows(
        "SELECT publish_time, stage, reason, payload, event FROM rejections", data_dir
    )

    def normalize_payloads(texts):
        return sorted(
            plain_rules.compact_json(plain_rules.parse(text)) for text in texts
        )

    stored_payloads = [
        data
        for stage, data in collect_sorted(dead_letters, "stage", "data")
        if stage == "raw"
    ]
    rejected_rows = sql_rows(
        "SELECT payload FROM valid_inputs WHERE refusal IS NOT NULL", data_dir
    )
    assert normalize_payloads(stored_payloads) == normalize_payloads(
        payload for (payload,) in rejected_rows
    )
