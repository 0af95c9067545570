"""Values that Spark's parser cannot represent are written to every table unchanged."""

import json

import pytest
from pyspark.sql.functions import col

from eventweir import Batch, backfill
from eventweir.functions.control import iterate
from eventweir.loading.declared import load_tables
from eventweir.plans.replay import replay_options_for
from eventweir.schemas import declare_fields
from tests import plain_rules
from tests.compare import collect_sorted
from tests.tables import make_df, make_message

LARGE_INTEGER = "1" + "0" * 39 + "7"
HIGH_PRECISION_DECIMAL = "-0." + "123456789" * 5
UNICODE_KEY_OBJECT = {
    "\U0001f600": "\\",
    "\uff5e": "\\\U0001f600",
    "\uffff": 1,
    "z": None,
}


def test_preserves_numeric_precision_and_nested_key_order(spark, warehouse):
    nested = f'[{LARGE_INTEGER}.000, 1.50, "{LARGE_INTEGER}", {{"a\\"": {HIGH_PRECISION_DECIMAL}00}}, true]'
    payloads = [
        f'{{"Name":"fits","UUID":"a","UserUUID":{LARGE_INTEGER},"event":{HIGH_PRECISION_DECIMAL}0}} 5"',
        f'{{"Name":"nested","UUID":"b","n":{nested},"nothing":null}}',
        json.dumps({"Name": "escaped", "UUID": "c", "\U0001f600": UNICODE_KEY_OBJECT}),
        json.dumps(
            {"Name": "spelled out", "UUID": "d", "\U0001f600": UNICODE_KEY_OBJECT},
            ensure_ascii=False,
        ),
    ]
    extreme_payload = '{"Name":"no key","huge":1e400,"tiny":[-1.5E-400]}'
    rows = [make_message(1, 0, payload) for payload in (*payloads, extreme_payload)]
    backfill(
        make_df(spark, "messages", rows),
        warehouse,
        Batch("b"),
        replay_options_for("raw", "cells"),
    )

    records = [plain_rules.parse(payload) for payload in payloads]
    assert collect_sorted(warehouse.raw.read(), "user_uuid", "event_tag") == [
        (LARGE_INTEGER, HIGH_PRECISION_DECIMAL)
    ]
    assert collect_sorted(
        warehouse.cells.current(), "row_key", "qualifier", "value"
    ) == sorted(
        (record["UUID"], key, plain_rules.to_cell_text(value))
        for record in records
        for key, value in record.items()
        if value is not None
    )
    dead_letters = collect_sorted(
        warehouse.dead_letters.read().where("stage = 'raw'"), "data"
    )
    rejected_records = sorted(
        [*records[1:], plain_rules.parse(extreme_payload)],
        key=lambda record: record["Name"],
    )
    assert [plain_rules.parse(data) for (data,) in dead_letters] == rejected_records


def test_declared_table_dead_letters_preserve_extreme_numbers(spark, warehouse):
    payloads = [
        f'{{"Name":"a","n":{LARGE_INTEGER}}}',
        '{"Name":"b","n":[1e400]}',
        '{"Name":"c","n":7}',
    ]
    messages_df = make_df(
        spark, "messages", [make_message(1, 0, payload) for payload in payloads]
    )
    load_tables(
        messages_df,
        {"names": declare_fields({"Name": "STRING"})},
        warehouse,
        Batch("b"),
    )
    dead_letters = collect_sorted(warehouse.dead_letters.read(), "data")
    assert [data for (data,) in dead_letters] == payloads


def test_iterate_raises_on_infinite_loop(spark):
    infinite_loop = iterate(
        col("id"), lambda state: state >= 0, lambda state: state + 1
    )
    with pytest.raises(Exception, match="has not ended"):
        spark.range(1).select(infinite_loop).collect()
