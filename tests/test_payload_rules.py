"""Tests for decoding, schema validation and row keys. Payloads are synthetic, many deliberately malformed."""

import json
from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventweir.analytics.payloads import profile_fields
from eventweir.operators.cells import cell_updates, cell_versions, with_row_key
from eventweir.operators.conform import conform
from eventweir.operators.dead_letters import unwrap_payloads
from eventweir.operators.decode import decode, valid_records
from eventweir.schemas import RAW_FIELDS, declare_fields
from tests import plain_rules
from tests.compare import sort_rows, collect_sorted
from tests.tables import make_df


def make_messages_df(spark, payloads):
    rows = [
        (message_id, None, None, None, payload)
        for message_id, payload in enumerate(payloads)
    ]
    return make_df(spark, "messages", rows)


def utc_datetime(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


DECODING_CASES = {
    '{"Name":"a"}': ("a", None),
    '{"Name":""}': ("", None),
    ' \r\n\t{"Name":" a "} and more }': (" a ", None),
    '{"Name":"a"}{"Name":"b"}': ("a", None),
    '{"Name":7,"Name":"last"}': ("last", None),
    '{"N\\u0061me":"\\u00e9\\ud83c\\udfb5"}': ("é🎵", None),
    '{"Name":"first","Name":null}': (None, "invalid_key"),
    '{"Name":["a"]}': (None, "invalid_key"),
    '{"Name":true}': (None, "invalid_key"),
    '{"name":"a"}': (None, "missing_key"),
    '{"body":{"Name":"a"}}': (None, "missing_key"),
    None: (None, "malformed_json"),
    "": (None, "malformed_json"),
    "null": (None, "malformed_json"),
    '"{\\"Name\\":\\"a\\"}"': (None, "malformed_json"),
    '[{"Name":"a"}]': (None, "malformed_json"),
    "{'Name':'a'}": (None, "malformed_json"),
    '{"Name":"a",}': (None, "malformed_json"),
    '{"Name":"a","x":NaN}': (None, "malformed_json"),
    '{"Name":"a","x":01}': (None, "malformed_json"),
    '{"Name":"raw\ttab"}': (None, "malformed_json"),
    '{"Name":"a"/* remark */}': (None, "malformed_json"),
    '{"Name":"a"': (None, "malformed_json"),
}

CONVERSION_CASES = {
    "STRING": {
        '"7"': "7",
        '"{}"': "{}",
        "100.0": "100",
        "-0.0": "0",
        "0.00000010": "0.0000001",
        "1.5e3": "1500",
        "1e-7": "0.0000001",
        "12345678901234567890": "12345678901234567890",
        "false": "false",
        "[]": None,
        '{"a":1}': None,
    },
    "INTEGER": {
        "7": 7,
        "7.000": 7,
        "1e3": 1000,
        "-9223372036854775808": -(2**63),
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808": None,
        "9.223372036854775808e18": None,
        "1.0000000000000000000000000001": None,
        "1e400": None,
        "15e-1": None,
        '"7"': None,
        "true": None,
    },
    "TIMESTAMP": {
        "60": utc_datetime(1970, 1, 1, 0, 1),
        "6e1": utc_datetime(1970, 1, 1, 0, 1),
        "1.9999999": utc_datetime(1970, 1, 1, 0, 0, 1, 999999),
        "-0.0000001": utc_datetime(1969, 12, 31, 23, 59, 59, 999999),
        "-62135596800": utc_datetime(1, 1, 1),
        "253402300799.9999999": utc_datetime(9999, 12, 31, 23, 59, 59, 999999),
        '"2024-02-29 01:02:03"': utc_datetime(2024, 2, 29, 1, 2, 3),
        '"2024-02-29T01:02:03.12345678912Z"': utc_datetime(
            2024, 2, 29, 1, 2, 3, 123456
        ),
        '"2024-01-01T00:00:00-00:30"': utc_datetime(2024, 1, 1, 0, 30),
        '"2024-01-02T00:00:00.5+23:59"': utc_datetime(2024, 1, 1, 0, 1, 0, 500000),
        '"1582-10-10T00:00:00"': utc_datetime(1582, 10, 10),
        "-62135596800.000001": None,
        "253402300800": None,
        "1741000000000": None,
        "9223372036854775807": None,
        "1e300": None,
        "true": None,
        '"1741000000"': None,
        '"2023-02-29T00:00:00"': None,
        '"2024-01-01"': None,
        '"2024-01-01T24:00:00"': None,
        '"2024-01-01T23:59:60"': None,
        '"2024-01-01T00:00:00+0100"': None,
        '"2024-01-01T00:00:00Z\\n"': None,
        '"0001-01-01T00:00:00+00:01"': None,
    },
    "FLOAT": {"1.5": None, '"a"': None},
}


def test_decoding(spark):
    decoded_rows = collect_sorted(
        decode(make_messages_df(spark, DECODING_CASES)).select(
            "message_id", "event", "reason"
        )
    )
    assert {
        payload: row[1:] for payload, row in zip(DECODING_CASES, decoded_rows)
    } == DECODING_CASES


@pytest.mark.parametrize("field_type", CONVERSION_CASES)
def test_values_are_cast_to_declared_type_or_rejected(spark, field_type):
    cases = {**CONVERSION_CASES[field_type], "null": None}
    decoded_df = decode(
        make_messages_df(spark, [f'{{"x":{value}}}' for value in cases])
    )
    validated_df = conform(decoded_df, declare_fields({"x": field_type})).select(
        "message_id", "row.x", "refusal"
    )
    rows_by_value = dict(zip(cases, collect_sorted(validated_df)))
    assert {value: row[1] for value, row in rows_by_value.items()} == cases
    rejected_values = {
        value for value, row in rows_by_value.items() if row[2] == "type_mismatch"
    }
    assert rejected_values == {
        value for value, expected in cases.items() if expected is None
    } - {"null"}


def test_unknown_field_takes_precedence_over_type_mismatch_and_first_key_is_reported(
    spark,
):
    payloads = [
        '{"Name":"a","Timestamp":"soon","z":1,"B":2,"A":null}',
        '{"Name":"a","event":[],"UserUUID":{},"Timestamp":5}',
        '{"Name":"a","Extra":null}',
    ]
    validated_df = conform(decode(make_messages_df(spark, payloads)), RAW_FIELDS)
    assert collect_sorted(validated_df.select("message_id", "refusal", "field")) == [
        (0, "unknown_field", "B"),
        (1, "type_mismatch", "UserUUID"),
        (2, None, None),
    ]


def test_row_key_uses_last_non_null_case_variant(spark):
    expected_keys = {
        '{"uuid":"low","UUID":"up"}': "low",
        '{"uuid":null,"Uuid":"mixed","UUID":"up"}': "mixed",
        '{"uuid":5,"UUID":"up"}': None,
        '{"UUID":""}': None,
        '{"UUİD":"dotted","uuid\\n":"line"}': None,
    }
    keyed_df = with_row_key(decode(make_messages_df(spark, expected_keys))).select(
        "message_id", "row_key"
    )
    assert [key for _, key in collect_sorted(keyed_df)] == list(expected_keys.values())


def test_large_and_deeply_nested_payloads_do_not_fail_the_job(spark):
    nested_array = "[" * 900 + "]" * 900
    payloads = [
        json.dumps({"Name": "long", "UUID": "u", "UserUUID": "x" * 3_000_000}),
        f'{{"Name":"deep","UUID":"u","UserUUID":{nested_array},"Timestamp":{nested_array}}}',
        f'{{"Name":{nested_array}}}',
        '{"Name":"bottomless","x":' + "[" * 100_000,
    ]
    validated_df = with_row_key(
        conform(decode(make_messages_df(spark, payloads)), RAW_FIELDS)
    )
    assert collect_sorted(
        validated_df.select("message_id", "reason", "refusal", "row_key")
    ) == [
        (0, None, None, "u"),
        (1, None, "type_mismatch", "u"),
        (2, "invalid_key", "type_mismatch", None),
        (3, "malformed_json", None, None),
    ]


def test_profiles_deeply_nested_fields(spark):
    profile_df = profile_fields(
        make_messages_df(spark, ['{"d":' * 400 + "[1]" + "}" * 400])
    )
    rows = collect_sorted(profile_df, "path", "json_type")
    assert len(rows) == 401 and rows[-1] == ("/d" * 400 + "/*", "number")


def test_unwraps_deeply_nested_payloads(spark):
    text = "core"
    for _ in range(40):
        text = (
            '{"json":"' + text.replace("\\", "\\u005c").replace('"', "\\u0022") + '"}'
        )
    unwrapped_df = unwrap_payloads(
        make_df(spark, "dead_letter_history", [(None, text)])
    )
    assert collect_sorted(unwrapped_df, "payload", "wrappers") == [("core", 40)]


def json_objects(values):
    keys = st.sampled_from(
        [*plain_rules.RAW_KEYS, "uuid", "Uuid", "name", "", "é", "a.b"]
    )
    members = st.lists(
        st.tuples(keys.map(json.dumps), values).map(":".join), max_size=4
    )
    return members.map(lambda parts: "{" + " , ".join(parts) + "}")


def json_arrays(values):
    return st.lists(values, max_size=3).map(lambda parts: "[" + ",".join(parts) + "]")


scalars = st.one_of(
    st.sampled_from(["null", "true", "false"]),
    st.builds(json.dumps, st.text(max_size=6), ensure_ascii=st.booleans()),
    st.from_regex(r"-?(0|[1-9][0-9]{0,19})(\.[0-9]{1,9})?", fullmatch=True),
    st.from_regex(
        r'"[0-9]{4}-[01][0-9]-[0-3][0-9][T ][0-2][0-9]:[0-5][0-9]:[0-6][0-9]'
        r'(\.[0-9]{0,8})?(Z|[+-][0-2][0-9]:[0-6][0-9])?"',
        fullmatch=True,
    ),
)
values = st.recursive(
    scalars,
    lambda children: json_objects(children) | json_arrays(children),
    max_leaves=4,
)
named_objects = json_objects(values).map(
    lambda text: '{"Name":"n","UUID":"u",' + text[1:]
)
truncated_objects = st.builds(
    lambda text, end: text[:end], named_objects, st.integers(0, 80)
)
payloads = st.one_of(named_objects, json_objects(values), truncated_objects, values)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(payloads, min_size=60, max_size=60, unique=True))
def test_spark_matches_python_reference_implementation(spark, texts):
    messages_df = make_messages_df(spark, texts)
    records = dict(enumerate(map(plain_rules.parse, texts)))
    decode_errors = {
        message_id: plain_rules.get_decode_error(record)
        for message_id, record in records.items()
    }
    assert (
        dict(collect_sorted(decode(messages_df).select("message_id", "reason")))
        == decode_errors
    )

    valid_by_id = {
        message_id: records[message_id]
        for message_id in records
        if decode_errors[message_id] is None
    }
    validated_df = conform(valid_records(messages_df), RAW_FIELDS)
    assert collect_sorted(
        validated_df.select("message_id", "refusal", "field", "row.*")
    ) == [
        (
            message_id,
            *plain_rules.get_rejection_reason(record),
            *(
                plain_rules.to_raw_value(key, record.get(key))
                for key in plain_rules.RAW_KEYS
            ),
        )
        for message_id, record in valid_by_id.items()
    ]

    cells_df = cell_versions(
        cell_updates(with_row_key(valid_records(messages_df))), "message_id"
    )
    assert collect_sorted(
        cells_df, "message_id", "row_key", "qualifier", "value"
    ) == sort_rows(
        (message_id, plain_rules.row_key(record), key, plain_rules.to_cell_text(value))
        for message_id, record in valid_by_id.items()
        for key, value in record.items()
        if value is not None and plain_rules.row_key(record)
    )
