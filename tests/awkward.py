"""Small edge-case versions of all input tables: ties, duplicates, nulls, hot keys and boundaries.

All data is synthetic, and the malformed payloads are intentional.
"""

from __future__ import annotations

import json
import random

from eventweir.sources.dataset import TABLE_SCHEMAS
from tests.tables import (
    SECONDS_PER_DAY,
    timestamp_at,
    make_event_payload,
    make_message,
    make_notification,
    wrap_payload,
)

USERS = ["hot"] * 5 + ["u1", "u2", "u3", "U3", "gone", "GONE", "É", "é"]
EVENT_NAMES = [
    "sign_in",
    "track_start",
    "track_like",
    "playlist_add",
    "track_pause",
    "track_skip",
]
EDGE_CASE_NAMES = ["", " sign_in", "Sign_In", 'say "hi"\n', "再生🎵", "a/b\\c"]
BAD_PAYLOADS = [
    None,
    "",
    "queue 7 is full",
    "null",
    '[{"Name":"a"}]',
    "{'Name':'a'}",
    '{"Name":"a",}',
    '{"Name":"a","Timestamp":NaN}',
    '{"Name":"a","UUID":"cut of',
    "{}",
    '{"name":"a"}',
    '{"Name":null}',
    '{"Name":7}',
]
EDGE_CASE_FIELDS = [
    {"UUID": None},
    {"UUID": ""},
    {"UUID": 5},
    {"uuid": "other"},
    {"UUID": None, "Uuid": "mixed"},
    {"UserUUID": None},
    {"UserUUID": ""},
    {"UserUUID": ["u1"]},
    {"UserUUID": 7.0},
    {"event": True},
    {"Timestamp": None},
    {"Timestamp": -0.5},
    {"Timestamp": -62135596800},
    {"Timestamp": 253402300799},
    {"Timestamp": 1741000000000},
    {"Timestamp": "1741000000"},
    {"Timestamp": "2025-03-03T01:02:03.5+05:30"},
    {"Build": 12},
    {"Build": 13.0},
    {"Volume": 0.25},
    {"volume": 3},
    {"Seen": "2025-03-03 01:02:03"},
    {
        "day": "a derived column's name",
        "event_name": "a column's name",
        "a.b`c": 1,
        "": 2,
    },
    {"Metadata": {"z": [1, [2.0, None], {"k": "é"}], "a/b": {}, "a": {"b": {}}}},
]
FILE_PATHS = [
    "in/plain.jsonl",
    "in/packed.jsonl.gz",
    "in/a b (1)+%20.jsonl",
    "in/[x]{y}?.jsonl",
    "in/12:30.jsonl",
    "in/_first.jsonl",
    "in/.hidden/inner.jsonl.gz",
    "in/day=1/é🎵.bz2",
    "in/day=2/deep.jsonl",
    "other/plain.jsonl",
    "other/never announced.gz",
]
TARGETS = [
    *FILE_PATHS[:-2],
    "in/*",
    "in/*.gz",
    "in/*/*",
    "*/plain.jsonl",
    "in/p*a*.json*",
    "in/[x]*",
    "in/plain.jsonl*.jsonl",
    "in/gone.jsonl",
    "in/day=1",
    "in/../other/plain.jsonl",
    "in//plain.jsonl",
    "in/plain.jsonl/below",
    "in/" + "n" * 300,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    return {name: getattr(generator, name)() for name in TABLE_SCHEMAS}


class _EdgeCaseGenerator(random.Random):
    def messages(self):
        rows = []
        for i in range(700):
            delay = self.choice([0, 0, 61, 3700, SECONDS_PER_DAY]) + i % 2
            publisher = self._maybe(self.choice(["p1", "p2", "(unknown)"]))
            rows.append(
                make_message(i // 2, self._seconds(), self._payload(), delay, publisher)
            )
        return self._with_copies(rows)

    def file_notices(self):
        rows = [
            make_notification(i, self._seconds(), target)
            for i, target in enumerate(TARGETS)
        ]
        rows += [
            make_notification(100, 0, FILE_PATHS[0], "object_finalize"),
            (101, timestamp_at(0), None),
            (102, timestamp_at(0), {}),
            (
                103,
                timestamp_at(0),
                {"eventType": "OBJECT_FINALIZE", "bucketId": "in", "objectId": None},
            ),
        ]
        return self._with_copies(rows)

    def bucket_files(self):
        rows = [
            ("in/empty", timestamp_at(-30 * SECONDS_PER_DAY), ""),
            ("in/empty.gz", timestamp_at(0), ""),
            ("in/lf", timestamp_at(0), "\n"),
        ]
        for path in FILE_PATHS:
            lines = [self._payload() or "" for _ in range(self.randrange(25))]
            text = "".join(line + self.choice(["\n", "\r\n", "\r"]) for line in lines)
            rows.append(
                (
                    path,
                    self._time(),
                    text + self.choice(["", make_event_payload("unended")]),
                )
            )
        return rows

    def outbox_events(self):
        metadata = [None, {}, {"b": None, "B": 'two\n"lines"\\', "é": "🎵\u2028\t"}]
        rows = []
        for _ in range(80):
            values = self._name(), self.choice(USERS), self._time(0, 25_000)
            rows.append(
                (self._event_id(), *map(self._maybe, values), self.choice(metadata))
            )
        return self._with_copies(rows)

    def app_users(self):
        return [
            (
                "hot",
                " padded ",
                timestamp_at(-8 * SECONDS_PER_DAY),
                timestamp_at(9 * SECONDS_PER_DAY),
                None,
                1,
                "en",
                5,
            ),
            ("u1", None, timestamp_at(-1), None, timestamp_at(0), None, "", None),
            ("u2", "two", None, timestamp_at(0), timestamp_at(0), 2, None, 0),
            ("u3", "three", timestamp_at(0), None, None, 0, "EN", 1),
            ("é", "idle", timestamp_at(0), None, None, 3, "fr", None),
            ("unseen", "idle", timestamp_at(0), None, None, 3, "fr", None),
        ]

    def raw_history(self):
        rows = []
        for _ in range(900):
            event_id = self.choice([self._event_id(), self._event_id(), ""])
            event_time = self._time(0, 0, 0, 0, 0, 7, 14, 21, 25_000)
            values = event_id, self._name(), self.choice([*USERS, ""]), event_time
            rows.append((*map(self._maybe, values), self.choice([None, None, "tag"])))
        return self._with_copies(rows)

    def cell_history(self):
        values = {"Name": EVENT_NAMES, "UserUUID": USERS, "Extra": ["", "x"]}
        versions = {}
        for _ in range(500):
            family = self.choice(["events"] * 6 + ["audit"])
            qualifier = self.choice(list(values))
            version_key = self._event_id(), family, qualifier, self._time()
            versions[version_key] = self.choice(values[qualifier])
        return [
            (*cell, value, timestamp) for (*cell, timestamp), value in versions.items()
        ]

    def dead_letter_history(self):
        payloads = [
            wrap_payload(self._payload(), self.choice([1, 1, 2, 9])) for _ in range(120)
        ]
        payloads += [self._payload() or "" for _ in range(80)]
        payloads += [
            '{"total":null}',
            '{"json":5}',
            '{"json":"a","more":1}',
            '{"JSON":"a"}',
        ]
        return self._with_copies([(self._time(), payload) for payload in payloads])

    def rollup_history(self):
        return self._with_copies(
            [(self._name(), total, self._time()) for total in range(50)]
        )

    def sink_schemas(self):
        return [
            *(
                ("plain", key, "STRING")
                for key in ("Name", "UUID", "UserUUID", "uuid", "a.b`c")
            ),
            ("plain", "Timestamp", "TIMESTAMP"),
            ("plain", "Metadata", "JSON"),
            *(("../odd name", key, "STRING") for key in ("Name", "UUID", "UserUUID")),
            *(
                ("../odd name", key, "INTEGER")
                for key in ("Timestamp", "Build", "Volume", "Seen")
            ),
        ]

    def events(self):
        rows = [
            (i // 2, *map(self._maybe, (self._time(25_000), 3, self._name())))
            for i in range(150)
        ]
        return self._with_copies(rows)

    def _payload(self):
        if self.random() < 0.12:
            return self.choice(BAD_PAYLOADS)
        fields = json.loads(
            make_event_payload(self._name(), self._event_id(), self.choice(USERS))
        )
        fields["Timestamp"] = int(self._time().timestamp())
        if self.random() < 0.3:
            fields |= self.choice(EDGE_CASE_FIELDS)
        elif self.random() < 0.25:
            edge_index = self.randrange(60)
            device_id = self.choice([f"n{(edge_index + 1) // 2}"] * 9 + ["", 4])
            fields |= {
                "UserUUID": f"n{edge_index // 2}",
                "Metadata": {"device": {"id": device_id}},
            }
        return (
            self.choice(["", "", " "])
            + json.dumps(fields)
            + self.choice([""] * 9 + [" } more"])
        )

    def _seconds(self):
        """Return a time near midnight, in seconds, on or just past a window or gap boundary."""
        midnight = self.choice([0, SECONDS_PER_DAY, 3 * SECONDS_PER_DAY])
        jitter = self.choice([0, 0, 0, 0.001, 59, 120])
        return midnight + self.randrange(-9, 10) * 600 + jitter

    def _time(self, *days_back):
        return timestamp_at(
            self._seconds() - self.choice([0, *days_back]) * SECONDS_PER_DAY
        )

    def _name(self):
        return self.choice(EDGE_CASE_NAMES if self.random() < 0.08 else EVENT_NAMES)

    def _event_id(self):
        return "zero" if self.random() < 0.3 else f"e{self.randrange(250)}"

    def _maybe(self, value):
        return None if self.random() < 0.05 else value

    def _with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 12
        return self.sample(rows, len(rows))
