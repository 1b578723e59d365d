"""Generate small test data directories of synthetic edge-case and malformed records.

A third of the print events are duplicates of one event, to simulate key skew. Timestamps cluster
around window boundaries and a daylight saving time transition, and the number of distinct offers
exceeds the block size used for pair counting.
"""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

LAST_DAY = date(2024, 3, 20)
TEXT = pa.string()
DAY = pa.date32()
TIME = pa.timestamp("us")
NUMBER, LONG = pa.float64(), pa.int64()

_RAW_EVENT_SCHEMA = {"day": DAY, "event_data": TEXT, "user_id": TEXT, "landed_on": DAY}
_FLAT_EVENT_SCHEMA = {"user_id": TEXT, "value_prop_id": TEXT, "timestamp": TIME}
_PAYLOAD_TYPE = pa.struct({"value_prop": TEXT, "position": pa.int32()})
_RAW_LINE_SCHEMA = {"file_id": LONG, "line_no": LONG, "raw_line": TEXT}
SCHEMAS = {
    "prints": _RAW_EVENT_SCHEMA,
    "taps": _RAW_EVENT_SCHEMA,
    "pays": {
        "pay_date": DAY,
        "total": NUMBER,
        "user_id": TEXT,
        "value_prop": TEXT,
        "landed_on": DAY,
    },
    "flat_prints": {**_FLAT_EVENT_SCHEMA, "event_data": _PAYLOAD_TYPE},
    "flat_taps": {**_FLAT_EVENT_SCHEMA, "event_data": _PAYLOAD_TYPE},
    "flat_pays": {**_FLAT_EVENT_SCHEMA, "amount": NUMBER},
    "print_lines": _RAW_LINE_SCHEMA,
    "tap_lines": _RAW_LINE_SCHEMA,
    "pay_lines": _RAW_LINE_SCHEMA,
    "events": {
        "ts": TIME,
        "user_id": LONG,
        "event_type": TEXT,
        "value": NUMBER,
        "props": TEXT,
    },
    "lineitem": {
        "l_orderkey": LONG,
        "l_linenumber": pa.int32(),
        "l_suppkey": LONG,
        "l_returnflag": TEXT,
        "l_shipdate": TIME,
        "l_extendedprice": NUMBER,
        "l_quantity": NUMBER,
    },
}

USERS = [
    None,
    "",
    " ",
    "7",
    "007",
    " 7",
    "a",
    "A",
    "1:x",
    "two\nlines",
    "null",
    "ann",
    "bo",
    "cy",
]
EDGE_CASE_OFFERS = [
    None,
    "",
    "a",
    "A",
    "a ",
    "4071",
    'tea, "two"',
    "café",
    "café",
    "🎁",
    "～",
]
OFFERS = EDGE_CASE_OFFERS * 8 + [f"offer_{index}" for index in range(70)]
AMOUNTS = [
    None,
    float("nan"),
    0.0,
    -0.3,
    0.1,
    0.2,
    4.25,
    10.5,
    -10.5,
    19.99,
    750.0,
    123456.78,
]
MALFORMED_JSON = [
    "",
    "  ",
    "null",
    "0",
    "[]",
    '"a"',
    "collector restarted",
    '{"value_prop":"a"',
    '{"value_prop":"a"} x',
    '{"value_prop":"a"}{"value_prop":"b"}',
    "{'value_prop':'a'}",
    '[{"value_prop":"a"}]',
    '{"Value_Prop":"a"}',
    '{"origin":{"value_prop":"a"}}',
    "{}",
]
EDGE_CASE_DATE_STRINGS = [
    "2024-02-30",
    "31/03/2024",
    "2024-3-1",
    "2024-03-10T02:30:00",
    "2024-03-15 24:00:00",
    "",
]
PAY_HEADERS = [
    ["pay_date", "total", "user_id", "value_prop"],
    ["value_prop", "channel", "user_id", "total", "pay_date"],
    ["pay_date", "total", "user_id"],
]


def write_table(path, table_name, rows):
    """Write ``rows`` to a Parquet file at ``path`` using the schema for ``table_name``."""
    schema = pa.schema(SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_empty_data_dir(data_dir):
    for table_name in SCHEMAS:
        write_table(data_dir / f"{table_name}.parquet", table_name, [])
    return str(data_dir)


def write_edge_case_data_dir(data_dir):
    for table_name, rows in generate_edge_case_tables().items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def generate_edge_case_tables(seed=5):
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    prints = _with_hot_key(rng, [_random_event(rng) for _ in range(1200)])
    taps = [_make_tap(rng, print_event) for print_event in rng.sample(prints, 600)]
    taps += [
        ("ann", "a", datetime(2025, 1, 1)),
        *(_random_event(rng) for _ in range(30)),
    ]
    pays = [
        (*_make_tap(rng, event), rng.choice(AMOUNTS))
        for event in rng.sample(taps + prints, 500)
    ]
    return {
        "prints": [_make_raw_event(rng, *event) for event in prints],
        "taps": [_make_raw_event(rng, *event) for event in taps],
        "pays": [
            (_to_date(ts), amount, user, offer, _random_landing_date(rng, ts))
            for user, offer, ts, amount in pays
        ],
        "flat_prints": [(*event, _random_flat_payload(rng)) for event in prints],
        "flat_taps": [(*event, _random_flat_payload(rng)) for event in taps],
        "flat_pays": pays,
        "print_lines": _make_json_lines(rng, prints[:400]),
        "tap_lines": _make_json_lines(rng, taps[:300]),
        "pay_lines": _make_pay_csv_lines(rng, pays),
        "events": [_random_mixed_event(rng) for _ in range(400)],
        "lineitem": [_random_order_line(rng) for _ in range(200)],
    }


def _random_event(rng):
    midnight = datetime.combine(LAST_DAY, datetime.min.time())
    days_back = rng.choice([0, 7, 8, 10, 14, 21, 22, *range(50)])
    ts = (
        midnight
        - timedelta(days=days_back)
        + timedelta(minutes=rng.choice([0, 0, 110, 150, 150]))
    )
    edge_case_timestamps = [None, datetime(1970, 1, 1), ts - timedelta(microseconds=1)]
    return (
        rng.choice(USERS),
        rng.choice(OFFERS),
        rng.choice(edge_case_timestamps + [ts] * 20),
    )


def _with_hot_key(rng, events):
    skewed_events = events + [("guest", "a", datetime(2024, 3, 15))] * (
        len(events) // 2
    )
    rng.shuffle(skewed_events)
    return skewed_events


def _make_tap(rng, event):
    user, offer, ts = event
    half_hour = timedelta(minutes=30)
    week = timedelta(days=7)
    epsilon = timedelta(microseconds=1)
    delay = rng.choice(
        [epsilon, half_hour, half_hour + epsilon, week, week + epsilon]
        + [timedelta()] * 8
    )
    return user, offer, ts and ts + delay


def _to_date(ts):
    return ts and ts.date()


def _random_landing_date(rng, ts):
    day = _to_date(ts) if ts and ts.year == 2024 else LAST_DAY - timedelta(days=5)
    return min(day + timedelta(days=rng.choice([0, 0, 0, 0, 1, 3, 4, 8, 25])), LAST_DAY)


def _make_payload(rng, offer):
    fields = [
        ("value_prop", 4071 if offer == "4071" else offer),
        ("position", rng.randrange(3)),
    ]
    fields += rng.choice(
        [[], [], [("screen", "home")], [("origin", {"value_prop": "b"})]]
    )
    rng.shuffle(fields)
    return dict(fields)


def _to_json(rng, value):
    separators = rng.choice([(",", ":"), (", ", ": "), (" ,", " : ")])
    return json.dumps(value, separators=separators, ensure_ascii=rng.random() < 0.5)


def _make_raw_event(rng, user, offer, ts):
    is_malformed = offer is None and rng.random() < 0.8
    payload = (
        rng.choice([None, *MALFORMED_JSON])
        if is_malformed
        else _to_json(rng, _make_payload(rng, offer))
    )
    return _to_date(ts), payload, user, _random_landing_date(rng, ts)


def _random_flat_payload(rng):
    return rng.choice(
        [
            None,
            {"value_prop": None, "position": None},
            {"value_prop": "é", "position": 1},
        ]
    )


def _make_date_string(rng, ts):
    return (
        rng.choice(EDGE_CASE_DATE_STRINGS)
        if rng.random() < 0.1
        else ts and ts.date().isoformat()
    )


def _make_json_lines(rng, events):
    def make_line(user, offer, ts):
        payload = rng.choice(
            [None, 0, ["a"], '{"value_prop":"a"}'] + [_make_payload(rng, offer)] * 20
        )
        record = {
            "day": _make_date_string(rng, ts),
            "event_data": payload,
            "user_id": 7 if user == "7" else user,
        }
        text = _to_json(
            rng, dict(rng.sample(sorted(record.items()), rng.choice([2] + [3] * 9)))
        )
        return rng.choice(
            [rng.choice(MALFORMED_JSON), text[:-1], text + text, text + "}"]
            + [text] * 30
        )

    return [
        (index % 3, index // 3 + 1, make_line(*event))
        for index, event in enumerate(events)
    ]


def _make_pay_csv_lines(rng, pays):
    def format_field(text):
        needs_quotes = any(char in text for char in ',"') or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def make_line(header, user, offer, ts, amount):
        total = (
            rng.choice(["12,50", "$8.00", "1e3", "5.", " 5"])
            if rng.random() < 0.1
            else amount
        )
        record = {
            "pay_date": _make_date_string(rng, ts),
            "total": "" if total is None else str(total).replace("nan", "NaN"),
            "user_id": user and user.replace("\n", " "),
            "value_prop": offer,
            "channel": "kiosk, staffed",
        }
        text = ",".join(format_field(record[column] or "") for column in header)
        return rng.choice(
            ["", "  ", ",".join(header), text + ",x", '"' + text, "x"] + [text] * 40
        )

    rows = []
    for file_id, header in enumerate(PAY_HEADERS):
        lines = [
            ",".join(map(format_field, header)),
            *(make_line(header, *pay) for pay in pays[file_id::3]),
        ]
        rows += [
            (file_id, line_no, text) for line_no, text in enumerate(lines, file_id + 1)
        ]
    rng.shuffle(rows)
    return rows


def _random_mixed_event(rng):
    keys = [-8, -7, -1, 0, 1, 8, 10**20, 1.5, "1", None]
    props = rng.choice(
        [None, '{"k": 1', '{"K": 1}', *(json.dumps({"k": key}) for key in keys)]
    )
    event_type = rng.choice(
        ["view", "view", "click", "purchase", "View", "signup", None]
    )
    return (
        _random_event(rng)[2],
        rng.choice([1, 2, None]),
        event_type,
        rng.choice([1.005, 0.125, *AMOUNTS]),
        props,
    )


def _random_order_line(rng):
    days_back = rng.choice([0, 364, 365, 366, 700, 1095, 1096])
    ship_date = rng.choice(
        [None] + [datetime(2001, 1, 1) - timedelta(days=days_back)] * 9
    )
    keys = rng.choice([1, 2, None]), rng.choice(["R", "r", None])
    return (
        rng.randrange(9),
        1,
        *keys,
        ship_date,
        rng.choice(AMOUNTS),
        rng.choice(AMOUNTS),
    )
