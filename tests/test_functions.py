"""Tests comparing column expressions with Python's parsers. All malformed data is synthetic."""

import csv
import io
import json
import math
import random
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from offermill.frames import create_literal_df
from offermill.functions.csv_text import csv_fields
from offermill.functions.json_text import is_json_object, json_field, json_integer
from offermill.functions.times import (
    as_datetime,
    micros_between,
    parse_log_time,
    time_literal,
)
from offermill.functions.values import signed_log
from tests.support import session_settings
from tests.unruly import MALFORMED_JSON


def evaluate(spark, values, expr_fn, dtype="string"):
    df = create_literal_df(
        spark, enumerate(values), f"place int, value {dtype}"
    ).repartition(2)
    return [
        result
        for _, result in sorted(df.select("place", expr_fn(F.col("value"))).collect())
    ]


def parse_json_object(text):
    try:
        value = json.loads(text, object_pairs_hook=lambda pairs: dict(reversed(pairs)))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_json_field_matches_strict_parser_on_mutated_payloads(spark):
    rng = random.Random(1)
    valid_json = [
        '{"position":0,"value_prop":"a"}',
        '{"value_prop": 7, "position": 1, "screen": "home"}',
        '{"origin":{"value_prop":"b"},"value_prop":""}',
        '{"value_prop":"it\'s \\"\\u00e9\\" 🎁"}',
    ]

    def mutate(text):
        pos = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *"{}[]\",:\\' 0a\t\n"])
        return text[:pos] + inserted + text[pos + rng.randrange(2) :]

    texts = [
        *valid_json,
        *MALFORMED_JSON,
        *(mutate(rng.choice(valid_json)) for _ in range(4000)),
    ]
    texts += [mutate(text) for text in texts]
    actual = evaluate(
        spark,
        texts,
        lambda col: struct(is_json_object(col), json_field(col, "value_prop")),
    )
    for text, (is_object, offer) in zip(texts, actual, strict=True):
        parsed = parse_json_object(text)
        expected = (parsed or {}).get("value_prop")
        assert is_object == (parsed is not None), text
        if not isinstance(expected, (list, dict)):
            assert offer == (None if expected is None else str(expected)), text


def test_json_field_parses_large_payloads_in_full(spark):
    text = json.dumps({"trace": 'step "x" > ' * 20_000, "value_prop": "last"})
    wide = json.dumps({**{f"k{i}": 1 for i in range(20_000)}, "value_prop": "last"})
    actual = evaluate(
        spark, [text, wide, text[:-1]], lambda col: json_field(col, "value_prop")
    )
    assert actual == ["last", "last", None]


def test_json_integer_accepts_only_integers(spark):
    texts = [
        '{"k": -12}',
        '{"k": "12"}',
        '{"k": 1.5}',
        '{"k": 12} x',
        '{"j": {"k": 1}}',
        None,
    ]
    assert (
        evaluate(spark, texts, lambda col: json_integer(col, "k")) == [-12] + [None] * 5
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('ab,"\\ é🎁', max_size=5), min_size=2, max_size=5), min_size=40
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert evaluate(spark, buffer.getvalue().splitlines(), csv_fields) == records


def test_csv_fields_returns_null_for_malformed_quoting(spark):
    lines = ['a,"b', '"a"b,c', '"a"",b', '5" nail,b']
    assert evaluate(spark, lines, csv_fields) == [None, None, None, ['5" nail', "b"]]


def test_parse_log_time_accepts_only_valid_complete_timestamps(spark):
    valid = ["2024-02-29", "2024-03-10T02:30:00", "2024-12-31 23:59:59"]
    invalid = [
        "2023-02-29",
        "2024-3-1",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "2024-03-01\n",
    ]
    invalid += [
        " 2024-03-01",
        "2024-03-01 10:00",
        "2024-03-01T10:00:00Z",
        "0000-01-01",
        "",
    ]
    expected = [*map(datetime.fromisoformat, valid), *[None] * len(invalid)]
    assert evaluate(spark, valid + invalid, parse_log_time) == expected


@pytest.mark.parametrize(
    "end",
    ["2024-03-17", "2024-03-17 00:00:00", date(2024, 3, 17), datetime(2024, 3, 17)],
)
def test_as_datetime_accepts_string_date_or_datetime(end):
    assert as_datetime(end) == datetime(2024, 3, 17)


def test_as_datetime_rejects_timezone_aware_input():
    with pytest.raises(ValueError, match="time zone"):
        as_datetime(datetime(2024, 3, 17, tzinfo=UTC))


def test_micros_between_ignores_daylight_saving_time(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        duration = micros_between(
            time_literal("2024-03-10 01:00"), time_literal("2024-03-10 04:00:00.000001")
        )
        assert spark.range(1).select(duration).first()[0] == 3 * 3600 * 10**6 + 1


def test_signed_log_is_odd_and_finite(spark):
    actual = evaluate(
        spark, [3.0, -3.0, None, math.nan, math.inf], signed_log, "double"
    )
    assert actual[:4] == pytest.approx([math.log(4), -math.log(4), 0, 0])
    assert math.isfinite(actual[4])
