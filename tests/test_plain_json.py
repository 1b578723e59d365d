"""Tests that the plain-JSON regex fast path matches the parser. All malformed input is synthetic."""

import json
import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit

from offermill import LogPaths, read_logs
from offermill.sources import readers
from offermill.sources.readers import (
    FEED_SCHEMAS,
    MalformedRecordError,
    read_json_lines,
)
from tests.support import assert_same_rows, at, get_physical_plan, session_settings
from tests.test_files import write_files

LINE = (
    '{"day":"2024-01-09","event_data":{"position": 1, "value_prop": "a"},"user_id":7}'
)


@pytest.fixture
def without_parser(monkeypatch):
    """Patch `from_json` to return null so that only the fast path produces values."""
    original_from_json = from_json
    monkeypatch.setattr(
        F,
        "from_json",
        lambda _, *args: original_from_json(lit(None).cast("string"), *args),
    )


def test_plain_typed_records_use_fast_path(spark, tmp_path, without_parser):
    (path,) = write_files(tmp_path, prints=LINE)
    (row,) = read_json_lines(spark, path, FEED_SCHEMAS["typed"].json_types).collect()
    assert tuple(row) == (date(2024, 1, 9), {"position": "1", "value_prop": "a"}, "7")


@pytest.mark.parametrize("layout", ["raw", "typed"])
def test_fast_path_matches_json_parser(spark, tmp_path, monkeypatch, layout):
    rng = random.Random(1)
    texts = [
        "a",
        "",
        "null",
        " ",
        ": x",
        "x, ",
        "{x}",
        "a:b,c",
        "é",
        "🎁",
        '"hi"',
        "$1",
        "\t",
    ]
    scalars = [json.dumps(text, ensure_ascii=False) for text in texts]
    scalars += ['"b_1"'] * 9 + [
        "0",
        "-0",
        "-12",
        "1.50",
        "9" * 30,
        "true",
        "null",
        "[1]",
        "{}",
    ]
    days = ['"2024-02-29"', '"1000-01-01"', '"2024-01-09T10:00:00.25"', "null"]

    def serialize_object(fields):
        colon, comma = rng.choice([(":", ","), (": ", ", "), (":", ", "), (" : ", ",")])
        return "{" + comma.join(f'"{key}"{colon}{text}' for key, text in fields) + "}"

    def generate_value(depth):
        if depth == 0 or rng.random() < 0.2:
            return rng.choice(scalars)
        keys = rng.choices("abcde", k=rng.randrange(4))
        return serialize_object(
            [(key, generate_value(rng.choice([0, 0, depth - 1]))) for key in keys]
        )

    def generate_record():
        fields = [
            ("day", rng.choice(days)),
            ("event_data", generate_value(3)),
            ("note", generate_value(1)),
        ]
        fields += [("user_id", generate_value(0)), ("user_id", generate_value(0))]
        return serialize_object(rng.sample(fields, rng.randrange(6)))

    (path,) = write_files(
        tmp_path, prints="\n".join(generate_record() for _ in range(4000))
    )
    fast_path_rows = read_json_lines(
        spark, path, FEED_SCHEMAS[layout].json_types
    ).collect()
    monkeypatch.setattr(readers, "is_plain_field", lambda *_: False)
    monkeypatch.setattr(readers, "plain_map", lambda _: lit(None))
    assert (
        fast_path_rows
        == read_json_lines(spark, path, FEED_SCHEMAS[layout].json_types).collect()
    )


def test_common_extra_fields_use_fast_path(spark, tmp_path, without_parser):
    line = LINE[:-1] + ',"landed_on":"2024-01-10"}'
    prints = read_logs(
        spark, LogPaths(*write_files(tmp_path, p=line, t="", y=""))
    ).prints
    expected = [(date(2024, 1, 10), '{"position":1,"value_prop":"a"}')]
    assert_same_rows(prints.select("landed_on", "event_data"), expected)


def test_preserves_field_present_only_in_last_record(spark, tmp_path):
    (path,) = write_files(
        tmp_path, prints=f"{LINE}\n" * 1500 + '{"user_id":"u","rare":"x"}'
    )
    prints = read_json_lines(spark, path, FEED_SCHEMAS["raw"].json_types)
    assert_same_rows(
        prints.select("user_id", "rare"), [("7", None)] * 1500 + [("u", "x")]
    )


def test_fast_path_validates_and_parses_plain_raw_records(
    spark, tmp_path, monkeypatch, without_parser
):
    monkeypatch.setattr(readers, "is_json_object", lambda _: lit(False))
    (path,) = write_files(tmp_path, prints=LINE)
    prints = read_json_lines(spark, path, FEED_SCHEMAS["raw"].json_types)
    assert_same_rows(prints, [(at("01-09"), '{"position":1,"value_prop":"a"}', "7")])


def test_malformed_record_after_many_valid_records_raises(spark, tmp_path):
    valid_lines = f"{LINE}\n" * 1500
    concatenated_path, invalid_date_path = write_files(
        tmp_path,
        glued=valid_lines + LINE + LINE,
        misdated=valid_lines + LINE.replace("01-09", "02-30"),
    )
    with pytest.raises(MalformedRecordError):
        read_json_lines(spark, concatenated_path, FEED_SCHEMAS["raw"].json_types)
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_json_lines(
            spark, invalid_date_path, FEED_SCHEMAS["raw"].json_types
        ).collect()


@pytest.mark.parametrize("batch_rows", ["1", "3", "100"])
def test_parses_mixed_records_at_any_arrow_batch_size(spark, tmp_path, batch_rows):
    lines = [
        LINE,
        "{}",
        '{"user_id":"a\\"b","day":"2024-01-10 10:00:00"}',
        '{"user_id": ": {x}, ", "event_data": {"day": "y", "user_id": {"a": "}"}}}',
        '{"user_id":"first","day":null,"user_id":"null"}',
    ]
    (path,) = write_files(tmp_path, prints="\n".join(lines))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        prints = read_json_lines(spark, path, FEED_SCHEMAS["raw"].json_types)
        assert "MapInArrow" in get_physical_plan(prints)
        assert list(map(tuple, prints.collect())) == [
            (at("01-09"), '{"position":1,"value_prop":"a"}', "7"),
            (None, None, None),
            (at("01-10 10:00"), None, 'a"b'),
            (None, '{"day":"y","user_id":{"a":"}"}}', ": {x}, "),
            (None, None, "null"),
        ]


def test_error_message_identifies_malformed_file(spark, tmp_path):
    write_files(tmp_path, first=LINE, cut_off=f"{LINE}\n{LINE[:-1]}", last=LINE)
    with pytest.raises(MalformedRecordError, match="/cut_off is not"):
        read_json_lines(spark, str(tmp_path), FEED_SCHEMAS["raw"].json_types)
