"""Tests for readers, sinks and ingestion using real files. All malformed data is synthetic."""

import csv
import gzip
import math
from datetime import date
from functools import partial
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from offermill import LogPaths, MissingColumnError, read_dataset, read_logs
from offermill.columns import DATASET_COLUMNS, DATASET_SCHEMA
from offermill.frames import create_literal_df
from offermill.sources.ingest import (
    RejectedLinesError,
    ingest_lines,
    read_events,
    store_events,
)
from offermill.sources.lines import read_lines
from offermill.sources.parsing import parse_json_lines
from offermill.sources.readers import (
    FEED_SCHEMAS,
    MalformedRecordError,
    read_csv,
    read_json_lines,
)
from offermill.storage.sinks import write_csv, write_table
from tests.support import (
    assert_same_rows,
    at,
    make_logs,
    get_physical_plan,
    session_settings,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    '\\"',
    "#x",
    "null",
    "é🎁",
    "\t",
]
JANUARY_9 = date(2024, 1, 9)
LINE_BREAKS = ["a\nb", "a\r\nb", "\r", "\n"]


def make_dataset_rows(keys):
    ts = at("03-10 02:30:00.000001")
    return [
        (user, offer, ts, 1, 2, 3, 2**40, 0.1 + 0.2)
        for user, offer in product(keys, keys)
    ]


def write_files(directory, **contents):
    for name, text in contents.items():
        (directory / name).write_text(text, encoding="utf-8")
    return [str(directory / name) for name in contents]


@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize(
    "texts",
    [EDGE_CASE_STRINGS, EDGE_CASE_STRINGS + LINE_BREAKS],
    ids=["plain", "line-breaks"],
)
def test_csv_round_trip_preserves_values(spark, tmp_path, texts, single_file):
    rows = [
        *make_dataset_rows(texts),
        (None,) * 8,
        ("u", "a", None, 0, 0, 0, 0, math.inf),
    ]
    path = str(tmp_path / "out put")
    write_csv(
        create_literal_df(spark, rows, DATASET_SCHEMA), path, single_file=single_file
    )
    assert_same_rows(read_dataset(spark, path), rows, tolerance=0)


@pytest.mark.parametrize("file_system", ["LocalFileSystem", "RawLocalFileSystem"])
def test_single_file_csv_has_one_header_and_overwrites_output(
    spark, tmp_path, file_system
):
    settings = {
        "fs.file.impl": f"org.apache.hadoop.fs.{file_system}",
        "fs.file.impl.disable.cache": "true",
    }
    with session_settings(spark, settings):
        for num_rows in (50, 20):
            write_csv(
                spark.range(num_rows), str(tmp_path / "out.csv"), single_file=True
            )
    header, *records = csv.reader((tmp_path / "out.csv").read_text().splitlines())
    assert (header, sorted(int(value) for (value,) in records)) == (
        ["id"],
        list(range(20)),
    )
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["out.csv"]


@pytest.mark.parametrize("single_file", [False, True])
def test_empty_dataset_round_trip_preserves_columns(spark, tmp_path, single_file):
    empty_df = create_literal_df(spark, [], DATASET_SCHEMA).drop("user_id")
    write_csv(empty_df, str(tmp_path / "out"), single_file=single_file)
    assert read_dataset(spark, str(tmp_path / "out")).columns == list(
        DATASET_COLUMNS[1:]
    )


@pytest.mark.parametrize(
    "write", [write_csv, partial(write_csv, single_file=True), write_table]
)
@pytest.mark.parametrize("name", ["notes", "part-0.parquet", ".hidden"])
def test_sinks_do_not_overwrite_unrelated_files(spark, tmp_path, write, name):
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(OSError):
            write(spark.range(1), str(path))
    assert (tmp_path / name).read_text() == "keep me"


def test_overwrite_fails_when_previous_output_contains_unrelated_files(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    write_files(tmp_path, notes="keep me")
    with pytest.raises(FileExistsError, match="notes"):
        write_table(spark.range(2), str(tmp_path))


@pytest.mark.parametrize("layout", ["raw", "typed"])
def test_normalizes_raw_files_to_canonical_schema(spark, tmp_path, layout):
    events = (
        '{"day":"2024-01-30","event_data":{"position":1,"value_prop":4071},"user_id":98}\n'
        '{"user_id":"007","day":null,"event_data":"no object"}\n'
    )
    pays = 'value_prop,channel,user_id,total,pay_date\n"a,b",web,007,NaN,2024-01-09\n'
    logs = read_logs(
        spark, LogPaths(*write_files(tmp_path, p=events, t="", y=pays)), layout
    )
    assert_same_rows(
        logs.canonical().stacked(),
        [
            ("prints", "98", "4071", at("01-30"), None),
            ("prints", "007", None, None, None),
            ("pays", "007", "a,b", at("01-09"), None),
        ],
    )
    assert dict(logs.prints.dtypes) == {
        **FEED_SCHEMAS[layout].json_types,
        "event_day": "date",
    }


def test_flat_layout_preserves_microseconds_and_allows_per_file_column_order(
    spark, tmp_path
):
    event = (
        '{"user_id":"u","value_prop_id":"a","timestamp":"2024-01-30T10:00:00.000001"}\n'
    )
    (tmp_path / "pays").mkdir()
    write_files(
        tmp_path / "pays",
        one="user_id,value_prop_id,timestamp,amount\nu,a,2024-01-09 10:00:00,1.5\n",
        two="﻿amount,timestamp,value_prop_id,user_id\r\n2.5,2024-01-10,b,v\r\n",
    )
    paths = LogPaths(*write_files(tmp_path, p=event, t=event), str(tmp_path / "pays"))
    logs = read_logs(spark, paths, "flat").canonical().without_extras()
    assert_same_rows(logs.taps, [("u", "a", at("01-30 10:00:00.000001"))])
    assert_same_rows(
        logs.pays, [("u", "a", at("01-09 10:00"), 1.5), ("v", "b", at("01-10"), 2.5)]
    )


def test_detects_parquet_directory_regardless_of_name(spark, tmp_path):
    logs = make_logs(
        spark, [("u", "a", "01-01")], [("v", "a", None)], [("w", "a", "01-02", 1.0)]
    )
    store_events(logs, str(tmp_path))
    paths = LogPaths(*(f"{tmp_path}/log_name={name}" for name in LogPaths._fields))
    assert_same_rows(read_logs(spark, paths).canonical().stacked(), logs.stacked())


def test_readers_raise_on_missing_column(spark, tmp_path):
    events_path, pays_path = write_files(
        tmp_path, p='{"day":"2024-01-30","event_data":{}}\n', y="pay_date,total\n"
    )
    with pytest.raises(MissingColumnError, match="user_id"):
        read_json_lines(spark, events_path, FEED_SCHEMAS["raw"].json_types)
    with pytest.raises(MissingColumnError, match="value_prop"):
        read_csv(spark, pays_path, FEED_SCHEMAS["raw"].csv_types)


def test_readers_raise_on_malformed_record(spark, tmp_path):
    events_path, pays_path = write_files(
        tmp_path, p='{"day":"2024-01-30"}\n{"day":"never"}\n', y="total\n$8\n"
    )
    for df in (
        read_json_lines(spark, events_path, {"day": "date"}),
        read_csv(spark, pays_path, {"total": "double"}),
    ):
        with pytest.raises((Py4JJavaError, PySparkException)):
            df.collect()


def test_lines_are_numbered_across_splits_and_in_compressed_files(spark, tmp_path):
    texts = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 2001)
    ]
    write_files(tmp_path, long="\n".join(texts) + "\n")
    (tmp_path / "short.gz").write_bytes(gzip.compress(b"first\r\nsecond"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_lines(spark, str(tmp_path)).select("line_no", "raw_line").collect()
    assert_same_rows(lines, [*enumerate(texts, 1), (1, "first"), (2, "second")])


def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    reasons = {
        "2024-01-09,1,u": "bad_fields",
        "2024-02-30,x,u,a": "bad_time",
        '2024-01-09,"1,5",u,a': "bad_amount",
    }
    text = "\n".join(
        ["pay_date,total,user_id,value_prop", *reasons, "  ", "2024-01-09,-1.50, u,"]
    )
    (path,) = write_files(tmp_path, pays=text)
    lines = {"pays": read_lines(spark, path)}
    output = tmp_path / "out"

    with pytest.raises(RejectedLinesError, match="1 of pays as bad_time"):
        ingest_lines(lines, str(output), strict=True)
    assert not output.exists()

    valid_df = ingest_lines(lines, str(output))["pays"]
    assert_same_rows(
        valid_df.drop("file_id"), [(6, " u", None, at("01-09"), -1.5, JANUARY_9)]
    )
    quarantine = spark.read.parquet(str(output / "quarantine"))
    expected = [
        (f"file:{path}", line_no, *item, "pays")
        for line_no, item in enumerate(reasons.items(), 2)
    ]
    assert_same_rows(quarantine, expected)


def test_stored_events_are_overwritten_on_rerun_and_partition_pruned_by_day(
    spark, tmp_path
):
    path = str(tmp_path / "events")
    store_events(make_logs(spark, taps=[("stale", "a", "01-02")]), path)
    prints = [
        ("u", "a", "01-01"),
        ("u", "a", "01-02 23:59"),
        ("u", "a", "01-03"),
        ("u", "a", None),
    ]
    assert store_events(make_logs(spark, prints), path).count() == 4
    logs = read_events(spark, path, "2024-01-02", date(2024, 1, 2))
    assert_same_rows(logs.stacked(), [("prints", "u", "a", at("01-02 23:59"), None)])
    assert "DataFilters: []" in get_physical_plan(logs.prints)


@pytest.mark.parametrize("line_breaks", [False, True])
def test_read_csv_raises_on_unclosed_quote(spark, tmp_path, line_breaks):
    (path,) = write_files(tmp_path, pays='total,offer\n1,a\n2,"open\n' + "3,b\n" * 100)
    with pytest.raises(MalformedRecordError, match="quoting"):
        read_csv(spark, path, {"total": "double"}, line_breaks=line_breaks)


def test_csv_with_embedded_quote_remains_splittable(spark, tmp_path):
    (path,) = write_files(tmp_path, pays='total,offer\n1,5" disk\n' + "3,b\n" * 2000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        pays = read_csv(spark, path, {"total": "double"})
        assert pays.rdd.getNumPartitions() > 1
        assert_same_rows(pays, [(1.0, '5" disk')] + [(3.0, "b")] * 2000)


def test_preserves_undeclared_fields_without_shadowing_canonical_columns(
    spark, tmp_path
):
    events = (
        '{"day":"2024-01-09","event_data":{"value_prop":"a"},"user_id":"u","value_prop_id":"z"}\n'
        '{"day":null,"event_data":"{\\"value_prop\\":1}","landed_on":"2024-01-09","a.b":[1]}\n'
    )
    prints = read_logs(
        spark, LogPaths(*write_files(tmp_path, p=events, t="", y=""))
    ).canonical()[0]
    assert_same_rows(
        prints.select(
            "value_prop_id", "extra_value_prop_id", "landed_on", "`a.b`", "event_data"
        ),
        [
            ("a", "z", None, None, '{"value_prop":"a"}'),
            (None, None, JANUARY_9, "[1]", '"{\\"value_prop\\":1}"'),
        ],
    )


def test_numeric_keys_preserve_original_formatting(spark, tmp_path):
    line = '{"day":"2024-01-09","event_data":{"x":"\\"","value_prop":1.50},"user_id":4100200300.0}'
    paths = LogPaths(*write_files(tmp_path, p=line, t="", y=""))
    parsed_df = parse_json_lines(read_lines(spark, paths.prints))
    for prints in (parsed_df, read_logs(spark, paths).canonical().prints):
        assert_same_rows(
            prints.select("user_id", "value_prop_id"), [("4100200300.0", "1.50")]
        )
