"""Test date pruning in builds over timestamped logs, using row counts from scan metrics."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, to_date

from offermill import EventLogs, LogPaths, Windows, build_dataset, cli, read_logs
from offermill.plans import cleaning
from offermill.plans.backfill import stage_backfill_logs
from offermill.quality.queries import dataset_overview
from offermill.sources.folder import load_feed
from offermill.sources.ingest import ingest_lines, store_events
from offermill.sources.lines import read_log_lines
from offermill.storage.scratch import materialize
from tests.support import (
    at,
    make_log,
    get_physical_plan,
    count_scanned_rows,
    session_settings,
    with_row_counter,
)

NUM_USERS = 10
WINDOWS = Windows("2024-02-01 23:00", recent_days=2, lookback_days=5)


@pytest.fixture
def text_paths(tmp_path):
    """Write logs with a daily noon print per user for 40 days, and a tap and payment on day one."""
    timestamps = [datetime(2024, 1, 1, 12) + timedelta(days=day) for day in range(40)]
    records = (
        {
            "day": timestamp.isoformat(),
            "event_data": {"value_prop": "a"},
            "user_id": user,
        }
        for user in range(NUM_USERS)
        for timestamp in timestamps
    )
    lines = list(map(json.dumps, records))
    pays_csv = "pay_date,total,user_id,value_prop\n2024-01-01,1,,"
    for name, text in zip(LogPaths._fields, ("\n".join(lines), lines[0], pays_csv)):
        (tmp_path / name).write_text(text)
    return LogPaths(*(str(tmp_path / name) for name in LogPaths._fields))


def parsed_text(spark, paths, folder):
    return read_logs(spark, paths).canonical()


def normalized_table(spark, paths, folder):
    store_events(read_logs(spark, paths, parse_once=False), folder)
    stored_paths = LogPaths(*(f"{folder}/log_name={name}" for name in LogPaths._fields))
    return read_logs(spark, stored_paths).canonical()


def loaded_lines(spark, paths, folder):
    return EventLogs(**ingest_lines(read_log_lines(spark, paths).by_name(), folder))


def staged_span(spark, paths, folder):
    logs = read_logs(spark, paths, parse_once=False).canonical()
    return stage_backfill_logs(logs, [WINDOWS, WINDOWS.earlier(20)])


@pytest.mark.parametrize(
    "store", [parsed_text, normalized_table, loaded_lines, staged_span]
)
def test_build_scans_only_dates_within_windows(spark, text_paths, tmp_path, store):
    dataset = build_dataset(store(spark, text_paths, str(tmp_path / "stored")), WINDOWS)
    assert [row["print_count_3w"] for row in dataset.collect()] == [3] * 2 * NUM_USERS
    num_recent_dates, num_history_dates = 3, 4
    assert (
        count_scanned_rows(dataset)
        == (num_recent_dates + num_history_dates) * NUM_USERS
    )


def test_enrich_scans_only_last_partition_to_find_latest_print(
    spark, text_paths, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    output_path = str(tmp_path / "enriched")
    logs = read_logs(spark, text_paths).canonical()
    original_enrich = cli.enrich_recent_prints
    monkeypatch.setattr(
        cli,
        "_logs",
        lambda *_: logs._replace(prints=with_row_counter(logs.prints, rows_read)),
    )
    # Use the instrumented prints only to resolve the window end, so other reads are not counted.
    monkeypatch.setattr(
        cli,
        "enrich_recent_prints",
        lambda instrumented_logs, windows: original_enrich(
            logs, windows.anchored(instrumented_logs.prints)
        ),
    )
    options = (f"--{name}={path}" for name, path in text_paths._asdict().items())
    assert cli.main(["enrich", *options, f"--output={output_path}"]) == 0
    summary_df = spark.read.parquet(output_path).agg(count("*"), F.max("timestamp"))
    assert tuple(summary_df.first()) == (8 * NUM_USERS, at("02-09 12:00"))
    assert rows_read.value == NUM_USERS


def test_date_partitioning_does_not_change_latest_timestamp(spark):
    def make_dated_log(rows):
        return make_log(spark, rows).withColumn("event_day", to_date("timestamp"))

    def get_window_end(events):
        return Windows().anchored_by_day(events).end

    rows = [
        ("u", "a", "01-01 10:00"),
        *[(None, None, "01-02 09:00")] * 2,
        ("u", "a", None),
    ]
    stored_df = materialize(make_dated_log(rows), partition_by="event_day")

    def append_null_day_event(events, timestamp):
        return events.unionByName(
            make_log(spark, [("u", "a", timestamp)]), allowMissingColumns=True
        )

    assert get_window_end(stored_df) == at("01-02 09:00")
    assert get_window_end(stored_df.where("timestamp IS NULL")) is None
    assert (
        get_window_end(materialize(make_dated_log([]), partition_by="event_day"))
        is None
    )
    assert get_window_end(stored_df.union(make_dated_log([("u", "a", "01-05")]))) == at(
        "01-05"
    )
    assert get_window_end(append_null_day_event(stored_df, "01-05")) == at("01-05")
    assert get_window_end(
        append_null_day_event(stored_df.where("user_id = 'u'"), "01-01")
    ) == at("01-01 10:00")
    assert get_window_end(stored_df.drop("event_day")) == at("01-02 09:00")
    assert WINDOWS.anchored_by_day(stored_df) == WINDOWS


def test_build_without_resent_rows_resolves_window_end_and_prunes_other_dates(
    spark, tmp_path, monkeypatch
):
    events = spark.range(100_000).select(
        date_add(lit("2024-01-01"), (col("id") % 100).cast("int")).alias("day"),
        col("id").cast("string").alias("user_id"),
        lit("a").alias("value_prop"),
        lit(1.0).alias("total"),
        to_date(lit("2024-05-01")).alias("landed_on"),
    )
    logs = EventLogs(events, events.limit(1), events.limit(1))
    monkeypatch.setattr(
        cleaning,
        "run_build",
        lambda deduplicated_logs, _, windows: (deduplicated_logs, windows),
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        deduplicated_logs, windows = cleaning.build_without_resent_rows(
            logs, str(tmp_path)
        )
    assert windows.end == datetime(2024, 4, 9)
    recent_prints = deduplicated_logs.canonical().recent(windows).prints
    assert get_physical_plan(recent_prints).count("FileScan") == 1
    rows_per_parquet_page = 20_000
    assert (
        recent_prints.count() == 8_000
        and count_scanned_rows(recent_prints) <= rows_per_parquet_page
    )


def test_hot_prints_are_salted_once_and_overview_skips_history_scan(
    spark, unruly_dir, as_if_large
):
    dataset = build_dataset(load_feed(spark, unruly_dir))
    assert get_physical_plan(dataset).count("monotonically_increasing_id") == 1
    assert get_physical_plan(dataset_overview(spark, unruly_dir)).count("FileScan") == 2
