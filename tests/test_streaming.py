"""Check that streaming jobs match batch results despite out-of-order data and restarts."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from offermill import LogPaths, build_dataset
from offermill.columns import LABEL, LANDING_DATE, STACKED_SCHEMA
from offermill.frames import create_literal_df
from offermill.models.click import ClickModel
from offermill.sources.expected_sql import LINE_EVENTS
from offermill.sources.folder import FLAT_PREFIX, feed_paths, line_paths, load_feed
from offermill.storage.tables import VersionedTable
from offermill.streaming import expected_sql
from offermill.streaming.features import LiveHistory, PrintEnricher
from offermill.streaming.ingest import DistinctEvents, LogFileIngest
from offermill.streaming.labels import LiveClickLabels
from offermill.streaming.landing import stream_lines, stream_logs, stream_table
from offermill.streaming.metrics import DailyOfferMetrics, QualityMonitor
from offermill.streaming.scoring import ClickModelUpdater, PrintScorer
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    interrupt,
    make_log,
    make_logs,
)
from tests.unruly import generate_edge_case_tables, write_table


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """Create a landing directory with each edge-case table split randomly across three files."""
    folder = tmp_path_factory.mktemp("landing")
    rng = random.Random(6)
    for name, rows in generate_edge_case_tables().items():
        file_indices = [rng.randrange(3) for _ in rows]
        (folder / f"{name}.parquet").mkdir()
        for file_index in range(3):
            file_rows = [
                row for row, index in zip(rows, file_indices) if index == file_index
            ]
            write_table(
                folder / f"{name}.parquet" / f"{file_index}.parquet", name, file_rows
            )
    return str(folder)


def run_with_failure_and_restart(job_factory, stream_df, failing_table=None):
    """Fail the second batch, then resume the stream in a new job and return that job.

    The failure is injected into the commit of ``failing_table`` if given, otherwise after
    all of the batch's writes.
    """
    failing_job = job_factory()
    original_process = failing_job.process

    def fail_second_batch(batch, batch_id):
        if batch_id == 1 and failing_table:
            getattr(failing_job, failing_table).commit = interrupt
        original_process(batch, batch_id)
        if batch_id == 1:
            interrupt()

    failing_job.process = fail_second_batch
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.catch_up(stream_df)
    restarted_job = job_factory()
    restarted_job.catch_up(stream_df)
    return restarted_job


def stream_one_file_per_batch(spark, landing, prefix=FLAT_PREFIX):
    return stream_logs(spark, feed_paths(landing, prefix), files_per_batch=1)


def line_ingest(spark, landing, folder):
    lines_df = stream_lines(spark, line_paths(landing), files_per_batch=1)
    job = run_with_failure_and_restart(
        lambda: LogFileIngest(spark, folder, "bigint"), lines_df, "held"
    )
    assert_matches_sql(job.read(), landing, LINE_EVENTS)


def distinct_taps(spark, landing, folder):
    job = run_with_failure_and_restart(
        lambda: DistinctEvents(spark, folder),
        stream_one_file_per_batch(spark, landing).taps,
    )
    assert_matches_sql(job.read(), landing, expected_sql.DISTINCT_TAPS)


def click_labels(spark, landing, folder):
    events_df = stream_one_file_per_batch(spark, landing).stacked()
    job = run_with_failure_and_restart(
        lambda: LiveClickLabels(spark, folder), events_df, "prints"
    )
    assert_matches_sql(job.read(), landing, expected_sql.CLICK_LABELS)


def offer_metrics(spark, landing, folder):
    events_df = stream_one_file_per_batch(spark, landing, "").stacked(LANDING_DATE)
    job = run_with_failure_and_restart(
        lambda: DailyOfferMetrics(spark, folder), events_df
    )
    assert_matches_sql(job.read(), landing, expected_sql.DAILY_OFFER_METRICS)
    aggregated_count = (
        job.read().selectExpr("sum(print_count + tap_count + pay_count)").first()[0]
    )
    assert (
        aggregated_count + job.untimely.read().count()
        == load_feed(spark, landing).stacked().count()
    )


def quality_monitor(spark, landing, folder):
    events_df = stream_one_file_per_batch(spark, landing, "").stacked(LANDING_DATE)
    job = run_with_failure_and_restart(lambda: QualityMonitor(spark, folder), events_df)
    assert_matches_sql(job.read(), landing, expected_sql.DELIVERY_QUALITY_METRICS)


def live_history(spark, landing, folder):
    events_df = stream_one_file_per_batch(spark, landing).stacked()
    job = run_with_failure_and_restart(
        lambda: LiveHistory(spark, folder), events_df, "features"
    )
    assert_matches_sql(job.read(), landing, expected_sql.LIVE_HISTORY)


def enriched_prints(spark, landing, folder):
    PrintEnricher(spark, folder).store_features(load_feed(spark, landing, FLAT_PREFIX))
    job = run_with_failure_and_restart(
        lambda: PrintEnricher(spark, folder),
        stream_one_file_per_batch(spark, landing).prints,
    )
    assert_matches_sql(job.read(), landing, expected_sql.PRINTS_WITH_WEEKLY_FEATURES)


def scored_prints(spark, landing, folder):
    logs = load_feed(spark, landing, FLAT_PREFIX)
    PrintScorer(spark, folder).train(logs)
    job = run_with_failure_and_restart(
        lambda: PrintScorer(spark, folder),
        stream_one_file_per_batch(spark, landing).prints,
    )
    score = ClickModel.load(spark, f"{folder}/model.json").probability()
    assert_same_rows(
        job.read(), build_dataset(logs).drop(LABEL).withColumn("score", score)
    )


RESTART_CASES = [
    click_labels,
    live_history,
    line_ingest,
    scored_prints,
    enriched_prints,
    offer_metrics,
    quality_monitor,
    distinct_taps,
]


@pytest.fixture(scope="module")
def restarts(spark, landing, tmp_path_factory):
    """Run the restart scenarios concurrently to save time and return a future for each."""
    with ThreadPoolExecutor(len(RESTART_CASES)) as pool:
        return {
            scenario: pool.submit(
                scenario, spark, landing, str(tmp_path_factory.mktemp("job"))
            )
            for scenario in RESTART_CASES
        }


@pytest.mark.parametrize(
    "scenario", RESTART_CASES, ids=lambda scenario: scenario.__name__
)
def test_restart_preserves_exactly_once_output(restarts, scenario):
    restarts[scenario].result()


def test_text_files_are_ingested_once_regardless_of_age(spark, tmp_path):
    for name in LogPaths._fields:
        (tmp_path / name).mkdir()
    lines_df = stream_lines(
        spark, LogPaths(*(str(tmp_path / name) for name in LogPaths._fields))
    )
    job = LogFileIngest(spark, str(tmp_path / "job"))
    # The first line is deliberately malformed JSON.
    (tmp_path / "prints" / "1.json").write_text(
        '{"day\n{"day":"2024-01-02","user_id":5}\n'
    )
    job.catch_up(lines_df)
    (tmp_path / "pays" / "1.csv").write_text(
        "total,user_id,value_prop,pay_date\n2.50,u,a,\n"
    )
    (tmp_path / "prints" / "old.json").write_text('{"user_id":6}\n')
    os.utime(tmp_path / "prints" / "old.json", (1, 1))
    events_df = job.catch_up(lines_df).drop("file_id")
    assert_same_rows(
        events_df,
        [
            ("prints", 2, "5", None, at("01-02"), None),
            ("prints", 1, "6", None, None, None),
            ("pays", 2, "u", "a", None, 2.5),
        ],
    )
    assert_same_rows(
        job.quarantine.read().drop("file_id"), [("prints", 1, '{"day', "bad_json")]
    )


def test_live_history_slides_window_and_drops_superseded_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("offermill.storage.tables.MOST_FOLDERS", 2)
    job = LiveHistory(spark, str(tmp_path))
    for batch_id, (day, amount) in enumerate(
        [("01-01", 1.0), ("01-23", 2.0), ("01-02", 4.0)]
    ):
        pay_df = create_literal_df(
            spark, [("pays", "u", "a", at(day), amount)], STACKED_SCHEMA
        )
        job.process(pay_df, batch_id)
    assert_same_rows(job.read(), [("u", "a", at("01-23"), 0, 0, 2, 6.0)])
    assert job.features.read().count() == 2


def test_live_history_reads_events_only_for_first_day_of_window(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("offermill.storage.tables.MOST_FOLDERS", 2)
    job = LiveHistory(spark, str(tmp_path))
    batches = [
        ["01-01 23:00", "01-02 11:59:59.999999", "01-02 12:00", "01-03", "01-10"],
        ["01-03", "01-03 08:00"],
        ["01-23 12:00"],
    ]
    original_read, row_counts = job.events.read, []

    def spy_read(partitions):
        row_counts.append(original_read(partitions).count())
        return original_read(partitions)

    job.events.read = spy_read
    for batch_id, timestamps in enumerate(batches):
        pays = [("pays", "u", "a", at(ts), 1.5) for ts in timestamps]
        job.process(create_literal_df(spark, pays, STACKED_SCHEMA), batch_id)
    assert_same_rows(job.read(), [("u", "a", at("01-23 12:00"), 0, 0, 6, 9.0)])
    # The last batch compacts the three January 3 events, then reads the two January 2 events.
    assert row_counts == [0, 0, 3, 2]
    assert job.totals.read().count() == 5


@pytest.mark.parametrize("job_class", [LiveClickLabels, LiveHistory, ClickModelUpdater])
def test_replaying_completed_batch_is_idempotent(spark, tmp_path, job_class):
    events = [(name, "u", "a", at("01-01"), None) for name in ("taps", "prints")]
    for batch_id in (0, 1, 1):
        job = job_class(spark, str(tmp_path))
        rows_before = job.read().collect()
        job.process(
            job.prepare(create_literal_df(spark, [events[batch_id]], STACKED_SCHEMA)),
            batch_id,
        )
    assert rows_before
    assert_same_rows(job.read(), rows_before)


def test_unbounded_state_uses_rocksdb_without_changing_session_conf(
    spark, unruly_dir, tmp_path
):
    original_conf = spark.conf.getAll
    taps_df = stream_logs(spark, feed_paths(unruly_dir, FLAT_PREFIX)).taps
    query = DistinctEvents(spark, str(tmp_path)).start(taps_df)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.getAll == original_conf


def test_alerts_are_logged_without_stopping_stream(spark, unruly_dir, tmp_path, caplog):
    events_df = stream_logs(spark, feed_paths(unruly_dir)).stacked(LANDING_DATE)
    alert_count = (
        QualityMonitor(spark, str(tmp_path)).catch_up(events_df).where("alert").count()
    )
    assert alert_count == caplog.text.count("are faulty") > 0


def test_enricher_requires_stored_features(spark, landing, tmp_path):
    with pytest.raises(RuntimeError, match="store the weekly features"):
        PrintEnricher(spark, str(tmp_path)).start(
            stream_one_file_per_batch(spark, landing).prints
        )


def test_running_enricher_picks_up_newly_stored_features(spark, tmp_path):
    enricher = PrintEnricher(spark, str(tmp_path))
    enricher.store_features(make_logs(spark))
    PrintEnricher(spark, str(tmp_path)).store_features(
        make_logs(spark, taps=[("u", "a", "01-07")])
    )
    enricher.process(
        enricher.prepare(make_log(spark, [("u", "a", "01-08")])), batch_id=0
    )
    assert enricher.read().first()["tap_count_3w"] == 1


def test_retraining_on_late_taps_publishes_better_model_and_rejects_worse(
    spark, tmp_path
):
    def make_events(log_name, users, day_offsets):
        timestamps = [
            datetime(2024, 3, 1) + timedelta(days=offset) for offset in day_offsets
        ]
        return [
            (log_name, f"u{user}", "a", ts, None) for user in users for ts in timestamps
        ]

    def append_and_process(rows):
        landing = str(tmp_path / "landing")
        create_literal_df(spark, rows, STACKED_SCHEMA).coalesce(1).write.parquet(
            landing, mode="append"
        )
        job = ClickModelUpdater(spark, str(tmp_path / "job"))
        return job, max(
            job.catch_up(stream_table(spark, landing, STACKED_SCHEMA)).collect()
        )

    active_users = range(5)
    inactive_users = range(5, 20)
    _, baseline_result = append_and_process(
        make_events("prints", [*active_users, *inactive_users], range(30))
        + make_events("prints", [0], [90_000])
    )
    assert (baseline_result["window_end"], baseline_result["model_version"]) == (
        at("03-30"),
        0,
    )

    job, improved_result = append_and_process(
        make_events("taps", active_users, range(30))
    )
    assert (
        improved_result["published"] and improved_result["challenger_log_loss"] < 0.05
    )
    champion = job.model_in_use()

    # Add label noise: inactive users click on a few earlier days and never again.
    job, degraded_result = append_and_process(
        make_events("taps", inactive_users, range(14, 21))
    )
    assert not degraded_result["published"] and job.model_in_use() == champion


def test_payment_lines_are_buffered_until_csv_header_arrives(spark, tmp_path):
    lines = [
        (3, "u,a,2024-01-02,2.5"),
        (1, "user_id,value_prop,pay_date,total"),
        (2, "v,b,,1"),
    ]
    job = LogFileIngest(spark, str(tmp_path), "bigint")
    amounts_after_batch = []
    for batch_id, line in enumerate(lines):
        schema = "log_name string, file_id bigint, line_no bigint, raw_line string"
        job.process(create_literal_df(spark, [("pays", 7, *line)], schema), batch_id)
        amounts_after_batch.append(
            sorted(row["amount"] for row in job.events.read().collect())
        )
    assert (
        amounts_after_batch == [[], [2.5], [1.0, 2.5]]
        and job.quarantine.read().isEmpty()
    )
    assert job.read().count() == 2


def test_future_dated_print_does_not_advance_training_window_or_evict_events(
    spark, tmp_path
):
    def make_prints(day_offsets):
        timestamps = [
            datetime(2024, 3, 1) + timedelta(days=offset) for offset in day_offsets
        ]
        return [
            ("prints", f"u{user}", "a", ts, None)
            for user in range(20)
            for ts in timestamps
        ]

    future_prints = [("prints", "u0", "a", datetime(2025, 3, 1), None)]
    job = ClickModelUpdater(spark, str(tmp_path))
    for batch_id, rows in enumerate(
        [make_prints(range(25)), future_prints, make_prints([25])]
    ):
        job.process(create_literal_df(spark, rows, STACKED_SCHEMA), batch_id)
    assert_same_rows(
        job.read().select("batch_id", "window_end", "training_rows"),
        [(0, at("03-25"), 160), (1, at("03-25"), 160), (2, at("03-26"), 160)],
    )
    assert job.events.read().count() == 26 * 20 + 1


@pytest.mark.parametrize("job_class", [LiveClickLabels, LiveHistory])
def test_late_tap_reads_only_its_user_offer_bucket(
    spark, tmp_path, monkeypatch, job_class
):
    prints = [("prints", f"u{user}", "a", at("01-01"), None) for user in range(400)]
    job = job_class(spark, str(tmp_path), buckets=8)
    original_read = VersionedTable.read
    row_counts = []
    job.process(
        create_literal_df(spark, prints, STACKED_SCHEMA).transform(job.prepare), 0
    )

    def spy_read(table, partitions=None):
        row_counts.append(original_read(table, partitions).count())
        return original_read(table, partitions)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "read", spy_read)
        tap_df = create_literal_df(spark, [("taps", *prints[0][1:])], STACKED_SCHEMA)
        job.process(job.prepare(tap_df), 1)
    assert 0 < max(row_counts) < 80
    tap_col = LABEL if job_class is LiveClickLabels else "tap_count"
    assert_same_rows(job.read().groupBy(tap_col).count(), [(0, 399), (1, 1)])
