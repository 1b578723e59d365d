"""End-to-end tests for batch jobs, covering file I/O, log messages and exit codes."""

import json
import logging
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from offermill import Windows, build_dataset, publish_release, read_dataset, run_build
from offermill.cli import discover_queries, main
from offermill.columns import DATASET_COLUMNS, EVENT_KEY, PAIR_KEY
from offermill.incremental.activity import DailyActivity
from offermill.incremental.refresh import IncrementalDataset
from offermill.incremental.snapshot import FeatureSnapshot
from offermill.operators.activity import (
    aggregate_daily_activity,
    aggregate_pair_history,
)
from offermill.plans import backfill as backfill_module
from offermill.plans.backfill import backfill, list_completed_runs, read_runs
from offermill.plans.expected_sql import FLAT_DATASET
from offermill.quality.quarantine import quarantine_events
from offermill.sources.folder import FLAT_PREFIX, feed_paths, load_stored_feed
from offermill.sources.ingest import read_events
from offermill.storage.sinks import write_csv
from offermill.streaming.expected_sql import DELIVERY_QUALITY_METRICS
from offermill.streaming.features import PrintEnricher
from offermill.streaming.metrics import QualityMonitor
from offermill.streaming.scoring import PrintScorer
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    interrupt,
    make_log,
    make_logs,
)
from tests.test_dataset import DATASET, PAYS, PRINTS, TAPS


@pytest.fixture
def logs(spark):
    return make_logs(spark, PRINTS, TAPS, PAYS)


@pytest.fixture
def log_files(spark, tmp_path):
    """Write the sample logs in the raw file layout and return CLI options for their paths."""
    landed = {"landed_on": "2024-02-01"}
    for name, events in (("prints", PRINTS), ("taps", TAPS)):
        records = (
            {
                "day": day and f"2024-{day}",
                "event_data": {"value_prop": offer},
                "user_id": user,
            }
            for user, offer, day in events
        )
        (tmp_path / name).write_text(
            "".join(json.dumps(row | landed) + "\n" for row in records)
        )
    pays = (
        f"2024-{day},{amt or ''},{user},2024-02-01,{offer}\n"
        for user, offer, day, amt in PAYS
    )
    (tmp_path / "pays").write_text(
        "pay_date,total,user_id,landed_on,value_prop\n" + "".join(pays)
    )
    return [f"--{name}={tmp_path / name}" for name in ("prints", "taps", "pays")]


def append_malformed_line(path):
    # Simulate a truncated record.
    path.write_text(path.read_text() + '{"day":"2024-01-3\n')


def test_build_command_writes_dataset_and_preserves_it_on_failed_rerun(
    spark, tmp_path, log_files
):
    command = ["build", *log_files, "--single-file", f"--output={tmp_path / 'out.csv'}"]
    assert main(command) == 0
    append_malformed_line(tmp_path / "taps")
    assert main(command) == 1
    (tmp_path / "pays").write_text("pay_date,total\n")
    assert main(command) == 1
    assert_same_rows(read_dataset(spark, str(tmp_path / "out.csv")), DATASET)


def test_build_from_lines_quarantines_malformed_lines_unless_strict(
    spark, tmp_path, log_files
):
    append_malformed_line(tmp_path / "prints")
    command = [
        "build-from-lines",
        *log_files,
        "--name=weekly",
        f"--output={tmp_path / 'out'}",
    ]
    assert main([*command, "--strict"]) == 1
    assert main(command) == 0
    assert_same_rows(read_dataset(spark, str(tmp_path / "out" / "weekly")), DATASET)


@pytest.mark.parametrize(
    ("name", "made_up_damage"),
    [
        ("pays", '2024-01-09,1,u1,"open\n2024-01-09,1,u1,a\n'),
        ("prints", '{"day":"2024-01-30"}{"day":"2024-01-30"}\n'),
        ("taps", '{"day":"2024-01-30"} junk\n'),
    ],
)
def test_build_fails_if_malformed_input_risks_data_loss(
    tmp_path, log_files, name, made_up_damage
):
    (tmp_path / name).write_text((tmp_path / name).read_text() + made_up_damage)
    assert main(["build", *log_files, f"--output={tmp_path / 'out'}"]) == 1
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(("name", "field"), [("prints", '"day"'), ("pays", "total")])
def test_build_from_lines_fails_on_renamed_field_before_writing(
    tmp_path, log_files, name, field
):
    (tmp_path / name).write_text(
        (tmp_path / name).read_text().replace(field, field.upper())
    )
    assert main(["build-from-lines", *log_files, f"--output={tmp_path / 'out'}"]) == 1
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("command", "read"),
    [
        (
            "backfill --weeks=1",
            lambda spark, out: read_runs(spark, out).drop("run_end"),
        ),
        (
            "refresh --through=2024-02-01",
            lambda spark, out: IncrementalDataset(spark, out).read(),
        ),
        ("publish", lambda spark, out: read_dataset(spark, f"{out}/dataset")),
        ("build-without-resent", read_dataset),
        (
            "enrich",
            lambda spark, out: spark.read.parquet(out).where(
                "landed_on = '2024-02-01'"
            ),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_commands_write_dataset_from_text_logs(
    spark, tmp_path, log_files, command, read
):
    output = str(tmp_path / "out")
    assert main([*command.split(), *log_files, f"--output={output}"]) == 0
    assert_same_rows(read(spark, output).select(*DATASET_COLUMNS), DATASET)


def test_commands_write_event_tables_from_text_logs(spark, logs, tmp_path, log_files):
    def run(command, *options):
        assert (
            main([command, *options, *log_files, f"--output={tmp_path / command}"]) == 0
        )
        return str(tmp_path / command)

    events = logs.stacked()
    assert_same_rows(read_events(spark, run("normalize")).stacked(), events)
    activity = DailyActivity(
        spark, run("merge-activity", "--through=2024-02-01")
    ).read()
    expected_activity = aggregate_daily_activity(events.where("timestamp IS NOT NULL"))
    assert_same_rows(activity.select(expected_activity.columns), expected_activity)
    history = aggregate_pair_history(logs, Windows().anchored(logs.prints))
    assert_same_rows(FeatureSnapshot(spark, run("snapshot")).read(), history)
    bad_df = events.where(
        "value_prop_id IS NULL OR timestamp IS NULL OR timestamp > '2024-02-01' "
        "OR user_id IS NULL OR log_name = 'pays' AND amount IS NULL"
    )
    quarantine = spark.read.parquet(f"{run('quarantine')}/quarantine")
    assert_same_rows(
        quarantine.select("log_name", *PAIR_KEY), bad_df.select("log_name", *PAIR_KEY)
    )


def test_resumed_scorer_scores_new_prints_with_saved_model(spark, logs, tmp_path):
    for name, df in logs.by_name().items():
        df.write.parquet(str(tmp_path / name))
    args = [f"--{name}={tmp_path / name}" for name in logs._fields]

    def run(job, *options):
        assert main(["stream", job, *args, *options, f"--output={tmp_path / job}"]) == 0
        return str(tmp_path / job)

    model_file = Path(run("score"), "model.json")
    model = model_file.read_text()
    version = PrintEnricher(spark, run("enrich")).features.position
    new_prints = [("u1", "a", "02-20"), ("u9", "z", "03-15 10:00")]
    make_log(spark, new_prints).write.parquet(str(tmp_path / "prints"), mode="append")

    scores = PrintScorer(spark, run("score")).read()
    expected = [row[:3] for row in DATASET] + make_log(spark, new_prints).collect()
    assert_same_rows(scores.select(*EVENT_KEY), expected)
    assert model_file.read_text() == model
    assert scores.where("user_id = 'u1'").select("score").distinct().count() == 1
    enricher = PrintEnricher(spark, run("enrich"))
    assert (enricher.features.position, enricher.read().count()) == (
        version,
        len(PRINTS) + 2,
    )
    run("score", "--retrain")
    assert model_file.read_text() != model


def test_stream_quality_command_accounts_for_every_row(spark, small_dir, tmp_path):
    args = [
        f"--{name}={path}" for name, path in feed_paths(small_dir)._asdict().items()
    ]
    assert main(["stream", "quality", *args, f"--output={tmp_path}"]) == 0
    assert_matches_sql(
        QualityMonitor(spark, str(tmp_path)).read(), small_dir, DELIVERY_QUALITY_METRICS
    )


def test_latest_backfill_run_with_exact_timestamps_matches_full_build(
    spark, small_dir, tmp_path
):
    args = [
        f"--{name}={path}"
        for name, path in feed_paths(small_dir, FLAT_PREFIX)._asdict().items()
    ]
    assert main(["backfill", "--weeks=2", *args, f"--output={tmp_path}"]) == 0
    runs = read_runs(spark, str(tmp_path))
    latest = max(list_completed_runs(spark, str(tmp_path)))
    assert_matches_sql(
        runs.where(f"run_end = '{latest}'").drop("run_end"), small_dir, FLAT_DATASET
    )


def test_interrupted_release_is_not_marked_complete(logs, tmp_path, monkeypatch):
    publish_release(logs, str(tmp_path), Windows("2024-01-10"))
    monkeypatch.setattr("offermill.plans.build.write_summary_report", interrupt)
    with pytest.raises(InterruptedError):
        publish_release(logs, str(tmp_path))
    metadata = json.loads((tmp_path / "metadata.json").read_text())
    assert metadata == {"created_at": None, "dataset_info": {}}


@pytest.mark.parametrize(
    ("command", "table"), [("ingest", "pays"), ("stream ingest", "events")]
)
def test_ingest_commands_load_text_files(spark, tmp_path, log_files, command, table):
    assert main([*command.split(), *log_files, f"--output={tmp_path / 'out'}"]) == 0
    total = (
        spark.read.parquet(str(tmp_path / "out" / table))
        .selectExpr("sum(amount)")
        .first()[0]
    )
    assert total == sum(amount or 0 for *_, amount in PAYS)


def test_trained_model_can_be_loaded_for_scoring(spark, tmp_path, log_files):
    model_path = tmp_path / "model.json"
    scores_path = tmp_path / "scores"
    assert main(["train", *log_files, f"--output={model_path}"]) == 0
    assert (
        main(["score", *log_files, f"--model={model_path}", f"--output={scores_path}"])
        == 0
    )
    mean_score = (
        spark.read.parquet(str(scores_path)).selectExpr("avg(score)").first()[0]
    )
    assert mean_score == pytest.approx(0.6, abs=1e-4)


def test_query_command_runs_query_by_name(spark, small_dir, tmp_path):
    assert "build_feature_dataset" in discover_queries()
    assert (
        main(
            [
                "query",
                "source_row_counts",
                f"--data={small_dir}",
                f"--output={tmp_path}",
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_documented_queries_match_discovered_queries():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(
        discover_queries()
    )


def test_build_logs_metrics_and_quality_warnings_without_dropping_rows(
    spark, tmp_path, caplog
):
    logs = make_logs(spark, PRINTS, TAPS, [("u2", "b", "01-10", -5.0)])
    with caplog.at_level(logging.INFO, "offermill"):
        result = run_build(logs, str(tmp_path / "out"))
    warnings = [
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.WARNING
    ]
    assert warnings == [
        "1 of 5 rows break null_key in value_prop_id",
        "1 of 5 rows break negative in total_amount_3w",
    ]
    assert result.input_rows == {"prints": 10, "taps": 6, "pays": 1}
    assert "Saved 5 recent prints with 3 clicks (60.00%)" in caplog.text
    assert (
        "3 users and 2 offers from 2024-01-23 00:00:00 to 2024-01-30 00:00:00"
        in caplog.text
    )
    assert "print_count_3w has mean 1.20 and deviation 1.10" in caplog.text


def test_republishing_overwrites_dataset_metadata_and_summary(spark, logs, tmp_path):
    publish_release(logs, str(tmp_path), Windows("2024-01-10"))
    result = publish_release(
        logs, str(tmp_path), created_at=datetime(2024, 2, 1, 12)
    ).first()
    info = {
        "total_records": 5,
        "total_columns": 8,
        "click_rate": 0.6,
        "unique_users": 3,
        "unique_value_props": 2,
    }
    metadata = json.loads((tmp_path / "metadata.json").read_text())
    assert metadata == {"created_at": "2024-02-01T12:00:00", "dataset_info": info}
    assert result.asDict() == {"created_at": datetime(2024, 2, 1, 12), **info}
    report = (tmp_path / "summary.txt").read_text(encoding="utf-8").splitlines()
    assert {
        "Total records: 5",
        "Click rate: 60.00%",
        "Average records per user: 1.67",
    } <= set(report)
    assert_same_rows(read_dataset(spark, str(tmp_path / "dataset")), DATASET)


def test_compare_command_reads_file_or_directory_and_requires_both_inputs(
    spark, logs, tmp_path
):
    left, right, output = (
        tmp_path / name for name in ("left.csv", "right", "comparison.json")
    )
    command = [
        "compare",
        f"--left={left}",
        f"--right={right}",
        f"--output={output}",
        "--left-name=full",
    ]
    dataset = build_dataset(logs)
    write_csv(dataset, str(left), single_file=True)
    assert main(command) == 1
    assert not output.exists()

    write_csv(dataset.where("user_id <> 'u2'").drop("pay_count_3w"), str(right))
    assert main(command) == 0
    info = json.loads(output.read_text())["dataset_info"]
    diffs = {
        (entry["measure"], entry["column_name"]): entry["gap"]
        for entry in info["measures"]
    }
    assert info["left"]["name"] == "full"
    assert len(diffs) == 20
    assert (
        diffs["rows", "*"],
        diffs["present", "pay_count_3w"],
        diffs["mean", "clicked"],
    ) == (1, 1, 0.15)


def test_interrupted_backfill_resumes_without_rewriting_completed_runs(
    spark, logs, tmp_path, monkeypatch
):
    early = date(2024, 1, 23)
    late = date(2024, 1, 30)
    output = str(tmp_path)

    def list_part_files(run_end):
        return set((tmp_path / f"run_end={run_end}").glob("part-*"))

    def fail_on_last_run(staged_logs, windows):
        if windows.end.date() == late:
            raise InterruptedError
        return build_dataset(staged_logs, windows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill_module, "build_dataset", fail_on_last_run)
        backfill(logs, output, [early, late])
    assert list_completed_runs(spark, output) == [early]
    early_files = list_part_files(early)

    assert backfill(logs, output, [early, late]) == [late]
    late_files = list_part_files(late)
    assert backfill(logs, output, [late], rebuild=True) == [late]
    assert (
        list_part_files(early) == early_files and not list_part_files(late) & late_files
    )
    assert_same_rows(
        read_runs(spark, output).where(f"run_end = '{late}'").drop("run_end"), DATASET
    )


def test_valid_and_quarantined_rows_reconcile_with_input(
    spark, unruly_dir, tmp_path, caplog
):
    logs = load_stored_feed(spark, unruly_dir)
    bad_counts = dict(
        quarantine_events(logs, str(tmp_path)).groupBy("log_name").count().collect()
    )
    for name, input_df in logs.by_name().items():
        valid_df = spark.read.parquet(str(tmp_path / name))
        assert valid_df.dtypes == input_df.dtypes
        assert valid_df.exceptAll(input_df).isEmpty()
        assert valid_df.count() + bad_counts[name] == input_df.count()
    assert "rows of pays break the rule negative_amount" in caplog.text
