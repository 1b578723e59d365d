"""Command-line interface. Every job takes its paths as arguments and exits with 1 on failure."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offermill.columns import LANDING_DATE
from offermill.incremental.activity import DailyActivity
from offermill.incremental.refresh import IncrementalDataset
from offermill.incremental.snapshot import FeatureSnapshot
from offermill.logs import EventLogs, stack_logs
from offermill.models.click import run_scoring, run_training
from offermill.plans.backfill import backfill, get_weekly_end_times
from offermill.plans.build import publish_release, run_build, run_build_from_lines
from offermill.plans.cleaning import (
    build_without_abnormal_users,
    build_without_resent_rows,
)
from offermill.plans.dataset import enrich_recent_prints
from offermill.plans.reconcile import run_comparison
from offermill.quality.quarantine import quarantine_events
from offermill.session import build_session
from offermill.sources.ingest import ingest_lines, store_events
from offermill.sources.lines import read_log_lines
from offermill.sources.readers import FEED_SCHEMAS, LogPaths, read_logs
from offermill.storage.sinks import write_table
from offermill.streaming.features import LiveHistory, PrintEnricher
from offermill.streaming.ingest import DistinctEvents, LogFileIngest
from offermill.streaming.labels import LiveClickLabels
from offermill.streaming.landing import stream_lines, stream_logs
from offermill.streaming.metrics import DailyOfferMetrics, QualityMonitor
from offermill.streaming.scoring import ClickModelUpdater, PrintScorer
from offermill.windows import LOOKBACK_DAYS, RECENT_DAYS, Windows

log = logging.getLogger(__name__)

Args = argparse.Namespace

_QUERY_PACKAGES = (
    "sources",
    "operators",
    "plans",
    "quality",
    "incremental",
    "analytics",
    "sketches",
    "models",
    "streaming",
)

# Streaming jobs that need no setup, as (job class, input stream selector) pairs.
_EVENT_STREAMS = {
    "distinct-taps": (DistinctEvents, lambda logs: logs.taps),
    "labels": (
        LiveClickLabels,
        lambda logs: stack_logs({"prints": logs.prints, "taps": logs.taps}),
    ),
    "offer-metrics": (DailyOfferMetrics, lambda logs: logs.stacked(LANDING_DATE)),
    "quality": (QualityMonitor, lambda logs: logs.stacked(LANDING_DATE)),
    "history": (LiveHistory, EventLogs.stacked),
    "update-model": (ClickModelUpdater, EventLogs.stacked),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified by ``argv`` and return the exit code."""
    args = _build_parser().parse_args(argv)
    _configure_logging(args)
    try:
        args.run(build_session(f"offermill {args.command}", args.master), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries that run against a data directory, keyed by name."""
    modules = (
        importlib.import_module(f"offermill.{name}.queries") for name in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build(spark: SparkSession, args: Args) -> None:
    """Build, validate and save the training dataset."""
    run_build(
        _logs(spark, args),
        args.output,
        _get_windows(args),
        single_file=args.single_file,
        nulls_match=args.null_keys_match,
    )


def _build_from_lines(spark: SparkSession, args: Args) -> None:
    """Build the dataset from log files that may contain malformed lines."""
    run_build_from_lines(
        read_log_lines(spark, _get_log_paths(args)),
        args.output,
        _get_windows(args),
        name=args.name,
        strict=args.strict,
        single_file=args.single_file,
    )


def _build_without_resent(spark: SparkSession, args: Args) -> None:
    """Build the dataset, dropping duplicates of rows from earlier deliveries."""
    build_without_resent_rows(_load_logs(spark, args), args.output, _get_windows(args))


def _build_without_abnormal(spark: SparkSession, args: Args) -> None:
    """Build the dataset without shared accounts and bots, and report what was removed."""
    build_without_abnormal_users(
        _load_logs(spark, args), args.output, _get_windows(args)
    )


def _enrich(spark: SparkSession, args: Args) -> None:
    """Write the recent prints with their label, features and all original columns."""
    logs = _logs(spark, args)
    windows = _get_windows(args).anchored_by_day(logs.prints)
    write_table(enrich_recent_prints(logs, windows), args.output)


def _publish(spark: SparkSession, args: Args) -> None:
    """Publish the dataset with its summary report and metadata."""
    publish_release(_logs(spark, args), args.output, _get_windows(args))


def _backfill(spark: SparkSession, args: Args) -> None:
    """Backfill one dataset per week, counting back from the end time and skipping finished runs."""
    logs = _logs(spark, args)
    windows = _get_windows(args).anchored(logs.prints)
    backfill(
        logs,
        args.output,
        get_weekly_end_times(windows, args.weeks),
        windows,
        rebuild=args.rebuild,
    )


def _compare(spark: SparkSession, args: Args) -> None:
    """Compare two saved datasets and write the result as JSON."""
    display_names = {"left_name": args.left_name, "right_name": args.right_name}
    run_comparison(spark, args.left, args.right, args.output, **display_names)


def _ingest(spark: SparkSession, args: Args) -> None:
    """Parse log files into canonical tables and quarantine malformed lines."""
    ingest_lines(
        read_log_lines(spark, _get_log_paths(args)).by_name(),
        args.output,
        strict=args.strict,
    )


def _normalize(spark: SparkSession, args: Args) -> None:
    """Write the logs as one canonical table partitioned by log and day."""
    store_events(_logs(spark, args), args.output)


def _quarantine(spark: SparkSession, args: Args) -> None:
    """Write valid and invalid input events separately."""
    quarantine_events(_load_logs(spark, args), args.output)


def _merge_activity(spark: SparkSession, args: Args) -> None:
    """Merge new deliveries into the daily activity table."""
    DailyActivity(spark, args.output).merge(_logs(spark, args), args.through)


def _refresh(spark: SparkSession, args: Args) -> None:
    """Incrementally refresh a saved dataset with new deliveries."""
    IncrementalDataset(spark, args.output, _get_windows(args)).refresh(
        _logs(spark, args), args.through
    )


def _snapshot(spark: SparkSession, args: Args) -> None:
    """Update the feature lookup table keyed by user and offer."""
    FeatureSnapshot(spark, args.output).advance(_logs(spark, args), _get_windows(args))


def _train(spark: SparkSession, args: Args) -> None:
    """Fit a click model on the dataset and save it as a JSON file."""
    run_training(_logs(spark, args), args.output, _get_windows(args))


def _score(spark: SparkSession, args: Args) -> None:
    """Score the recent prints with a saved click model and write the result."""
    run_scoring(_logs(spark, args), args.model, args.output, _get_windows(args))


def _stream(spark: SparkSession, args: Args) -> None:
    """Run or resume a streaming job on three landing directories."""
    paths = _get_log_paths(args)
    if args.job == "ingest":
        job = LogFileIngest(spark, args.output)
        stream = stream_lines(spark, paths, args.files_per_batch)
    elif args.job in _EVENT_STREAMS:
        job_class, select_input = _EVENT_STREAMS[args.job]
        job = job_class(
            spark, args.output, **({"buckets": args.buckets} if args.buckets else {})
        )
        stream = select_input(stream_logs(spark, paths, args.files_per_batch))
    else:
        job = _prepare_print_job(spark, args)
        stream = stream_logs(spark, paths, args.files_per_batch).prints
    job.start(stream, args.every).awaitTermination()


def _prepare_print_job(spark: SparkSession, args: Args) -> PrintEnricher | PrintScorer:
    """Create the enrich or score job, building its artifacts only if missing or retraining."""
    if args.job == "enrich":
        enricher = PrintEnricher(spark, args.output)
        if args.retrain or enricher.features.position is None:
            enricher.store_features(_logs(spark, args))
        return enricher
    scorer = PrintScorer(spark, args.output)
    if args.retrain or not scorer.is_trained:
        scorer.train(_logs(spark, args), _get_windows(args))
    return scorer


def _query(spark: SparkSession, args: Args) -> None:
    """Run a named query against a data directory and write or show its result."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        write_table(result_df, args.output)
    else:
        result_df.show(50, truncate=100)


def _get_log_paths(args: Args) -> LogPaths:
    return LogPaths(args.prints, args.taps, args.pays)


def _load_logs(spark: SparkSession, args: Args) -> EventLogs:
    return read_logs(
        spark, _get_log_paths(args), args.layout, line_breaks=args.csv_line_breaks
    )


def _logs(spark: SparkSession, args: Args) -> EventLogs:
    return _load_logs(spark, args).canonical()


def _get_windows(args: Args) -> Windows:
    return Windows(getattr(args, "end", None), args.recent_days, args.lookback_days)


def _configure_logging(args: Args) -> None:
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if args.log_file:
        handlers.append(logging.FileHandler(args.log_file, encoding="utf-8"))
    logging.basicConfig(
        format="{asctime} {levelname} {message}", style="{", handlers=handlers
    )
    logging.getLogger("offermill").setLevel(args.log_level)


_OPTIONS = {
    "--prints": {"required": True, "help": "file or folder of the offers shown"},
    "--taps": {"required": True, "help": "file or folder of the clicks"},
    "--pays": {"required": True, "help": "file or folder of the payments"},
    "--output": {"required": True, "help": "where to store the result"},
    "--layout": {
        "choices": sorted(FEED_SCHEMAS),
        "default": "raw",
        "help": "columns of JSON and CSV logs",
    },
    "--csv-line-breaks": {
        "action": "store_true",
        "help": "let quoted CSV values span lines",
    },
    "--end": {
        "help": "ISO date or time at which the recent window ends; default: the latest print",
    },
    "--recent-days": {
        "type": int,
        "default": RECENT_DAYS,
        "help": "length of the recent window",
    },
    "--lookback-days": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "start of history before the end",
    },
    "--single-file": {
        "action": "store_true",
        "help": "write one CSV file, not a folder of parts",
    },
    "--null-keys-match": {
        "action": argparse.BooleanOptionalAction,
        "default": True,
        "help": "whether a tap without a user or offer clicks a like print",
    },
    "--strict": {"action": "store_true", "help": "fail on a damaged line"},
    "--name": {"default": "dataset", "help": "name of the dataset within the output"},
    "--weeks": {"type": int, "default": 5, "help": "number of weekly runs"},
    "--rebuild": {"action": "store_true", "help": "replace finished runs too"},
    "--through": {
        "type": date.fromisoformat,
        "required": True,
        "help": "last delivery date to take in",
    },
    "--model": {"required": True, "help": "JSON file of a trained click model"},
    "--left": {"required": True, "help": "CSV file or folder of the first dataset"},
    "--right": {"required": True, "help": "CSV file or folder of the second dataset"},
    "--left-name": {"default": "left", "help": "display name of the first dataset"},
    "--right-name": {"default": "right", "help": "display name of the second dataset"},
    "job": {"choices": ["ingest", *_EVENT_STREAMS, "enrich", "score"]},
    "--every": {
        "help": "keep running at this interval, such as '5 minutes'; default: catch up and end",
    },
    "--retrain": {
        "action": "store_true",
        "help": "renew the saved model and features of 'score' or 'enrich' before resuming",
    },
    "--buckets": {
        "type": int,
        "help": "pair buckets of 'labels' or 'history'; keep it unchanged",
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files of one log in a micro-batch",
    },
}
_PATH_OPTIONS = ("--prints", "--taps", "--pays", "--output")
_LOG_OPTIONS = (*_PATH_OPTIONS, "--layout", "--csv-line-breaks")
_WINDOW_LENGTH_OPTIONS = ("--recent-days", "--lookback-days")
_WINDOW_OPTIONS = ("--end", *_WINDOW_LENGTH_OPTIONS)
_STREAMING_OPTIONS = ("--every", "--files-per-batch", "--retrain", "--buckets")
_COMMANDS = {
    "build": (
        _build,
        *_LOG_OPTIONS,
        *_WINDOW_OPTIONS,
        "--single-file",
        "--null-keys-match",
    ),
    "build-from-lines": (
        _build_from_lines,
        *_PATH_OPTIONS,
        *_WINDOW_OPTIONS,
        "--name",
        "--strict",
        "--single-file",
    ),
    "build-without-resent": (_build_without_resent, *_LOG_OPTIONS, *_WINDOW_OPTIONS),
    "build-without-abnormal": (
        _build_without_abnormal,
        *_LOG_OPTIONS,
        *_WINDOW_OPTIONS,
    ),
    "enrich": (_enrich, *_LOG_OPTIONS, *_WINDOW_OPTIONS),
    "publish": (_publish, *_LOG_OPTIONS, *_WINDOW_OPTIONS),
    "backfill": (_backfill, *_LOG_OPTIONS, *_WINDOW_OPTIONS, "--weeks", "--rebuild"),
    "compare": (
        _compare,
        "--left",
        "--right",
        "--output",
        "--left-name",
        "--right-name",
    ),
    "ingest": (_ingest, *_PATH_OPTIONS, "--strict"),
    "normalize": (_normalize, *_LOG_OPTIONS),
    "quarantine": (_quarantine, *_LOG_OPTIONS),
    "merge-activity": (_merge_activity, *_LOG_OPTIONS, "--through"),
    "refresh": (_refresh, *_LOG_OPTIONS, *_WINDOW_LENGTH_OPTIONS, "--through"),
    "snapshot": (_snapshot, *_LOG_OPTIONS, *_WINDOW_OPTIONS),
    "train": (_train, *_LOG_OPTIONS, *_WINDOW_OPTIONS),
    "score": (_score, *_LOG_OPTIONS, *_WINDOW_OPTIONS, "--model"),
    "stream": (_stream, "job", *_LOG_OPTIONS, *_WINDOW_OPTIONS, *_STREAMING_OPTIONS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offermill", description=__doc__)
    parser.add_argument("--master", help="Spark master; default: as submitted")
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    parser.add_argument("--log-file", help="local file that also receives the log")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Args], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, (handler, *options) in _COMMANDS.items():
        subparser = add_command(name, handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("--data", required=True, help="the data folder")
    query_parser.add_argument(
        "--output", help="folder for the result as Parquet; default: show its start"
    )
    return parser
