"""End-to-end jobs that build, validate and write the dataset from event logs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, lit, stddev_samp

from offermill.columns import FEATURES, LABEL, LANDING_DATE
from offermill.frames import create_literal_df, record
from offermill.functions.values import value_or_null
from offermill.logs import EventLogs
from offermill.operators.labels import label_clicks
from offermill.plans.backfill import stage_backfill_logs
from offermill.plans.dataset import build_dataset
from offermill.quality.profiling import overview
from offermill.quality.report import format_decimal, write_summary_report
from offermill.quality.validation import findings_aggregate, log_violations
from offermill.session import run_concurrently
from offermill.sources.ingest import ingest_lines
from offermill.storage.scratch import materialize
from offermill.storage.sinks import write_csv, write_metadata, write_table
from offermill.windows import Windows

log = logging.getLogger(__name__)

_RELEASE_SCHEMA = (
    "created_at timestamp_ntz, total_records bigint, total_columns int, click_rate double, "
    "unique_users bigint, unique_value_props bigint"
)


@dataclass(frozen=True)
class BuildResult:
    """A saved dataset and the metrics reported by its build."""

    dataset: DataFrame
    input_rows: dict[str, int]
    overview: Row
    features: list[Row]
    findings: list[Row]


def run_build(
    logs: EventLogs,
    output: str,
    windows: Windows = Windows(),
    *,
    single_file: bool = False,
    nulls_match: bool = True,
    before_saving: Callable[[], None] = lambda: None,
) -> BuildResult:
    """Build the dataset from logs of any layout, write it as CSV with a header, and log metrics.

    The dataset is materialized in scratch space before ``output`` is modified, so a missing column
    or malformed record leaves the previous output intact. ``before_saving`` is called between the
    two steps. Invalid values only cause warnings. Logs without a date column cannot be pruned at
    scan time, so they are read once for both windows.
    """
    source_logs = logs = logs.canonical()
    windows = windows.anchored(logs.prints)
    if windows.end and not any(
        dtype == "date" for _, dtype in logs.prints.drop(LANDING_DATE).dtypes
    ):
        source_logs = stage_backfill_logs(logs, [windows])
    df = build_dataset(source_logs, windows, nulls_match=nulls_match)
    observation = Observation()
    feature_cols = {name: value_or_null(df.schema[name]) for name in FEATURES}
    feature_stats = (
        record(column_name=lit(name), mean=avg(col), std=stddev_samp(col))
        for name, col in feature_cols.items()
    )
    metric_exprs = findings_aggregate().alias("findings"), array(*feature_stats).alias(
        "features"
    )
    dataset = materialize(df.observe(observation, *metric_exprs), "dataset")
    before_saving()
    _, input_rows, summary = run_concurrently(
        logs.spark,
        [
            lambda: write_csv(dataset, output, single_file=single_file),
            lambda: dict(logs.row_counts().collect()),
            lambda: overview(dataset).first(),
        ],
    )
    findings = log_violations(observation.get["findings"])
    result = BuildResult(
        dataset, input_rows, summary, observation.get["features"], findings
    )
    _log_result(result, output)
    return result


def run_build_from_lines(
    lines: EventLogs,
    output: str,
    windows: Windows = Windows(),
    *,
    name: str = "dataset",
    strict: bool = False,
    single_file: bool = False,
) -> BuildResult:
    """Ingest raw log lines into ``output``, then write their dataset there as ``name``.

    Malformed lines are quarantined and excluded; with ``strict`` they fail the run. The run also
    fails if a log lacks a required field in every record. Neither failure modifies ``output``.
    """
    ingested = ingest_lines(
        lines.by_name(), f"{output}/loaded", strict=strict, require_columns=True
    )
    return run_build(
        EventLogs(**ingested), f"{output}/{name}", windows, single_file=single_file
    )


def publish_release(
    logs: EventLogs,
    output: str,
    windows: Windows = Windows(),
    created_at: datetime | None = None,
) -> DataFrame:
    """Store ``dataset``, ``summary.txt`` and ``metadata.json`` in ``output``; return the metadata.

    All three describe one computation of the dataset. The metadata is emptied before anything else
    changes and filled last, so a release is complete exactly if it has a ``created_at``.
    """
    created_at = created_at or datetime.now()
    metadata_path = f"{output}/metadata.json"
    clear_metadata = partial(
        write_metadata, logs.spark, {}, metadata_path, created_at=None
    )
    result = run_build(logs, f"{output}/dataset", windows, before_saving=clear_metadata)
    write_summary_report(result.dataset, f"{output}/summary.txt", created_at)
    metrics = result.overview
    record_count = metrics["total_records"]
    metadata = {
        "total_records": record_count,
        "total_columns": metrics["total_columns"],
        "click_rate": metrics["total_clicks"] / record_count if record_count else None,
        "unique_users": metrics["unique_users"],
        "unique_value_props": metrics["unique_value_props"],
    }
    write_metadata(logs.spark, metadata, metadata_path, created_at)
    return create_literal_df(
        logs.spark, [(created_at, *metadata.values())], _RELEASE_SCHEMA
    )


def run_labelling(prints: DataFrame, taps: DataFrame, output: str) -> DataFrame:
    """Write a full canonical print log with click labels and log the click count."""
    labelled_df = write_table(label_clicks(prints, taps), output)
    click_count, row_count = labelled_df.agg(
        count_if(F.col(LABEL) == 1), count("*")
    ).first()
    log.info("Found %d clicks among %d prints", click_count, row_count)
    return labelled_df


def _log_result(result: BuildResult, output: str) -> None:
    metrics = result.overview.asDict()
    log.info(
        "Read %(prints)d prints, %(taps)d taps and %(pays)d pays", result.input_rows
    )
    log.info(
        "Saved %d recent prints with %d clicks (%s%%) to %s",
        metrics["total_records"],
        metrics["total_clicks"],
        format_decimal(metrics["click_rate_percent"]),
        output,
    )
    log.info(
        "They cover %(unique_users)d users and %(unique_value_props)d offers "
        "from %(first_time)s to %(last_time)s",
        metrics,
    )
    for feature in result.features:
        mean = format_decimal(feature["mean"])
        stddev = format_decimal(feature["std"])
        log.info(
            "%s has mean %s and deviation %s", feature["column_name"], mean, stddev
        )
