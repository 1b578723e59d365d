"""Resumable backfill of the dataset for multiple historical end dates."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from offermill.columns import DATASET_COLUMNS, DATASET_SCHEMA, DAY, OFFER, TIME, USER
from offermill.frames import create_literal_df
from offermill.functions.times import as_datetime
from offermill.logs import EventLogs
from offermill.plans.dataset import build_dataset
from offermill.session import run_per_key, run_concurrently
from offermill.storage.files import HadoopPath
from offermill.storage.scratch import materialize, scratch_scope
from offermill.storage.sinks import write_table
from offermill.windows import Windows

log = logging.getLogger(__name__)

RUN_END = "run_end"

_FINISHED = "_FINISHED"


def get_weekly_end_times(windows: Windows, weeks: int) -> list[datetime]:
    """Return ``weeks`` end times one week apart, starting at ``windows.end`` and going back."""
    if windows.end is None:
        return []
    return [windows.end - timedelta(weeks=offset) for offset in range(weeks)]


def stage_backfill_logs(logs: EventLogs, runs: Sequence[Windows]) -> EventLogs:
    """Parse the range of canonical logs that ``runs`` read once and stage it, partitioned by day.

    Each partition is sorted by offer and user. Adjacent rows are then similar, so the files and
    every run's shuffle data compress far better than in arrival order.
    """
    filtered_logs = logs.between(
        min(run.history_start for run in runs), max(run.end for run in runs)
    )
    dated_logs = filtered_logs.without_extras().map(
        lambda df: df.withColumn(DAY, to_date(TIME))
    )
    stage = partial(materialize, purpose="span", partition_by=DAY, order=[OFFER, USER])
    return EventLogs(
        *run_concurrently(logs.spark, [partial(stage, df) for df in dated_logs])
    )


def backfill(
    logs: EventLogs,
    output: str,
    end_dates: Collection[date],
    windows: Windows = Windows(),
    *,
    rebuild: bool = False,
) -> list[date]:
    """Write a dataset per end date to ``output/run_end=<date>`` and return the end dates built.

    ``end_dates`` holds dates or timestamps, at most one per day. A completed run with the same end
    time is skipped unless ``rebuild`` is set. Partitions for other days are never modified.
    ``windows`` supplies the window lengths.
    """
    root = HadoopPath(logs.spark, output)
    run_dirs = {
        end: root / f"{RUN_END}={as_datetime(end).date()}" for end in sorted(end_dates)
    }
    if len({run_dir.path for run_dir in run_dirs.values()}) < len(run_dirs):
        raise ValueError("two runs cannot end on the same day")

    def is_complete(end: date) -> bool:
        marker = run_dirs[end] / _FINISHED
        return marker.exists() and marker.read_text() == as_datetime(end).isoformat()

    pending_runs = {
        end: replace(windows, end=end)
        for end in run_dirs
        if rebuild or not is_complete(end)
    }

    def build_partition(source_logs: EventLogs, end: date) -> None:
        write_table(build_dataset(source_logs, pending_runs[end]), run_dirs[end].path)
        (run_dirs[end] / _FINISHED).write_text(as_datetime(end).isoformat())
        log.info("Stored the run that ends on %s", end)

    with scratch_scope(logs.spark):
        source_logs = (
            stage_backfill_logs(logs, list(pending_runs.values()))
            if len(pending_runs) > 1
            else logs
        )
        return list(
            run_per_key(logs.spark, pending_runs, partial(build_partition, source_logs))
        )


def list_completed_runs(spark: SparkSession, output: str) -> list[date]:
    """Return the end dates of the runs in ``output`` that have a completion marker."""
    root = HadoopPath(spark, output)
    return [
        date.fromisoformat(name.removeprefix(f"{RUN_END}="))
        for name in root.names()
        if name.startswith(f"{RUN_END}=") and (root / name / _FINISHED).exists()
    ]


def read_runs(spark: SparkSession, output: str) -> DataFrame:
    """Read all completed runs in ``output``, including the ``run_end`` partition column."""
    schema = f"{RUN_END} date, {DATASET_SCHEMA}"
    run_dirs = [
        f"{output}/{RUN_END}={end}" for end in list_completed_runs(spark, output)
    ]
    if not run_dirs:
        return create_literal_df(spark, [], schema)
    runs_df = spark.read.schema(schema).option("basePath", output).parquet(*run_dirs)
    return runs_df.select(RUN_END, *DATASET_COLUMNS)
