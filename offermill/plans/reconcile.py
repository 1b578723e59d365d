"""Reconciliation jobs that compare two versions of the dataset."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from offermill.columns import LANDING_DATE, OFFER, PAIR_KEY
from offermill.frames import block_filter_pushdown, create_literal_df
from offermill.functions.times import time_literal
from offermill.logs import EventLogs
from offermill.operators.skew import lookup_join
from offermill.plans.dataset import build_dataset
from offermill.quality.comparison import compare_datasets, diff_datasets
from offermill.session import run_concurrently
from offermill.sources.readers import read_dataset
from offermill.storage.scratch import materialize
from offermill.storage.sinks import write_metadata
from offermill.windows import Windows

log = logging.getLogger(__name__)


def run_comparison(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output: str,
    *,
    left_name: str = "left",
    right_name: str = "right",
) -> DataFrame:
    """Compare two saved datasets, write the result to the JSON file ``output``, and return it.

    Each dataset is a CSV file or a directory of part files. If either is missing, a
    `FileNotFoundError` identifying it is raised and no result is written.
    """

    def stage_dataset(path: str) -> DataFrame:
        return materialize(read_dataset(spark, path), "saved")

    left_df, right_df = run_concurrently(
        spark, [partial(stage_dataset, path) for path in (left_path, right_path)]
    )
    comparison_df = compare_datasets(left_df, right_df)
    measures = sorted(comparison_df.collect(), key=lambda row: row[:2])
    for measure, column, left_value, right_value, difference in measures:
        if difference != 0:
            details = f"{left_value} in {left_name}, {right_value} in {right_name}"
            log.info("%s of %s: %s", measure, column, details)
    metadata = {
        "left": {"name": left_name, "path": left_path, "columns": left_df.columns},
        "right": {"name": right_name, "path": right_path, "columns": right_df.columns},
        "measures": [row.asDict() for row in measures],
    }
    write_metadata(spark, metadata, output, datetime.now())
    return create_literal_df(spark, measures, comparison_df.schema.toDDL())


def compute_late_row_changes(logs: EventLogs, windows: Windows) -> DataFrame:
    """Diff the dataset ending at ``windows.end`` with and without rows that landed after that day.

    A dataset row depends only on events for its own user and offer. Both versions are therefore
    built only for pairs with late-arriving rows; all other pairs would be identical.
    """
    is_on_time = col(LANDING_DATE) <= to_date(time_literal(windows.end))
    events_df = logs.between(windows.history_start, windows.end).stacked(LANDING_DATE)
    late_pairs_df = (
        block_filter_pushdown(events_df.where(~is_on_time), OFFER)
        .select(*PAIR_KEY)
        .distinct()
    )
    affected_df = lookup_join(
        events_df, late_pairs_df, PAIR_KEY, keep_unmatched=False, nulls_match=True
    )
    affected_logs = EventLogs.unstack(materialize(affected_df, "affected"))
    on_time_logs = affected_logs.where(is_on_time)
    return diff_datasets(
        build_dataset(on_time_logs, windows), build_dataset(affected_logs, windows)
    )
