"""The training dataset plan: recent prints with click labels and user-offer history features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from offermill.columns import DATASET_COLUMNS, DAY, EVENT_KEY, LOG, PAIR_KEY, TIME
from offermill.frames import union_with_source
from offermill.functions.times import time_literal
from offermill.logs import EventLogs
from offermill.operators.activity import aggregate_pair_history
from offermill.operators.history import attach_features
from offermill.operators.labels import label_clicks
from offermill.operators.skew import SALT, HotKeys
from offermill.windows import Windows


def enrich_recent_prints(
    logs: EventLogs, windows: Windows = Windows(), *, nulls_match: bool = True
) -> DataFrame:
    """Add the click label and four history features to every recent print in canonical logs.

    The window end defaults to the latest print time. Only the two windows are read, and all three
    logs' histories share one aggregation. ``nulls_match`` makes the join to taps null-safe; a print
    with a null user or offer still never has history.
    """
    windows = windows.anchored(logs.prints)
    recent_logs = logs.recent(windows)
    hot_keys = HotKeys.find(recent_logs.prints, EVENT_KEY, PAIR_KEY)
    salted_df = hot_keys.salted(recent_logs.prints, EVENT_KEY, PAIR_KEY)
    labelled_df = label_clicks(
        salted_df, recent_logs.taps, nulls_match=nulls_match, hot=hot_keys
    )
    return attach_features(
        labelled_df, aggregate_pair_history(logs, windows), PAIR_KEY, hot_keys
    ).drop(SALT)


def label_recent_prints(logs: EventLogs, windows: Windows = Windows()) -> DataFrame:
    """Return the dataset's keys and labels, for metrics that do not need history features."""
    recent_logs = logs.recent(windows.anchored(logs.prints)).without_extras()
    return label_clicks(recent_logs.prints, recent_logs.taps)


def build_dataset(
    logs: EventLogs, windows: Windows = Windows(), *, nulls_match: bool = True
) -> DataFrame:
    """Run `enrich_recent_prints` and select the eight training dataset columns in schema order."""
    enriched_df = enrich_recent_prints(
        logs.without_extras(DAY), windows, nulls_match=nulls_match
    )
    return enriched_df.select(*DATASET_COLUMNS)


def compute_window_coverage(logs: EventLogs, windows: Windows = Windows()) -> DataFrame:
    """Return the window bounds and each log's row counts, as a dry run reading only timestamps."""
    windows = windows.anchored(logs.prints)
    metric_exprs = (
        time_literal(windows.history_start).alias("history_start"),
        time_literal(windows.recent_start).alias("recent_start"),
        time_literal(windows.end).alias("window_end"),
        count("*").alias("row_count"),
        count_if(windows.history()).alias("history_rows"),
        count_if(windows.recent()).alias("recent_rows"),
        count_if(col(TIME).isNull()).alias("undated_rows"),
    )
    return union_with_source(logs.map(lambda df: df.agg(*metric_exprs)).by_name(), LOG)
