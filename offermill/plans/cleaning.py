"""Builds that filter out redelivered rows or abnormal users and report what was removed."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from offermill.columns import DAY, LANDING_DATE, TIME, USER
from offermill.functions.values import null_to_zero
from offermill.logs import EventLogs, MissingColumnError, source_column
from offermill.operators.activity import measures
from offermill.operators.skew import LookupTable, repeat_rows
from offermill.plans.build import BuildResult, run_build
from offermill.plans.dataset import label_recent_prints
from offermill.quality.deliveries import COPIES, IS_NEW, count_delivery_duplicates
from offermill.quality.integrity import detect_abnormal_users
from offermill.quality.profiling import overview
from offermill.quality.report import format_decimal
from offermill.session import run_per_key
from offermill.storage.scratch import materialize
from offermill.storage.sinks import write_metadata, write_table
from offermill.windows import Windows

log = logging.getLogger(__name__)

_ABNORMAL_USER_FLAGS = ("high_volume", "rarely_clicks", "mostly_clicks")


def build_without_resent_rows(
    logs: EventLogs, output: str, windows: Windows = Windows()
) -> BuildResult:
    """Deduplicate logs across deliveries in their source layout, then call `run_build`.

    Duplicates within a row's first delivery are kept, since an event can legitimately repeat. The
    read and dropped row counts are logged for each event log.

    Distinct rows are materialized in day order so that the build can skip days outside its
    windows. The same pass collects the latest print time and the maximum duplicate count.
    """
    for name, df in logs.canonical().by_name().items():
        if LANDING_DATE not in df.columns:
            raise MissingColumnError(f"{name} needs a column called {LANDING_DATE}")

    observations = {name: Observation() for name in EventLogs._fields}

    def deduplicate_deliveries(name: str) -> DataFrame:
        df = getattr(logs, name)
        time_col = source_column(df, name, TIME)
        counted_df = count_delivery_duplicates(df, by_day_of=time_col).observe(
            observations[name],
            null_to_zero(F.sum(COPIES)).alias("read"),
            null_to_zero(F.sum(when(~col(IS_NEW), col(COPIES)))).alias("dropped"),
            null_to_zero(F.max(COPIES)).alias("most_copies"),
            F.max(col(time_col).try_cast("timestamp_ntz"))
            .cast("string")
            .alias("latest"),
        )
        deduplicated_df = (
            materialize(counted_df, f"deliveries-{name}").where(IS_NEW).drop(IS_NEW)
        )
        metrics = observations[name].get
        log.info(
            "Dropped %d of %d %s as sent before",
            metrics["dropped"],
            metrics["read"],
            name,
        )
        return repeat_rows(deduplicated_df, COPIES, [USER], metrics["most_copies"])

    deduplicated_logs = EventLogs(
        **run_per_key(logs.spark, EventLogs._fields, deduplicate_deliveries)
    )
    # Every dropped row has a retained copy with the same timestamp, so the latest time is unchanged.
    windows = replace(windows, end=windows.end or observations["prints"].get["latest"])
    return run_build(deduplicated_logs, output, windows)


def build_without_abnormal_users(
    logs: EventLogs, output: str, windows: Windows = Windows()
) -> BuildResult:
    """Build ``output/dataset``, excluding all events of users flagged by `detect_abnormal_users`.

    Rows with a null user are kept. ``output/removed_users`` lists each removed user's flags and
    activity, and ``output/effect.json`` records the row count and click rate with and without them.
    """
    logs = logs.canonical()
    flagged_df = detect_abnormal_users(logs.prints, logs.taps).select(
        USER, struct(*_ABNORMAL_USER_FLAGS).alias("_flags")
    )
    user_lookup = LookupTable.stored(flagged_df)
    flagged_logs = logs.map(lambda df: user_lookup.attach_to(df, [USER]))
    if not user_lookup.is_small:
        # Materialize the join to avoid reshuffling the logs in each pass below.
        projected_logs = flagged_logs.without_extras(DAY, "_flags")
        flagged_logs = projected_logs.map(lambda df: materialize(df, "marked"))
    is_abnormal = col("_flags").isNotNull()
    result = run_build(flagged_logs.where(~is_abnormal), f"{output}/dataset", windows)

    removed_df = (
        flagged_logs.where(is_abnormal)
        .stacked("_flags")
        .groupBy(USER, "_flags")
        .agg(*measures())
    )
    write_table(
        removed_df.select("*", "_flags.*").drop("_flags"), f"{output}/removed_users"
    )
    summaries = {
        "with_abnormal_users": overview(label_recent_prints(logs, windows)).first(),
        "without_abnormal_users": result.overview,
    }
    impact = {
        name: {
            "rows": row["total_records"],
            "click_rate_percent": row["click_rate_percent"],
        }
        for name, row in summaries.items()
    }
    write_metadata(logs.spark, impact, f"{output}/effect.json", datetime.now())
    for name, metrics in impact.items():
        log.info(
            "%s: %d rows, %s%% clicked",
            name,
            metrics["rows"],
            format_decimal(metrics["click_rate_percent"]),
        )
    return result
