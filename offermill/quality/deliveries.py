"""Audit daily deliveries for duplicates, late-arriving rows and volume anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    to_date,
    when,
)

from offermill.columns import DAY, LANDING_DATE, LOG, TIME
from offermill.frames import window_by_keys, union_with_source
from offermill.functions.values import null_to_zero, value_or_null
from offermill.logs import EventLogs, source_column
from offermill.operators.skew import COPIES, HotKeys

# Each day's row count is compared with the median of the preceding week.
BASELINE_DAYS = 7

IS_NEW = "_is_new"


def audit_deliveries(logs: EventLogs, very_late_days: int = 7) -> DataFrame:
    """Count new, repeated (within a delivery), resent and late rows per log and delivery.

    ``logs`` are used in their stored schema. Two rows are duplicates if they match on every column
    except ``landed_on``.
    """
    audits = {
        name: _audit_single_log(table, name, very_late_days)
        for name, table in logs.by_name().items()
    }
    return union_with_source(audits, LOG)


def detect_volume_anomalies(
    logs: EventLogs, low_ratio: float = 0.5, high_ratio: float = 1.5
) -> DataFrame:
    """Classify each canonical log's row count on every date from the first delivery to the last.

    A date is ``missing`` if it has no rows, ``unknown`` if it has no baseline, ``low`` below
    ``low_ratio`` times the baseline, and ``high`` above ``high_ratio`` times the baseline.
    """
    daily_counts = (
        logs.stacked(LANDING_DATE)
        .groupBy(LOG, to_date(TIME).alias(DAY))
        .agg(count("*").alias("row_count"))
    )
    date_spine = (
        logs.stacked(LANDING_DATE)
        .agg(sequence(F.min(LANDING_DATE), F.max(LANDING_DATE)).alias("days"))
        .select(explode("days").alias(DAY))
        .withColumn(LOG, explode(lit(list(logs._fields))))
    )
    baseline_window = (
        Window.partitionBy(LOG).orderBy(DAY).rowsBetween(-BASELINE_DAYS, -1)
    )
    prior_counts = sort_array(collect_list("row_count").over(baseline_window))
    row_count = col("row_count")
    baseline = col("baseline")
    status = (
        when(row_count == 0, "missing")
        .when(baseline.isNull(), "unknown")
        .when(row_count < low_ratio * baseline, "low")
        .when(row_count > high_ratio * baseline, "high")
        .otherwise("ok")
    )
    return (
        date_spine.join(daily_counts, [LOG, DAY], "left")
        .withColumn("row_count", null_to_zero(row_count))
        .withColumn(
            "baseline",
            when(size(prior_counts) == BASELINE_DAYS, prior_counts[BASELINE_DAYS // 2]),
        )
        .withColumn("status", status)
    )


def count_delivery_duplicates(
    table: DataFrame, by_day_of: str | None = None
) -> DataFrame:
    """Return a log's distinct rows with an occurrence count (`COPIES`) and an `IS_NEW` flag.

    A row is new unless an earlier delivery contains a row matching on all other columns. NaN is
    treated as null. Rows are deduplicated first, so each window partition has at most one row per
    delivery. Both steps share one shuffle. If ``by_day_of`` names the log's time column, the window
    also leaves each task's rows sorted by day.
    """
    aliases = [f"c{index}" for index in range(len(table.columns))]
    values = (
        value_or_null(field).alias(name) for field, name in zip(table.schema, aliases)
    )
    landing_column = aliases[table.columns.index(LANDING_DATE)]
    dedup_keys = [name for name in aliases if name != landing_column]
    time_column = by_day_of and aliases[table.columns.index(by_day_of)]
    normalized_df = table.select(*values)
    dedup_window = window_by_keys(*dedup_keys, by_day_of=time_column)
    return (
        HotKeys.find(normalized_df, dedup_keys)
        .gathered(normalized_df, dedup_keys, dedup_keys)
        .groupBy(*aliases)
        .agg(F.sum(COPIES))
        .withColumn(
            "is_new",
            col(landing_column).eqNullSafe(F.min(landing_column).over(dedup_window)),
        )
        .toDF(*table.columns, COPIES, IS_NEW)
    )


def _audit_single_log(
    table: DataFrame, log_name: str, very_late_days: int
) -> DataFrame:
    is_new, copies = col(IS_NEW), col(COPIES)
    delay_days = datediff(LANDING_DATE, to_date(source_column(table, log_name, TIME)))

    def sum_if(row_count: Column, condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    return (
        count_delivery_duplicates(table)
        .groupBy(LANDING_DATE)
        .agg(
            F.sum(copies).alias("row_count"),
            count_if(is_new).alias("new_rows"),
            sum_if(copies - 1, is_new).alias("repeated_rows"),
            sum_if(copies, ~is_new).alias("resent_rows"),
            sum_if(copies, delay_days > 0).alias("late_rows"),
            sum_if(copies, delay_days > very_late_days).alias("very_late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
