"""Quarantine delivered events that violate a range or completeness rule."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    datediff,
    explode,
    lit,
    split,
    to_date,
    when,
)

from offermill.columns import (
    AMOUNT,
    DAY,
    LANDING_DATE,
    LOG,
    OFFER,
    PAIR_KEY,
    TIME,
    USER,
)
from offermill.frames import block_filter_pushdown, record, union_with_source
from offermill.functions.values import is_blank, named
from offermill.logs import EventLogs
from offermill.session import run_concurrently
from offermill.storage.sinks import write_table

log = logging.getLogger(__name__)

STALE_AFTER_DAYS = 365

_REASONS = "reasons"


def split_valid_events(
    logs: EventLogs, stale_after_days: int = STALE_AFTER_DAYS
) -> tuple[EventLogs, DataFrame]:
    """Split logs with a ``landed_on`` column into unchanged valid rows and invalid rows.

    Invalid rows are returned as one canonical table, with every violated rule in ``reasons``.
    """
    stored_logs = logs.map(
        lambda table: table.withColumn("_stored", _row_struct(table))
    )
    checked_logs = {
        name: block_filter_pushdown(table, OFFER).withColumn(
            _REASONS, _rejection_reasons(name, stale_after_days)
        )
        for name, table in stored_logs.canonical().by_name().items()
    }
    valid_logs = EventLogs(**checked_logs).where(col(_REASONS) == "")

    def select_invalid_rows(name: str) -> DataFrame:
        amount = col(AMOUNT) if name == "pays" else lit(None).cast("double")
        return (
            checked_logs[name]
            .where(col(_REASONS) != "")
            .select(
                *PAIR_KEY,
                to_date(TIME).alias(DAY),
                amount.alias(AMOUNT),
                LANDING_DATE,
                _REASONS,
            )
        )

    invalid_df = union_with_source(
        {name: select_invalid_rows(name) for name in checked_logs}, LOG
    )
    return valid_logs.map(lambda table: table.select("_stored.*")), invalid_df


def quarantine_events(
    logs: EventLogs, output: str, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Write valid rows to ``output/<log>`` and invalid rows to ``output/quarantine``.

    Return the quarantined rows.
    """
    valid_logs, invalid_df = split_valid_events(logs, stale_after_days)
    tables = {**valid_logs.by_name(), "quarantine": invalid_df}
    write_tasks = [
        partial(write_table, table, f"{output}/{name}")
        for name, table in tables.items()
    ]
    quarantine_df = run_concurrently(logs.spark, write_tasks)[-1]
    for name, rule, count in sorted(count_rule_violations(quarantine_df).collect()):
        log.warning("%d rows of %s break the rule %s", count, name, rule)
    return quarantine_df


def count_rule_violations(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows per log and violated rule."""
    violations_df = quarantine_df.select(
        LOG, explode(split(_REASONS, ",")).alias("rule")
    )
    return violations_df.groupBy(LOG, "rule").agg(F.count("*").alias("row_count"))


def _row_struct(table: DataFrame) -> Column:
    return record(**{name: named(name) for name in table.columns})


def _rejection_reasons(log_name: str, stale_after_days: int) -> Column:
    age_days = datediff(LANDING_DATE, to_date(TIME))
    rules = {
        "missing_user": is_blank(col(USER)),
        "missing_offer": is_blank(col(OFFER)),
        "missing_day": col(TIME).isNull(),
        "future_day": age_days < 0,
        "stale_day": age_days > stale_after_days,
    }
    if log_name == "pays":
        rules |= {
            "missing_amount": col(AMOUNT).isNull(),
            "negative_amount": col(AMOUNT) < 0,
        }
    return concat_ws(
        ",", *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
