"""Helpers for selecting deliveries by their landing date, ``landed_on``."""

from datetime import date

from pyspark.sql.functions import col, lit

from offermill.columns import LANDING_DATE
from offermill.frames import union_all
from offermill.logs import EventLogs


def list_delivery_dates(logs: EventLogs) -> list[date]:
    """Return the distinct landing dates across all logs, in ascending order."""
    dates = union_all(table.select(LANDING_DATE) for table in logs).distinct()
    return sorted(landing_date for (landing_date,) in dates.collect())


def filter_by_landing_date(
    logs: EventLogs, watermark: date | str | None, end_date: date
) -> EventLogs:
    """Keep rows that landed after ``watermark``, if given, and on or before ``end_date``."""
    batch = logs.where(col(LANDING_DATE) <= lit(str(end_date)).cast("date"))
    return (
        batch
        if watermark is None
        else batch.where(col(LANDING_DATE) > lit(str(watermark)).cast("date"))
    )
