"""Streaming offer and data quality metrics. Both jobs consume stacked logs with ``landed_on``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    to_date,
    try_divide,
)

from offermill.columns import (
    AMOUNT,
    DAY,
    LANDING_DATE,
    LOG,
    OFFER,
    STACKED_SCHEMA,
    TIME,
    USER,
)
from offermill.functions.times import week_start
from offermill.functions.values import any_of
from offermill.logs import is_from_log
from offermill.operators.activity import MEASURE_SCHEMA, measures, sum_columns
from offermill.storage.tables import AppendTable, VersionedTable
from offermill.streaming.job import StreamJob

log = logging.getLogger(__name__)


class DailyOfferMetrics(StreamJob):
    """Aggregates prints, taps, pays and revenue per day and offer.

    A row is included if it landed on its event date or at most ``grace_days`` later. All others go
    to the ``untimely`` table. The check is per row, so batch boundaries cannot affect the metrics.
    """

    def __init__(self, spark: SparkSession, folder: str, grace_days: int = 3) -> None:
        super().__init__(spark, folder)
        self._grace_days = grace_days
        schema = f"{DAY} date, {OFFER} string, {MEASURE_SCHEMA}"
        self.metrics = VersionedTable(
            spark, f"{folder}/metrics", schema, week_start(DAY)
        )
        self.untimely = AppendTable(
            spark, f"{folder}/untimely", f"{STACKED_SCHEMA}, {LANDING_DATE} date"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_on_time = datediff(LANDING_DATE, to_date(TIME)).between(0, self._grace_days)
        return stream.withColumns(
            {DAY: to_date(TIME), "timely": coalesce(is_on_time, lit(False))}
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        def merge_metrics(stored_metrics: DataFrame, events: DataFrame) -> DataFrame:
            batch_metrics = events.groupBy(DAY, OFFER).agg(*measures())
            return (
                stored_metrics.unionByName(batch_metrics)
                .groupBy(DAY, OFFER)
                .agg(*sum_columns())
            )

        self.untimely.append(batch.where(~col("timely")), batch_id)
        self.metrics.merge(batch.where("timely"), batch_id, merge_metrics)

    def read(self) -> DataFrame:
        taps_per_print = try_divide("tap_count", "print_count")
        return self.metrics.read().withColumn("taps_per_print", taps_per_print)


class QualityMonitor(StreamJob):
    """Counts invalid rows per log and landing date, and warns if they exceed ``alert_percent``.

    The state holds only one row per log and landing date, so it does not need to expire.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, alert_percent: float = 5
    ) -> None:
        super().__init__(spark, folder)
        self._alert_percent = alert_percent
        schema = (
            "log_name string, landed_on date, row_count bigint, null_users bigint, "
            "null_offers bigint, bad_days bigint, bad_amounts bigint, bad_rows bigint, "
            "alert boolean"
        )
        self.metrics = VersionedTable(spark, f"{folder}/metrics", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        violations = {
            "null_users": col(USER).isNull(),
            "null_offers": col(OFFER).isNull(),
            "bad_days": col(TIME).isNull() | (to_date(TIME) > col(LANDING_DATE)),
            "bad_amounts": is_from_log("pays") & col(AMOUNT).isNull(),
        }
        counts = stream.groupBy(LOG, LANDING_DATE).agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
            count_if(any_of(violations.values())).alias("bad_rows"),
        )
        exceeds_threshold = 100 * col("bad_rows") > self._alert_percent * col(
            "row_count"
        )
        return counts.withColumn("alert", exceeds_threshold)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.metrics.upsert(batch, batch_id, [LOG, LANDING_DATE])
        for alert_row in sorted(batch.where("alert").collect()):
            log.warning(
                "%(bad_rows)d of %(row_count)d %(log_name)s landed on %(landed_on)s are faulty",
                alert_row.asDict(),
            )

    def read(self) -> DataFrame:
        return self.metrics.read()
