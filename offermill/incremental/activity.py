"""Daily activity table per user and offer, updated by incrementally merging deliveries."""

from collections import Counter
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    pmod,
    to_date,
    unix_date,
    xxhash64,
)

from offermill.columns import DAY, LANDING_DATE, PAIR_KEY, PAIR_SCHEMA, TIME
from offermill.incremental.deliveries import filter_by_landing_date
from offermill.logs import EventLogs
from offermill.operators.activity import (
    MEASURE_SCHEMA,
    aggregate_daily_activity,
    sum_columns,
)
from offermill.operators.skew import LookupTable, estimate_task_count
from offermill.storage.tables import VersionedTable

ACTIVITY_SCHEMA = f"{DAY} date, {PAIR_SCHEMA}, {MEASURE_SCHEMA}"

_LAST_LANDING_DATE = "last_landed_on"
_PARTITION_ID = "_task"


class DailyActivity:
    """Prints, taps, pays and amount per day, user and offer, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{ACTIVITY_SCHEMA}, {_LAST_LANDING_DATE} date"
        self.table = VersionedTable(spark, path, schema, partition_by=col(DAY))

    def merge(self, logs: EventLogs, end_date: date) -> None:
        """Merge rows of canonical ``logs`` that landed since the last merge, up to ``end_date``.

        Only the affected event date partitions are read and rewritten. Rows from earlier
        deliveries are ignored, so batches may overlap or be replayed.
        """
        watermark = end_date.isoformat()
        if self.table.has_applied(watermark):
            return
        batch = filter_by_landing_date(logs, self.table.position, end_date)
        events = batch.where(col(TIME).isNotNull()).stacked(LANDING_DATE)
        merged = aggregate_daily_activity(
            events, F.max(LANDING_DATE).alias(_LAST_LANDING_DATE)
        )
        if not self.table.partitions:
            self.table.commit(merged, watermark)
            return
        batch_counts = LookupTable.of(
            events.groupBy(to_date(TIME).alias(DAY)).count()
        ).rows
        affected_partitions = self.table.partitions_of(batch_counts)
        if has_overlap := bool(affected_partitions & self.table.partitions):
            existing = self.table.read(affected_partitions)
            daily_counts = existing.groupBy(DAY).count().unionByName(batch_counts)
            # Range partitioning by day serves both the aggregation and the output file layout.
            merged = (
                _repartition_by_day_range(merged.unionByName(existing), daily_counts)
                .groupBy(_PARTITION_ID, DAY, *PAIR_KEY)
                .agg(
                    *sum_columns(), F.max(_LAST_LANDING_DATE).alias(_LAST_LANDING_DATE)
                )
            )
        self.table.commit(
            merged, watermark, drop=affected_partitions, rebalance=not has_overlap
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        return self.table.read()


def _repartition_by_day_range(
    activity: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Repartition ``activity`` into balanced date ranges, numbered in the `_PARTITION_ID` column.

    Range boundaries come from ``daily_counts``, because ``repartitionByRange`` would evaluate the
    input an extra time to sample it. A day spanning several partitions is split by pair key hash.
    """
    rows_per_day = Counter()
    for day, count in daily_counts.select(unix_date(DAY), "count").collect():
        rows_per_day[day] += count
    days = sorted(rows_per_day)
    sizes = [rows_per_day[day] for day in days]
    *starts, total_rows = accumulate(sizes, initial=0)
    start, size = (
        map_from_arrays(lit(days), lit(values))[unix_date(DAY)]
        for values in (starts, sizes)
    )
    offset = start + pmod(xxhash64(*PAIR_KEY), size)
    num_partitions = estimate_task_count(activity.sparkSession, total_rows)
    assigned = activity.withColumn(
        _PARTITION_ID, (offset / total_rows * num_partitions).cast("int")
    )
    return assigned.repartitionById(num_partitions, _PARTITION_ID)
