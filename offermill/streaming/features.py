"""History features for serving: incremental per-pair aggregation and streaming print enrichment."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    date_add,
    date_sub,
    desc,
    explode,
    lit,
    to_date,
)

from offermill.columns import (
    DAY,
    EVENT_KEY,
    EVENT_SCHEMA,
    FEATURE_SCHEMA,
    FEATURES,
    PAIR_KEY,
    PAIR_SCHEMA,
    STACKED_SCHEMA,
    TIME,
    WEEK,
)
from offermill.frames import cached, rank_within_group, union_all, drop_null_rows
from offermill.functions.times import week_start
from offermill.logs import EventLogs
from offermill.operators.activity import (
    MEASURE_SCHEMA,
    aggregate_daily_activity,
    measures,
    sum_columns,
)
from offermill.operators.history import attach_features
from offermill.operators.skew import lookup_join, prefilter_by_batch_keys
from offermill.storage.tables import AppendTable, VersionedTable
from offermill.streaming.job import StreamJob, pair_bucket
from offermill.windows import LOOKBACK_DAYS

_LAST_TIME = "last_time"
_BATCH_ID = "batch_id"


class LiveHistory(StreamJob):
    """Maintains each pair's measures over the ``days`` up to its latest event, from stacked logs.

    Each window is aggregated from daily totals. Only its first day needs individual events, because
    the window starts at an exact microsecond within that day. Both are stored in tables rather than
    per-key state, which would grow too large for a hot key. All tables are hash-partitioned by pair
    into ``buckets``, which must not change for a given folder. A batch recomputes only the pairs it
    contains, reading their buckets for the days that their windows cover. It upserts by appending
    rows that supersede earlier versions, so no existing data is rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days: int = LOOKBACK_DAYS,
        buckets: int = 4,
    ) -> None:
        super().__init__(spark, folder)
        self._days = days
        schema = f"{PAIR_SCHEMA}, {_LAST_TIME} timestamp_ntz, {MEASURE_SCHEMA}, {_BATCH_ID} bigint"
        totals_schema = f"{DAY} date, {PAIR_SCHEMA}, {MEASURE_SCHEMA}"
        bucket = pair_bucket(buckets)
        daily_bucket = concat_ws("_", to_date(TIME), bucket)
        weekly_bucket = concat_ws("_", week_start(DAY), bucket)
        self.events = VersionedTable(
            spark, f"{folder}/events", STACKED_SCHEMA, daily_bucket
        )
        self.totals = VersionedTable(
            spark, f"{folder}/totals", totals_schema, weekly_bucket, _merge_daily_totals
        )
        self.features = VersionedTable(
            spark, f"{folder}/features", schema, bucket, _get_latest_records
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_null_rows(stream, *EVENT_KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.features.has_applied(batch_id):
            return
        self.events.commit(batch, batch_id)
        self.totals.commit(aggregate_daily_activity(batch), batch_id)
        with cached(self._window_ends(batch)) as window_ends:
            updates = self._measures(window_ends).withColumn(
                _BATCH_ID, lit(batch_id).cast("bigint")
            )
            self.features.commit(updates, batch_id)

    def read(self) -> DataFrame:
        return _get_latest_records(self.features.read()).drop(_BATCH_ID)

    def _window_ends(self, batch: DataFrame) -> DataFrame:
        """Return the latest event time, stored or incoming, for each pair in the batch."""
        batch_times = batch.select(
            *PAIR_KEY, col(TIME).alias(_LAST_TIME), lit(True).alias("arrived")
        )
        stored_features = self.features.read(self.features.partitions_of(batch))
        stored_times = prefilter_by_batch_keys(stored_features, batch, PAIR_KEY).select(
            *PAIR_KEY, _LAST_TIME
        )
        return (
            union_all([batch_times, stored_times])
            .groupBy(*PAIR_KEY)
            .agg(
                F.max(_LAST_TIME).alias(_LAST_TIME), bool_or("arrived").alias("arrived")
            )
            .where("arrived")
            .drop("arrived")
        )

    def _measures(self, window_ends: DataFrame) -> DataFrame:
        """Compute each window's measures from its first day's events and the later daily totals."""
        window_start = col(_LAST_TIME) - lit(timedelta(days=self._days))
        day_offsets = [*range(0, self._days, 7), self._days]
        partition_dates = explode(
            array(*(date_sub(to_date(_LAST_TIME), days) for days in day_offsets))
        )

        def read_partitions(
            table: VersionedTable, partition_keys: DataFrame
        ) -> DataFrame:
            return prefilter_by_batch_keys(
                table.read(table.partitions_of(partition_keys)), window_ends, PAIR_KEY
            )

        events = read_partitions(
            self.events, window_ends.withColumn(TIME, window_start)
        )
        first_day_totals = (
            lookup_join(events, window_ends, PAIR_KEY, keep_unmatched=False)
            .where(
                (col(TIME) >= window_start) & (to_date(TIME) == to_date(window_start))
            )
            .groupBy(*PAIR_KEY, _LAST_TIME)
            .agg(*measures())
        )
        later_day_totals = (
            read_partitions(self.totals, window_ends.withColumn(DAY, partition_dates))
            .join(window_ends, list(PAIR_KEY))
            .where(col(DAY) > to_date(window_start))
        )
        return (
            union_all([first_day_totals, later_day_totals])
            .groupBy(*PAIR_KEY, _LAST_TIME)
            .agg(*sum_columns())
        )


def _merge_daily_totals(totals: DataFrame) -> DataFrame:
    """Sum the per-batch partial totals into one row per day and pair."""
    return totals.groupBy(DAY, *PAIR_KEY).agg(*sum_columns())


def _get_latest_records(versions: DataFrame) -> DataFrame:
    """Return the record with the highest batch ID for each pair."""
    return rank_within_group(versions, PAIR_KEY, [desc(_BATCH_ID)], "_age", top=1).drop(
        "_age"
    )


class PrintEnricher(StreamJob):
    """Appends each incoming print, enriched with its pair's features from the preceding weeks.

    Call `store_features` before starting, then weekly; a running stream picks up the new version.
    A batch reads only the weekly partitions that its prints fall in.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        weekly_schema = f"{WEEK} date, {FEATURE_SCHEMA}"
        self.features = VersionedTable(
            spark, f"{folder}/features", f"{PAIR_SCHEMA}, {weekly_schema}", col(WEEK)
        )
        self.prints = AppendTable(
            spark, f"{folder}/prints", f"{EVENT_SCHEMA}, {weekly_schema}"
        )

    def store_features(self, logs: EventLogs, lookback_weeks: int = 2) -> None:
        """Overwrite the features with aggregates of canonical ``logs`` over ``lookback_weeks``."""
        serving_weeks = (
            date_add(week_start(TIME), 7 * offset)
            for offset in range(1, lookback_weeks + 1)
        )
        events = drop_null_rows(logs.stacked(), *EVENT_KEY).withColumn(
            WEEK, explode(array(*serving_weeks))
        )
        version = (self.features.position or 0) + 1
        self.features.replace(
            events.groupBy(*PAIR_KEY, WEEK).agg(*measures(FEATURES)), version
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.features.position is None:
            raise RuntimeError("store the weekly features before starting the stream")
        return stream.select(*EVENT_KEY, week_start(TIME).alias(WEEK))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        join_keys = (*PAIR_KEY, WEEK)
        self.features.reload()
        weekly_features = self.features.read(self.features.partitions_of(batch))
        enriched = attach_features(
            batch, prefilter_by_batch_keys(weekly_features, batch, join_keys), join_keys
        )
        self.prints.append(enriched, batch_id)

    def read(self) -> DataFrame:
        return self.prints.read()
