"""Streaming click labels that handle prints and taps arriving out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, hour, to_date

from offermill.columns import EVENT_KEY, EVENT_SCHEMA, LABEL, LOG, TIME
from offermill.logs import is_from_log
from offermill.operators.labels import label_clicks
from offermill.operators.skew import prefilter_by_batch_keys
from offermill.storage.tables import VersionedTable
from offermill.streaming.job import StreamJob, pair_bucket


class LiveClickLabels(StreamJob):
    """Maintains the click label of every timestamped print in a stream of stacked prints and taps.

    Both tables are partitioned by time period and into ``buckets`` by pair. A print and its tap
    share a pair and timestamp, so they fall into the same partition. A batch reads only the
    partitions it has events for, appends its prints, and rewrites only partitions with stale
    labels. High-volume feeds need more buckets or a lower ``partition_hours``; neither may change
    for a given folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_hours: int = 24,
        buckets: int = 4,
    ) -> None:
        super().__init__(spark, folder)
        start_hour = hour(TIME) - hour(TIME) % partition_hours
        partition_key = concat_ws("_", to_date(TIME), start_hour, pair_bucket(buckets))
        self.taps = VersionedTable(spark, f"{folder}/taps", EVENT_SCHEMA, partition_key)
        self.prints = VersionedTable(
            spark, f"{folder}/prints", f"{EVENT_SCHEMA}, {LABEL} int", partition_key
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(col(TIME).isNotNull()).select(LOG, *EVENT_KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.prints.has_applied(batch_id):
            return
        prints, taps = (
            batch.where(is_from_log(name)).drop(LOG) for name in ("prints", "taps")
        )
        self.taps.commit(taps.distinct(), batch_id)
        stored_taps = self.taps.read(self.prints.partitions_of(prints))
        labelled = label_clicks(
            prints, prefilter_by_batch_keys(stored_taps, prints, EVENT_KEY)
        )
        if stale_partitions := self._partitions_corrected_by(taps):
            relabelled = label_clicks(
                self.prints.read(stale_partitions), self.taps.read(stale_partitions)
            )
            labelled = labelled.unionByName(relabelled)
        self.prints.commit(labelled, batch_id, drop=stale_partitions)

    def read(self) -> DataFrame:
        return self.prints.read()

    def _partitions_corrected_by(self, taps: DataFrame) -> set[str]:
        if not self.prints.partitions:
            return set()
        unclicked = self.prints.read(self.prints.partitions_of(taps)).where(
            col(LABEL) == 0
        )
        relabelled = label_clicks(
            prefilter_by_batch_keys(unclicked, taps, EVENT_KEY), taps
        )
        return self.prints.partitions_of(relabelled.where(col(LABEL) == 1))
