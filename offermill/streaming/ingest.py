"""Streaming jobs that validate and deduplicate events during ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, when
from pyspark.sql.streaming import StreamingQuery

from offermill.columns import EVENT_KEY, EVENT_SCHEMA, LOG
from offermill.frames import cached
from offermill.logs import EventLogs
from offermill.operators.skew import LookupTable
from offermill.session import apply_defaults
from offermill.sources.ingest import select_rejected_lines
from offermill.sources.lines import FILE, LINE, LINE_NO, add_line_numbers
from offermill.sources.parsing import is_accepted, parse_logs, parse_pay_lines
from offermill.storage.tables import AppendTable, VersionedTable
from offermill.streaming.job import StreamJob

_OFF_HEAP_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LogFileIngest(StreamJob):
    """Appends valid lines from incoming log files to ``events`` and invalid ones to ``quarantine``.

    Consumes the stream from `offermill.streaming.landing.stream_lines`. Text files are identified
    by their path; for line tables, ``file_id_type`` is the data type of the file ID column.

    A line table may deliver a payment file out of order across several batches. Each file's header
    is therefore persisted, and its other lines are buffered in ``held`` until the header arrives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, file_id_type: str = "string"
    ) -> None:
        super().__init__(spark, folder)
        self._file_id_type = file_id_type
        lineage_schema = f"log_name string, file_id {file_id_type}, line_no bigint"
        self.events = AppendTable(
            spark,
            f"{folder}/events",
            f"{lineage_schema}, {EVENT_SCHEMA}, amount double",
        )
        self.quarantine = AppendTable(
            spark,
            f"{folder}/quarantine",
            f"{lineage_schema}, raw_line string, reason string",
        )
        self.held = VersionedTable(
            spark,
            f"{folder}/held",
            f"{FILE} {file_id_type}, {LINE_NO} bigint, {LINE} string",
            when(_is_first_line(), "headers").otherwise("waiting"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(FILE, col(FILE).cast(self._file_id_type))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if LINE_NO not in batch.columns:
            self._load(EventLogs.unstack(add_line_numbers(batch)), batch_id)
        elif not self.held.has_applied(batch_id):
            lines = EventLogs.unstack(batch)
            pending_lines = lines.pays.select(FILE, LINE_NO, LINE).union(
                self.held.read(["waiting"])
            )
            pay_lines = pending_lines.union(self.held.read(["headers"]))
            files_with_header = (
                pay_lines.where(_is_first_line())
                .select(FILE, lit(True).alias("ready"))
                .distinct()
            )
            header_lookup = LookupTable.of(files_with_header)
            is_ready = col("ready").isNotNull()
            ready_lines = header_lookup.attach_to(pay_lines, [FILE]).where(is_ready)
            self._load(lines._replace(pays=ready_lines), batch_id)
            buffered_lines = header_lookup.attach_to(pending_lines, [FILE]).where(
                _is_first_line() | ~is_ready
            )
            self.held.commit(buffered_lines, batch_id, drop=["waiting"])

    def read(self) -> DataFrame:
        """Return the stored events plus any buffered lines that parse without their header."""
        stored_events = self.events.read()
        if "waiting" not in self.held.partitions:
            return stored_events
        buffered_pays = parse_pay_lines(self.held.read(["waiting"])).where(
            is_accepted()
        )
        return stored_events.union(
            buffered_pays.withColumn(LOG, lit("pays")).select(*stored_events.columns)
        )

    def _load(self, lines: EventLogs, batch_id: int) -> None:
        with cached(parse_logs(lines)) as parsed_lines:
            self.events.append(parsed_lines.where(is_accepted()), batch_id)
            self.quarantine.append(select_rejected_lines(parsed_lines, LOG), batch_id)


def _is_first_line() -> Column:
    return col(LINE_NO) <= 1


class DistinctEvents(StreamJob):
    """Deduplicates a canonical log by user, offer and time, no matter how late duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of an event to one task. An aggregation
    combines them before the shuffle. An event is new if it has appeared only in the current batch.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = AppendTable(spark, f"{folder}/events", EVENT_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a stream this is the batch timestamp, which is restored from the checkpoint on replay.
        timestamped = stream.withColumn("seen_at", current_timestamp())
        is_new = F.min("seen_at") == F.max("seen_at")
        return timestamped.groupBy(*EVENT_KEY).agg(is_new.alias("is_new"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.events.append(batch.where("is_new"), batch_id)

    def read(self) -> DataFrame:
        return self.events.read()

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the job, defaulting to the RocksDB state store because the state never expires."""
        spark = stream.sparkSession
        applied_keys = apply_defaults(spark, _OFF_HEAP_STATE)
        try:
            return super().start(stream, trigger_interval)
        finally:
            # The started query has its own copy of the settings.
            for key in applied_keys:
                spark.conf.unset(key)
