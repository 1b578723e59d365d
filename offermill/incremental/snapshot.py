"""Snapshot table of history features per user and offer, updated one end date at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from offermill.columns import FEATURE_SCHEMA, FEATURES, PAIR_KEY, PAIR_SCHEMA
from offermill.functions.values import round_field_to_cents
from offermill.logs import EventLogs
from offermill.operators.activity import aggregate_pair_history
from offermill.storage.tables import VersionedTable
from offermill.windows import Windows


class FeatureSnapshot:
    """Serving features for each user-offer pair with history, plus the latest change set.

    ``changes`` lets a serving store sync only the rows that differ from the previous snapshot.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.entries = VersionedTable(
            spark, f"{path}/entries", f"{PAIR_SCHEMA}, {FEATURE_SCHEMA}"
        )
        self.changes = VersionedTable(
            spark, f"{path}/changes", f"{PAIR_SCHEMA}, action string, {FEATURE_SCHEMA}"
        )

    def initialize(self, logs: EventLogs, windows: Windows = Windows()) -> None:
        """Write the initial snapshot without recording changes. No-op if one already exists."""
        windows = windows.anchored(logs.prints)
        if self.entries.position is None and windows.end is not None:
            self.entries.replace(
                _build_snapshot(logs, windows), windows.end.isoformat()
            )

    def advance(self, logs: EventLogs, windows: Windows = Windows()) -> DataFrame:
        """Atomically update the snapshot to the end of ``windows`` and return the change set.

        The table is unchanged if it has already reached that end date.
        """
        windows = windows.anchored(logs.prints)
        if windows.end is not None and not self.entries.has_applied(
            windows.end.isoformat()
        ):
            changes = diff_snapshots(
                self.entries.read(), _build_snapshot(logs, windows)
            )
            self.changes.replace(changes, windows.end.isoformat())
            active_rows = self.changes.read().where(col("action") != "delete")
            self.entries.replace(active_rows, self.changes.position)
        return self.changes.read()

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self.entries.read()


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each pair in either snapshot with its ``action`` and new features, null if deleted."""

    def nest_features(snapshot: DataFrame, name: str) -> DataFrame:
        return snapshot.select(*PAIR_KEY, struct(*FEATURES).alias(name))

    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(col("old") != col("new"), "update")
        .otherwise("keep")
    )
    joined = nest_features(old, "old").join(
        nest_features(new, "new"), list(PAIR_KEY), "full"
    )
    return joined.select(*PAIR_KEY, action.alias("action"), "new.*")


def _build_snapshot(logs: EventLogs, windows: Windows) -> DataFrame:
    """Compute history features, rounded to cents so summation order causes no spurious updates."""
    history = aggregate_pair_history(logs, windows)
    return history.withColumns(
        {name: round_field_to_cents(history.schema[name]) for name in FEATURES}
    )
