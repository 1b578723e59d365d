"""Join historical aggregates to a DataFrame, with configurable keys, time column and window."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count
from pyspark.sql.types import StructType

from offermill.columns import PAIR_KEY, TIME
from offermill.frames import drop_null_rows
from offermill.functions.times import Instant, time_literal
from offermill.functions.values import named, null_to_zero, value_or_null
from offermill.operators.skew import HotKeys, lookup_join
from offermill.windows import Windows

log = logging.getLogger(__name__)

_VALUE_AGGREGATES = {"sum": F.sum, "mean": avg}


@dataclass(frozen=True)
class Feature:
    """A named aggregate: the ``count`` of rows, or the ``sum`` or ``mean`` of a column.

    Sums and means skip null and NaN; a count includes such rows.
    """

    name: str
    aggregate: str = "count"
    column: str | None = None

    def __post_init__(self) -> None:
        if self.aggregate == "count":
            return
        if self.aggregate not in _VALUE_AGGREGATES:
            raise ValueError(
                f"{self.name}: {self.aggregate!r} is not one of count, sum and mean"
            )
        if not self.column:
            raise ValueError(f"{self.name}: a {self.aggregate} needs a column")

    def over(self, schema: StructType) -> Column:
        """Return the aggregate expression for a source with this schema."""
        if self.aggregate == "count":
            return count("*").alias(self.name)
        if self.column not in schema.names:
            raise ValueError(f"{self.name}: the source has no column {self.column!r}")
        values = value_or_null(schema[self.column])
        return _VALUE_AGGREGATES[self.aggregate](values).alias(self.name)


def features_from_config(config: Mapping[str, Mapping[str, str]]) -> list[Feature]:
    """Parse features from a config of the form ``{name: {"agg_func": ..., "column": ...}}``."""
    return [
        Feature(name, entry["agg_func"], entry.get("column"))
        for name, entry in config.items()
    ]


def attach_features(
    df: DataFrame,
    features: DataFrame,
    keys: Sequence[str] = PAIR_KEY,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left join ``features``, which must have one row per key, to ``df``.

    Features default to 0 for missing values and null join keys. Nulls in ``df`` are preserved.
    """
    feature_names = [name for name in features.columns if name not in keys]
    if conflicting_names := sorted(set(feature_names) & set(df.columns)):
        raise ValueError(f"the rows already have columns named {conflicting_names}")
    joined = lookup_join(df, features, keys, hot=hot_keys)
    return joined.withColumns(
        {name: null_to_zero(named(name)) for name in feature_names}
    )


def add_history(
    df: DataFrame,
    source: DataFrame,
    start: Instant | None,
    stop: Instant | None,
    features: Feature | Sequence[Feature],
    *,
    keys: Sequence[str] = PAIR_KEY,
    time: str = TIME,
) -> DataFrame:
    """Add ``features`` to ``df``, aggregated by key over the ``source`` rows in ``[start, stop)``.

    All features share one aggregation and one join. An empty window gives zeros and a warning.
    """
    features = [features] if isinstance(features, Feature) else list(features)
    feature_names = [feature.name for feature in features]
    if not feature_names or len({*feature_names, *keys}) < len(feature_names) + len(
        keys
    ):
        raise ValueError(
            f"give one or more features, named apart from each other and {keys}"
        )
    aggregates = [feature.over(source.schema) for feature in features]

    history = source.where(
        (named(time) >= time_literal(start)) & (named(time) < time_literal(stop))
    )
    if history.isEmpty():
        log.warning(
            "No rows in [%s, %s): %s will be 0 throughout",
            start,
            stop,
            ", ".join(feature_names),
        )
    features_df = (
        drop_null_rows(history, *keys).groupBy(*map(named, keys)).agg(*aggregates)
    )
    return attach_features(df, features_df, keys)


def build_history_features(
    df: DataFrame,
    features: Feature | Sequence[Feature],
    windows: Windows = Windows(),
    *,
    keys: Sequence[str] = PAIR_KEY,
    time: str = TIME,
) -> DataFrame:
    """Return the recent rows of ``df`` with ``features`` computed over its own history window."""
    windows = windows.anchored(df, time)
    recent_df = df.where(windows.recent(time))
    return add_history(
        recent_df,
        df,
        windows.history_start,
        windows.recent_start,
        features,
        keys=keys,
        time=time,
    )
