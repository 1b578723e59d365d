"""Compare two tables by schema, summary statistics, distribution or row-level diff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    log,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import DataType, NumericType, StringType

from offermill.columns import EVENT_KEY, FEATURES, LABEL
from offermill.frames import aggregate_to_rows, record, union_with_source
from offermill.functions.values import (
    any_of,
    round_to_cents,
    round_field_to_cents,
    null_to_zero,
    type_name,
)
from offermill.operators import ordered
from offermill.operators.ordered import SERIES, VALUE
from offermill.quality.profiling import summarize_columns

# Upper bucket edges for the population stability index; an extra final bucket is unbounded.
DRIFT_EDGES = (0, 1, 2, 5, 10, 20, 50, 100, 200, 500)

_SIDES = ("left", "right")
_DELTAS = {
    "copies": "copies_delta",
    "clicked": "clicked_delta",
    "print_count_3w": "print_delta",
    "tap_count_3w": "tap_delta",
    "pay_count_3w": "pay_delta",
    "total_amount_3w": "amount_delta",
}


def compare_layouts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per column in either table, with its type on each side and both shapes."""
    left_types = _get_column_types(left)
    right_types = _get_column_types(right)
    counts = union_with_source(
        {"left": left.groupBy().count(), "right": right.groupBy().count()}, "side"
    )
    left_rows, right_rows = (_max_for_side(side, "count") for side in _SIDES)

    def get_status(name: str) -> str:
        if name not in right_types:
            return "only_left"
        if name not in left_types:
            return "only_right"
        return "common" if left_types[name] == right_types[name] else "type_differs"

    return aggregate_to_rows(
        counts,
        (
            {
                "column_name": lit(name),
                "left_type": lit(left_types.get(name)).cast("string"),
                "right_type": lit(right_types.get(name)).cast("string"),
                "status": lit(get_status(name)),
                "left_columns": lit(len(left_types)),
                "right_columns": lit(len(right_types)),
                "left_rows": left_rows,
                "right_rows": right_rows,
                "row_gap": F.abs(left_rows - right_rows),
            }
            for name in left_types | right_types
        ),
    )


def compare_values(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return side-by-side statistics for each column with the same name and type in both tables."""
    common_columns = [
        name
        for name, _ in _get_column_types(left).items()
        & _get_column_types(right).items()
    ]
    metrics = {
        "distinct": "unique_count",
        "mean": "mean",
        "std": "std",
        "min": "min_time",
        "max": "max_time",
    }
    return (
        _union_column_summaries(left, right)
        .where(col("column_name").isin(common_columns))
        .groupBy("column_name")
        .agg(
            *(
                _max_for_side(side, source_column).alias(f"{side}_{metric}")
                for metric, source_column in metrics.items()
                for side in _SIDES
            )
        )
    )


def compare_datasets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return both sides' values and their absolute difference (even if 0) per measure and column.

    The measures are ``rows`` and ``columns`` for the whole table (column ``*``), ``present`` for
    every column, ``distinct`` for columns that are strings on both sides, and ``mean`` and ``std``
    for columns of any numeric type on both sides. The mean of ``clicked`` is the click rate.
    """

    def has_type_on_both_sides(data_type: type[DataType]) -> Column:
        name_sets = [
            {field.name for field in df.schema if isinstance(field.dataType, data_type)}
            for df in (left, right)
        ]
        return col("column_name").isin(sorted(set.intersection(*name_sets)))

    def build_measure(
        name: str, value: Column, applies: Column, table_level: bool = False
    ) -> Column:
        column_name = lit("*") if table_level else col("column_name")
        return record(
            measure=lit(name),
            subject=column_name,
            value=value.cast("double"),
            applies=applies,
        )

    always_true = lit(True)
    measures = array(
        build_measure("rows", col("total_rows"), always_true, table_level=True),
        build_measure("columns", col("ordinal"), always_true, table_level=True),
        build_measure("present", lit(1), always_true),
        build_measure(
            "distinct", col("unique_count"), has_type_on_both_sides(StringType)
        ),
        build_measure("mean", col("mean"), has_type_on_both_sides(NumericType)),
        build_measure("std", col("std"), has_type_on_both_sides(NumericType)),
    )
    default_value = when(col("measure") == "present", 0.0)
    side_values = (
        coalesce(_max_for_side(side, "value"), default_value).alias(f"{side}_value")
        for side in _SIDES
    )
    return (
        _union_column_summaries(left, right)
        .select("side", inline(measures))
        .where("applies")
        .groupBy("measure", col("subject").alias("column_name"))
        .agg(*side_values)
        .withColumn("gap", F.round(F.abs(col("left_value") - col("right_value")), 6))
    )


def diff_datasets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per (user, offer, time) key whose rows differ between two datasets.

    ``change`` is ``added``, ``removed`` or ``changed``. Each delta is new minus old, with a
    missing row treated as zeros and amounts compared to the cent. Both sides go through a single
    aggregation, so duplicate rows are combined before the shuffle.
    """
    amount_column = FEATURES[-1]

    def aggregate_metric(side: str, name: str) -> Column:
        if name == "copies":
            return count_if(col("side") == side)
        value = null_to_zero(_max_for_side(side, name))
        return round_to_cents(value) if name == amount_column else value

    change_type = (
        when(aggregate_metric("old", "copies") == 0, "added")
        .when(aggregate_metric("new", "copies") == 0, "removed")
        .otherwise("changed")
    )
    deltas = (
        (aggregate_metric("new", name) - aggregate_metric("old", name)).alias(delta)
        for name, delta in _DELTAS.items()
    )
    return (
        union_with_source({"old": old, "new": new}, "side")
        .groupBy(*EVENT_KEY)
        .agg(change_type.alias("change"), *deltas)
        .withColumn(_DELTAS[amount_column], round_to_cents(_DELTAS[amount_column]))
        .where(any_of(col(delta) != 0 for delta in _DELTAS.values()))
    )


def compute_distribution_drift(
    old: DataFrame,
    new: DataFrame,
    columns: Sequence[str] = (LABEL, *FEATURES),
    edges: Sequence[float] = DRIFT_EDGES,
) -> DataFrame:
    """Compute per-column distribution drift between two datasets, rounding values to two decimals.

    ``stability_index`` is the population stability index (PSI) over the buckets defined by
    ``edges``, with add-one smoothing. ``max_cdf_gap`` is the exact Kolmogorov-Smirnov statistic.
    """
    combined_df = union_with_source({"old": old, "new": new}, "side")
    distribution = ordered.compute_distributions(
        combined_df,
        {name: round_field_to_cents(combined_df.schema[name]) for name in columns},
        {side: col("side") == side for side in ("old", "new")},
    ).withColumn("bucket", sum((col(VALUE) > edge).cast("int") for edge in edges))
    buckets = range(len(edges) + 1)

    def smoothed_bucket_shares(side: str) -> Column:
        counts = (
            F.sum(when(col("bucket") == bucket, col(side)).otherwise(0))
            for bucket in buckets
        )
        return array(*((count + 1) / (F.sum(side) + len(buckets)) for count in counts))

    def empirical_cdf(side: str) -> Column:
        return try_divide(col(f"{side}_below") + col(side), col(f"{side}_total"))

    summary = ordered.summarize_distributions(
        distribution,
        columns,
        {
            "old_rows": F.sum("old"),
            "new_rows": F.sum("new"),
            "old_mean": ordered.mean("old"),
            "new_mean": ordered.mean("new"),
            "old_shares": smoothed_bucket_shares("old"),
            "new_shares": smoothed_bucket_shares("new"),
            "max_cdf_gap": F.max(F.abs(empirical_cdf("new") - empirical_cdf("old"))),
        },
    )
    psi_terms = zip_with(
        "old_shares",
        "new_shares",
        lambda p_old, p_new: (p_new - p_old) * log(p_new / p_old),
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return summary.select(
        col(SERIES).alias("column_name"),
        null_to_zero("old_rows").alias("old_rows"),
        null_to_zero("new_rows").alias("new_rows"),
        "old_mean",
        "new_mean",
        when(col("max_cdf_gap").isNotNull(), psi).alias("stability_index"),
        "max_cdf_gap",
    )


def _get_column_types(table: DataFrame) -> dict[str, str]:
    return {field.name: type_name(field.dataType) for field in table.schema}


def _union_column_summaries(left: DataFrame, right: DataFrame) -> DataFrame:
    return union_with_source(
        {"left": summarize_columns(left), "right": summarize_columns(right)}, "side"
    )


def _max_for_side(side: str, column: str) -> Column:
    """Return an aggregate expression for the maximum of ``column`` over one side's rows."""
    return F.max(when(col("side") == side, col(column)))
