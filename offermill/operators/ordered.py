"""Compute exact order statistics without sorting a whole series in one task.

Each series is range-partitioned into buckets of similar size. Each bucket is scanned by its own
task, and an offsets table with one row per bucket supplies the totals of the preceding buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from offermill.frames import create_literal_df, record, union_all
from offermill.functions.values import null_to_zero
from offermill.storage.scratch import materialize

RANGE_BUCKET = "_slice"
SERIES = "series"
VALUE = "value"


def assign_range_buckets(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a range bucket ID that is non-decreasing along ``order`` and divides the rows evenly.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    bucketed = df.repartitionByRange(*order).withColumn(
        RANGE_BUCKET, spark_partition_id()
    )
    return materialize(bucketed, "slices")


def add_running_totals(df: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Add running totals of ``weights`` to a DataFrame with one row per ``series`` and ``value``.

    For each weight column ``w``, adds ``w_below``, its sum over smaller values in the series, and
    ``w_total``, its sum over the whole series.
    """
    bucketed = assign_range_buckets(df, [SERIES, VALUE])
    series_window = Window.partitionBy(SERIES)
    preceding_buckets = series_window.orderBy(RANGE_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        bucketed.groupBy(SERIES, RANGE_BUCKET)
        .agg(*(F.sum(name).alias(name) for name in weights))
        .select(
            SERIES,
            RANGE_BUCKET,
            *(
                F.sum(name).over(preceding_buckets).alias(f"{name}_below")
                for name in weights
            ),
            *(
                F.sum(name).over(series_window).alias(f"{name}_total")
                for name in weights
            ),
        )
    )
    preceding_values = (
        Window.partitionBy(SERIES, RANGE_BUCKET)
        .orderBy(VALUE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return bucketed.join(offsets, [SERIES, RANGE_BUCKET]).withColumns(
        {
            f"{name}_below": null_to_zero(f"{name}_below")
            + null_to_zero(F.sum(name).over(preceding_values))
            for name in weights
        }
    )


def add_row_numbers(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add consecutive zero-based row numbers ordered by ``key``, which must be unique."""
    series_df = df.withColumns({SERIES: lit(key), VALUE: col(key), "_one": lit(1)})
    return add_running_totals(series_df, ["_one"]).select(
        *df.columns, col("_one_below").alias(output_col)
    )


def compute_distributions(
    df: DataFrame,
    series: Mapping[str, Column],
    samples: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the exact cumulative distribution of each numeric expression in ``series``.

    Returns one row per ``series`` and distinct non-null ``value``. ``rows`` is the value's row
    count, ``mass`` is ``value * rows``, and each entry in ``samples`` counts the rows matching its
    condition. Each of these also gets running totals from `add_running_totals`.
    """
    samples = samples or {}
    series_structs = [
        record(series=lit(name), value=expr.cast("double"))
        for name, expr in series.items()
    ]
    sample_flags = [condition.alias(name) for name, condition in samples.items()]
    value_counts = (
        df.select(*sample_flags, inline(array(*series_structs)))
        .where(col(VALUE).isNotNull())
        .groupBy(SERIES, VALUE)
        .agg(
            count("*").alias("rows"), *(count_if(name).alias(name) for name in samples)
        )
        .withColumn("mass", col(VALUE) * col("rows"))
    )
    return add_running_totals(value_counts, ["rows", "mass", *samples])


def summarize_distributions(
    distribution: DataFrame, series_names: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Aggregate `compute_distributions` output to one row per series in ``series_names``.

    An empty series gets a row with null metrics.
    """
    placeholders = create_literal_df(
        distribution.sparkSession, zip(series_names), f"{SERIES} string"
    )
    aggregates = (expr.alias(name) for name, expr in metrics.items())
    return union_all([distribution, placeholders]).groupBy(SERIES).agg(*aggregates)


def mean(count_col: str = "rows") -> Column:
    """Aggregate `compute_distributions` output to the mean value, weighted by ``count_col``."""
    return try_divide(
        F.sum(when(col(count_col) > 0, col(VALUE) * col(count_col))), F.sum(count_col)
    )


def sum_squared_deviations() -> Column:
    """Aggregate `compute_distributions` output to the sum of squared deviations from the mean."""
    deviation = col(VALUE) - col("mass_total") / col("rows_total")
    return when(count(VALUE) > 1, F.sum(deviation * deviation * col("rows"))).otherwise(
        0.0
    )


def quantile(share: float) -> Column:
    """Aggregate `compute_distributions` output to an exact quantile with linear interpolation."""
    rank = (col("rows_total") - 1) * share
    lower = F.max(when(col("rows_below") <= floor(rank), col(VALUE)))
    upper = F.max(when(col("rows_below") <= ceil(rank), col(VALUE)))
    interpolated = lower + (upper - lower) * F.max(rank - floor(rank))
    return when(lower == upper, lower).otherwise(interpolated)


def auc(positive_col: str, negative_col: str) -> Column:
    """Aggregate `compute_distributions` output to the ROC AUC.

    This is the probability that a positive row outranks a negative one, with ties counted as half.
    """
    outranked_negatives = col(f"{negative_col}_below") + col(negative_col) / 2
    pair_count = F.sum(positive_col).cast("double") * F.sum(negative_col)
    return try_divide(F.sum(col(positive_col) * outranked_negatives), pair_count)
