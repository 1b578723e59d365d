"""Approximate quantiles using mergeable quantile summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    split,
    try_divide,
    when,
)

from offermill.columns import FEATURES
from offermill.frames import create_literal_df, record
from offermill.functions.values import null_to_zero, value_or_null
from offermill.sketches.merging import group_by_input_partition


def estimate_feature_quantiles(
    dataset: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    features: Sequence[str] = FEATURES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate each feature's percentiles with a relative rank error of at most ``1/accuracy``.

    Each group of input partitions merges its summaries into evenly spaced quantiles, each
    representing an equal share of its rows. The percentiles are computed from these weighted
    values, which bounds the size of the final aggregation.
    """
    num_points = 2 * accuracy
    probabilities_csv = ",".join(str((i + 1) / num_points) for i in range(num_points))
    probabilities = split(lit(probabilities_csv), ",").cast("array<double>")
    feature_cols = {
        name: value_or_null(dataset.schema[name]).cast("double") for name in features
    }
    summaries = (
        record(
            feature=lit(name),
            rows=count("*"),
            known=count(feature_col),
            values=percentile_approx(feature_col, probabilities, num_points),
        )
        for name, feature_col in feature_cols.items()
    )
    weighted_df = (
        group_by_input_partition(dataset)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select(
            "feature",
            "rows",
            "known",
            posexplode_outer("values").alias("place", "value"),
        )
        .groupBy("feature", "value")
        .agg(
            F.sum("known").alias("weight"),
            F.sum(when(null_to_zero("place") == 0, col("rows"))).alias("rows"),
        )
    )
    feature_window = Window.partitionBy("feature")
    weight_sum = F.sum("weight")
    cdf = try_divide(
        weight_sum.over(feature_window.orderBy("value")),
        weight_sum.over(feature_window),
    )
    feature_names_df = create_literal_df(
        dataset.sparkSession, [(name,) for name in features], "feature string"
    )
    estimate = F.min(when(100 * col("reached") >= col("percent"), col("value")))
    return (
        weighted_df.unionByName(feature_names_df, allowMissingColumns=True)
        .withColumn("reached", cdf)
        .withColumn("percent", explode(lit(list(percentiles))))
        .groupBy("feature", "percent")
        .agg(null_to_zero(F.sum("rows")).alias("row_count"), estimate.alias("estimate"))
    )
