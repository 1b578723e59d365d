"""Univariate analysis of how well each feature separates clicked from unclicked rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide

from offermill.columns import FEATURES, LABEL
from offermill.functions.values import round_field_to_cents
from offermill.operators import ordered


def compute_feature_signal(
    dataset_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the class means, label correlation and AUC of each feature.

    Feature values are first rounded to two decimals. The AUC is exact and is aggregated over
    distinct values, which avoids pairwise row comparisons.
    """
    distribution = ordered.compute_distributions(
        dataset_df,
        {name: round_field_to_cents(dataset_df.schema[name]) for name in features},
        {"clicks": col(LABEL) == 1, "others": col(LABEL) == 0},
    )
    mean_clicked = ordered.mean("clicks")
    mean_unclicked = ordered.mean("others")
    # With a binary label, Pearson's correlation follows from the class means (point-biserial).
    label_sum_squares = F.sum("clicks") / F.sum("rows") * F.sum("others")
    scale = sqrt(try_divide(label_sum_squares, ordered.sum_squared_deviations()))
    metrics = {
        "mean_clicked": mean_clicked,
        "mean_unclicked": mean_unclicked,
        "correlation": (mean_clicked - mean_unclicked) * scale,
        "auc": ordered.auc("clicks", "others"),
    }
    summary_df = ordered.summarize_distributions(distribution, features, metrics)
    return summary_df.withColumnRenamed(ordered.SERIES, "feature")
