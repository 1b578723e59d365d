"""Partitioning and caching for jobs that alternate per-offer and per-user aggregations."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offermill.columns import USER
from offermill.frames import cached, get_shuffle_partitions
from offermill.storage.scratch import materialize

# Task overhead recurs on every iteration, so small inputs use only one task per core.
_ROWS_PER_TASK = 50_000


def cache_by_user(interactions: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache aggregated user-offer rows so that `user_sum` needs neither a shuffle nor a sort.

    Rows per user are bounded by the catalog size, regardless of event skew. The rows are
    materialized first, so cached blocks lost with an executor are rebuilt without reading the logs.
    """
    materialized = materialize(interactions, "links")
    spark = interactions.sparkSession
    target_tasks = max(
        materialized.count() // _ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    num_partitions = min(target_tasks, get_shuffle_partitions(spark))
    return cached(
        materialized.repartition(num_partitions, USER).sortWithinPartitions(USER)
    )


def user_sum(value: Column | str) -> Column:
    """Sum ``value`` over a window partitioned by user."""
    return F.sum(value).over(Window.partitionBy(USER))
