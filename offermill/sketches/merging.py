"""Two-stage sketch aggregation, so that no task receives a sketch from every input partition."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import spark_partition_id

MERGE_GROUPS = 1024


def group_by_input_partition(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` and input partition ID modulo `MERGE_GROUPS` for partial aggregation."""
    bucketed_df = df.withColumn("_merge_group", spark_partition_id() % MERGE_GROUPS)
    return bucketed_df.groupBy(*keys, "_merge_group")
