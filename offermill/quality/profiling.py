"""Profile any table for missing values, duplicates, distributions and size.

A value is *missing* if it is null or NaN. All standard deviations are sample standard deviations.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    map_entries,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    transform,
    transform_values,
    try_divide,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
)

from offermill.columns import FEATURES, LABEL, OFFER, TIME, USER
from offermill.frames import aggregate_to_rows, create_literal_df, record, union_all
from offermill.functions.values import (
    TEMPORAL_TYPES,
    array_sum,
    logical_bytes,
    named,
    null_to_zero,
    type_name,
    value_or_null,
)
from offermill.operators import ordered
from offermill.operators.ordered import SERIES, VALUE

_MIB = 1 << 20


def quality_metrics(table: DataFrame) -> DataFrame:
    """Return one row counting rows, columns, missing cells, incomplete rows and duplicates.

    The duplicate count excludes each row's first occurrence.
    """
    values = [
        _normalize_maps(value_or_null(field), field.dataType).alias(f"c{index}")
        for index, field in enumerate(table.schema)
    ]
    distinct_rows = table.groupBy(*values).agg(F.count("*").alias("copies"))
    copies = col("copies")
    nulls_per_row = sum(
        col(f"c{index}").isNull().cast("int") for index in range(len(values))
    )
    return distinct_rows.agg(
        null_to_zero(F.sum(copies)).alias("total_rows"),
        lit(len(values)).alias("total_columns"),
        null_to_zero(F.sum(copies * nulls_per_row)).alias("missing_cells"),
        null_to_zero(F.sum(when(nulls_per_row > 0, copies))).alias("incomplete_rows"),
        null_to_zero(F.sum(copies - 1)).alias("duplicate_rows"),
    )


def missing_values(table: DataFrame) -> DataFrame:
    """Return one row per column with its type and the count and percentage of missing values."""
    return aggregate_to_rows(
        table,
        (
            {
                "column_name": lit(field.name),
                "data_type": lit(type_name(field.dataType)),
                "total_rows": F.count("*"),
                "missing_count": count_if(value_or_null(field).isNull()),
                "missing_percent": _percent_of_rows(
                    count_if(value_or_null(field).isNull())
                ),
            }
            for field in table.schema
        ),
    )


def describe(table: DataFrame) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per numeric column.

    Spark's exact ``percentile`` collects every distinct value in one task. Here the values stay
    distributed across the cluster; see `offermill.operators.ordered`.
    """
    series = {
        field.name: value_or_null(field) for field in table.schema if _is_numeric(field)
    }
    stats = {
        "mean": ordered.mean(),
        "std": sqrt(try_divide(ordered.sum_squared_deviations(), F.sum("rows") - 1)),
        "min": F.min(VALUE),
        "p25": ordered.quantile(0.25),
        "p50": ordered.quantile(0.5),
        "p75": ordered.quantile(0.75),
        "max": F.max(VALUE),
    }
    if not series:
        stats_ddl = ", ".join(f"{name} double" for name in stats)
        return create_literal_df(
            table.sparkSession,
            [],
            f"column_name string, value_count bigint, {stats_ddl}",
        )
    summary = ordered.summarize_distributions(
        ordered.compute_distributions(table, series),
        list(series),
        {"rows": F.sum("rows"), **stats},
    )
    return summary.select(
        col(SERIES).alias("column_name"),
        null_to_zero("rows").alias("value_count"),
        *stats,
    )


def describe_features(
    dataset: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return mean, standard deviation, min, max and exact median for the ``features`` present."""
    feature_columns = [named(name) for name in features if name in dataset.columns]
    stats_df = describe(dataset.select(*feature_columns))
    renamed_df = stats_df.withColumnsRenamed(
        {"column_name": "feature", "p50": "median"}
    )
    return renamed_df.select("feature", "mean", "std", "min", "max", "median")


def summarize_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with its missing-value and type-specific statistics.

    String columns get ``unique_count``, numeric columns ``mean`` and ``std``, and temporal columns
    ``min_time`` and ``max_time``. String columns use a separate scan: in a shared aggregation, each
    distinct value would carry the aggregation buffers of all other statistics through the shuffle.
    """

    def build_column_stats(ordinal: int, field: StructField) -> dict[str, Column]:
        value, null = value_or_null(field), lit(None)
        is_text = _is_text(field)
        is_temporal = isinstance(field.dataType, TEMPORAL_TYPES)
        return {
            "column_name": lit(field.name),
            "ordinal": lit(ordinal),
            "data_type": lit(type_name(field.dataType)),
            "total_rows": F.count("*"),
            "null_count": count_if(value.isNull()),
            "null_percent": _percent_of_rows(count_if(value.isNull())),
            "unique_count": (count_distinct(value) if is_text else null).cast("bigint"),
            "mean": (avg(value) if _is_numeric(field) else null).cast("double"),
            "std": (stddev_samp(value) if _is_numeric(field) else null).cast("double"),
            "min_time": (F.min(value) if is_temporal else null).cast("timestamp_ntz"),
            "max_time": (F.max(value) if is_temporal else null).cast("timestamp_ntz"),
        }

    stats_by_scan = defaultdict(list)
    for ordinal, field in enumerate(table.schema, 1):
        stats_by_scan[_is_text(field)].append(build_column_stats(ordinal, field))
    return union_all(
        aggregate_to_rows(table, stats) for stats in stats_by_scan.values()
    )


def overview(dataset: DataFrame, total_columns: int | None = None) -> DataFrame:
    """Return one row of summary metrics: size, clicks, users, offers and time range.

    The metrics use no feature columns, so labelled prints can be passed instead of the full
    dataset, with ``total_columns`` supplying its column count.
    """
    record_count = F.count("*")
    click_count = null_to_zero(F.sum(LABEL))
    user_count = count_distinct(USER)
    return dataset.agg(
        record_count.alias("total_records"),
        lit(total_columns or len(dataset.columns)).alias("total_columns"),
        click_count.alias("total_clicks"),
        try_divide(100.0 * click_count, record_count).alias("click_rate_percent"),
        user_count.alias("unique_users"),
        count_distinct(OFFER).alias("unique_value_props"),
        try_divide(record_count, user_count).alias("records_per_user"),
        F.min(TIME).alias("first_time"),
        F.max(TIME).alias("last_time"),
    )


def logical_sizes(table: DataFrame) -> DataFrame:
    """Return one row per column with its uncompressed byte size and table-level size metrics."""
    column_sizes = (
        record(
            column_name=lit(field.name),
            column_bytes=null_to_zero(
                F.sum(logical_bytes(named(field.name), field.dataType))
            ),
        )
        for field in table.schema
    )
    sizes_df = table.agg(
        array(*column_sizes).alias("sizes"), F.count("*").alias("rows")
    )
    total_bytes = array_sum(col("sizes.column_bytes"))
    return sizes_df.select(
        inline("sizes"),
        (total_bytes / _MIB).alias("table_mib"),
        null_to_zero(try_divide(total_bytes, col("rows"))).alias("bytes_per_row"),
        (total_bytes / len(table.columns)).alias("mean_column_bytes"),
    )


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _percent_of_rows(count: Column) -> Column:
    """Return an aggregate expression for ``count`` as a percentage of all rows; null if no rows."""
    return try_divide(100.0 * count, F.count("*"))


def _normalize_maps(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps in ``value`` to sorted entry arrays so equal values group together."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, item: _normalize_maps(item, data_type.valueType)
        )
        return sort_array(map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _normalize_maps(item, data_type.elementType)
        )
    fields = (_normalize_maps(value[field.name], field.dataType) for field in data_type)
    return when(value.isNotNull(), struct(*fields))
