"""Small DataFrame helpers shared by the whole library."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    row_number,
    struct,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from offermill.functions.values import all_of, named, null_to_zero


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union ``dfs`` like `union_all`, prepending ``source_col`` with each row's source name."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def aggregate_to_rows(
    df: DataFrame, row_aggs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one output row per mapping of named aggregates, in a single pass over ``df``."""
    structs = array(*(record(**aggs) for aggs in row_aggs))
    return df.groupBy().agg(structs.alias("rows"), count("*")).select(inline("rows"))


def record(**fields: Column) -> Column:
    """Build a struct column from the given named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def block_filter_pushdown(df: DataFrame, *columns: str) -> DataFrame:
    """Prevent filters on ``columns`` from being pushed below the projections that define them.

    Spark pushes filters, including those inferred from joins, below a projection by copying the
    projected expression, so a column parsed from text is parsed twice. A single-row generator
    blocks this, while filters on other columns are still pushed down to the scan.
    """
    for name in columns:
        df = df.withColumn(name, explode(array(named(name))))
    return df


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return block_filter_pushdown(df, *columns).where(
        all_of(named(name).isNotNull() for name in columns)
    )


def window_by_keys(*keys: str, by_day_of: str | None = None) -> WindowSpec:
    """Return a window spec partitioned by ``keys``.

    The leading hash does not affect grouping. It lets the sort resolve most comparisons on one
    number instead of several strings. If ``by_day_of`` names a timestamp column in ``keys``, the
    hash only orders rows within a day, so each task's output is sorted by day.
    """
    sort_prefix = xxhash64(*keys)
    if by_day_of:
        sort_prefix = (
            null_to_zero(unix_date(named(by_day_of).try_cast("date")))
            + sort_prefix / 2.0**64
        )
    return Window.partitionBy(sort_prefix, *keys)


def rank_within_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    rank_col: str,
    top: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per group by ``order``, optionally keeping the first ``top`` rows.

    With ``top``, Spark applies a map-side limit to each group before the shuffle.
    """
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked_df if top is None else ranked_df.where(col(rank_col) <= top)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
