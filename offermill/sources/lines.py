"""Read log files as DataFrames of numbered lines: ``file_id``, ``line_no`` and ``raw_line``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from offermill.functions.values import null_to_zero
from offermill.logs import EventLogs
from offermill.operators.skew import LookupTable
from offermill.sources.readers import LogPaths, is_parquet_table
from offermill.storage.scratch import materialize

FILE = "file_id"
LINE_NO = "line_no"
LINE = "raw_line"

_SPLIT_START = "split_start"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from the text files or the Parquet table of lines at ``path``.

    For text files, ``file_id`` is the file's path.
    """
    if is_parquet_table(spark, path):
        return spark.read.parquet(path).select(FILE, LINE_NO, LINE)
    return add_line_numbers(add_file_metadata(spark.read.text(path)))


def read_log_lines(spark: SparkSession, paths: LogPaths) -> EventLogs:
    """Read each of the three logs with `read_lines`."""
    return EventLogs(*(read_lines(spark, path) for path in paths))


def add_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and split offset to each row of a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias(FILE),
        col("_metadata.file_block_start").alias(_SPLIT_START),
        col("value").alias(LINE),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file to the output of `add_file_metadata`.

    Large files stay split across tasks. A task reads a split's lines in order, so consecutive IDs
    give the position within the split, and the line counts of the file's preceding splits give the
    offset. The IDs are materialized first because another scan might split the files differently.
    """
    indexed_df = materialize(
        lines_df.withColumn("_id", monotonically_increasing_id()), "lines"
    )
    preceding_splits = (
        Window.partitionBy(FILE)
        .orderBy(_SPLIT_START)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_offset = (
        null_to_zero(F.sum("lines").over(preceding_splits)) + 1 - col("first_id")
    )
    offset_lookup = LookupTable.of(
        indexed_df.groupBy(FILE, _SPLIT_START)
        .agg(count("*").alias("lines"), F.min("_id").alias("first_id"))
        .select(FILE, _SPLIT_START, line_offset.alias("_shift"))
    )
    return (
        offset_lookup.attach_to(indexed_df, [FILE, _SPLIT_START])
        .withColumn(LINE_NO, col("_id") + col("_shift"))
        .drop(_SPLIT_START, "_id", "_shift")
    )
