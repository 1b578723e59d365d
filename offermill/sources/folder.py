"""Loaders for a data directory, which holds one Parquet table per log and feed.

The raw feed is ``prints``, ``taps`` and ``pays``. The flat feed uses the same names prefixed with
``flat_``. The text feed is ``print_lines``, ``tap_lines`` and ``pay_lines``. The ``queries``
module of each package runs that package's jobs on such a directory.
"""

from pyspark.sql import DataFrame, SparkSession

from offermill.logs import EventLogs, canonical_log
from offermill.sources.readers import LogPaths, read_logs

FLAT_PREFIX = "flat_"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, either a single file or a directory of part files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def feed_paths(data_dir: str, prefix: str = "") -> LogPaths:
    """Return the paths of the raw feed, or of the feed whose table names start with ``prefix``."""
    return LogPaths(*(table_path(data_dir, prefix + name) for name in LogPaths._fields))


def line_paths(data_dir: str) -> LogPaths:
    """Return the paths of the text feed."""
    table_names = ("print_lines", "tap_lines", "pay_lines")
    return LogPaths(*(table_path(data_dir, name) for name in table_names))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def load_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one log of the raw or flat feed, normalized to the canonical schema."""
    return canonical_log(
        load_table(spark, data_dir, name), name, with_amount=name.endswith("pays")
    )


def load_stored_feed(spark: SparkSession, data_dir: str, prefix: str = "") -> EventLogs:
    """Load a feed's three logs with their stored schemas."""
    return read_logs(spark, feed_paths(data_dir, prefix))


def load_feed(spark: SparkSession, data_dir: str, prefix: str = "") -> EventLogs:
    """Load a feed's three logs, normalized to the canonical schema."""
    return load_stored_feed(spark, data_dir, prefix).canonical(prefix)
