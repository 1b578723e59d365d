"""Streaming file sources for landing folders. Each new file is read once, in full."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from offermill.columns import LOG
from offermill.frames import union_with_source
from offermill.logs import EventLogs
from offermill.sources.lines import add_file_metadata
from offermill.sources.readers import LogPaths, is_parquet_table
from offermill.storage.files import HadoopPath

# Approximate batch size per log for a backlog. Each batch is cached and committed separately.
MAX_BATCH_BYTES = 100 << 30


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at ``path``. ``schema`` is required only if no files exist yet."""
    reader = _create_stream_reader(spark, files_per_batch).schema(
        schema or spark.read.parquet(path).schema
    )
    return reader.parquet(_to_stream_path(spark, path))


def stream_logs(
    spark: SparkSession, paths: LogPaths, files_per_batch: int | None = None
) -> EventLogs:
    """Stream the three logs from their Parquet files, in canonical form."""
    streams = (
        stream_table(spark, path, files_per_batch=files_per_batch) for path in paths
    )
    return EventLogs(*streams).canonical()


def stream_lines(
    spark: SparkSession, paths: LogPaths, files_per_batch: int | None = None
) -> DataFrame:
    """Stream all three logs' lines from text files or line tables, tagged with ``log_name``."""

    def read_lines(path: str) -> DataFrame:
        if is_parquet_table(spark, path):
            return stream_table(spark, path, files_per_batch=files_per_batch)
        return add_file_metadata(
            _create_stream_reader(spark, files_per_batch).text(
                _to_stream_path(spark, path)
            )
        )

    return union_with_source(
        {name: read_lines(path) for name, path in paths._asdict().items()}, LOG
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest, which could drop late files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams only accept folders and globs."""
    location = HadoopPath(spark, path)
    if location.is_folder() or not location.exists():
        return path
    folder, separator, name = path.rpartition("/")
    return f"{folder}{separator}{{{name}}}"
