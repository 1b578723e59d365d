"""Write tables as CSV or Parquet, and run metadata as JSON. Reruns overwrite previous output."""

import json
import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from offermill.storage.files import HadoopPath, ManagedFolder

# RFC 4180 quoting without whitespace trimming: null is an empty field and an empty string is "".
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(table: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write ``table`` as CSV with headers, to a directory of part files or to a single file.

    With ``single_file``, rows are still computed in parallel, but one executor writes them before
    the file is moved into place. Use it for exports, and prefer part files for large datasets.
    """
    target = HadoopPath(table.sparkSession, path)
    if single_file:
        _write_csv_file(table, target)
    else:
        _claim_output_folder(target)
        table.write.options(**_CSV_WRITE_OPTIONS).csv(
            target.path, header=True, mode="overwrite"
        )


def write_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``table`` as Parquet, partitioned by ``partition_by``, and read it back.

    Rebalancing produces a few large files per partition while still splitting skewed partitions.
    """
    spark = table.sparkSession
    target = HadoopPath(spark, path)
    _claim_output_folder(target, partition_by)
    output_df = table.hint("rebalance", *partition_by) if partition_by else table
    writer = output_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(target.path, mode="overwrite", partitionBy=list(partition_by))
    return spark.read.schema(table.schema).parquet(target.path).select(*table.columns)


def write_metadata(
    spark: SparkSession,
    dataset_info: Mapping[str, Any],
    path: str,
    created_at: datetime | None,
) -> None:
    """Write run metadata as a JSON document with ``created_at`` and ``dataset_info`` keys."""
    timestamp = created_at and created_at.isoformat()
    document = {"created_at": timestamp, "dataset_info": _json_safe(dataset_info)}
    text = json.dumps(document, indent=2, ensure_ascii=False, default=str)
    HadoopPath(spark, path).write_text(text + "\n")


def _write_csv_file(table: DataFrame, target: HadoopPath) -> None:
    if target.is_folder():
        raise IsADirectoryError(
            f"{target.path} is a folder; give the path of the file to write"
        )
    _claim_output_path(target)
    with ManagedFolder(table.sparkSession, target.draft().path) as staging_dir:
        writer = table.repartition(1).write.options(
            **_CSV_WRITE_OPTIONS, maxRecordsPerFile=0
        )
        writer.csv(staging_dir.path, header=True, mode="append")
        (part_file,) = staging_dir.names()
        (staging_dir / part_file).move_file_to(target, replace=True)


def _claim_output_path(target: HadoopPath) -> None:
    """Allow a write only if ``target`` is missing, empty or previous output of these writers.

    A hidden marker file next to the path records ownership. It is created before the first write,
    so partial output from an interrupted write can also be overwritten.
    """
    marker = target.companion("offermill")
    if not (marker.exists() or target.is_vacant()):
        raise FileExistsError(
            f"{target.path} is not earlier output, so it is not replaced"
        )
    marker.touch()


def _claim_output_folder(target: HadoopPath, partition_by: Sequence[str] = ()) -> None:
    if target.exists() and not target.is_folder():
        raise NotADirectoryError(
            f"{target.path} is a file; give the path of the folder to write"
        )
    _claim_output_path(target)
    output_prefixes = ("part-", *(f"{name}=" for name in partition_by))
    if unexpected := [
        name for name in target.names() if not name.startswith(output_prefixes)
    ]:
        raise FileExistsError(
            f"{target.path} holds {unexpected[0]!r}, which is not earlier output"
        )


def _json_safe(value: Any) -> Any:
    """Recursively replace NaN and infinite values, which JSON cannot represent, with None."""
    if isinstance(value, Mapping):
        return {key: _json_safe(item) for key, item in value.items()}
    if isinstance(value, list):
        return [_json_safe(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
