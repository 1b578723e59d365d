"""Test helpers for building small event logs and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql.functions import udf

from offermill.columns import EVENT_SCHEMA
from offermill.frames import create_literal_df
from offermill.logs import EventLogs
from offermill.operators.skew import BROADCAST_ROWS, HOT_KEY_ROWS

# Force small inputs through the large-data code paths: salted keys, many slices, no broadcasts.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS: "20",
    BROADCAST_ROWS: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}

SQL_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def at(text):
    """Parse ``MM-dd`` and an optional time of day into a datetime in 2024."""
    return None if text is None else datetime.fromisoformat(f"2024-{text}")


def make_log(spark, rows, extra_schema=""):
    """Build a canonical log from rows of user, offer, `at` string and ``extra_schema`` columns."""
    parsed_rows = [(user, offer, at(time), *rest) for user, offer, time, *rest in rows]
    return create_literal_df(spark, parsed_rows, EVENT_SCHEMA + extra_schema)


def make_logs(spark, prints=(), taps=(), pays=()):
    return EventLogs(
        make_log(spark, prints),
        make_log(spark, taps),
        make_log(spark, pays, ", amount double"),
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def sql_tables(data_dir):
    """Yield a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        yield connection


def fetch_sql_rows(data_dir, sql):
    with sql_tables(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the same column names, types and rows as the SQL result."""
    sql_schema = fetch_sql_rows(data_dir, f"DESCRIBE SELECT * FROM ({sql})")
    expected_types = [(name, SQL_TYPES[sql_type]) for name, sql_type, *_ in sql_schema]
    assert df.dtypes == expected_types, f"{df.dtypes} should be {expected_types}"
    assert_same_rows(df, fetch_sql_rows(data_dir, sql))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or lists have the same rows, ignoring order and float rounding."""
    left = _to_multiset(actual)
    right = _to_multiset(expected)
    extra = sorted((left - right).elements(), key=_row_sort_key)
    missing = sorted((right - left).elements(), key=_row_sort_key)
    assert len(extra) == len(
        missing
    ), f"unexpected rows {extra[:3]}, missing rows {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(*values, tolerance) for values in zip(actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"


def interrupt(*args, **kwargs):
    """Raise ``InterruptedError`` to simulate a job failing at the patched step."""
    raise InterruptedError("stopped by the test")


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute ``df`` and return the total number of rows output by its file scans."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        non_adaptive_df = df.select("*")
        non_adaptive_df.collect()
    leaves = non_adaptive_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "Scan" in scan.nodeName()
    )


def with_row_counter(df, accumulator):
    """Instrument ``df`` to increment ``accumulator`` each time a row is read."""

    @udf("boolean")
    def count_row(_):
        accumulator.add(1)
        return True

    return df.where(count_row("user_id"))


def _to_multiset(rows):
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
