"""Independent DuckDB SQL reference queries for testing the data quality queries."""

from collections.abc import Iterable

from offermill.operators.expected_sql import PAIR_JOIN_CONDITION
from offermill.plans.expected_sql import (
    LABELLED_PRINTS,
    RAW_DATASET,
    dataset,
    earlier_dataset,
)
from offermill.sources.expected_sql import FLAT_EVENTS, RAW_EVENTS

_RAW_TYPES = {
    "day": "date",
    "event_data": "string",
    "user_id": "string",
    "landed_on": "date",
}
_FLAT_TYPES = {
    "user_id": "string",
    "value_prop_id": "string",
    "timestamp": "timestamp_ntz",
}
_STORED_TYPES = {
    "prints": _RAW_TYPES,
    "taps": _RAW_TYPES,
    "pays": {
        "pay_date": "date",
        "total": "double",
        "user_id": "string",
        "value_prop": "string",
        "landed_on": "date",
    },
    "flat_prints": {**_FLAT_TYPES, "event_data": "struct"},
    "flat_taps": {**_FLAT_TYPES, "event_data": "struct"},
    "flat_pays": {**_FLAT_TYPES, "amount": "double"},
}
_STORED_COLUMNS = [
    (table, column, data_type)
    for table, types in _STORED_TYPES.items()
    for column, data_type in types.items()
]
_FEATURES = ("print_count_3w", "tap_count_3w", "pay_count_3w", "total_amount_3w")
_NUMERIC_COLUMN_TYPES = dict(
    zip(("clicked", *_FEATURES), ("int", "bigint", "bigint", "bigint", "double"))
)
_BYTE_SIZE_TEMPLATES = {
    "string": 'sum(strlen("{0}"))',
    "date": '4 * count("{0}")',
    "timestamp_ntz": '8 * count("{0}")',
    "double": '8 * count("{0}")',
    "struct": "coalesce(sum(strlen({0}.value_prop)), 0) + 4 * count({0}.position)",
}


def union(selects: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(selects)


def feature_values(table: str, names: Iterable[str] = _FEATURES) -> str:
    """Return SQL that unpivots a dataset into rows of ``feature``, value ``v`` and the label."""
    return union(
        f"SELECT '{name}' AS feature, CAST({name} AS DOUBLE) AS v, clicked FROM {table}"
        for name in names
    )


def _value(column: str, data_type: str) -> str:
    return (
        f"if(isnan({column}), NULL, {column})"
        if data_type == "double"
        else f'"{column}"'
    )


def _quality_metrics(table: str, types: dict[str, str]) -> str:
    values = [_value(column, data_type) for column, data_type in types.items()]
    nulls_per_row = " + ".join(f"CAST({value} IS NULL AS INT)" for value in values)
    return f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows, {len(types)} AS total_columns,
           CAST(coalesce(sum({nulls_per_row}), 0) AS BIGINT) AS missing_cells,
           count(*) FILTER ({nulls_per_row} > 0) AS incomplete_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(values)} FROM {table}))
             AS duplicate_rows
    FROM {table}"""


def _feed_statistics(events: str) -> str:
    return union(
        f"""
        SELECT '{log}' AS log_name, '{column}' AS column_name,
               {f"count(DISTINCT {column})" if data_type == "string" else "NULL"} AS uniques,
               {"avg(amount)" if data_type == "double" else "NULL"} AS mean,
               {"stddev_samp(amount)" if data_type == "double" else "NULL"} AS std,
               {'min("timestamp")' if data_type == "timestamp_ntz" else "NULL"} AS earliest,
               {'max("timestamp")' if data_type == "timestamp_ntz" else "NULL"} AS latest
        FROM {events} WHERE log_name = '{log}'"""
        for log in ("prints", "taps", "pays")
        for column, data_type in _STORED_TYPES[f"flat_{log}"].items()
        if data_type != "struct"
    )


_STORED_SCHEMAS = union(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS kind"
    for table, column, data_type in _STORED_COLUMNS
)

SCHEMA_FINDINGS = f"""
WITH stored AS ({_STORED_SCHEMAS}),
expected AS (
  SELECT table_name,
         unnest(['user_id', 'value_prop_id', 'timestamp', if(is_pays, 'amount', 'event_data')])
           AS column_name,
         unnest(['string', 'string', 'timestamp', if(is_pays, 'double', 'struct')]) AS expected_type
  FROM (SELECT DISTINCT table_name, table_name LIKE '%pays' AS is_pays FROM stored))
SELECT table_name, column_name, expected_type, kind AS actual_type,
       CASE WHEN kind IS NULL THEN 'missing' WHEN contains(kind, expected_type) THEN 'ok'
            ELSE 'type_mismatch' END AS status,
       bool_and(kind IS NOT NULL) OVER (PARTITION BY table_name) AS table_passes
FROM expected LEFT JOIN stored USING (table_name, column_name)
"""

_RULES = [
    *(("null_key", name, f'"{name}" IS NULL') for name in _FLAT_TYPES),
    ("non_binary", "clicked", "clicked IS NULL OR clicked NOT IN (0, 1)"),
    *(("negative", name, f"round({name}, 2) < 0") for name in _FEATURES),
]
_RULE_COUNTS = union(
    f"""SELECT '{rule}' AS rule, '{name}' AS column_name, count(*) AS checked_rows,
               count(*) FILTER ({is_violated}) AS violations FROM d"""
    for rule, name, is_violated in _RULES
)

VALIDATION_FINDINGS = f"""
WITH d AS ({RAW_DATASET})
SELECT *, if(violations > 0, 'warn', 'ok') AS status FROM ({_RULE_COUNTS})
"""

QUARANTINED_EVENTS = f"""
SELECT * FROM (
  SELECT log_name, user_id, value_prop_id, event_day, amount, landed_on, concat_ws(',',
    CASE WHEN coalesce(trim(user_id, ' '), '') = '' THEN 'missing_user' END,
    CASE WHEN coalesce(trim(value_prop_id, ' '), '') = '' THEN 'missing_offer' END,
    CASE WHEN event_day IS NULL THEN 'missing_day' END,
    CASE WHEN event_day > landed_on THEN 'future_day' END,
    CASE WHEN event_day < landed_on - 365 THEN 'stale_day' END,
    CASE WHEN log_name = 'pays' AND amount IS NULL THEN 'missing_amount' END,
    CASE WHEN amount < 0 THEN 'negative_amount' END) AS reasons
  FROM ({RAW_EVENTS}))
WHERE reasons <> ''
"""

_ORPHAN_CHECKS = union(
    f"""
    SELECT '{check}' AS check_name, event_day, user_id, NOT EXISTS (
      SELECT 1 FROM e h WHERE h.log_name = '{parent_log}' AND {PAIR_JOIN_CONDITION}
        AND h.event_day BETWEEN p.event_day - {lookback_days} AND p.event_day) AS orphan
    FROM e p WHERE log_name = '{log}'"""
    for check, log, parent_log, lookback_days in [
        ("tap_without_print", "taps", "prints", 0),
        ("pay_without_print", "pays", "prints", 21),
        ("pay_without_tap", "pays", "taps", 21),
    ]
)

COMPLETE_EVENTS = f"""
SELECT * FROM ({RAW_EVENTS})
WHERE user_id IS NOT NULL AND value_prop_id IS NOT NULL AND event_day IS NOT NULL
"""

ORPHAN_EVENTS = f"""
WITH e AS ({COMPLETE_EVENTS})
SELECT check_name, event_day, count(*) AS checked_rows, count(*) FILTER (orphan) AS orphan_rows,
       count(*) FILTER (orphan) / count(*) AS orphan_share,
       count(DISTINCT user_id) FILTER (orphan) AS orphan_users
FROM ({_ORPHAN_CHECKS}) GROUP BY ALL
"""

ABNORMAL_USERS = f"""
WITH users AS (
  SELECT user_id, count(*) AS print_count, count(*) FILTER (clicked = 1) AS clicked_prints
  FROM ({LABELLED_PRINTS}) WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT * FROM (
  SELECT *, print_count / (SELECT sum(print_count) FROM users) AS print_share,
         print_count > (
           SELECT 4 * quantile_cont(print_count, 0.75) - 3 * quantile_cont(print_count, 0.25)
           FROM users) AS high_volume,
         print_count >= 100 AND clicked_prints / print_count < 0.01 AS rarely_clicks,
         print_count >= 100 AND clicked_prints / print_count > 0.5 AS mostly_clicks
  FROM users)
WHERE high_volume OR rarely_clicks OR mostly_clicks
"""

DATASET_OF_NORMAL_USERS = dataset(
    f"SELECT * FROM ({RAW_EVENTS}) ANTI JOIN ({ABNORMAL_USERS}) USING (user_id)"
)

VOLUME_ANOMALIES = f"""
WITH e AS ({RAW_EVENTS}),
calendar AS (
  SELECT unnest(['prints', 'taps', 'pays']) AS log_name, CAST(moment AS DATE) AS event_day
  FROM (SELECT unnest(generate_series(min(landed_on), max(landed_on), INTERVAL 1 DAY)) AS moment
        FROM e)),
counts AS (
  SELECT log_name, event_day, count(landed_on) AS row_count
  FROM calendar LEFT JOIN e USING (log_name, event_day) GROUP BY ALL)
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN baseline IS NULL THEN 'unknown'
               WHEN 2 * row_count < baseline THEN 'low'
               WHEN 2 * row_count > 3 * baseline THEN 'high' ELSE 'ok' END AS status
FROM (
  SELECT *, CASE WHEN count(*) OVER w = 7 THEN CAST(median(row_count) OVER w AS BIGINT) END
              AS baseline
  FROM counts
  WINDOW w AS (PARTITION BY log_name ORDER BY event_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
"""

DELIVERY_AUDIT = f"""
SELECT log_name, landed_on, count(*) AS row_count, count(*) FILTER (copy_no = 1) AS new_rows,
       count(*) FILTER (copy_no > 1 AND delivery_no = 1) AS repeated_rows,
       count(*) FILTER (delivery_no > 1) AS resent_rows,
       count(*) FILTER (landed_on - event_day > 0) AS late_rows,
       count(*) FILTER (landed_on - event_day > 7) AS very_late_rows,
       CAST(max(landed_on - event_day) AS INT) AS max_delay_days
FROM (
  SELECT *, row_number() OVER w AS copy_no, rank() OVER w AS delivery_no FROM ({RAW_EVENTS})
  WINDOW w AS (
    PARTITION BY log_name, user_id, value_prop_id, event_data, event_day, amount
    ORDER BY landed_on))
GROUP BY log_name, landed_on
"""

QUALITY_METRICS = union(
    _quality_metrics(table, types) for table, types in _STORED_TYPES.items()
)

MISSING_VALUES = union(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
           count(*) AS total_rows, count(*) - count({_value(column, data_type)}) AS missing_count,
           100 * missing_count / nullif(total_rows, 0) AS missing_percent
    FROM {table}""" for table, column, data_type in _STORED_COLUMNS)

_COLUMN_BYTES = union(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n,
           CAST(coalesce({_BYTE_SIZE_TEMPLATES[data_type].format(column)}, 0) AS BIGINT) AS column_bytes
    FROM {table}""" for table, column, data_type in _STORED_COLUMNS)

COLUMN_SIZES = f"""
SELECT table_name, column_name, column_bytes, sum(column_bytes) OVER w / 1048576 AS table_mib,
       coalesce(sum(column_bytes) OVER w / nullif(n, 0), 0) AS bytes_per_row,
       avg(column_bytes) OVER w AS mean_column_bytes
FROM ({_COLUMN_BYTES}) WINDOW w AS (PARTITION BY table_name)
"""

PAYMENT_DESCRIPTION = union(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(v) AS value_count,
           avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25,
           quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM (SELECT {_value(column, data_type)} AS v FROM {table})"""
    for table, column, data_type in _STORED_COLUMNS
    if data_type == "double"
)

FEATURE_STATISTICS = f"WITH d AS ({RAW_DATASET})" + union(
    f"""
    SELECT '{name}' AS feature, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
           max(v) AS max, median(v) AS median FROM ({feature_values("d", [name])})"""
    for name in _FEATURES
)

DATASET_OVERVIEW = f"""
SELECT count(*) AS total_records, 8 AS total_columns, count(*) FILTER (clicked = 1) AS total_clicks,
       100 * avg(clicked) AS click_rate_percent, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT value_prop_id) AS unique_value_props,
       count(*) / nullif(count(DISTINCT user_id), 0) AS records_per_user,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM ({RAW_DATASET})
"""

COLUMN_SUMMARY = f"WITH d AS ({RAW_DATASET})" + union(
    f"""
    SELECT '{name}' AS column_name, {ordinal} AS ordinal, '{data_type}' AS data_type,
           count(*) - count(v) AS null_count,
           100 * null_count / nullif(count(*), 0) AS null_percent,
           {"count(DISTINCT v)" if data_type == "string" else "NULL"} AS unique_count,
           {"avg(v)" if name in _NUMERIC_COLUMN_TYPES else "NULL"} AS mean,
           {"stddev_samp(v)" if name in _NUMERIC_COLUMN_TYPES else "NULL"} AS std,
           {"min(v)" if data_type == "timestamp_ntz" else "NULL"} AS min_time,
           {"max(v)" if data_type == "timestamp_ntz" else "NULL"} AS max_time
    FROM (SELECT "{name}" AS v FROM d)"""
    for ordinal, (name, data_type) in enumerate(
        {**_FLAT_TYPES, **_NUMERIC_COLUMN_TYPES}.items(), 1
    )
)


def _format_decimal(number: str, decimals: int = 2) -> str:
    rounded = f"CAST(CAST({number} AS VARCHAR) AS DECIMAL(38, {decimals}))"
    return f"coalesce(CAST({rounded} AS VARCHAR), 'nan')"


SUMMARY_REPORT = f"""
WITH described AS (
  SELECT ordinal, column_name || ': ' || data_type || ' | Nulls: ' || null_count
    || ' (' || {_format_decimal("null_percent", 1)} || '%) | ' || CASE data_type
      WHEN 'string' THEN 'Unique: ' || unique_count
      WHEN 'timestamp_ntz' THEN 'Min: ' || coalesce(strftime(min_time, '%Y-%m-%d'), 'nan')
        || ' | Max: ' || coalesce(strftime(max_time, '%Y-%m-%d'), 'nan')
      ELSE 'Mean: ' || {_format_decimal("mean")} || ' | Std: ' || {_format_decimal("std")} END AS line
  FROM ({COLUMN_SUMMARY})),
report AS (
  SELECT [repeat('=', 50), 'DATASET SUMMARY REPORT', repeat('=', 50),
          'Generation date: 2024-04-08 00:00:00', printf('Total records: %,d', total_records),
          'Total columns: 8', '', 'COLUMNS:', repeat('-', 20)]
      || (SELECT list(line ORDER BY ordinal) FROM described)
      || ['', 'CLICK STATISTICS:', repeat('-', 20),
          'Click rate: ' || {_format_decimal("click_rate_percent")} || '%',
          printf('Total clicks: %,d', total_clicks),
          printf('Total impressions: %,d', total_records),
          '', 'USER STATISTICS:', repeat('-', 20), printf('Unique users: %,d', unique_users),
          'Average records per user: ' || {_format_decimal("records_per_user")}] AS lines
  FROM ({DATASET_OVERVIEW}))
SELECT CAST(generate_subscripts(lines, 1) AS INT) AS line_no, unnest(lines) AS line_text FROM report
"""

SCHEMA_COMPARISON = f"WITH stored AS ({_STORED_SCHEMAS})" + union(
    f"""
    SELECT '{log}' AS log_name, column_name, l.kind AS left_type, r.kind AS right_type,
           CASE WHEN r.kind IS NULL THEN 'only_left' WHEN l.kind IS NULL THEN 'only_right'
                WHEN l.kind = r.kind THEN 'common' ELSE 'type_differs' END AS status,
           {len(_STORED_TYPES[log])} AS left_columns,
           {len(_STORED_TYPES["flat_" + log])} AS right_columns,
           (SELECT count(*) FROM {log}) AS left_rows,
           (SELECT count(*) FROM flat_{log}) AS right_rows,
           abs((SELECT count(*) FROM {log}) - (SELECT count(*) FROM flat_{log})) AS row_gap
    FROM (SELECT * FROM stored WHERE table_name = '{log}') l
    FULL JOIN (SELECT * FROM stored WHERE table_name = 'flat_{log}') r USING (column_name)"""
    for log in ("prints", "taps", "pays")
)

FEED_COMPARISON = f"""
WITH raw_feed AS ({RAW_EVENTS}), flat_feed AS ({FLAT_EVENTS})
SELECT log_name, column_name, l.uniques AS left_distinct, r.uniques AS right_distinct,
       l.mean AS left_mean, r.mean AS right_mean, l.std AS left_std, r.std AS right_std,
       l.earliest AS left_min, r.earliest AS right_min, l.latest AS left_max, r.latest AS right_max
FROM ({_feed_statistics("raw_feed")}) l
JOIN ({_feed_statistics("flat_feed")}) r USING (log_name, column_name)
"""

FEATURE_DRIFT = f"""
WITH earlier AS ({earlier_dataset(21)}), later AS ({RAW_DATASET}),
counts AS (
  SELECT feature, round(v, 2) AS v, count(*) FILTER (is_old) AS olds,
         count(*) FILTER (NOT is_old) AS news
  FROM (SELECT *, true AS is_old FROM ({feature_values("earlier", _NUMERIC_COLUMN_TYPES)})
        UNION ALL SELECT *, false FROM ({feature_values("later", _NUMERIC_COLUMN_TYPES)}))
  GROUP BY 1, 2),
sizes AS (
  SELECT unnest({list(_NUMERIC_COLUMN_TYPES)}) AS feature, (SELECT count(*) FROM earlier) AS old_rows,
         (SELECT count(*) FROM later) AS new_rows),
shares AS (
  SELECT feature, (coalesce(sum(olds), 0) + 1) / (old_rows + 11) AS was,
         (coalesce(sum(news), 0) + 1) / (new_rows + 11) AS became
  FROM (SELECT *, unnest(range(11)) AS bucket FROM sizes)
  LEFT JOIN (
    SELECT *, len([edge FOR edge IN [0, 1, 2, 5, 10, 20, 50, 100, 200, 500] IF edge < v]) AS bucket
    FROM counts) USING (feature, bucket)
  GROUP BY feature, bucket, old_rows, new_rows),
running AS (
  SELECT *, sum(olds) OVER w AS olds_so_far, sum(news) OVER w AS news_so_far
  FROM counts WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT s.feature AS column_name, old_rows, new_rows,
       sum(v * olds) / nullif(old_rows, 0) AS old_mean,
       sum(v * news) / nullif(new_rows, 0) AS new_mean,
       CASE WHEN old_rows > 0 AND new_rows > 0 THEN any_value(stability) END AS stability_index,
       max(abs(olds_so_far / nullif(old_rows, 0) - news_so_far / nullif(new_rows, 0)))
         AS max_cdf_gap
FROM sizes s LEFT JOIN running USING (feature)
JOIN (SELECT feature, sum((became - was) * ln(became / was)) AS stability
      FROM shares GROUP BY feature) USING (feature)
GROUP BY s.feature, old_rows, new_rows
"""
