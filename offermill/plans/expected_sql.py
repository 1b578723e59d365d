"""Independent DuckDB reference SQL that defines the expected results in dataset query tests."""

from offermill.operators.expected_sql import (
    LATEST_PRINT,
    days_before,
    history_events,
    pair_measures,
    recent_prints,
    click_label,
    zero_filled_measures,
)
from offermill.sources.expected_sql import (
    FLAT_EVENTS,
    LINE_EVENTS,
    NORMALIZED_EVENTS,
    RAW_EVENTS,
)

LATEST_RAW_PRINT = "(SELECT CAST(max(day) AS TIMESTAMP) FROM prints)"


def dataset(
    events_sql: str, end: str = LATEST_PRINT, equals: str = "IS NOT DISTINCT FROM"
) -> str:
    """Return the dataset SQL for ``events_sql``; ``equals`` is the tap-to-print join operator."""
    return f"""
    WITH e AS ({events_sql})
    SELECT user_id, value_prop_id, "timestamp", {click_label(equals)} AS clicked,
           {zero_filled_measures("_3w")}
    FROM ({recent_prints(end)}) p
    LEFT JOIN ({pair_measures(history_events(end), "_3w")}) USING (user_id, value_prop_id)"""


def earlier_dataset(days: int) -> str:
    """Return SQL for the raw feed's dataset ending ``days`` days before its latest print."""
    return dataset(RAW_EVENTS, days_before(days))


RAW_DATASET = dataset(RAW_EVENTS)
RAW_DATASET_OF_MARCH_17 = dataset(RAW_EVENTS, "TIMESTAMP '2024-03-17 00:00:00'")
RAW_DATASET_WITHOUT_NULL_MATCHES = dataset(RAW_EVENTS, equals="=")
FLAT_DATASET = dataset(FLAT_EVENTS)
POOLED_DATASET = dataset(f"{NORMALIZED_EVENTS} UNION ALL {FLAT_EVENTS}")
LOG_FILE_DATASET = dataset(LINE_EVENTS)

_FIRST_DELIVERIES = f"""
SELECT * FROM ({RAW_EVENTS})
QUALIFY landed_on = min(landed_on) OVER (
  PARTITION BY log_name, user_id, value_prop_id, event_day, amount, event_data)"""
DATASET_OF_FIRST_DELIVERIES = dataset(_FIRST_DELIVERIES)

EVENT_TABLE_DATASET = dataset(r"""
SELECT CASE event_type WHEN 'view' THEN 'prints' WHEN 'click' THEN 'taps' ELSE 'pays' END
         AS log_name,
       CAST(user_id AS VARCHAR) AS user_id,
       CASE WHEN regexp_full_match(k, '-?\d+') THEN 'vp_' || CAST(k AS HUGEINT) % 7 END
         AS value_prop_id,
       CAST(CAST(ts AS DATE) AS TIMESTAMP) AS "timestamp",
       CASE WHEN event_type = 'purchase' AND NOT isnan(value)
            THEN CAST(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 2)) AS DOUBLE) END AS amount
FROM (
  SELECT *, CASE WHEN json_valid(props) THEN CAST(json_extract(props, '$.k') AS VARCHAR) END AS k
  FROM events WHERE event_type IN ('view', 'click', 'purchase'))
""")

RELEASE_METRICS = f"""
SELECT count(*) AS total_records, 8 AS total_columns, avg(clicked) AS click_rate,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT value_prop_id) AS unique_value_props
FROM ({FLAT_DATASET})
"""

WINDOW_COVERAGE = f"""
WITH e AS ({RAW_EVENTS}),
bounds AS (
  SELECT unnest(['prints', 'taps', 'pays']) AS log_name, {days_before(21)} AS history_start,
         {days_before(7)} AS recent_start, {LATEST_PRINT} AS window_end)
SELECT bounds.*, count(landed_on) AS row_count,
       count(*) FILTER ("timestamp" >= history_start AND "timestamp" < recent_start)
         AS history_rows,
       count(*) FILTER ("timestamp" BETWEEN recent_start AND window_end) AS recent_rows,
       count(landed_on) - count("timestamp") AS undated_rows
FROM bounds LEFT JOIN e USING (log_name) GROUP BY ALL
"""

LABELLED_PRINTS = f"""
WITH e AS ({RAW_EVENTS})
SELECT user_id, value_prop_id, "timestamp", event_data, landed_on, {click_label()} AS clicked
FROM e p WHERE log_name = 'prints'
"""

WEEKLY_DATASETS = " UNION ALL ".join(
    f"SELECT CAST({days_before(days, LATEST_RAW_PRINT)} AS DATE) AS run_end, * "
    f"FROM ({earlier_dataset(days)})"
    for days in (0, 7, 14, 21, 28)
)

_RELEASE_END = days_before(14, LATEST_RAW_PRINT)
_DIFF_ROWS_TEMPLATE = """
SELECT user_id, value_prop_id, "timestamp", clicked, print_count_3w, tap_count_3w, pay_count_3w,
       round(total_amount_3w, 2) AS amount, count(*) AS copies FROM ({}) GROUP BY ALL"""
_RELEASED_EVENTS = f"SELECT * FROM ({RAW_EVENTS}) WHERE landed_on <= {_RELEASE_END}"

LATE_ROW_CHANGES = f"""
WITH released AS ({_DIFF_ROWS_TEMPLATE.format(dataset(_RELEASED_EVENTS, _RELEASE_END))}),
rebuilt AS ({_DIFF_ROWS_TEMPLATE.format(earlier_dataset(14))})
SELECT * FROM (
  SELECT n.user_id, n.value_prop_id, n."timestamp",
         CASE WHEN o.copies IS NULL THEN 'added' ELSE 'changed' END AS change,
         n.copies - coalesce(o.copies, 0) AS copies_delta,
         n.clicked - coalesce(o.clicked, 0) AS clicked_delta,
         n.print_count_3w - coalesce(o.print_count_3w, 0) AS print_delta,
         n.tap_count_3w - coalesce(o.tap_count_3w, 0) AS tap_delta,
         n.pay_count_3w - coalesce(o.pay_count_3w, 0) AS pay_delta,
         round(n.amount - coalesce(o.amount, 0), 2) AS amount_delta
  FROM rebuilt n LEFT JOIN released o ON n.user_id IS NOT DISTINCT FROM o.user_id
   AND n.value_prop_id IS NOT DISTINCT FROM o.value_prop_id AND n."timestamp" = o."timestamp")
WHERE copies_delta <> 0 OR clicked_delta <> 0 OR print_delta <> 0 OR tap_delta <> 0
   OR pay_delta <> 0 OR amount_delta <> 0
"""
