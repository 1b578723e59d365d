"""DuckDB batch queries that define the expected results of the streaming jobs for tests."""

from offermill.operators.expected_sql import (
    PAIR_JOIN_CONDITION,
    measure_aggregates,
    click_label,
    zero_filled_measures,
)
from offermill.sources.expected_sql import FLAT_EVENTS, RAW_EVENTS

DISTINCT_TAPS = 'SELECT DISTINCT user_id, value_prop_id, "timestamp" FROM flat_taps'

CLICK_LABELS = f"""
WITH e AS ({FLAT_EVENTS})
SELECT user_id, value_prop_id, "timestamp", {click_label()} AS clicked
FROM flat_prints p WHERE "timestamp" IS NOT NULL
"""

DAILY_OFFER_METRICS = f"""
SELECT event_day, value_prop_id, {measure_aggregates()},
       tap_count / nullif(print_count, 0) AS taps_per_print
FROM ({RAW_EVENTS}) WHERE event_day BETWEEN landed_on - 3 AND landed_on
GROUP BY event_day, value_prop_id
"""

DELIVERY_QUALITY_METRICS = f"""
SELECT log_name, landed_on, count(*) AS row_count, count(*) FILTER (no_user) AS null_users,
       count(*) FILTER (no_offer) AS null_offers, count(*) FILTER (bad_day) AS bad_days,
       count(*) FILTER (bad_amount) AS bad_amounts,
       count(*) FILTER (no_user OR no_offer OR bad_day OR bad_amount) AS bad_rows,
       20 * bad_rows > row_count AS alert
FROM (
  SELECT *, user_id IS NULL AS no_user, value_prop_id IS NULL AS no_offer,
         coalesce(event_day > landed_on, true) AS bad_day,
         log_name = 'pays' AND amount IS NULL AS bad_amount
  FROM ({RAW_EVENTS}))
GROUP BY log_name, landed_on
"""

LIVE_HISTORY = f"""
SELECT user_id, value_prop_id, last_time, {measure_aggregates()}
FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY user_id, value_prop_id) AS last_time
  FROM ({FLAT_EVENTS}) WHERE user_id IS NOT NULL AND value_prop_id IS NOT NULL)
WHERE "timestamp" >= last_time - INTERVAL 21 DAY GROUP BY user_id, value_prop_id, last_time
"""

PRINTS_WITH_WEEKLY_FEATURES = f"""
WITH shown AS (
  SELECT user_id, value_prop_id, "timestamp",
         CAST(date_trunc('week', "timestamp") AS DATE) AS week_start FROM flat_prints),
weekly AS (
  SELECT p.user_id, p.value_prop_id, p.week_start, {measure_aggregates("_3w")}
  FROM (SELECT DISTINCT user_id, value_prop_id, week_start FROM shown) p
  JOIN ({FLAT_EVENTS}) h
    ON {PAIR_JOIN_CONDITION} AND h."timestamp" >= p.week_start - 14 AND h."timestamp" < p.week_start
  GROUP BY 1, 2, 3)
SELECT user_id, value_prop_id, "timestamp", week_start, {zero_filled_measures("_3w")}
FROM shown LEFT JOIN weekly USING (user_id, value_prop_id, week_start)
"""
