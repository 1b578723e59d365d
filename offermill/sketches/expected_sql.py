"""DuckDB reference SQL for the exact values that tests use to check sketch error bounds."""

from offermill.quality.expected_sql import COMPLETE_EVENTS, union
from offermill.sources.expected_sql import RAW_EVENTS

_NON_NULL_PRINTS = f"""
SELECT * FROM ({RAW_EVENTS})
WHERE log_name = 'prints' AND user_id IS NOT NULL AND value_prop_id IS NOT NULL
"""
_DISTINCT = {
    "users": "count(DISTINCT user_id)",
    "offers": "count(DISTINCT value_prop_id)",
    "pairs": "count(DISTINCT (user_id, value_prop_id))"
    " FILTER (user_id IS NOT NULL AND value_prop_id IS NOT NULL)",
    "events": "count(DISTINCT (user_id, value_prop_id, event_day))",
}

EXACT_CARDINALITIES = f"WITH e AS ({RAW_EVENTS})" + union(
    f"""
    SELECT '{log}' AS log_name, '{measure}' AS measure, count(*) AS row_count, {count} AS estimate
    FROM e WHERE log_name = '{log}'"""
    for log in ("prints", "taps", "pays")
    for measure, count in _DISTINCT.items()
)

EXACT_REACH = f"""
WITH shown AS (SELECT * FROM ({COMPLETE_EVENTS}) WHERE log_name = 'prints')
SELECT d.value_prop_id, d.event_day, d.print_count,
       count(DISTINCT user_id) FILTER (s.event_day = d.event_day) AS day_users,
       count(DISTINCT user_id) FILTER (s.event_day >= d.event_day - 7) AS recent_users,
       count(DISTINCT user_id) FILTER (s.event_day < d.event_day - 7) AS history_users
FROM (SELECT value_prop_id, event_day, count(*) AS print_count FROM shown GROUP BY ALL) d
JOIN shown s
  ON s.value_prop_id = d.value_prop_id AND s.event_day BETWEEN d.event_day - 21 AND d.event_day
GROUP BY 1, 2, 3
"""

EXACT_KEY_COUNTS = f"""
WITH shown AS ({_NON_NULL_PRINTS})
SELECT ['pair', 'user', 'offer'][grouping(user_id, value_prop_id) + 1] AS kind, user_id,
       value_prop_id, count(*) AS estimate, (SELECT count(*) FROM shown) AS total_prints
FROM shown GROUP BY GROUPING SETS ((user_id, value_prop_id), (user_id), (value_prop_id))
"""

EXACT_OVERLAP = f"""
WITH audiences AS (
  SELECT value_prop_id, list(DISTINCT user_id) AS users FROM ({_NON_NULL_PRINTS}) GROUP BY ALL)
SELECT a.value_prop_id AS offer_a, b.value_prop_id AS offer_b,
       len(list_distinct(a.users || b.users)) AS union_users,
       len(a.users) + len(b.users) - union_users AS shared_users
FROM audiences a JOIN audiences b ON encode(a.value_prop_id) < encode(b.value_prop_id)
"""
