"""DuckDB reference SQL that tests use to fully recompute the incremental queries' results."""

from offermill.operators.expected_sql import (
    days_before,
    measure_aggregates,
    history_events,
    pair_measures,
)
from offermill.sources.expected_sql import RAW_EVENTS

DAILY_ACTIVITY = f"""
SELECT event_day, user_id, value_prop_id, {measure_aggregates()}, max(landed_on) AS last_landed_on
FROM ({RAW_EVENTS}) WHERE event_day IS NOT NULL GROUP BY event_day, user_id, value_prop_id
"""


def _snapshot_sql(days_back: int) -> str:
    history = pair_measures(history_events(days_before(days_back)), "_3w")
    return f"SELECT * REPLACE (round(total_amount_3w, 2) AS total_amount_3w) FROM ({history})"


SNAPSHOT_CHANGES = f"""
WITH e AS ({RAW_EVENTS})
SELECT user_id, value_prop_id,
       CASE WHEN o.print_count_3w IS NULL THEN 'insert' WHEN n.print_count_3w IS NULL THEN 'delete'
            WHEN o.print_count_3w = n.print_count_3w AND o.tap_count_3w = n.tap_count_3w
             AND o.pay_count_3w = n.pay_count_3w AND o.total_amount_3w = n.total_amount_3w
            THEN 'keep' ELSE 'update' END AS action,
       n.print_count_3w, n.tap_count_3w, n.pay_count_3w, n.total_amount_3w
FROM ({_snapshot_sql(1)}) o FULL JOIN ({_snapshot_sql(0)}) n USING (user_id, value_prop_id)
"""
