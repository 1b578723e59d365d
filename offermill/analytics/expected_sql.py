"""Independent DuckDB reference queries that give tests the expected offer report results."""

from offermill.operators.expected_sql import (
    LATEST_PRINT,
    PAIR_JOIN_CONDITION,
    days_before,
    measure_aggregates,
    history_events,
    pair_measures,
    click_label,
)
from offermill.plans.expected_sql import RAW_DATASET
from offermill.quality.expected_sql import COMPLETE_EVENTS, feature_values
from offermill.sources.expected_sql import FLAT_EVENTS, RAW_EVENTS

WEEKLY_FUNNEL = f"""
WITH e AS ({RAW_EVENTS}),
dated AS (
  SELECT *, CAST(date_trunc('week', event_day) AS DATE) AS week_start,
         log_name = 'prints' AND {click_label()} = 1 AS is_click
  FROM e p WHERE event_day IS NOT NULL)
SELECT ['offer_week', 'offer', 'week', 'all'][grouping(value_prop_id, week_start) + 1] AS level,
       value_prop_id, week_start, {measure_aggregates()}, count(*) FILTER (is_click) AS clicked_prints,
       clicked_prints / nullif(print_count, 0) AS click_rate,
       count(DISTINCT user_id) FILTER (log_name = 'prints') AS users_shown,
       count(DISTINCT user_id) FILTER (log_name = 'pays') AS users_paying
FROM dated GROUP BY CUBE (value_prop_id, week_start) HAVING count(*) > 0
"""

EXPOSURE_CURVES = f"""
WITH e AS ({COMPLETE_EVENTS}),
shown AS (
  SELECT DISTINCT user_id, value_prop_id, event_day, {click_label()} AS clicked
  FROM e p WHERE log_name = 'prints')
SELECT value_prop_id, exposure_no, clicked_before, count(*) AS exposures,
       count(*) FILTER (clicked = 1) AS clicked_exposures, avg(clicked) AS click_rate
FROM (
  SELECT *, CAST(row_number() OVER w AS INT) AS exposure_no,
         sum(clicked) OVER w > clicked AS clicked_before
  FROM shown WINDOW w AS (PARTITION BY user_id, value_prop_id ORDER BY event_day))
GROUP BY ALL
"""


def _last_touch_sql(table_name: str) -> str:
    return f"""(
    SELECT max(h."timestamp") FROM {table_name} h WHERE {PAIR_JOIN_CONDITION}
      AND h."timestamp" BETWEEN p."timestamp" - INTERVAL 7 DAY AND p."timestamp")"""


ATTRIBUTED_PAYS = f"""
SELECT user_id, value_prop_id, "timestamp", amount,
       CASE WHEN tapped IS NOT NULL THEN 'tap' WHEN shown IS NOT NULL THEN 'print' ELSE 'none' END
         AS source,
       coalesce(tapped, shown) AS touch_time,
       epoch_us("timestamp") - epoch_us(coalesce(tapped, shown)) AS lag_micros
FROM (
  SELECT *, {_last_touch_sql("flat_taps")} AS tapped, {_last_touch_sql("flat_prints")} AS shown
  FROM ({FLAT_EVENTS}) p WHERE log_name = 'pays')
"""

HISTORY_RANKING = f"""
WITH e AS ({RAW_EVENTS})
SELECT user_id,
       CAST(row_number() OVER (
         PARTITION BY user_id
         ORDER BY pay_count_3w DESC, tap_count_3w DESC, print_count_3w, encode(value_prop_id))
         AS INT) AS offer_rank,
       value_prop_id, print_count_3w, tap_count_3w, pay_count_3w
FROM ({pair_measures(history_events(), "_3w")}) QUALIFY offer_rank <= 3
"""

HISTORY_RANKING_QUALITY = f"""
WITH e AS ({RAW_EVENTS}),
relevant AS (
  SELECT DISTINCT user_id, value_prop_id FROM e
  WHERE log_name = 'taps' AND user_id IS NOT NULL AND value_prop_id IS NOT NULL
    AND "timestamp" BETWEEN {days_before(7)} AND {LATEST_PRINT}),
users AS (
  SELECT cutoff, user_id, count(*) AS wanted, count(*) FILTER (offer_rank <= cutoff) AS hits,
         coalesce(max(1 / offer_rank) FILTER (offer_rank <= cutoff), 0) AS reciprocal,
         coalesce(sum(1 / log2(offer_rank + 1)) FILTER (offer_rank <= cutoff), 0) AS gain
  FROM (SELECT *, unnest([1, 2, 3]) AS cutoff FROM relevant)
  LEFT JOIN ({HISTORY_RANKING}) USING (user_id, value_prop_id) GROUP BY cutoff, user_id)
SELECT cutoff, count(user_id) AS user_count, avg(CAST(hits > 0 AS INT)) AS hit_rate,
       avg(hits / wanted) AS recall, avg(reciprocal) AS mrr,
       avg(gain / list_sum([1 / log2(place + 2) FOR place IN range(least(cutoff, wanted))])) AS ndcg
FROM (SELECT unnest([1, 2, 3]) AS cutoff) LEFT JOIN users USING (cutoff) GROUP BY cutoff
"""

CLICK_SIGNAL = f"""
WITH d AS ({RAW_DATASET}),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY feature ORDER BY v)
            + (count(*) OVER (PARTITION BY feature, v) - 1) / 2 AS mid_rank
  FROM (SELECT feature, round(v, 2) AS v, clicked FROM ({feature_values("d")})))
SELECT feature, avg(v) FILTER (clicked = 1) AS mean_clicked,
       avg(v) FILTER (clicked = 0) AS mean_unclicked,
       if(isnan(corr(v, clicked)), NULL, corr(v, clicked)) AS correlation,
       (avg(mid_rank) FILTER (clicked = 1) - (sum(clicked) + 1) / 2) / nullif(sum(1 - clicked), 0)
         AS auc
FROM (
  SELECT unnest(['print_count_3w', 'tap_count_3w', 'pay_count_3w', 'total_amount_3w']) AS feature)
LEFT JOIN ranked USING (feature) GROUP BY feature
"""

TAP_LINKS = f"""
SELECT DISTINCT user_id, value_prop_id FROM ({RAW_EVENTS})
WHERE log_name = 'taps' AND user_id IS NOT NULL AND value_prop_id IS NOT NULL
"""

COTAP_AFFINITY = f"""
WITH links AS (SELECT *, count(*) OVER (PARTITION BY value_prop_id) AS users FROM ({TAP_LINKS}))
SELECT *, shared_users / (users_a + users_b - shared_users) AS jaccard,
       shared_users * (SELECT count(DISTINCT user_id) FROM links) / (users_a * users_b) AS lift
FROM (
  SELECT a.value_prop_id AS offer_a, b.value_prop_id AS offer_b, a.users AS users_a,
         b.users AS users_b, count(*) AS shared_users
  FROM links a JOIN links b
    ON a.user_id = b.user_id AND encode(a.value_prop_id) < encode(b.value_prop_id)
  GROUP BY ALL)
"""
