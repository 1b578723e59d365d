"""Independent DuckDB SQL reference implementations for testing the operator queries."""

from offermill.sources.expected_sql import FLAT_EVENTS, RAW_EVENTS

LATEST_PRINT = """(SELECT max("timestamp") FROM e WHERE log_name = 'prints')"""
PAIR_JOIN_CONDITION = "h.user_id = p.user_id AND h.value_prop_id = p.value_prop_id"


def days_before(days: int, end: str = LATEST_PRINT) -> str:
    """Return SQL for the timestamp ``days`` before ``end``."""
    return f"({end} - INTERVAL {days} DAY)"


def recent_prints(end: str = LATEST_PRINT) -> str:
    """Return SQL that selects the recent prints from the events table ``e``."""
    return f"""
    SELECT user_id, value_prop_id, "timestamp" FROM e
    WHERE log_name = 'prints' AND "timestamp" BETWEEN {days_before(7, end)} AND {end}"""


def history_events(end: str = LATEST_PRINT, lookback: int = 21) -> str:
    """Return SQL that filters the events table ``e`` to the history window."""
    return f"""
    SELECT * FROM e
    WHERE "timestamp" >= {days_before(lookback, end)} AND "timestamp" < {days_before(7, end)}"""


def measure_aggregates(suffix: str = "") -> str:
    """Return SQL aggregates for prints, taps, pays and amount paid."""
    return f"""
    count(*) FILTER (log_name = 'prints') AS print_count{suffix},
    count(*) FILTER (log_name = 'taps') AS tap_count{suffix},
    count(*) FILTER (log_name = 'pays') AS pay_count{suffix},
    coalesce(sum(amount), 0) AS total_amount{suffix}"""


def click_label(equality_op: str = "IS NOT DISTINCT FROM") -> str:
    """Return SQL for the click label of the print ``p``."""
    return f"""CAST(EXISTS (
    SELECT 1 FROM e t WHERE t.log_name = 'taps' AND t.user_id {equality_op} p.user_id
      AND t.value_prop_id {equality_op} p.value_prop_id
      AND t."timestamp" {equality_op} p."timestamp") AS INT)"""


def zero_filled_measures(suffix: str = "") -> str:
    """Return SQL that coalesces the `measure_aggregates` columns to 0 after an outer join."""
    names = ("print_count", "tap_count", "pay_count", "total_amount")
    return ", ".join(f"coalesce({name}{suffix}, 0) AS {name}{suffix}" for name in names)


def pair_measures(events_sql: str, suffix: str) -> str:
    """Return SQL for the four measures of each non-null user-offer pair in ``events_sql``."""
    return f"""
    SELECT user_id, value_prop_id, {measure_aggregates(suffix)} FROM ({events_sql})
    WHERE user_id IS NOT NULL AND value_prop_id IS NOT NULL GROUP BY user_id, value_prop_id"""


PAYMENTS_IN_PERIOD = f"""
SELECT p.user_id, p.value_prop_id, p."timestamp", coalesce(h.n, 0) AS pay_count,
       coalesce(h.paid, 0) AS amount_sum, coalesce(h.typical, 0) AS amount_mean
FROM flat_prints p LEFT JOIN (
  SELECT user_id, value_prop_id, count(*) AS n, sum(amount) AS paid, avg(amount) AS typical
  FROM ({FLAT_EVENTS})
  WHERE log_name = 'pays' AND "timestamp" >= '2024-03-01' AND "timestamp" < '2024-03-29 12:00:00'
  GROUP BY ALL) h ON {PAIR_JOIN_CONDITION}
"""

SUPPLIER_HISTORY = """
WITH aged AS (SELECT *, (SELECT max(l_shipdate) FROM lineitem) AS latest FROM lineitem),
history AS (
  SELECT l_suppkey, l_returnflag, count(*) AS n,
         sum(l_extendedprice) FILTER (NOT isnan(l_extendedprice)) AS price,
         avg(l_quantity) FILTER (NOT isnan(l_quantity)) AS quantity
  FROM aged
  WHERE l_shipdate >= latest - INTERVAL 1095 DAY AND l_shipdate < latest - INTERVAL 365 DAY
  GROUP BY ALL)
SELECT l_orderkey, l_linenumber, l_suppkey, l_returnflag, l_shipdate,
       coalesce(n, 0) AS history_count, coalesce(price, 0) AS price_sum,
       coalesce(quantity, 0) AS quantity_mean
FROM aged LEFT JOIN history USING (l_suppkey, l_returnflag)
WHERE l_shipdate >= latest - INTERVAL 365 DAY
"""

USER_AND_OFFER_HISTORY = f"""
WITH e AS ({RAW_EVENTS}),
u AS (SELECT user_id, {measure_aggregates()} FROM ({history_events()}) GROUP BY user_id),
o AS (SELECT value_prop_id, {measure_aggregates()} FROM ({history_events()}) GROUP BY value_prop_id)
SELECT user_id, value_prop_id, "timestamp",
       coalesce(u.print_count, 0) AS user_prints, coalesce(u.tap_count, 0) AS user_taps,
       coalesce(u.pay_count, 0) AS user_pays, coalesce(u.total_amount, 0) AS user_amount,
       coalesce(o.print_count, 0) AS offer_prints, coalesce(o.tap_count, 0) AS offer_taps,
       coalesce(o.pay_count, 0) AS offer_pays, coalesce(o.total_amount, 0) AS offer_amount
FROM ({recent_prints()}) LEFT JOIN u USING (user_id) LEFT JOIN o USING (value_prop_id)
"""

MULTI_WINDOW_HISTORY = f"""
WITH e AS ({RAW_EVENTS})
SELECT user_id, value_prop_id, "timestamp",
       {zero_filled_measures("_7d")}, {zero_filled_measures("_14d")}, {zero_filled_measures("_21d")}
FROM ({recent_prints()})
LEFT JOIN ({pair_measures(history_events(lookback=14), "_7d")}) USING (user_id, value_prop_id)
LEFT JOIN ({pair_measures(history_events(lookback=21), "_14d")}) USING (user_id, value_prop_id)
LEFT JOIN ({pair_measures(history_events(lookback=28), "_21d")}) USING (user_id, value_prop_id)
"""

ROLLING_HISTORY = f"""
WITH e AS ({RAW_EVENTS}),
shown AS (
  SELECT user_id, value_prop_id, "timestamp" FROM e
  WHERE log_name = 'prints' AND "timestamp" IS NOT NULL),
history AS (
  SELECT p.user_id, p.value_prop_id, p."timestamp", {measure_aggregates("_21d")}
  FROM (SELECT DISTINCT * FROM shown) p JOIN e h ON {PAIR_JOIN_CONDITION}
   AND h."timestamp" >= p."timestamp" - INTERVAL 21 DAY AND h."timestamp" < p."timestamp"
  GROUP BY 1, 2, 3)
SELECT user_id, value_prop_id, "timestamp", {click_label()} AS clicked, {zero_filled_measures("_21d")}
FROM shown p LEFT JOIN history USING (user_id, value_prop_id, "timestamp")
"""

DELAYED_CLICK_LABELS = """
SELECT user_id, value_prop_id, "timestamp", CAST(tap_time IS NOT NULL AS INT) AS clicked,
       epoch_us(tap_time) - epoch_us("timestamp") AS delay_micros
FROM (
  SELECT p.*, (
    SELECT min(t."timestamp") FROM flat_taps t
    WHERE t.user_id IS NOT DISTINCT FROM p.user_id
      AND t.value_prop_id IS NOT DISTINCT FROM p.value_prop_id
      AND t."timestamp" BETWEEN p."timestamp" AND p."timestamp" + INTERVAL 30 MINUTE) AS tap_time
  FROM flat_prints p)
"""
