"""Independent DuckDB reference SQL for testing the ingestion queries.

The ``*_EVENTS`` statements return each feed as one canonical table. The reference SQL in the other
packages builds on them.
"""


def json_field(json_expr: str, path: str) -> str:
    """Build SQL that extracts a field from a JSON string, or null if the JSON is invalid."""
    return f"CASE WHEN json_valid({json_expr}) THEN json_extract_string({json_expr}, '$.{path}') END"


def parse_log_time(time_expr: str) -> str:
    """Build SQL that parses a log date with an optional time of day, or null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    return f"CASE WHEN regexp_full_match({time_expr}, '{pattern}') THEN TRY_CAST({time_expr} AS TIMESTAMP) END"


RAW_EVENTS = f"""
SELECT *, CAST(event_day AS TIMESTAMP) AS "timestamp" FROM (
  SELECT 'prints' AS log_name, user_id, {json_field("event_data", "value_prop")} AS value_prop_id,
         day AS event_day, CAST(NULL AS DOUBLE) AS amount, event_data, landed_on FROM prints
  UNION ALL
  SELECT 'taps', user_id, {json_field("event_data", "value_prop")},
         day, NULL, event_data, landed_on FROM taps
  UNION ALL
  SELECT 'pays', user_id, value_prop,
         pay_date, CASE WHEN NOT isnan(total) THEN total END, NULL, landed_on FROM pays)
"""

FLAT_EVENTS = """
SELECT 'prints' AS log_name, user_id, value_prop_id, "timestamp", CAST(NULL AS DOUBLE) AS amount
FROM flat_prints
UNION ALL
SELECT 'taps', user_id, value_prop_id, "timestamp", NULL FROM flat_taps
UNION ALL
SELECT 'pays', user_id, value_prop_id, "timestamp", CASE WHEN NOT isnan(amount) THEN amount END
FROM flat_pays
"""

PARSED_JSON_LINES = f"""
WITH lines AS (
  SELECT 'prints' AS log_name, * FROM print_lines UNION ALL SELECT 'taps', * FROM tap_lines),
parsed AS (
  SELECT *, {json_field("raw_line", "day")} AS day_text,
         CASE WHEN json_valid(raw_line) THEN json_type(raw_line) END AS kind FROM lines)
SELECT log_name, file_id, line_no, raw_line,
       CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
            WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN day_text IS NOT NULL AND {parse_log_time("day_text")} IS NULL THEN 'bad_time'
            ELSE 'accepted' END AS outcome,
       {json_field("raw_line", "user_id")} AS user_id,
       {json_field("raw_line", "event_data.value_prop")} AS value_prop_id,
       {parse_log_time("day_text")} AS "timestamp", CAST(NULL AS DOUBLE) AS amount
FROM parsed
"""

_CSV_FIELD = '"(?:[^"]|"")*"|[^",][^,]*|'

PARSED_PAY_LINES = rf"""
WITH split AS (
  SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '(?:(?:{_CSV_FIELD}),)+') THEN
    [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
     FOR f IN regexp_extract_all(raw_line || ',', '({_CSV_FIELD}),', 1)] END AS fields
  FROM pay_lines),
headers AS (
  SELECT file_id, line_no AS header_no, coalesce(fields, []) AS names FROM split
  QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)),
cells AS (
  SELECT *, nullif(fields[list_position(names, 'pay_date')], '') AS pay_date,
         nullif(fields[list_position(names, 'total')], '') AS total,
         nullif(fields[list_position(names, 'user_id')], '') AS user_id,
         nullif(fields[list_position(names, 'value_prop')], '') AS value_prop_id
  FROM split JOIN headers USING (file_id))
SELECT 'pays' AS log_name, file_id, line_no, raw_line,
       CASE WHEN line_no = header_no THEN 'header'
            WHEN trim(raw_line, ' ') = '' THEN 'blank'
            WHEN NOT list_has_all(names, ['pay_date', 'total', 'user_id', 'value_prop'])
              THEN 'missing_column'
            WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_fields'
            WHEN pay_date IS NOT NULL AND {parse_log_time("pay_date")} IS NULL THEN 'bad_time'
            WHEN NOT regexp_full_match(total, 'NaN|-?\d+(\.\d+)?') THEN 'bad_amount'
            ELSE 'accepted' END AS outcome,
       user_id, value_prop_id, {parse_log_time("pay_date")} AS "timestamp",
       TRY_CAST(nullif(total, 'NaN') AS DOUBLE) AS amount
FROM cells
"""

PARSED_LINES = (
    f"SELECT * FROM ({PARSED_JSON_LINES}) UNION ALL SELECT * FROM ({PARSED_PAY_LINES})"
)

LINE_EVENTS = f"""
SELECT log_name, file_id, line_no, user_id, value_prop_id, "timestamp", amount
FROM ({PARSED_LINES}) WHERE outcome = 'accepted'
"""

ACCEPTED_JSON_LINES = f"""
SELECT log_name, file_id, line_no, user_id, value_prop_id, "timestamp"
FROM ({PARSED_JSON_LINES}) WHERE outcome = 'accepted'
"""

ACCEPTED_PAY_LINES = f"""
SELECT file_id, line_no, user_id, value_prop_id, "timestamp", amount
FROM ({PARSED_PAY_LINES}) WHERE outcome = 'accepted'
"""

LOAD_REPORT = f"""
SELECT log_name, file_id, outcome, count(*) AS line_count, min(line_no) AS first_line_no,
       CAST(sum(strlen(raw_line)) AS BIGINT) AS byte_count
FROM ({PARSED_LINES}) GROUP BY ALL
"""

NORMALIZED_EVENTS = f"""
SELECT log_name, user_id, value_prop_id, "timestamp", amount FROM ({RAW_EVENTS})
"""

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS log_name, count(*) AS row_count FROM {name}"
    for name in ("prints", "taps", "pays")
)
