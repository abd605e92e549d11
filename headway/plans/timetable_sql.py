"""Reference SQL (DuckDB dialect) for the timetable import jobs.

Each constant states, over views named after the landed tables, what one
job returns; the tests compare the jobs with them.
"""

_ENVELOPE = '{"result":[{"values":[{"key":"VARCHAR","value":"VARCHAR"}]}]}'


def _latest(table: str, request: str) -> str:
    return f"""
{table}_latest AS (
  SELECT {request}, json_transform(body, '{_ENVELOPE}') AS env
  FROM {table}
  WHERE http_status = 200 AND try(json_type(body, '$.result')) = 'ARRAY'
  QUALIFY row_number() OVER (PARTITION BY {request} ORDER BY fetched_at DESC, response_id DESC) = 1
)"""


def _value(key: str) -> str:
    return f"list_filter(r.\"values\", lambda p: p.key = '{key}')[-1].value"


IMPORT_CTES = f"""WITH
{_latest('stop_responses', 'page')},
{_latest('line_responses', 'stop_group, stop_post')},
{_latest('departure_responses', 'stop_group, stop_post, line_label')},
catalogue AS (
  SELECT {_value('zespol')} AS stop_group, {_value('slupek')} AS stop_post,
         {_value('nazwa_zespolu')} AS stop_name, {_value('szer_geo')} AS stop_lat_text,
         {_value('dlug_geo')} AS stop_lon_text, {_value('kierunek')} AS direction
  FROM (SELECT unnest(env.result) AS r FROM stop_responses_latest)
),
stop_lines AS (
  SELECT stop_group, stop_post, {_value('linia')} AS line_label
  FROM (SELECT stop_group, stop_post, unnest(env.result) AS r FROM line_responses_latest)
),
departures AS (
  SELECT stop_group, stop_post, line_label, {_value('brygada')} AS brigade, {_value('czas')} AS clock
  FROM (SELECT stop_group, stop_post, line_label, unnest(env.result) AS r FROM departure_responses_latest)
),
stops_with_lines AS (
  SELECT coalesce(c.stop_group, l.stop_group) AS stop_group, coalesce(c.stop_post, l.stop_post) AS stop_post,
         c.stop_name, c.stop_lat_text, c.stop_lon_text, c.direction, l.line_label
  FROM catalogue c FULL OUTER JOIN stop_lines l ON c.stop_group = l.stop_group AND c.stop_post = l.stop_post
),
joined AS (
  SELECT coalesce(s.stop_group, d.stop_group) AS stop_group, coalesce(s.stop_post, d.stop_post) AS stop_post,
         coalesce(s.line_label, d.line_label) AS line_label, s.stop_name, s.stop_lat_text, s.stop_lon_text,
         s.direction, d.brigade, d.clock
  FROM stops_with_lines s FULL OUTER JOIN departures d
    ON s.stop_group = d.stop_group AND s.stop_post = d.stop_post AND s.line_label = d.line_label
),
typed AS (
  SELECT *,
    coalesce(regexp_matches(line_label, '^[0-9]'), false) AS label_ok,
    (stop_lat_text IS NOT NULL AND stop_lat_text <> 'null' AND stop_lon_text IS NOT NULL
     AND stop_lon_text <> 'null') AS coords_ok,
    CASE WHEN regexp_full_match(line_label, '[0-9]+') THEN TRY_CAST(line_label AS BIGINT) END AS line,
    TRY_CAST(stop_lat_text AS DOUBLE) AS stop_lat,
    TRY_CAST(stop_lon_text AS DOUBLE) AS stop_lon,
    line_label || '/' || brigade AS vehicle_id,
    stop_group || '/' || stop_post AS stop_id
  FROM joined
),
checked AS (
  SELECT *, (line IS NOT NULL AND stop_name IS NOT NULL AND stop_lat IS NOT NULL AND stop_lon IS NOT NULL
             AND clock IS NOT NULL AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL) AS complete,
         CASE WHEN line >= 100 THEN 'bus' ELSE 'tram' END AS mode
  FROM typed
),
timetable AS (
  SELECT line, stop_name, stop_lat, stop_lon, clock, vehicle_id, stop_id, mode
  FROM checked WHERE label_ok AND coords_ok AND complete
),
clocked AS (
  SELECT *, CASE WHEN regexp_full_match(clock, '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN
      TRY_CAST(split_part(clock, ':', 1) AS BIGINT) * 3600 + CAST(split_part(clock, ':', 2) AS BIGINT) * 60
      + CAST(split_part(clock, ':', 3) AS BIGINT) END AS secs
  FROM timetable
),
calls AS (
  SELECT line, stop_name, stop_lat, stop_lon, vehicle_id, stop_id, mode, d AS service_date,
         CAST(d AS TIMESTAMP) + to_seconds(secs) AS planned_ts
  FROM clocked, (SELECT unnest([DATE '2026-02-27', DATE '2026-02-28']) AS d)
  WHERE secs IS NOT NULL
)
"""

STOP_CATALOGUE_SQL = IMPORT_CTES + "SELECT * FROM catalogue"
LINES_PER_STOP_SQL = IMPORT_CTES + "SELECT * FROM stop_lines"
DEPARTURES_PER_LINE_SQL = IMPORT_CTES + "SELECT * FROM departures"
STOPS_WITH_LINES_SQL = IMPORT_CTES + "SELECT * FROM stops_with_lines"
STOP_LINE_DEPARTURES_SQL = IMPORT_CTES + "SELECT * FROM joined"
BUILD_TIMETABLE_SQL = IMPORT_CTES + "SELECT * FROM timetable"
ANCHORED_CALLS_SQL = IMPORT_CTES + "SELECT * FROM calls"

TIMETABLE_REJECTS_SQL = IMPORT_CTES + """
SELECT stop_group, stop_post, line_label, stop_name, brigade, clock,
       CASE WHEN NOT label_ok THEN 'line_label' WHEN NOT coords_ok THEN 'coordinates' ELSE 'incomplete' END AS reason
FROM checked WHERE NOT (label_ok AND coords_ok AND complete)
"""

IMPORT_STAGE_COUNTS_SQL = IMPORT_CTES + """
SELECT 'catalogue' AS stage, (SELECT count(*) FROM catalogue) AS row_count
UNION ALL SELECT 'stop_lines', (SELECT count(*) FROM stop_lines)
UNION ALL SELECT 'departures', (SELECT count(*) FROM departures)
UNION ALL SELECT 'joined', (SELECT count(*) FROM joined)
UNION ALL SELECT 'filtered', (SELECT count(*) FROM checked WHERE label_ok AND coords_ok)
UNION ALL SELECT 'timetable', (SELECT count(*) FROM timetable)
UNION ALL SELECT 'tram', (SELECT count(*) FROM timetable WHERE mode = 'tram')
UNION ALL SELECT 'bus', (SELECT count(*) FROM timetable WHERE mode = 'bus')
"""


def _rejected(table: str, request: str, on: str) -> str:
    return f"""
SELECT '{table}' AS source, b.response_id, b.http_status,
       CASE WHEN b.http_status <> 200 THEN 'status'
            WHEN NOT json_valid(b.body) THEN 'not_json' ELSE 'no_result_list' END AS reason,
       coalesce(u.last_usable > b.fetched_at, false) AS retried
FROM {table} b
LEFT JOIN (SELECT {request}, max(fetched_at) AS last_usable FROM {table}
           WHERE http_status = 200 AND try(json_type(body, '$.result')) = 'ARRAY' GROUP BY ALL) u ON {on}
WHERE NOT (b.http_status = 200 AND coalesce(try(json_type(b.body, '$.result')) = 'ARRAY', false))"""


BAD_RESPONSES_SQL = (
    _rejected("stop_responses", "page", "u.page = b.page") + "\nUNION ALL"
    + _rejected("line_responses", "stop_group, stop_post",
                "u.stop_group = b.stop_group AND u.stop_post = b.stop_post") + "\nUNION ALL"
    + _rejected("departure_responses", "stop_group, stop_post, line_label",
                "u.stop_group = b.stop_group AND u.stop_post = b.stop_post AND u.line_label = b.line_label")
)

CONFLICTING_STOP_VERSIONS_SQL = IMPORT_CTES + """
SELECT stop_group, stop_post, count(*) AS versions, count(DISTINCT stop_name) AS names,
       count(DISTINCT (coalesce(stop_lat_text, '<null>'), coalesce(stop_lon_text, '<null>'))) AS positions
FROM catalogue GROUP BY stop_group, stop_post HAVING count(*) > 1
"""

TIMETABLE_SUMMARY_SQL = IMPORT_CTES + """
SELECT mode, count(*) AS calls, count(DISTINCT line) AS lines, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT stop_id) AS stops, count(DISTINCT stop_name) AS stop_names,
       arg_min(clock, (secs, clock)) FILTER (WHERE secs IS NOT NULL) AS first_clock,
       arg_min(clock, (-secs, clock)) FILTER (WHERE secs IS NOT NULL) AS last_clock
FROM clocked GROUP BY mode
"""

STOPS_NAMED_SQL = IMPORT_CTES + "SELECT * FROM catalogue WHERE stop_name = 'Pętla Źródlana'"

STOP_LINES_MATCHING_SQL = IMPORT_CTES + """
SELECT * FROM stops_with_lines WHERE contains(stop_group, '1001') AND contains(stop_post, '01')
"""


def _outstanding(table: str, request: str, needed: str) -> str:
    columns = ", ".join(c if c in request.split(", ") else f"NULL AS {c}"
                        for c in ("page", "stop_group", "stop_post", "line_label"))
    filled = " AND ".join(f"{c} IS NOT NULL" for c in request.split(", "))
    return f"""
SELECT '{table}' AS source, {columns}, coalesce(attempts, 0)::BIGINT AS attempts
FROM (SELECT {request} FROM {needed} UNION SELECT {request} FROM {table}) LEFT JOIN
     (SELECT {request}, count(*) AS attempts,
             bool_or(http_status = 200 AND coalesce(try(json_type(body, '$.result')) = 'ARRAY', false)) AS usable
      FROM {table} GROUP BY ALL) USING ({request})
WHERE {filled} AND NOT coalesce(usable, false)"""


OUTSTANDING_REQUESTS_SQL = IMPORT_CTES + " UNION ALL ".join([
    _outstanding("stop_responses", "page", "stop_responses"),
    _outstanding("line_responses", "stop_group, stop_post", "catalogue"),
    _outstanding("departure_responses", "stop_group, stop_post, line_label", "stop_lines")])
