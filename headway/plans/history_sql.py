"""Reference SQL (DuckDB dialect) for the delay history reports."""

HISTORY_CTES = """WITH
docs AS (
  SELECT doc_id, collection_name, CASE WHEN json_valid(doc) THEN doc END AS j FROM delay_docs
),
records AS (
  SELECT doc_id, collection_name,
    CASE WHEN json_type(j, '$.vVehicleID') = 'VARCHAR' THEN json_extract_string(j, '$.vVehicleID') END AS vehicle_id,
    CASE WHEN json_type(j, '$.busStopName') = 'VARCHAR' THEN json_extract_string(j, '$.busStopName') END AS stop_name,
    CASE WHEN json_type(j, '$.busStopID') = 'VARCHAR' THEN json_extract_string(j, '$.busStopID') END AS stop_id,
    CASE WHEN json_type(j, '$.line') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.line') AS BIGINT) END AS line,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN coalesce(
        try_strptime(json_extract_string(j, '$.timestamp'), '%Y-%m-%dT%H:%M:%S.%gZ'),
        try_strptime(json_extract_string(j, '$.timestamp'), '%Y-%m-%dT%H:%M:%SZ')) END AS event_ts,
    CASE WHEN json_type(j, '$.delay') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.delay') AS DOUBLE) END AS delay_s
  FROM docs
),
history AS (
  SELECT collection_name, vehicle_id, stop_name, stop_id, line, event_ts, min(delay_s) AS delay_s, count(*) AS docs
  FROM records GROUP BY ALL
),
plausible AS (
  SELECT CASE WHEN collection_name = 'tram' THEN 'tram' ELSE 'bus' END AS mode,
         vehicle_id, stop_name, stop_id, line, event_ts, delay_s
  FROM history
  WHERE delay_s < 10000 AND ((collection_name = 'tram' AND line < 100) OR (collection_name = 'bus' AND line >= 100))
),
hourly AS (
  SELECT *, CAST(hour(event_ts) AS INTEGER) AS hour FROM plausible
)
"""

DELAY_RECORDS_SQL = HISTORY_CTES + "SELECT * FROM records"
MERGE_DELAY_HISTORY_SQL = HISTORY_CTES + "SELECT * FROM history"
PLAUSIBLE_DELAYS_SQL = HISTORY_CTES + "SELECT * FROM plausible"

DELAYS_ON_LINE_SQL = HISTORY_CTES + """
SELECT vehicle_id, stop_name, stop_id, line, delay_s FROM history WHERE collection_name = 'tram' AND line = 33
"""

WORST_DELAYS_ON_LINE_SQL = HISTORY_CTES + """
SELECT CAST(row_number() OVER (ORDER BY delay_s DESC NULLS LAST, vehicle_id ASC NULLS FIRST,
                                 stop_name ASC NULLS FIRST, stop_id ASC NULLS FIRST) AS INTEGER) AS rank,
       vehicle_id, stop_name, stop_id, line, delay_s
FROM history WHERE collection_name = 'tram' AND line = 33
QUALIFY rank <= 10
"""

_VISITS = """
, visits AS (
  SELECT mode, vehicle_id, stop_name, stop_id, line, min(delay_s) AS delay_s FROM plausible GROUP BY ALL
)
"""

AVG_DELAY_BY_STOP_SQL = HISTORY_CTES + _VISITS + """
SELECT mode, stop_name, avg(delay_s) AS avg_delay_s, count(*) AS visits FROM visits GROUP BY ALL
"""

MOST_PUNCTUAL_STOPS_SQL = HISTORY_CTES + _VISITS + """
, by_stop AS (SELECT mode, stop_name, avg(delay_s) AS avg_delay_s FROM visits GROUP BY ALL)
SELECT mode, CAST(row_number() OVER (PARTITION BY mode ORDER BY avg_delay_s, stop_name NULLS FIRST) AS INTEGER) AS rank,
       stop_name, avg_delay_s
FROM by_stop QUALIFY rank <= 10
"""

RANK_LINES_SQL = HISTORY_CTES + """
SELECT mode, line, avg_delay_s, records,
       CAST(row_number() OVER (PARTITION BY mode ORDER BY avg_delay_s DESC, line) AS INTEGER) AS rank
FROM (SELECT mode, line, avg(delay_s) AS avg_delay_s, count(*) AS records FROM plausible GROUP BY mode, line)
"""

AVG_DELAY_BY_INSTANT_SQL = HISTORY_CTES + """
SELECT mode, event_ts, avg(delay_s) AS avg_delay_s, count(*) AS records FROM plausible
WHERE event_ts IS NOT NULL GROUP BY ALL ORDER BY mode, event_ts
"""

DELAYS_WITH_HOUR_SQL = HISTORY_CTES + "SELECT * FROM hourly"

AVG_DELAY_BY_HOUR_SQL = HISTORY_CTES + """
SELECT mode, hour, avg(delay_s) AS avg_delay_s FROM (
  SELECT mode, vehicle_id, stop_name, stop_id, line, hour, min(delay_s) AS delay_s
  FROM hourly WHERE hour IS NOT NULL GROUP BY ALL)
GROUP BY ALL ORDER BY mode, hour
"""

LINE_HOUR_PUNCTUALITY_SQL = HISTORY_CTES + """
SELECT mode, line, hour, avg(delay_s) AS avg_delay_s, count(*) AS visits FROM (
  SELECT mode, vehicle_id, stop_name, stop_id, line, hour, min(delay_s) AS delay_s
  FROM hourly WHERE hour IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

AVG_OF_INSTANT_MINIMA_SQL = HISTORY_CTES + """
SELECT mode, CAST(NULL AS VARCHAR) AS stop_name, avg(delay_s) AS avg_delay_s FROM (
  SELECT mode, event_ts, min(delay_s) AS delay_s FROM plausible WHERE event_ts IS NOT NULL GROUP BY ALL)
GROUP BY mode
"""

AVG_DELAY_BY_STOP_POST_SQL = HISTORY_CTES + _VISITS + """
SELECT mode, stop_id, avg(delay_s) AS avg_delay_s, count(*) AS visits FROM visits GROUP BY ALL
"""

DELAYS_BY_STOP_AND_LINE_SQL = HISTORY_CTES + _VISITS + """
SELECT mode, stop_name, line, avg(delay_s) AS avg_delay_s, count(*) AS visits FROM visits GROUP BY ALL
"""

DAILY_DELAY_TREND_SQL = HISTORY_CTES + """
SELECT mode, CAST(event_ts AS DATE) AS day, count(*) AS records, avg(delay_s) AS avg_delay_s,
       count(DISTINCT vehicle_id) AS vehicles
FROM plausible WHERE event_ts IS NOT NULL GROUP BY ALL
"""

OUTLIER_DELAYS_BY_LINE_SQL = HISTORY_CTES + """
SELECT collection_name, line, count(*) AS records, max(delay_s) AS max_delay_s FROM history
WHERE delay_s >= 10000 GROUP BY ALL
"""

STRICT_BOUND_BUS_REPORTS_SQL = HISTORY_CTES.replace(
    "FROM delay_docs", "FROM (SELECT * FROM delay_docs UNION ALL BY NAME SELECT * FROM older_delay_docs)") + """
, buses AS (SELECT *, hour(event_ts) AS hour FROM history
            WHERE collection_name = 'bus' AND line > 100 AND delay_s < 10000),
by_stop AS (SELECT stop_name, avg(delay_s) AS avg_delay_s FROM (
  SELECT vehicle_id, stop_name, stop_id, line, min(delay_s) AS delay_s FROM buses GROUP BY ALL) GROUP BY ALL),
by_hour AS (SELECT hour, avg(delay_s) AS avg_delay_s FROM (
  SELECT vehicle_id, stop_name, stop_id, line, hour, min(delay_s) AS delay_s
  FROM buses WHERE hour IS NOT NULL GROUP BY ALL) GROUP BY ALL)
SELECT 'stop' AS report, row_number() OVER (ORDER BY avg_delay_s, stop_name NULLS FIRST) AS rank,
       stop_name, NULL AS hour, avg_delay_s FROM by_stop QUALIFY rank <= 10
UNION ALL
SELECT 'hour', row_number() OVER (ORDER BY hour), NULL, hour, avg_delay_s FROM by_hour
"""
