"""Reference SQL (DuckDB dialect) for the position topic jobs."""

DECODE_CTES = """WITH
raw AS (
  SELECT topic, kafka_partition, kafka_offset, broker_ts AT TIME ZONE 'UTC' AS broker_ts,
         CAST(msg_key AS VARCHAR) AS vehicle_id, msg_key IS NULL AS no_key,
         decode(msg_value) AS v
  FROM ping_messages
),
parsed AS (
  SELECT *, CASE WHEN json_valid(v) THEN v END AS j FROM raw
),
objects AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM parsed
),
decoded AS (
  SELECT topic, kafka_partition, kafka_offset, broker_ts, vehicle_id, no_key, is_object,
    CASE WHEN is_object AND json_type(j, '$.Lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(j, '$.Lat') AS DOUBLE) END AS lat,
    CASE WHEN is_object AND json_type(j, '$.Lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(j, '$.Lon') AS DOUBLE) END AS lon,
    CASE WHEN is_object AND json_type(j, '$.Time') = 'VARCHAR'
         THEN try_strptime(json_extract_string(j, '$.Time'), '%Y-%m-%d %H:%M:%S') END AS event_ts
  FROM objects
)
"""

DECODED_POSITIONS_SQL = DECODE_CTES + """
SELECT topic, kafka_partition, kafka_offset, broker_ts, vehicle_id, lat, lon, event_ts FROM decoded
"""

MALFORMED_PINGS_SQL = DECODE_CTES + """
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN no_key THEN 'no_key' WHEN NOT is_object THEN 'not_json'
            WHEN event_ts IS NULL THEN 'no_time' ELSE 'no_position' END AS reason
FROM decoded
WHERE no_key OR NOT is_object OR event_ts IS NULL OR lat IS NULL OR lon IS NULL
"""

RELANDED_MESSAGES_SQL = """
SELECT topic, kafka_partition, kafka_offset, count(*) AS copies
FROM ping_messages GROUP BY ALL HAVING count(*) > 1
"""

PING_ARRIVAL_LAG_SQL = DECODE_CTES + """
, lagged AS (
  SELECT topic, (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 + 3600 AS lag_s
  FROM decoded WHERE event_ts IS NOT NULL
)
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE lag_s > 60) AS late_60,
       count(*) FILTER (WHERE lag_s < 0) AS ahead, max(lag_s) AS max_lag_s
FROM lagged GROUP BY topic
"""

COUNT_BY_KEY_SQL = """
SELECT CAST(msg_key AS VARCHAR) AS vehicle_id, count(*) AS messages FROM ping_messages GROUP BY 1
"""

TOP_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, vehicle_id ASC NULLS FIRST) AS INTEGER) AS rank,
       vehicle_id, messages
FROM (SELECT CAST(msg_key AS VARCHAR) AS vehicle_id, count(*) AS messages FROM ping_messages GROUP BY 1)
QUALIFY rank <= 5
"""

WORD_COUNTS_SQL = """
SELECT token, count(*) AS occurrences
FROM (SELECT unnest(string_split(decode(msg_value), ' ')) AS token FROM ping_messages)
GROUP BY token
"""
