"""Reference SQL (DuckDB dialect) for the delay job and the reports computed from the feed."""

from headway.plans.history_sql import HISTORY_CTES
from headway.plans.position_sql import DECODE_CTES
from headway.plans.timetable_sql import IMPORT_CTES

FEED_CTES = IMPORT_CTES + "," + DECODE_CTES.replace("WITH", "", 1) + """,
pings AS (
  SELECT topic AS mode, vehicle_id, lat, lon, event_ts FROM decoded
  WHERE vehicle_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_ts IS NOT NULL
),
matches AS (
  SELECT p.mode, p.vehicle_id, c.stop_name, c.stop_id, c.line, p.event_ts, c.planned_ts,
         abs(epoch(p.event_ts) - epoch(c.planned_ts))::BIGINT AS deviation_s
  FROM pings p JOIN calls c
    ON p.mode = c.mode AND p.vehicle_id = c.vehicle_id
   AND abs(c.stop_lat - p.lat) < 0.00005 AND abs(c.stop_lon - p.lon) < 0.00005
),
delays AS (
  SELECT mode, vehicle_id, stop_name, stop_id, line, date_trunc('second', event_ts) AS event_ts,
         min(deviation_s) AS delay_s
  FROM matches GROUP BY ALL
)
"""

STOP_PROXIMITY_MATCHES_SQL = FEED_CTES + "SELECT * FROM matches"
VEHICLE_DELAYS_SQL = FEED_CTES + "SELECT * FROM delays"

# At current dates single precision keeps multiples of 128 seconds; a tie goes to the even multiple.
FLOAT32_VEHICLE_DELAYS_SQL = FEED_CTES + """
SELECT mode, vehicle_id, stop_name, stop_id, line, date_trunc('second', event_ts) AS event_ts,
       min(abs(128 * round_even(floor(epoch(event_ts)) / 128, 0) - epoch(planned_ts)))::BIGINT AS delay_s
FROM matches GROUP BY ALL
"""

BEST_DELAY_PER_STOP_SQL = FEED_CTES + """
SELECT mode, vehicle_id, stop_name, stop_id, line, min(deviation_s) AS delay_s FROM matches GROUP BY ALL
"""

DISTANCE_AT_PLANNED_TIME_SQL = FEED_CTES + """
SELECT c.mode, c.vehicle_id, c.stop_name, c.stop_id, c.line, c.planned_ts, p.lat, p.lon, c.stop_lat, c.stop_lon,
  2 * 6378137.0 * asin(least(1.0, sqrt(
      pow(sin(radians(p.lat - c.stop_lat) / 2), 2)
      + cos(radians(c.stop_lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - c.stop_lon) / 2), 2)))) AS distance_m
FROM pings p JOIN calls c
  ON p.mode = c.mode AND p.vehicle_id = c.vehicle_id AND date_trunc('second', p.event_ts) = c.planned_ts
"""

UNVISITED_STOPS_SQL = FEED_CTES + """
SELECT DISTINCT t.mode, t.vehicle_id, t.stop_id, t.stop_name FROM timetable t
WHERE t.vehicle_id IN (SELECT vehicle_id FROM decoded WHERE vehicle_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM matches m WHERE m.mode = t.mode AND m.vehicle_id = t.vehicle_id
                  AND m.stop_id = t.stop_id AND m.stop_name = t.stop_name)
"""

PUNCTUAL_STOPS_FROM_PINGS_SQL = FEED_CTES + """
, visits AS (
  SELECT mode, vehicle_id, stop_name, stop_id, line, min(delay_s) AS delay_s FROM delays
  WHERE delay_s < 10000 AND ((mode = 'tram' AND line < 100) OR (mode = 'bus' AND line >= 100))
  GROUP BY ALL
), by_stop AS (
  SELECT mode, stop_name, avg(delay_s) AS avg_delay_s FROM visits GROUP BY ALL
)
SELECT mode, CAST(row_number() OVER (PARTITION BY mode ORDER BY avg_delay_s, stop_name) AS INTEGER) AS rank,
       stop_name, avg_delay_s
FROM by_stop QUALIFY rank <= 10
"""

VEHICLE_DAILY_SUMMARY_SQL = FEED_CTES + """
, received AS (
  SELECT topic, vehicle_id, CAST(event_ts AS DATE) AS day, count(*) AS messages FROM decoded
  WHERE vehicle_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
), matched AS (
  SELECT mode AS topic, vehicle_id, CAST(event_ts AS DATE) AS day, count(*) AS matched_seconds,
         count(DISTINCT stop_id) AS stops, avg(delay_s) AS avg_delay_s FROM delays GROUP BY ALL
)
SELECT r.topic, r.vehicle_id, r.day, r.messages, coalesce(m.matched_seconds, 0) AS matched_seconds,
       coalesce(m.stops, 0) AS stops, m.avg_delay_s
FROM received r LEFT JOIN matched m ON r.topic = m.topic AND r.vehicle_id = m.vehicle_id AND r.day = m.day
"""

ENCODE_DELAY_MESSAGES_SQL = FEED_CTES + """
SELECT mode, vehicle_id AS msg_key,
       json_object('vVehicleID', vehicle_id, 'busStopName', stop_name, 'busStopID', stop_id, 'line', line,
                   'timestamp', strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%g') || 'Z', 'delay', delay_s)::VARCHAR AS msg_value
FROM delays
"""

ADHERENCE_CTES = FEED_CTES + """,
planned AS (SELECT DISTINCT mode, vehicle_id, line, stop_id, service_date, planned_ts FROM calls),
sightings AS (SELECT DISTINCT mode, vehicle_id, line, stop_id, event_ts FROM delays),
credited AS (
  SELECT p.*, s.event_ts FROM sightings s JOIN planned p USING (mode, vehicle_id, line, stop_id)
  QUALIFY row_number() OVER (PARTITION BY s.mode, s.vehicle_id, s.line, s.stop_id, s.event_ts
                             ORDER BY abs(epoch(s.event_ts) - epoch(p.planned_ts)), p.planned_ts, p.service_date) = 1
),
kept AS (
  SELECT p.mode, p.vehicle_id, p.line, p.stop_id, p.service_date, p.planned_ts, count(c.event_ts) AS sightings,
         min(c.event_ts) AS arrived_ts, max(c.event_ts) AS left_ts
  FROM planned p LEFT JOIN credited c
    ON p.mode = c.mode AND p.vehicle_id = c.vehicle_id AND p.line = c.line AND p.stop_id = c.stop_id
   AND p.service_date = c.service_date AND p.planned_ts = c.planned_ts
  GROUP BY ALL
),
adherence AS (
  SELECT *, (epoch(arrived_ts) - epoch(planned_ts))::BIGINT AS arrival_late_s,
         (epoch(left_ts) - epoch(planned_ts))::BIGINT AS departure_late_s FROM kept
)
"""

CALL_ADHERENCE_SQL = ADHERENCE_CTES + "SELECT * FROM adherence"

HEADWAY_REGULARITY_SQL = ADHERENCE_CTES + """, gaps AS (
  SELECT mode, line, stop_id, epoch(planned_ts) - epoch(lag(planned_ts) OVER w) AS planned_gap,
         epoch(left_ts) - epoch(lag(left_ts) OVER w) AS actual_gap
  FROM adherence WINDOW w AS (PARTITION BY mode, line, stop_id, service_date ORDER BY planned_ts, vehicle_id)
)
SELECT mode, line, stop_id, count(*) AS pairs, avg(planned_gap) AS avg_planned_gap_s,
       avg(actual_gap) AS avg_actual_gap_s, avg(abs(actual_gap - planned_gap)) AS avg_gap_error_s
FROM gaps WHERE actual_gap IS NOT NULL GROUP BY mode, line, stop_id
"""

SEGMENT_RUN_TIMES_SQL = ADHERENCE_CTES + """, runs AS (
  SELECT mode, line, lag(stop_id) OVER w AS from_stop_id, stop_id AS to_stop_id,
         epoch(planned_ts) - epoch(lag(planned_ts) OVER w) AS planned_s,
         epoch(left_ts) - epoch(lag(left_ts) OVER w) AS actual_s
  FROM adherence WINDOW w AS (PARTITION BY mode, vehicle_id, line, service_date ORDER BY planned_ts, stop_id)
)
SELECT mode, line, from_stop_id, to_stop_id, count(*) AS runs, avg(planned_s) AS avg_planned_s,
       avg(actual_s) AS avg_actual_s
FROM runs WHERE actual_s IS NOT NULL GROUP BY mode, line, from_stop_id, to_stop_id
"""

DELAYS_AGAINST_HISTORY_SQL = FEED_CTES.rstrip() + "," + HISTORY_CTES.replace("WITH", "", 1) + """,
usual AS (
  SELECT mode, line, hour, count(*) AS usual_records, avg(delay_s) AS usual_delay_s
  FROM hourly WHERE hour IS NOT NULL GROUP BY ALL
),
feed AS (
  SELECT mode, line, CAST(hour(event_ts) AS INTEGER) AS hour, count(*) AS feed_records, avg(delay_s) AS feed_delay_s
  FROM delays WHERE delay_s < 10000 GROUP BY ALL
)
SELECT mode, line, hour, coalesce(usual_records, 0) AS usual_records, usual_delay_s,
       coalesce(feed_records, 0) AS feed_records, feed_delay_s
FROM usual FULL JOIN feed USING (mode, line, hour)
"""
