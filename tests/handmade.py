"""A small hand-built network, timetable answers and position messages with known results.

All names, coordinates and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

SERVICE_DATE = "2024-02-29"
FETCHED = dt.datetime(2024, 2, 28, 12, 0, 0)

STOPS = [
    ("1001", "01", "Alpha", "52.20000", "21.00000"),
    ("1001", "02", "Alpha", "52.20050", "21.00000"),
    ("1002", "01", "Beta", "52.21000", "21.01000"),
    ("9001", "01", "NoCoords", "null", "null"),
    ("9002", "01", "NoLines", "52.30000", "21.10000"),
]

# (group, post, line label, brigade, clock); rows without a clock are lines with no departures.
DEPARTURES = [
    ("1001", "01", "7", "2", "08:00:00"),
    ("1001", "01", "7", "2", "09:00:00"),
    ("1001", "02", "7", "2", "08:30:00"),
    ("1002", "01", "7", "2", "24:10:00"),
    ("1002", "01", "100", "1", "25:05:00"),
    ("1002", "01", "N71", "1", "26:00:00"),
    ("1002", "01", "12A", "1", "10:00:00"),
    ("1002", "01", "8", None, None),
    ("9001", "01", "7", "2", "11:00:00"),
    ("9004", "01", "9", "1", "12:00:00"),
]

# (key, lat, lon, time, topic)
PINGS = [
    ("7/2", 52.20002, 21.00000, "2024-02-29 08:02:00", "tram"),
    ("7/2", 52.20000, 21.00002, "2024-02-29 08:02:30", "tram"),
    ("7/2", 52.20000, 21.00002, "2024-02-29 08:02:30", "tram"),
    ("7/2", 52.20050, 21.00000, "2024-02-29 08:29:00", "tram"),
    ("7/2", 52.20030, 21.00000, "2024-02-29 09:00:00", "tram"),
    ("7/2", 52.20000, 21.00000, "2024-02-29 09:00:30", "tram"),
    ("7/2", 52.21000, 21.01000, "2024-02-29 18:00:00", "tram"),
    ("7/2", 52.21000, 21.01000, "2024-03-01 00:11:30", "tram"),
    ("100/1", 52.21000, 21.01000, "2024-03-01 01:05:00", "bus"),
    ("5/5", 52.20000, 21.00000, "2024-02-29 08:00:00", "tram"),
]


def envelope(records: list[list[tuple[str, str]]]) -> str:
    return json.dumps({"result": [{"values": [{"value": v, "key": k} for k, v in rec]} for rec in records]},
                      ensure_ascii=False)


def stop_answers(spark):
    recs = [[("zespol", g), ("slupek", p), ("nazwa_zespolu", n), ("id_ulicy", "0001"), ("szer_geo", la),
             ("dlug_geo", lo), ("kierunek", "Centrum"), ("obowiazuje_od", "2024-01-01 00:00:00.0")]
            for g, p, n, la, lo in STOPS]
    rows = [(1, 1, FETCHED, 503, "<html>busy</html>"),
            (2, 1, FETCHED + dt.timedelta(seconds=5), 200, envelope(recs))]
    return spark.createDataFrame(rows, "response_id long, page int, fetched_at timestamp, http_status int, body string")


def line_answers(spark):
    lines: dict[tuple[str, str], list[str]] = {}
    for g, p, label, _, _ in DEPARTURES:
        lines.setdefault((g, p), [])
        if label not in lines[(g, p)]:
            lines[(g, p)].append(label)
    rows = [(i, g, p, FETCHED, 200, envelope([[("linia", x)] for x in labels]))
            for i, ((g, p), labels) in enumerate(sorted(lines.items()))]
    return spark.createDataFrame(
        rows, "response_id long, stop_group string, stop_post string, fetched_at timestamp, http_status int, body string")


def departure_answers(spark):
    groups: dict[tuple[str, str, str], list] = {}
    for g, p, label, brigade, clock in DEPARTURES:
        groups.setdefault((g, p, label), [])
        if clock is not None:
            groups[(g, p, label)].append([("symbol_2", ""), ("symbol_1", ""), ("brygada", brigade), ("czas", clock)])
    rows = [(i, g, p, label, FETCHED, 200, envelope(recs)) for i, ((g, p, label), recs) in enumerate(sorted(groups.items()))]
    return spark.createDataFrame(
        rows, "response_id long, stop_group string, stop_post string, line_label string, fetched_at timestamp, "
              "http_status int, body string")


def messages(spark):
    rows = []
    for i, (key, lat, lon, time, topic) in enumerate(PINGS):
        value = json.dumps({"Lines": key.split("/")[0], "Lon": lon, "VehicleNumber": "1000", "Time": time,
                            "Lat": lat, "Brigade": key.split("/")[1]})
        rows.append((topic, 0, i, dt.datetime(2024, 2, 29, 7, 0) + dt.timedelta(minutes=i),
                     key.encode("utf-8"), value.encode("utf-8")))
    return spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset long, broker_ts timestamp, msg_key binary, msg_value binary")
