"""Wire formats: the position payload, delay messages and message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.clocks import iso_utc_text

# Declared schema of a position payload. Coordinates must be JSON numbers;
# the time is text in the feed's own format, parsed strictly afterwards.
PING_PAYLOAD = T.StructType([
    T.StructField("Lines", T.StringType()),
    T.StructField("Lon", T.DoubleType()),
    T.StructField("VehicleNumber", T.StringType()),
    T.StructField("Time", T.StringType()),
    T.StructField("Lat", T.DoubleType()),
    T.StructField("Brigade", T.StringType()),
    T.StructField("_mismatch", T.StringType()),
])
PING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_mismatch", "allowNonNumericNumbers": "false"}
_OBJECT_PROBE = T.StructType([
    T.StructField("_absent", T.StringType()), T.StructField("_bad", T.StringType()),
])


def utf8_text(binary: Column) -> Column:
    return binary.cast("string")


def parse_ping_payload(text: Column) -> Column:
    """The payload struct; fields that are missing or of the wrong JSON type are null."""
    return F.from_json(text, PING_PAYLOAD, _PARSE_OPTIONS)


def is_json_object(text: Column, parsed: Column) -> Column:
    """Whether the text is a JSON object.

    A clean parse proves it; only texts whose parse reported a problem are
    parsed a second time, with a schema that cannot mismatch.
    """
    probe = F.from_json(text, _OBJECT_PROBE, {"columnNameOfCorruptRecord": "_bad"})
    return (
        F.when(parsed.isNull(), F.lit(False))
        .when(parsed["_mismatch"].isNull(), F.lit(True))
        .otherwise(probe.isNotNull() & probe["_bad"].isNull())
    )


def ping_time(parsed: Column) -> Column:
    return F.try_to_timestamp(parsed["Time"], F.lit(PING_TIME_FORMAT))


# Delay record members on the wire, in the order they are written.
DELAY_WIRE_FIELDS = ("vVehicleID", "busStopName", "busStopID", "line", "timestamp", "delay")

DELAY_WIRE_SCHEMA = T.StructType([
    T.StructField("vVehicleID", T.StringType()),
    T.StructField("busStopName", T.StringType()),
    T.StructField("busStopID", T.StringType()),
    T.StructField("line", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("delay", T.DoubleType()),
])


def encode_delay(vehicle_id: Column, stop_name: Column, stop_id: Column, line: Column,
                 event_ts: Column, delay_s: Column) -> Column:
    """A delay row as a JSON object under its wire names."""
    return F.to_json(F.struct(
        vehicle_id.alias("vVehicleID"),
        stop_name.alias("busStopName"),
        stop_id.alias("busStopID"),
        line.alias("line"),
        iso_utc_text(event_ts).alias("timestamp"),
        delay_s.alias("delay"),
    ))


def tokens(text: Column) -> Column:
    """Pieces of the text between single spaces; empty pieces are kept."""
    return F.split(text, " ", -1)
