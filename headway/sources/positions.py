"""The vehicle position topic.

Messages are keyed by the duty ``line/brigade`` and carry a JSON payload
``{"Lines", "Lon", "VehicleNumber", "Time", "Lat", "Brigade"}``. The same
decoding serves the landed table (batch) and the live topic (stream).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.payload import is_json_object, parse_ping_payload, ping_time, utf8_text

# Landed layout of the topic: broker coordinates, append time, key and value.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
])

DECODED_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "broker_ts",
                   "vehicle_id", "lat", "lon", "event_ts")


def with_payload(messages: DataFrame) -> DataFrame:
    """Adds the message text, the parsed payload and whether the value is a JSON object.

    The payload is produced by a one-row generator. Later filters on decoded
    fields then refer to its output instead of being rewritten into copies of
    the JSON parse, so every message is parsed once, however many conditions
    test it.
    """
    text = utf8_text(F.col("msg_value"))
    parsed = messages.select(
        "*", F.inline(F.array(F.struct(text.alias("_text"), parse_ping_payload(text).alias("_payload")))))
    return parsed.withColumn("_is_object", is_json_object(F.col("_text"), F.col("_payload")))


def decode_positions(messages: DataFrame) -> DataFrame:
    """One row per message: broker coordinates, vehicle, position and event time.

    The key is the vehicle; ``Lines``, ``Brigade`` and ``VehicleNumber`` are read
    but not returned. Coordinates must be JSON numbers and the time must read
    as ``yyyy-MM-dd HH:mm:ss``; anything else is null, and a value that is not a
    JSON object leaves all three null.
    """
    p = F.col("_payload")
    ok = F.col("_is_object")
    return with_payload(messages).select(
        "topic", "kafka_partition", "kafka_offset", "broker_ts",
        utf8_text(F.col("msg_key")).alias("vehicle_id"),
        F.when(ok, p["Lat"]).alias("lat"),
        F.when(ok, p["Lon"]).alias("lon"),
        F.when(ok, ping_time(p)).alias("event_ts"),
    )


def malformed_positions(messages: DataFrame) -> DataFrame:
    """Messages that cannot take part in matching, with the first reason that applies."""
    p = F.col("_payload")
    ok = F.col("_is_object")
    ts = F.when(ok, ping_time(p))
    reason = (F.when(F.col("msg_key").isNull(), F.lit("no_key"))
              .when(~ok, F.lit("not_json"))
              .when(ts.isNull(), F.lit("no_time"))
              .when(p["Lat"].isNull() | p["Lon"].isNull(), F.lit("no_position")))
    return (with_payload(messages)
            .select("topic", "kafka_partition", "kafka_offset", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def usable_pings(decoded: DataFrame) -> DataFrame:
    """Pings that can be matched: vehicle, position and time all present. The topic is
    the mode; broker coordinates are kept when known, to tell re-sent positions apart."""
    identity = [c for c in ("kafka_partition", "kafka_offset") if c in decoded.columns]
    return (decoded
            .where(F.col("vehicle_id").isNotNull() & F.col("lat").isNotNull()
                   & F.col("lon").isNotNull() & F.col("event_ts").isNotNull())
            .select(F.col("topic").alias("mode"), "vehicle_id", "lat", "lon", "event_ts", *identity))


def read_position_stream(spark: SparkSession, source: str = "kafka", path: str | None = None,
                         options: dict[str, str] | None = None) -> DataFrame:
    """The position topic as a stream with the landed column names.

    ``source="kafka"`` subscribes through Spark's Kafka source (give
    ``kafka.bootstrap.servers`` and ``subscribe`` in ``options``; bound each
    micro-batch with ``maxOffsetsPerTrigger``). Any other value reads landed
    message files of that format from ``path`` in arrival order of the files
    and its sub-folders (bound each micro-batch with ``maxFilesPerTrigger``).
    """
    opts = dict(options or {})
    if source == "kafka":
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            F.col("topic"), F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("broker_ts"),
            F.col("key").alias("msg_key"), F.col("value").alias("msg_value"))
    opts.setdefault("recursiveFileLookup", "true")
    return spark.readStream.format(source).schema(MESSAGE_SCHEMA).options(**opts).load(path)
