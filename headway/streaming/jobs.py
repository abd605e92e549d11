"""Streaming forms of the delay, distance, position and token jobs.

Each builder takes a streaming DataFrame of topic messages (landed column
names, see ``read_position_stream``) and returns the streaming result; the
same operators as the batch jobs do the work. The calls side is a static
DataFrame that the caller caches, so it is computed once and reused by every
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.clocks import event_second, parse_iso_utc
from headway.functions.payload import DELAY_WIRE_SCHEMA
from headway.operators import delays as dl
from headway.operators import matching, profiling
from headway.session import job_dir, make_dirs
from headway.sources.positions import decode_positions, usable_pings

# Allowed lateness of a matched ping behind the newest matched ping of its mode.
DEFAULT_LATENESS = "1 minute"


def matched_pings(messages: DataFrame, keyed_calls: DataFrame, mode: str | None = None) -> DataFrame:
    """Proximity matches of the usable pings of one topic (or all topics)."""
    pings = usable_pings(decode_positions(messages))
    if mode is not None:
        pings = pings.where(F.col("mode") == mode)
    return matching.match_nearest_call(pings, keyed_calls)


def final_delays(matches: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Per vehicle, stop, line and second, the delay, emitted once when the watermark passes it.

    The watermark follows the matched pings only (it is set after the
    match); pings more than ``lateness`` behind it are dropped. Use append
    output mode: each group is emitted once and then evicted from state.
    """
    watermarked = (matches.withColumn("event_ts", event_second(F.col("event_ts")))
                   .withWatermark("event_ts", lateness))
    return watermarked.groupBy(*dl.DELAY_KEY).agg(F.min("deviation_s").alias("delay_s"))


def running_best_delays(matches: DataFrame) -> DataFrame:
    """Best visit per vehicle, stop and line, for update output mode; no watermark, so
    no ping is ever late and state keeps every visit."""
    return dl.best_delay_per_stop(matches)


def delay_aggregate(matches: DataFrame) -> DataFrame:
    """The whole delay aggregate (no watermark), for complete output mode."""
    return dl.delay_per_ping(matches)


def positions(messages: DataFrame) -> DataFrame:
    """Decoded positions; stateless."""
    return decode_positions(messages)


def distances(messages: DataFrame, keyed_planned_calls: DataFrame) -> DataFrame:
    """Distance between vehicle and stop at each planned second; stateless.

    The calls are shuffled, not broadcast: every micro-batch would collect them on the
    driver again, and in memory they take far more room than their compressed file suggests.
    """
    pings = usable_pings(decode_positions(messages))
    pairs = matching.match_planned_time(pings, keyed_planned_calls.hint("merge"))
    return dl.with_distance(pairs).select(*dl.DISTANCE_COLUMNS)


def vehicle_board(messages: DataFrame, keyed_calls: DataFrame) -> DataFrame:
    """Where each vehicle is, and its latest stop and delay, for update output mode.

    The state is one row per topic and vehicle. It keeps the newest position and
    the newest stop by their own times, so late messages never replace newer ones
    and the result does not depend on the order of arrival.
    """
    decoded = decode_positions(messages).where(
        "vehicle_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND event_ts IS NOT NULL")
    here = F.struct("event_ts", "broker_ts", "kafka_partition", "kafka_offset", "lat", "lon")
    stop = F.struct((-F.unix_seconds("event_ts")).alias("age"), "deviation_s", "line", "stop_id", "stop_name")
    stops = matching.match_nearest_call(usable_pings(decoded), keyed_calls)
    latest = (decoded.select("topic", "vehicle_id", here.alias("here"))
              .unionByName(stops.select(F.col("mode").alias("topic"), "vehicle_id", stop.alias("stop")),
                           allowMissingColumns=True)
              .groupBy("topic", "vehicle_id").agg(F.max("here").alias("here"), F.min("stop").alias("stop")))
    return latest.select("topic", "vehicle_id", "here.event_ts", "here.lat", "here.lon", "stop.line", "stop.stop_id",
                         "stop.stop_name", F.timestamp_seconds(-F.col("stop.age")).alias("stop_ts"),
                         F.col("stop.deviation_s").alias("delay_s"))


def token_counts(messages: DataFrame) -> DataFrame:
    """Running token counts of the raw message text, for complete output mode."""
    return profiling.word_counts(messages)


def mode_calls(spark, timetable_path: str, service_dates, mode: str):
    """One mode's calls read by column name from a saved timetable, anchored to the
    service dates and prepared for the proximity match."""
    from headway.operators import timetable as tt

    calls = tt.anchor_calls(tt.read_timetable(spark, timetable_path, mode), service_dates)
    return matching.saved(matching.prepare_calls(calls), f"{job_dir(spark, 'prepared-calls')}/{mode}")


# Delay topic of each mode on a broker.
DELAY_TOPICS = {"tram": "tramDelay", "bus": "busDelay"}


def start_delay_streams(spark, timetable_path: str, service_dates, checkpoint_root: str,
                        source: str = "kafka", source_path: str | dict[str, str] | None = None,
                        source_options: dict[str, str] | None = None,
                        sink: str = "kafka", sink_root: str | None = None,
                        sink_options: dict[str, str] | None = None,
                        modes=("tram", "bus"), lateness: str = DEFAULT_LATENESS,
                        available_now: bool = True, trigger_interval: str = "10 seconds",
                        keyed_calls: dict | None = None) -> list:
    """Start the delay job as one streaming query per mode and return the queries.

    Each mode reads its own calls from the saved timetable (by column name),
    anchored to ``service_dates``, and subscribes to its own topic only, which
    has the mode's name on the broker; for landed files, ``source_path`` is one
    folder, or one for each mode. It drops pings more than ``lateness`` behind the newest matched
    one, and publishes each final delay once as a keyed JSON message: to the
    mode's broker topic (``DELAY_TOPICS``) or to ``sink_root/<mode>``. Every
    mode has its own checkpoint under ``checkpoint_root``. With
    ``available_now`` the queries drain the backlog in bounded micro-batches
    (``maxOffsetsPerTrigger`` / ``maxFilesPerTrigger`` in ``source_options``)
    and stop; otherwise they run on a ``trigger_interval`` clock. Calls already
    prepared with :func:`mode_calls` can be passed in ``keyed_calls`` (by mode).
    """
    from headway.sources.positions import read_position_stream
    from headway.streaming.sinks import to_delay_topic

    started = []
    for mode in modes:
        path = source_path[mode] if isinstance(source_path, dict) else source_path
        topic = {"subscribe": mode} if source == "kafka" else {}
        messages = read_position_stream(spark, source, path, {**topic, **(source_options or {})})
        keyed = (keyed_calls or {}).get(mode)
        if keyed is None:
            keyed = mode_calls(spark, timetable_path, service_dates, mode)
        delays = final_delays(matched_pings(messages, keyed, mode), lateness)
        options = dict(sink_options or {})
        if sink == "kafka":
            options.setdefault("topic", DELAY_TOPICS.get(mode, f"{mode}Delay"))
        path = f"{sink_root}/{mode}" if sink_root else None
        writer = (to_delay_topic(dl.encode_delay_messages(delays), sink, path, options)
                  .option("checkpointLocation", f"{checkpoint_root}/{mode}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
        started.append(writer.start())
    return started


def published_records(messages: DataFrame, mode: str) -> DataFrame:
    """Delay records, with document ids, from the messages of one mode's delay topic (``key``, ``value``).

    The id follows from the message, so one delivered twice is the same document.
    """
    v = F.from_json(F.col("value"), DELAY_WIRE_SCHEMA)
    return messages.select(
        F.md5(F.concat_ws(" ", F.lit(mode), "key", "value")).alias("doc_id"), F.lit(mode).alias("collection_name"),
        F.inline(F.array(F.struct(v["vVehicleID"].alias("vehicle_id"), v["busStopName"].alias("stop_name"),
                                  v["busStopID"].alias("stop_id"), v["line"].alias("line"),
                                  parse_iso_utc(v["timestamp"]).alias("event_ts"),
                                  v["delay"].cast("double").alias("delay_s")))))


def start_history_stream(spark, history_path: str, checkpoint_root: str, sink: str = "kafka",
                         sink_root: str | None = None, sink_options: dict[str, str] | None = None,
                         modes=("tram", "bus"), available_now: bool = True, trigger_interval: str = "1 minute"):
    """Start the query that merges the delay topics of all modes into the history at ``history_path``.

    It reads what :func:`start_delay_streams` publishes, so it takes the same ``sink`` arguments.
    """
    from headway.streaming.sinks import MAX_FILES_PER_TRIGGER, history_writer

    records = None
    for mode in modes:
        if sink == "kafka":
            stream = (spark.readStream.format("kafka").options(**(sink_options or {}))
                      .option("subscribe", DELAY_TOPICS.get(mode, f"{mode}Delay"))
                      .option("startingOffsets", "earliest").load()
                      .select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")))
        else:
            make_dirs(spark, f"{sink_root}/{mode}")
            stream = (spark.readStream.schema("key string, value string")
                      .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
                      .format("json" if sink == "files" else sink).load(f"{sink_root}/{mode}"))
        own = published_records(stream, mode)
        records = own if records is None else records.unionByName(own)
    writer = history_writer(records, history_path).option("checkpointLocation", f"{checkpoint_root}/history")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()
