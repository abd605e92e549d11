"""The streaming jobs, run over a replay of the landed position topic.

Every job lands the topic into its input folder in slices of a bounded number
of messages (see ``ArrivalReplay``), drains them one micro-batch after another
with an ``availableNow`` trigger, then reads its sink back. With a broker, the
same queries read ``read_position_stream(spark, "kafka", ...)`` instead.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.clocks import parse_iso_utc
from headway.functions.payload import DELAY_WIRE_SCHEMA
from headway.operators import delays as dl
from headway.operators import matching
from headway.operators import timetable as tt
from headway.plans import common
from headway.plans.delay_jobs import compute_vehicle_delays, publish_delays
from headway.session import job_dir, path_exists, together
from headway.sources.delay_store import (STORED_SCHEMA, decode_delay_docs, merge_into_history, read_delays,
                                         read_history)
from headway.sources.positions import decode_positions, read_position_stream, usable_pings
from headway.streaming import jobs
from headway.streaming.replay import (DEFAULT_SLICE_MESSAGES, ArrivalReplay, finish, slice_number, slices_per_batch,
                                      state_on_disk, state_partitions)
from headway.streaming.sinks import live_table, read_live_batches, read_snapshot, snapshot_writer, store_writer

MODES = ("tram", "bus")
TOPIC_MESSAGE_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
LATENESS_S = 60
# Messages per slice of the streams whose result does not depend on where batches end.
UNORDERED_SLICE_MESSAGES = 100_000
# Messages per slice of the search for late pings, small enough for pings to fall behind.
LATE_SLICE_MESSAGES = 2_500


def _keyed_calls(spark: SparkSession, data_dir: str, mode: str | None = None) -> DataFrame:
    calls = common.calls(spark, data_dir)
    if mode is not None:
        calls = calls.where(F.col("mode") == mode)
    return matching.saved(matching.prepare_calls(calls), f"{job_dir(spark, 'prepared-calls')}/calls")


def _replay(spark: SparkSession, data_dir: str, out: str,
            slice_messages: int = UNORDERED_SLICE_MESSAGES) -> tuple[ArrivalReplay, DataFrame]:
    replay = ArrivalReplay(common.messages(spark, data_dir), f"{out}/input", slice_messages)
    replay.land(range(len(replay)))
    return replay, read_position_stream(spark, "parquet", f"{out}/input", slices_per_batch(len(replay)))


def _mode_replay(spark: SparkSession, data_dir: str, out: str, mode: str, slice_messages: int) -> ArrivalReplay:
    """A replay of one mode's own topic, under ``out/<mode>``."""
    own = common.messages(spark, data_dir).where(F.col("topic") == mode)
    return ArrivalReplay(own, f"{out}/{mode}", slice_messages)


def decode_delay_topic(spark: SparkSession, topic_dir: str, mode: str) -> DataFrame:
    """Delay rows read back from the messages published on one mode's delay topic."""
    if not path_exists(spark, topic_dir):
        return spark.createDataFrame([], "mode string, vehicle_id string, stop_name string, stop_id string, "
                                         "line bigint, event_ts timestamp, delay_s bigint")
    v = F.from_json(F.col("value"), DELAY_WIRE_SCHEMA)
    return (spark.read.schema(TOPIC_MESSAGE_SCHEMA).json(topic_dir)
            .select(F.lit(mode).alias("mode"), v["vVehicleID"].alias("vehicle_id"),
                    v["busStopName"].alias("stop_name"), v["busStopID"].alias("stop_id"),
                    v["line"].alias("line"), parse_iso_utc(v["timestamp"]).alias("event_ts"),
                    v["delay"].cast("bigint").alias("delay_s")))


def _land_delay_inputs(spark: SparkSession, data_dir: str, out: str, part: float = 1.0,
                       slice_messages: int = DEFAULT_SLICE_MESSAGES, service_dates=common.FEED_SERVICE_DATES
                       ) -> tuple[dict[str, ArrivalReplay], dict[str, DataFrame]]:
    """What the delay job of each mode reads: the first ``part`` of its topic, landed, and its calls
    from the timetable, which is saved once under ``out``."""
    timetable = f"{out}/timetable"

    def calls() -> dict[str, DataFrame]:
        if not path_exists(spark, f"{timetable}/_SUCCESS"):
            tt.write_timetable(common.timetable(spark, data_dir), timetable)
        return {mode: jobs.mode_calls(spark, timetable, service_dates, mode) for mode in MODES}

    def topic(mode: str) -> ArrivalReplay:
        replay = _mode_replay(spark, data_dir, f"{out}/input", mode, slice_messages)
        replay.land(range(math.ceil(len(replay) * part)))
        return replay

    keyed, *replays = together(spark, calls, *(partial(topic, mode) for mode in MODES))
    return dict(zip(MODES, replays)), keyed


def run_delay_streams(spark: SparkSession, out: str, replays: dict[str, ArrivalReplay], keyed: dict[str, DataFrame],
                      service_dates=common.FEED_SERVICE_DATES) -> None:
    """Run the delay job of each mode over what ``_land_delay_inputs`` has landed under ``out``: each mode
    reads its own part of the timetable and its own topic, and each has its own checkpoint."""
    with state_partitions(spark, max(replay.messages for replay in replays.values())):
        started = jobs.start_delay_streams(
            spark, f"{out}/timetable", service_dates, f"{out}/checkpoints", source="parquet",
            source_path={mode: replay.folder for mode, replay in replays.items()},
            source_options=slices_per_batch(max(map(len, replays.values()))),
            sink="files", sink_root=f"{out}/delay_topic", modes=MODES, keyed_calls=keyed)
    finish(started)


def published_delays(spark: SparkSession, out: str) -> DataFrame:
    return (decode_delay_topic(spark, f"{out}/delay_topic/tram", "tram")
            .unionByName(decode_delay_topic(spark, f"{out}/delay_topic/bus", "bus")))


def stream_vehicle_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay job as a stream: each mode's final delays published once on its delay topic."""
    common.session(spark)
    out = job_dir(spark, "stream-vehicle-delays")
    run_delay_streams(spark, out, *_land_delay_inputs(spark, data_dir, out))
    return published_delays(spark, out)


def resume_vehicle_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay stream stopped half-way and started again on the same checkpoints."""
    common.session(spark)
    out = job_dir(spark, "resume-vehicle-delays")
    run_delay_streams(spark, out, *_land_delay_inputs(spark, data_dir, out, part=0.5))
    # A new run, as after a restart of the application: fresh plans, same checkpoints.
    run_delay_streams(spark, out, *_land_delay_inputs(spark, data_dir, out))
    return published_delays(spark, out)


def _late_writer(matches: DataFrame, path: str, lateness_s: int):
    """Writer of the matches that come too late, judged slice by slice (column ``slice``)."""
    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        (batch.withColumn("event_ts", F.date_trunc("second", "event_ts"))
         .write.mode("overwrite").parquet(f"{path}/matched/batch={batch_id}"))
        matched = session.read.schema(batch.schema).parquet(f"{path}/matched/batch={batch_id}")
        (matched.groupBy("slice").agg(F.max("event_ts").alias("newest"))
         .write.mode("overwrite").parquet(f"{path}/newest/batch={batch_id}"))
        # A slice drops what the watermark of the slice before it had passed. One row per slice is sorted here.
        before = Window.orderBy("slice").rangeBetween(Window.unboundedPreceding, -2)
        watermarks = (session.read.schema("slice int, newest timestamp, batch long").parquet(f"{path}/newest")
                      .where(F.col("batch") <= batch_id)
                      .select("slice", (F.max("newest").over(before) - F.expr(f"INTERVAL {lateness_s} SECONDS"))
                              .alias("watermark_ts")))
        (matched.join(F.broadcast(watermarks), "slice").where(F.col("event_ts") <= F.col("watermark_ts"))
         .write.mode("overwrite").parquet(f"{path}/late/batch={batch_id}"))

    return matches.writeStream.foreachBatch(land)


def late_matched_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side output of the delay stream: matched pings at or below the watermark built from
    the earlier slices of their mode, which the delay stream drops as late if it takes one slice at a time."""
    common.session(spark)
    out = job_dir(spark, "late-matched-pings")
    started = []
    for mode in MODES:
        replay = _mode_replay(spark, data_dir, f"{out}/input", mode, LATE_SLICE_MESSAGES)
        replay.land(range(len(replay)))
        stream = read_position_stream(spark, "parquet", replay.folder, slices_per_batch(len(replay)))
        pings = usable_pings(decode_positions(stream)).withColumn("slice", slice_number()).where(F.col("mode") == mode)
        matches = matching.match_nearest_call(pings, _keyed_calls(spark, data_dir, mode), keep=("slice",))
        started.append(_late_writer(matches, f"{out}/side/{mode}", LATENESS_S)
                       .option("checkpointLocation", f"{out}/checkpoints/{mode}").trigger(availableNow=True).start())
    finish(started)
    frames = [spark.read.parquet(f"{out}/side/{mode}/late") for mode in MODES
              if path_exists(spark, f"{out}/side/{mode}/late")]
    if not frames:
        return spark.createDataFrame([], "mode string, vehicle_id string, stop_name string, stop_id string, "
                                         "line bigint, event_ts timestamp, deviation_s bigint, watermark_ts timestamp")
    late = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    return late.select("mode", "vehicle_id", "stop_name", "stop_id", "line", "event_ts", "deviation_s",
                       "watermark_ts")


def stream_best_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running best visit per vehicle, stop and line (update mode), readable by SQL as
    ``best_delays_live`` while it runs. Returns the smallest emitted value per group."""
    common.session(spark)
    out = job_dir(spark, "stream-best-delays")
    (replay, stream), keyed = together(
        spark, lambda: _replay(spark, data_dir, out), lambda: _keyed_calls(spark, data_dir))
    best = jobs.running_best_delays(jobs.matched_pings(stream, keyed))

    def start():
        return [live_table(spark, best, "best_delays_live", f"{out}/live", "update", dl.VISIT_KEY)
                .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()]

    replay.drain(start)
    return (read_live_batches(spark, f"{out}/live").groupBy(*dl.VISIT_KEY)
            .agg(F.min("delay_s").alias("delay_s")))


def delay_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table replaced on every trigger with a new version of the whole current delay aggregate."""
    common.session(spark)
    out = job_dir(spark, "delay-snapshot")
    (replay, stream), keyed = together(
        spark, lambda: _replay(spark, data_dir, out), lambda: _keyed_calls(spark, data_dir))
    aggregate = jobs.delay_aggregate(jobs.matched_pings(stream, keyed))

    def start():
        return [snapshot_writer(aggregate, f"{out}/snapshot")
                .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()]

    replay.drain(start)
    return read_snapshot(spark, f"{out}/snapshot").select(*dl.DELAY_KEY, "delay_s")


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded positions streamed without state, readable by SQL as ``positions_live``."""
    common.session(spark)
    out = job_dir(spark, "stream-positions")
    replay, stream = _replay(spark, data_dir, out)
    decoded = jobs.positions(stream)

    def start():
        return [live_table(spark, decoded, "positions_live", f"{out}/live", "append")
                .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()]

    replay.drain(start)
    return read_live_batches(spark, f"{out}/live").drop("batch")


def stream_distance_at_planned_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances at planned seconds, emitted once per pair as pings arrive (no state)."""
    common.session(spark)
    out = job_dir(spark, "stream-distance")
    replay, stream = _replay(spark, data_dir, out)
    keyed = matching.saved(matching.prepare_planned_calls(common.calls(spark, data_dir)),
                           f"{job_dir(spark, 'prepared-calls')}/calls")
    pairs = jobs.distances(stream, keyed)

    def start():
        return [pairs.writeStream.format("parquet").option("path", f"{out}/distances")
                .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()]

    replay.drain(start)
    return spark.read.parquet(f"{out}/distances").select(*dl.DISTANCE_COLUMNS)


def store_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the delay messages of both modes, land them in the store with a streaming
    job (retrying failed writes), and read the store back de-duplicated on the delay key."""
    common.session(spark)
    out = job_dir(spark, "store-delays")
    publish_delays(compute_vehicle_delays(spark, data_dir), f"{out}/delay_topic")
    started = []
    for mode in MODES:
        topic = f"{out}/delay_topic/mode={mode}"
        if not path_exists(spark, topic):
            continue
        v = F.from_json(F.col("value"), DELAY_WIRE_SCHEMA)
        records = (spark.readStream.schema(TOPIC_MESSAGE_SCHEMA).option("maxFilesPerTrigger", 100).json(topic)
                   .select(F.lit(mode).alias("collection_name"), v["vVehicleID"].alias("vehicle_id"),
                           v["busStopName"].alias("stop_name"), v["busStopID"].alias("stop_id"),
                           v["line"].alias("line"), parse_iso_utc(v["timestamp"]).alias("event_ts"),
                           v["delay"].alias("delay_s"))
                   .select(*STORED_SCHEMA.fieldNames()))
        started.append(store_writer(records, f"{out}/store", mode)
                       .option("checkpointLocation", f"{out}/checkpoints/{mode}")
                       .trigger(availableNow=True).start())
    for q in started:
        q.awaitTermination()
    if not started:
        return spark.createDataFrame([], "mode string, vehicle_id string, stop_name string, stop_id string, "
                                         "line bigint, event_ts timestamp, delay_s bigint")
    return (read_delays(spark, f"{out}/store")
            .select(F.col("collection_name").alias("mode"), "vehicle_id", "stop_name", "stop_id", "line",
                    "event_ts", F.col("delay_s").cast("bigint").alias("delay_s")))


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running token counts (complete mode), readable by SQL as ``word_counts_live``.

    Nearly every message brings tokens of its own, so the state is kept on disk."""
    common.session(spark)
    out = job_dir(spark, "stream-word-counts")
    replay, stream = _replay(spark, data_dir, out)
    counts = jobs.token_counts(stream)

    def start():
        with state_on_disk(spark):
            return [live_table(spark, counts, "word_counts_live", f"{out}/live", "complete")
                    .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()]

    replay.drain(start)
    return spark.table("word_counts_live")


def live_vehicle_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each vehicle is now, with its latest stop and delay, readable by SQL as
    ``vehicle_board_live`` while positions arrive."""
    common.session(spark)
    out = job_dir(spark, "vehicle-board")
    (replay, stream), keyed = together(
        spark, lambda: _replay(spark, data_dir, out), lambda: _keyed_calls(spark, data_dir))
    board = jobs.vehicle_board(stream, keyed)

    def start():
        return [live_table(spark, board, "vehicle_board_live", f"{out}/live", "update", ["topic", "vehicle_id"])
                .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()]

    replay.drain(start)
    return spark.table("vehicle_board_live")


def run_delay_service(spark: SparkSession, data_dir: str, home: str | None = None,
                      service_dates=common.FEED_SERVICE_DATES) -> DataFrame:
    """The live service in one start: timetable, delay streams of both modes, and the lasting history.

    The history begins with the stored delay documents; each mode's published
    delays are merged into it. All tables, topics and checkpoints lie under
    ``home`` (a fresh folder by default). Started again there with the same input,
    the service changes nothing; with more input, it goes on where it stopped.
    Returns the history without the number of documents.
    """
    common.session(spark)
    home = home or job_dir(spark, "delay-service")
    history = f"{home}/history"
    _, inputs = together(
        spark,
        lambda: merge_into_history(spark, history, decode_delay_docs(common.delay_docs(spark, data_dir))),
        lambda: _land_delay_inputs(spark, data_dir, home, service_dates=service_dates))
    run_delay_streams(spark, home, *inputs, service_dates)
    finish([jobs.start_history_stream(spark, history, f"{home}/checkpoints", sink="files",
                                      sink_root=f"{home}/delay_topic", modes=MODES)])
    return read_history(spark, history).drop("docs")
