"""The timetable import: from landed API answers to a clean table of planned calls.

Stops come from the catalogue, lines per stop and departures per line from
two look-ups. They are joined with full outer joins (so unmatched rows of
either side can be inspected), then cleaned: numeric lines only, located
stops only, typed columns, no incomplete rows. Lines from 100 up are buses.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.clocks import anchor_seconds, clock_seconds, is_well_formed_clock
from headway.functions.ids import BUS_LINE_FROM, composite_id, mode_of_line
from headway.sources.api_answers import (
    DEPARTURE_REQUEST, LINE_REQUEST, STOP_REQUEST, flatten, rejected_answers,
)

# Catalogue columns and the API keys they come from.
STOP_FIELDS = (
    ("stop_group", "zespol"),
    ("stop_post", "slupek"),
    ("stop_name", "nazwa_zespolu"),
    ("stop_lat_text", "szer_geo"),
    ("stop_lon_text", "dlug_geo"),
    ("direction", "kierunek"),
)
LINE_FIELDS = (("line_label", "linia"),)
DEPARTURE_FIELDS = (("brigade", "brygada"), ("clock", "czas"))

STOP_KEY = ["stop_group", "stop_post"]
STOP_LINE_KEY = ["stop_group", "stop_post", "line_label"]

STOP_COLUMNS = [name for name, _ in STOP_FIELDS]
STOPS_WITH_LINES_COLUMNS = STOP_COLUMNS + ["line_label"]
JOINED_COLUMNS = ["stop_group", "stop_post", "line_label", "stop_name", "stop_lat_text",
                  "stop_lon_text", "direction", "brigade", "clock"]
TIMETABLE_COLUMNS = ["line", "stop_name", "stop_lat", "stop_lon", "clock", "vehicle_id", "stop_id", "mode"]
# Columns a timetable row must have; direction may be missing.
REQUIRED_COLUMNS = ["line", "stop_name", "stop_lat", "stop_lon", "clock", "vehicle_id", "stop_id"]

TIMETABLE_SCHEMA = T.StructType([
    T.StructField("line", T.LongType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("stop_lat", T.DoubleType()),
    T.StructField("stop_lon", T.DoubleType()),
    T.StructField("clock", T.StringType()),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("mode", T.StringType()),
])


def stop_catalogue(stop_answers: DataFrame) -> DataFrame:
    """One row per catalogue record: key, name, coordinate texts and direction, as given."""
    return flatten(stop_answers, STOP_REQUEST, STOP_FIELDS, keep_request=False)


def lines_per_stop(line_answers: DataFrame) -> DataFrame:
    """One row per line serving a stop; labels stay text (night and replacement lines too)."""
    return flatten(line_answers, LINE_REQUEST, LINE_FIELDS)


def departures_per_line(departure_answers: DataFrame) -> DataFrame:
    """One row per planned departure (brigade and clock text) of a line at a stop."""
    return flatten(departure_answers, DEPARTURE_REQUEST, DEPARTURE_FIELDS)


def bad_responses(stop_answers: DataFrame, line_answers: DataFrame,
                  departure_answers: DataFrame) -> DataFrame:
    """Unusable answers of the three answer tables, with reason and retry outcome."""
    return (rejected_answers(stop_answers, "stop_responses", STOP_REQUEST)
            .unionByName(rejected_answers(line_answers, "line_responses", LINE_REQUEST))
            .unionByName(rejected_answers(departure_answers, "departure_responses", DEPARTURE_REQUEST)))


def join_stop_lines(stops: DataFrame, stop_lines: DataFrame) -> DataFrame:
    """Full outer join on the stop key: stops without lines and lines at unknown stops stay."""
    return stops.join(stop_lines, STOP_KEY, "full").select(*STOPS_WITH_LINES_COLUMNS)


def join_departures(stops_lines: DataFrame, departures: DataFrame) -> DataFrame:
    """Full outer join on stop key and line; a null key part never matches.

    The departures are shuffled, not broadcast. They are by far the larger side, although their
    compressed answers look small, and the few tasks that hold the stops would build all calls.
    """
    return stops_lines.join(departures.hint("merge"), STOP_LINE_KEY, "full").select(*JOINED_COLUMNS)


def _label_ok(df: DataFrame):
    return F.coalesce(F.col("line_label").rlike("^[0-9]"), F.lit(False))


def _coords_ok(df: DataFrame):
    def located(c):
        return F.col(c).isNotNull() & (F.col(c) != F.lit("null"))
    return located("stop_lat_text") & located("stop_lon_text")


def decimal_number(text: Column) -> Column:
    """A number written in digits; null for anything else, such as ``NaN`` or ``52.1d``."""
    return F.when(F.trim(text).rlike(r"^[-+]?[0-9]*[.]?[0-9]+([eE][-+]?[0-9]+)?\z"), text.try_cast("double"))


def with_timetable_columns(joined: DataFrame, bus_from: int = BUS_LINE_FROM) -> DataFrame:
    """Adds the typed timetable columns; unreadable values become null, never an error."""
    line = F.when(F.col("line_label").rlike(r"^[0-9]+\z"), F.col("line_label").try_cast("bigint"))
    return (joined
            .withColumn("line", line)
            .withColumn("stop_lat", decimal_number(F.col("stop_lat_text")))
            .withColumn("stop_lon", decimal_number(F.col("stop_lon_text")))
            .withColumn("vehicle_id", composite_id(F.col("line_label"), F.col("brigade")))
            .withColumn("stop_id", composite_id(F.col("stop_group"), F.col("stop_post")))
            .withColumn("mode", mode_of_line(F.col("line"), bus_from)))


def _complete() -> F.Column:
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def build_timetable(joined: DataFrame, bus_from: int = BUS_LINE_FROM) -> DataFrame:
    """Clean, typed planned calls. Repeated rows and malformed clocks stay.

    The completeness test is a conjunction of ``isNotNull`` so that the
    optimizer turns the upstream full outer joins into inner joins.
    """
    typed = with_timetable_columns(joined.where(_label_ok(joined) & _coords_ok(joined)), bus_from)
    return typed.where(_complete()).select(*TIMETABLE_COLUMNS)


def timetable_rejects(joined: DataFrame, bus_from: int = BUS_LINE_FROM) -> DataFrame:
    """Joined rows the import drops, with the first rule that dropped each."""
    typed = with_timetable_columns(joined, bus_from)
    reason = (F.when(~_label_ok(joined), F.lit("line_label"))
              .when(~_coords_ok(joined), F.lit("coordinates"))
              .when(~_complete(), F.lit("incomplete")))
    return (typed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("stop_group", "stop_post", "line_label", "stop_name", "brigade", "clock", "reason"))


def import_stage_counts(stops: DataFrame, stop_lines: DataFrame, departures: DataFrame,
                        joined: DataFrame, bus_from: int = BUS_LINE_FROM) -> DataFrame:
    """Rows at each stage of the import, repeats counted; the joined stages in one pass."""
    typed = with_timetable_columns(joined, bus_from)
    filtered = _label_ok(joined) & _coords_ok(joined)
    kept = filtered & _complete()
    joined_counts = typed.agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if(filtered).alias("filtered"),
        F.count_if(kept).alias("timetable"),
        F.count_if(kept & (F.col("mode") == "tram")).alias("tram"),
        F.count_if(kept & (F.col("mode") == "bus")).alias("bus"),
    )
    joined_stages = ["joined", "filtered", "timetable", "tram", "bus"]
    pairs = ", ".join(f"'{s}', cast({s} as bigint)" for s in joined_stages)
    stage_rows = joined_counts.selectExpr(f"stack({len(joined_stages)}, {pairs}) as (stage, row_count)")
    for stage, df in (("departures", departures), ("stop_lines", stop_lines), ("catalogue", stops)):
        stage_rows = df.agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(stage).alias("stage"), "row_count").unionByName(stage_rows)
    return stage_rows


def write_timetable(timetable: DataFrame, path: str) -> None:
    """Save the timetable partitioned by mode; an existing path is never overwritten."""
    timetable.select(*TIMETABLE_COLUMNS).write.mode("errorifexists").partitionBy("mode").parquet(path)


def read_timetable(spark: SparkSession, path: str, mode: str | None = None) -> DataFrame:
    """Scan a saved timetable by column name; a mode reads only that partition."""
    tt = spark.read.schema(TIMETABLE_SCHEMA).parquet(path)
    if mode is not None:
        tt = tt.where(F.col("mode") == mode)
    return tt.select(*TIMETABLE_COLUMNS)


def anchor_calls(timetable: DataFrame, service_dates: Iterable[str]) -> DataFrame:
    """Every timetable row once per service date, with its planned instant.

    Rows with a malformed clock are left out. Dates are expanded per row,
    without a join. From a one-row generator the seconds cannot be copied into every
    later use, so each clock is read once, not again for every date.
    """
    dates = F.array(*[F.to_date(F.lit(d)) for d in service_dates])
    return (timetable
            .where(is_well_formed_clock(F.col("clock")))
            .withColumn("_seconds", F.explode(F.array(clock_seconds(F.col("clock")))))
            .withColumn("service_date", F.explode(dates))
            .withColumn("planned_ts", anchor_seconds(F.col("service_date"), F.col("_seconds")))
            .where(F.col("planned_ts").isNotNull())
            .select("line", "stop_name", "stop_lat", "stop_lon", "vehicle_id", "stop_id", "mode",
                    "service_date", "planned_ts"))


def timetable_summary(timetable: DataFrame) -> DataFrame:
    """Per mode: calls, distinct lines, vehicles, stops and names, and the service span."""
    secs = clock_seconds(F.col("clock"))
    return (timetable.withColumn("_secs", secs).groupBy("mode").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("line").alias("lines"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("stop_id").alias("stops"),
        F.count_distinct("stop_name").alias("stop_names"),
        F.min(F.when(F.col("_secs").isNotNull(), F.struct(F.col("_secs"), F.col("clock"))))["clock"]
        .alias("first_clock"),
        F.min(F.when(F.col("_secs").isNotNull(), F.struct(-F.col("_secs"), F.col("clock"))))["clock"]
        .alias("last_clock"),
    ))


def conflicting_stop_versions(stops: DataFrame) -> DataFrame:
    """Stop posts listed more than once in the catalogue, with how their versions differ."""
    return (stops.groupBy("stop_group", "stop_post").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("stop_name").alias("names"),
        F.count_distinct(F.struct("stop_lat_text", "stop_lon_text")).alias("positions"),
    ).where(F.col("versions") > 1))


def stops_named(stops: DataFrame, name: str) -> DataFrame:
    """Catalogue rows whose name equals ``name`` exactly (case, spaces and Unicode form matter)."""
    return stops.where(F.col("stop_name") == F.lit(name))


def stop_lines_matching(stops_lines: DataFrame, group_part: str, post_part: str) -> DataFrame:
    """Stop-line rows whose group and post contain the given texts (case-sensitive)."""
    return stops_lines.where(F.col("stop_group").contains(group_part)
                             & F.col("stop_post").contains(post_part))
