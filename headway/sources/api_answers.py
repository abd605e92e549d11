"""Landed answers of the transit REST API.

Each fetch is landed once as a row ``(request columns, fetched_at,
http_status, body)``. The parsed tables use only the latest usable answer of
each request, so retries and repeated fetches never duplicate records, and
nothing is fetched twice to build them.
"""

from __future__ import annotations

import datetime
import re
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.api import is_usable, parse_envelope, record_value, unusable_reason

# Request columns that identify one request, per answer table.
STOP_REQUEST = ("page",)
LINE_REQUEST = ("stop_group", "stop_post")
DEPARTURE_REQUEST = ("stop_group", "stop_post", "line_label")


def with_envelope(answers: DataFrame) -> DataFrame:
    """Adds the parsed envelope and the usability flag."""
    # From a one-row generator the parsed envelope cannot be copied into every use, so it is parsed once.
    return (answers.select("*", F.explode(F.array(parse_envelope(F.col("body")))).alias("_envelope"))
            .withColumn("_usable", is_usable(F.col("http_status"), F.col("body"), F.col("_envelope"))))


def latest_usable(answers: DataFrame, request: Sequence[str]) -> DataFrame:
    """The latest usable answer of each request (latest ``fetched_at``, then larger ``response_id``)."""
    parsed = with_envelope(answers).where("_usable")
    newest_first = Window.partitionBy(*request).orderBy(
        F.col("fetched_at").desc(), F.col("response_id").desc())
    return (parsed.withColumn("_rank", F.row_number().over(newest_first))
            .where(F.col("_rank") == 1).drop("_rank"))


def records(answers: DataFrame, request: Sequence[str]) -> DataFrame:
    """One row per record of the latest usable answers: the request columns and ``values``."""
    return (latest_usable(answers, request)
            .select(*request, F.explode(F.col("_envelope.result")).alias("_record"))
            .select(*request, F.col("_record.values").alias("values")))


def flatten(answers: DataFrame, request: Sequence[str], fields: Sequence[tuple[str, str]],
            keep_request: bool = True) -> DataFrame:
    """One row per record, one column per ``(column, key)`` pair; a repeated key keeps
    its last value and a missing key gives null."""
    recs = records(answers, request)
    # From a one-row generator the values cannot be copied into every later use, so each is looked up once.
    found = F.inline(F.array(F.struct(*(record_value(F.col("values"), key).alias(name) for name, key in fields))))
    return recs.select(*(request if keep_request else ()), found)


def rejected_answers(answers: DataFrame, source: str, request: Sequence[str]) -> DataFrame:
    """Unusable answers with the first reason that applies, and whether the same request
    has a usable answer fetched later."""
    parsed = with_envelope(answers)
    last_usable = (parsed.where("_usable").groupBy(*request)
                   .agg(F.max("fetched_at").alias("_last_usable_at")))
    bad = parsed.where(~F.col("_usable"))
    return (bad.join(last_usable, list(request), "left")
            .select(
                F.lit(source).alias("source"),
                F.col("response_id"),
                F.col("http_status"),
                unusable_reason(F.col("http_status"), F.col("body")).alias("reason"),
                F.coalesce(F.col("_last_usable_at") > F.col("fetched_at"), F.lit(False)).alias("retried"),
            ))


def outstanding_requests(needed: DataFrame, answers: DataFrame, source: str, request: Sequence[str]) -> DataFrame:
    """The needed requests without any usable answer: ``source``, the request columns and ``attempts``.

    Requests already sent count as needed. ``attempts`` is the number of answers
    landed for the request, 0 if it was never sent. Requests with a null part are left out.
    """
    sent = with_envelope(answers).groupBy(*request).agg(
        F.count("*").alias("attempts"), F.max(F.col("_usable").cast("int")).alias("usable"))
    known = needed.select(*request).distinct().join(sent, list(request), "full")
    return (known.dropna(subset=list(request)).where(F.coalesce("usable", F.lit(0)) == 0)
            .select(F.lit(source).alias("source"), *request,
                    F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts")))


# Fields a fetch adds to each request row.
FETCHED_FIELDS = [
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


def fetch_responses(requests: DataFrame, url_col: str = "url", id_col: str = "request_id",
                    fetch: Callable[[str], tuple[int, str]] | None = None,
                    attempts: int = 3, partitions: int | None = None, per_second: float | None = None,
                    pause_s: float = 1.0) -> DataFrame:
    """Fetch every request's URL on the executors; one answer row per request.

    ``requests`` holds one row per request with a unique ``id_col`` (a long,
    kept as ``response_id``), the URL and any request columns, which are
    carried through unchanged. ``fetch(url) -> (status, body)`` defaults to an
    HTTP GET with a 30-second time-out. Requests are spread over
    ``partitions`` tasks, which also bounds the number of concurrent calls; each
    task makes at most ``per_second`` calls a second. A failed call, refused ones
    (status 429) included, is tried up to ``attempts`` times, after pauses of
    ``pause_s`` that double each time; the last status and body
    are kept, and a call that never answers gets status 0 and the error text.
    Land the result once (:func:`land_responses`) and build the parsed tables
    from that copy: calls are not repeatable, so nothing downstream should
    recompute them.
    """
    if fetch is None:
        def fetch(url: str, timeout_s: float = 30.0) -> tuple[int, str]:
            """GET the URL; HTTP errors return their own status and body."""
            import urllib.error
            import urllib.request

            try:
                with urllib.request.urlopen(url, timeout=timeout_s) as answer:
                    return getattr(answer, "status", 200) or 200, answer.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                return err.code, err.read().decode("utf-8", "replace")

    spread_out = requests.withColumnRenamed(id_col, "response_id").withColumn(
        "response_id", F.col("response_id").cast("long"))
    if partitions:
        spread_out = spread_out.repartition(partitions)
    schema = T.StructType(spread_out.schema.fields + FETCHED_FIELDS)

    def call_all(batches):
        free_at = 0.0
        for batch in batches:
            answers = []
            for url in batch[url_col]:
                status, body, error = 0, None, None
                for attempt in range(max(1, attempts)):
                    pause = pause_s * 2 ** (attempt - 1) if attempt else 0.0
                    time.sleep(max(pause, free_at - time.monotonic(), 0.0))
                    free_at = time.monotonic() + (1 / per_second if per_second else 0.0)
                    try:
                        status, body = fetch(url)
                        error = None
                        if status == 200:
                            break
                    except Exception as exc:
                        status, body, error = 0, None, f"{type(exc).__name__}: {exc}"
                answers.append((datetime.datetime.now(datetime.timezone.utc), status, body, error))
            batch["fetched_at"] = [a[0] for a in answers]
            batch["http_status"] = [a[1] for a in answers]
            batch["body"] = [a[2] for a in answers]
            batch["error"] = [a[3] for a in answers]
            yield batch

    return spread_out.mapInPandas(call_all, schema)


def fill_url(template: str) -> "F.Column":
    """URL column from a template whose ``{column}`` fields take URL-encoded row values.

    Endpoints, resource ids and keys are the caller's: e.g.
    ``"https://host/api/action/dbtimetable_get/?id=RES&busstopId={stop_group}&busstopNr={stop_post}&apikey=KEY"``.
    """
    parts = []
    pos = 0
    for m in re.finditer(r"\{([A-Za-z_][A-Za-z0-9_]*)\}", template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(F.url_encode(F.col(m.group(1))))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def line_requests(stops: DataFrame, template: str) -> DataFrame:
    """One lines-per-stop request per distinct catalogue post."""
    return (stops.select("stop_group", "stop_post").where(F.col("stop_group").isNotNull() & F.col("stop_post").isNotNull())
            .distinct()
            .withColumn("url", fill_url(template))
            .withColumn("request_id", F.xxhash64("stop_group", "stop_post")))


def departure_requests(stop_lines: DataFrame, template: str) -> DataFrame:
    """One departures request per distinct post and line label."""
    return (stop_lines.select("stop_group", "stop_post", "line_label")
            .where(F.col("stop_group").isNotNull() & F.col("stop_post").isNotNull() & F.col("line_label").isNotNull())
            .distinct()
            .withColumn("url", fill_url(template))
            .withColumn("request_id", F.xxhash64("stop_group", "stop_post", "line_label")))


def land_responses(fetched: DataFrame, request: Sequence[str], path: str) -> DataFrame:
    """Land fetched answers once at ``path`` in the layout the parsers read: request
    columns, ``response_id``, ``fetched_at``, ``http_status`` and ``body`` (the error
    text when there was no answer). Written straight from the fetch, without a shuffle."""
    (fetched.select("response_id", *request, "fetched_at", "http_status",
                    F.coalesce(F.col("body"), F.col("error"), F.lit("")).alias("body"))
     .write.mode("errorifexists").parquet(path))
    return fetched.sparkSession.read.parquet(path)
