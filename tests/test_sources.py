"""Fetching answers with an injected fetcher, landing them, and profiling helpers."""

import tempfile


from headway.operators import profiling
from headway.operators import timetable as tt
from headway.sources import api_answers as api


def test_fetch_retries_and_lands_one_row_per_request(spark):
    requests = spark.createDataFrame([("1001", "01"), ("1001", "02"), ("9999", "01")], "stop_group string, stop_post string")
    reqs = api.line_requests(requests, "https://example.invalid/lines?busstopId={stop_group}&busstopNr={stop_post}")

    def fetch(url):
        # Made-up service: the first post answers, the second always fails, the third raises.
        if "busstopNr=01" in url and "1001" in url:
            return 200, '{"result":[{"values":[{"value":"17","key":"linia"}]}]}'
        if "busstopNr=02" in url:
            return 503, "<html>busy</html>"
        raise OSError("unreachable")

    fetched = api.fetch_responses(reqs, fetch=fetch, partitions=2)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/landed"
    landed = api.land_responses(fetched, api.LINE_REQUEST, out)
    rows = {(r.stop_group, r.stop_post): (r.http_status, r.body) for r in landed.collect()}
    assert rows[("1001", "01")][0] == 200
    assert rows[("1001", "02")] == (503, "<html>busy</html>")
    assert rows[("9999", "01")][0] == 0 and "unreachable" in rows[("9999", "01")][1]
    lines = tt.lines_per_stop(landed).collect()
    assert [(r.stop_group, r.stop_post, r.line_label) for r in lines] == [("1001", "01", "17")]


def test_request_urls_encode_values(spark):
    df = spark.createDataFrame([("1001", "01", "Z-13 A")], "stop_group string, stop_post string, line_label string")
    url = api.departure_requests(df, "http://h/d?s={stop_group}&p={stop_post}&line={line_label}").first().url
    assert url == "http://h/d?s=1001&p=01&line=Z-13+A"


def test_partition_sizes_cover_every_row(spark):
    sizes = profiling.partition_sizes(spark.range(100), ["id"]).collect()
    assert len(sizes) == int(spark.conf.get("spark.sql.shuffle.partitions")) and sum(r.rows for r in sizes) == 100


def test_count_and_top_keys_group_missing_keys(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,), (None,), ("c",)], "k string")
    counts = profiling.count_by_key(df, "k")
    assert {r.key: r["count"] for r in counts.collect()} == {"a": 1, "b": 2, None: 2, "c": 1}
    top = [(r["rank"], r.key) for r in profiling.top_keys(counts, 3).collect()]
    assert top == [(1, None), (2, "b"), (3, "a")]


def test_scans_are_dealt_out_only_on_request(spark, tmp_path):
    from headway.sources import tables

    spark.range(0, 1000, numPartitions=1).write.parquet(f"{tmp_path}/t.parquet")
    assert "Exchange" not in tables.read_table(spark, str(tmp_path), "t")._jdf.queryExecution().toString()
    spark.conf.set(tables.SCAN_PARTITIONS, "8")
    try:
        dealt = tables.read_table(spark, str(tmp_path), "t")
        assert dealt.rdd.getNumPartitions() == 8 and dealt.count() == 1000
    finally:
        spark.conf.unset(tables.SCAN_PARTITIONS)
