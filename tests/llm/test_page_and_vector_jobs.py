"""Web page, archive and vector operators on small invented rows."""

import hashlib
import io
import zipfile

import numpy as np
from pyspark.sql import functions as F

from headway.llm import neighbour_graph, page_text, web_archive


def test_articles_without_their_surroundings(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><script>if (a<b) '</p>'</script><div class='ad'>buy</div>"
            "<article><h1>Head &amp; line {0}</h1><p>first <b>bold</b>\n text<p>second {0}</article>"
            "<section class='comments'><p>reader {0}</p></section><footer>end</footer></body></html>")
    plain = "<body><div>Always the same</div><div class='text'><p>story {0}</p></div></body>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(4)]
    rows += [(i, f"http://b.example/{i}", plain.format(i)) for i in range(10, 14)]
    rows += [(20, None, None), (21, "", ""), (22, "http://c.example", "a < b & c")]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "Head & line 2\nfirst bold text\nsecond 2"
    assert got[11] == "story 11"  # what every page of the host repeats is template
    assert (got[20], got[21], got[22]) == ("", "", "a < b & c")


def test_names_and_copies_do_not_hide_the_article(spark):
    """Invented pages whose articles are easily taken for something else."""
    story = " ".join(f"word{k}" for k in range(60))
    rows = {
        1: ("http://a.example", f"<div style='overflow:hidden'><p>{story}</p></div>", story),
        2: ("http://b.example", f"<div aria-hidden='false'><p>{story}</p></div><div hidden>no</div>", story),
        3: ("http://c.example", f"<body class='has-sidebar comments-open'><article><p>{story}</p></article>", story),
        4: ("http://d.example", f"<article><div class='post-header'><h1>Title</h1></div><p>{story}</p></article>",
            f"Title\n{story}"),
        5: ("http://e.example", f"<div class='widget'><p>{story}</p></div><div class='comments'><p>{story}</p></div>", story),
        6: ("http://f.example", f"<section id='comments'><article>reader</article></section><p>{story}", story),
        7: ("http://g.example", f"<div class='x'><a href='/'>one place</a> <a href='/'>other</a></div><h1>T</h1>{story}",
            f"one place other\nT\n{story}"),
    }
    # A host with menus that only their links give away, and three copies of a guest's article with a layout of its own.
    page = "<div class='x'><a href='/{0}'>Place {0}</a></div><div class='t'>All {1}</div><div class='s'><p>{2} {0}</p></div>"
    for k in range(10, 15):
        rows[k] = ("http://h.example/", page.format(k, "rights", story), f"{story} {k}")
    for k in range(20, 23):
        rows[k] = ("http://h.example/", f"<div class='guest'><h2>Guest</h2><p>{story}</p></div>", f"Guest\n{story}")
    pages = spark.createDataFrame([(k, url, html) for k, (url, html, _) in rows.items()], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {k: text for k, (_, _, text) in rows.items()}
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    big = "é" * 600
    rows = [(1, "http://a/ü x", big), (2, "http://b", big), (3, None, "small"), (4, "http://c/%20x%", "small"),
            (7, "http://c/%20x y", ""), (8, "", ""),
            (5, "http://d", None), (None, "http://e", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = web_archive.write_archives(pages, f"file://{tmp_path}/archives", archive_bytes=300)
    got = {r.page_id: r for r in web_archive.read_archives(archives).collect()}
    assert len(got) == len(rows)
    for page_id, url, html in rows:
        data = (html or "").encode()
        r = got[page_id]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if page_id == 1 else ("response", None))
        assert r.payload == (None if page_id == 1 else html or "")


def test_zip64_directories_are_read():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.comment = b"a comment"
        with z.open("large", "w", force_zip64=True) as f:
            f.write(b"12345")
        z.writestr("packed", b"0" * 99, zipfile.ZIP_DEFLATED)
    size = len(out.getvalue())
    members = web_archive.zip_members(out, size)
    assert set(members) == {"large"}
    start, length = members["large"]
    assert out.getvalue()[start:start + length] == b"12345"


def test_directories_behind_a_64_bit_end_record_are_read(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)  # two members are enough for the large format
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("first", b"12345")
        z.writestr("second", b"678")
    data = bytearray(out.getvalue())
    assert data[-98:-94] == b"PK\x06\x06" and data[-42:-38] == b"PK\x06\x07"
    data[-14:-2] = b"\xff" * 12  # as in archives too large for the old fields
    members = web_archive.zip_members(io.BytesIO(data), len(data))
    assert {name: bytes(data[start:start + length]) for name, (start, length) in members.items()} == {
        "first": b"12345", "second": b"678"}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:140] = vectors[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, vectors[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbour_graph.nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 400, 20)) and all(len(v) == 20 for v in got.values())
    hits = 0
    for q, found in got.items():
        order = sorted((-round(float(vectors[q] @ v), 12), i) for i, v in enumerate(vectors) if i != q)
        hits += len({i for _, i in order[:20]} & set(found))
    assert hits >= 0.9 * 20 * len(got)
    assert got[100] == list(range(101, 121))


def test_neighbours_of_large_values_and_many_rows(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 12)) * 1e6
    vectors[:1500] *= 1e-9  # short vectors beside long ones
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest_vectors(table, F.col("vec_id") % 100 == 0).collect()
    scores = vectors[::100] @ vectors.T
    scores[np.arange(30), np.arange(0, 3000, 100)] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :20]
    assert len(found) == 600
    assert sum(r.vec_id in nearest[r.query_id // 100] for r in found) >= 0.9 * 600
    assert all(np.isclose(r.score, vectors[r.query_id] @ vectors[r.vec_id]) for r in found)
    assert neighbour_graph.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_search_goes_on_while_it_finds_nodes(spark, tmp_path):
    nodes = spark.createDataFrame([(i, [float(i)]) for i in range(17)], "vec_id long, v array<double>")
    edges = spark.createDataFrame([(i, i + k, 0.0) for i in range(17) for k in (1, 2) if i + k < 17],
                                  "node long, other long, score double")
    queries = spark.createDataFrame([(0, [1.0], 0)], "query_id long, q array<double>, start long")
    found = neighbour_graph.greedy_search(queries, edges, nodes, str(tmp_path))
    assert {r.other for r in found.collect()} == set(range(17))
