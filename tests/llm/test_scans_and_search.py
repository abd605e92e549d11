"""Personal data, ranked search and the source audit on small invented rows, against plain-Python versions."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from headway.llm import personal_data, ranked_search, source_audit
from headway.llm.perfect_hash import PerfectHash

DOCS = "doc_id long, text string, lang string, source string, row string, kind int, found string, term string"


def documents(spark, rows):
    """Rows with columns named like the operators' own."""
    return spark.createDataFrame([(i, text, lang, source, "x", 1, "y", "z") for i, text, lang, source in rows], DOCS)


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for n, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), n, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(found)]


def test_basic_kinds_equal_a_plain_search(spark):
    # Made-up addresses and numbers, whole and broken.
    rnd = random.Random(5)
    pieces = ["ann@mail.example.com", "a.b+c@x-y.org_z@w.net", "x@y", "@", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1",
              "0001.02.3.255", "4539 1488 0343 6467", "4539-1488-0343-6467", "4539148803436468", "12", "é", "漢字", "😀",
              "+48 22 555-01-99", "+1 (", "+1 234", ".", " ", "-", "\n", "+", "word", "7"]
    texts = ["".join(rnd.choice(pieces) + rnd.choice(["", " ", ", "]) for _ in range(rnd.randint(0, 25)))
             for _ in range(300)]
    rows = [*enumerate(texts), (None, None), (400, ""), (401, "a" * 20_000), (402, "1." * 100_000), (403, "1 " * 100_000),
            (7, texts[7])]
    docs = documents(spark, [(i, t, "en", "s") for i, t in rows])
    out = personal_data.find_personal_data(docs)
    assert out.columns == ["doc_id", "found"]
    basic = F.filter("found", lambda s: s["kind"] < len(personal_data.BASE_KINDS))
    got = sorted(((r[0] is None, r[0], r[1]) for r in out.select("doc_id", personal_data.span_list(basic)).collect()))
    assert got == sorted((i is None, i, ",".join(plain_spans(t or ""))) for i, t in rows)
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_every_span_is_counted_by_kind(spark, tmp_path):
    # Made-up addresses and numbers.
    texts = {1: "a@b.com c@d.org", 2: "+48 22 555-01-99 a@b.com", 3: "4539148803436467 10.0.0.1 1.2.3.4 x@y.net", 4: None,
             5: "10.0.0.1"}
    documents(spark, [(i, t, "en", "s") for i, t in texts.items()]).write.parquet(f"{tmp_path}/documents.parquet")
    for row in personal_data.personal_data_in_documents(spark, str(tmp_path)).collect():
        spans = plain_spans(texts[row.doc_id] or "")
        assert {k: row[f"n_{k}"] for k in PATTERNS} == {k: sum(s.startswith(k) for s in spans) for k in PATTERNS}
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()


def test_check_sums_and_context_decide(spark):
    # Made-up account and insurance numbers.
    texts = {1: "bank account GB82 WEST 1234 5698 7654 32 now", 2: "bank account GB82 WEST 1234 5698 7654 33 now",
             3: "social security 123-45-6789", 4: "part 123-45-6789", 5: "call +48 22 555 01 99", 6: "got +48 22 555 01 99"}
    docs = documents(spark, [(i, t, "en", "s") for i, t in texts.items()])
    kinds = list(personal_data.KINDS)
    got = {r.doc_id: [(kinds[s.kind], s.value, s.score) for s in r.found if kinds[s.kind] != "card"]
           for r in personal_data.find_personal_data(docs).collect()}
    assert got == {1: [("iban", "GB82 WEST 1234 5698 7654 32", 1.1)], 2: [], 3: [("ssn", "123-45-6789", 0.5)], 4: [],
                   5: [("phone", "+48 22 555 01 99", 0.9)], 6: [("phone", "+48 22 555 01 99", 0.7)]}


def terms_of(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(docs, items, k):
    pattern = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    bags = [(i, collections.Counter(terms_of(t, pattern))) for i, t in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = collections.Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms_of(text, pattern) if t in bag)
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, n + 1, i, -s) for n, (s, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("slice_bytes", [300, 1 << 20])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, slice_bytes):
    rnd = random.Random(8)
    words = ["the", "The", "of", *(f"w{i}" for i in range(60)), "é", "7"]

    def text(most):
        return " ".join(rnd.choice(words[:rnd.randint(3, len(words))]) for _ in range(rnd.randint(0, most)))

    docs = [(i, text(40)) for i in range(300)] + [(1000, None), (1001, ""), (None, "w1 w2"), (1002, "the of " * 9000)]
    docs += [(2000 + i, "w3 w5 w3") for i in range(25)] + [docs[4]]
    rnd.shuffle(docs)
    items = [(i, text(15)) for i in range(20)] + [(90, "the the the of of"), (91, None), (92, "unseen"), (93, "w3 w5")]
    monkeypatch.setattr(ranked_search, "slices", lambda b, n=slice_bytes: source_audit.slices(b, most_bytes=n))
    monkeypatch.setattr(ranked_search, "PACK_ITEMS", 7)
    frame = documents(spark, [(i, t, "en", "s") for i, t in docs]).repartition(3)
    wanted = spark.createDataFrame(items, "item_id long, text string")
    out = ranked_search.search_documents(frame, wanted)
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, out.collect()), key=str) == plain_hits(docs, items, 10)
    assert ranked_search.search_documents(frame.limit(0), wanted).count() == 0
    assert ranked_search.search_documents(frame, wanted.limit(0)).count() == 0


def test_reading_stops_only_when_ties_are_decided():
    rnd = np.random.default_rng(2)
    stopped = 0
    for _ in range(300):
        n = int(rnd.integers(1, 60))
        lists = []
        for _ in range(rnd.integers(1, 5)):
            places = rnd.permutation(n)[:rnd.integers(0, n + 1)]
            impacts = -np.sort(-rnd.integers(0, 2 ** rnd.integers(1, 12), len(places)))
            lists.append((places, impacts))
        total = np.zeros(n, np.int64)
        for places, impacts in lists:
            total[places] += impacts
        best = sorted((-s, i) for i, s in enumerate(total.tolist()) if s > 0)[:3]
        reads = []

        class Counted(np.ndarray):
            def __getitem__(self, key):
                reads.append(key)
                return super().__getitem__(key)

        places, sums = ranked_search.best_places([(p, i.view(Counted)) for p, i in lists], n, 3, first_read=2)
        assert list(zip((-sums).tolist(), places.tolist())) == best
        read = max((k.stop for k in reads if isinstance(k, slice)), default=0)
        stopped += read < max((len(p) for p, _ in lists), default=0)
    assert stopped > 20


def plain_audit(rows, least, top):
    texts = [(g or "", s or "", terms_of(t, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")) for _, t, g, s in rows]
    out = []
    for lang in {g for g, *_ in texts}:
        df = collections.Counter(t for g, _, ts in texts if g == lang for t in set(ts))
        kept = [t for t, n in df.items() if n >= least]
        counts = {s: collections.Counter() for g, s, _ in texts if g == lang}
        for g, s, ts in texts:
            if g == lang:
                counts[s].update(t for t in ts if t in kept)

        def shares(c):
            return {t: 1 + 10 ** 9 * (c[t] + 2) // (c.total() + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in counts.items()}
        q = shares(sum(counts.values(), collections.Counter()))
        for s in counts:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o) for o in counts if o != s]
            apart = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", apart, top)):
                found.sort(key=lambda x: (x[0], x[1].encode()))
                out += [(lang, s, part, item, -v, n + 1) for n, (v, item) in enumerate(found[:most])]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_audit_equals_plain_counts(spark, monkeypatch, small):
    rnd = random.Random(4)
    words = ["the", "The", "é", "漢", *("".join(rnd.choice("abcd") for _ in range(3)) for _ in range(50))]
    rows = [(i, " ".join(rnd.choices(words[:rnd.randint(3, 50)], k=rnd.randint(0, 40))) + rnd.choice(["", "1x2y", "É"]),
             rnd.choice(["en", "en", "pl", None]), rnd.choice(["a", "a", "a", "b", "c", "É", None])) for i in range(400)]
    rows += [(500, "rare words only", "de", "a"), (501, None, "de", "b"), (502, "", "fr", "lonely"), rows[3]]
    if small:  # many hash tables, passes, blocks and hand-overs
        for name, value in {"TABLE_TERMS": 9, "BROADCAST_BYTES": 300, "MOST_COUNTERS": 20, "BLOCK_CELLS": 30}.items():
            monkeypatch.setattr(source_audit, name, value)
    docs = documents(spark, rows).repartition(3)
    out = source_audit.source_divergence(docs, least_documents=5, top_terms=4)
    assert out.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, out.collect())) == plain_audit(rows, 5, 4)
    if small:
        assert source_audit.source_divergence(docs.limit(0)).count() == 0


def test_perfect_hash_knows_its_own_words_only():
    table = PerfectHash.build(pa.array([f"w{i}" for i in range(5000)]))
    slots = table.slots(pa.array([f"w{i}" for i in range(9000)]))
    assert sorted(slots[:5000].tolist()) == list(range(5000)) and (slots[5000:] == -1).all()
    assert PerfectHash.build(pa.array([], pa.string())).slots(pa.array(["a"])).tolist() == [-1]
