"""Text operators on small invented rows, against plain-Python versions."""

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from headway.llm import decontamination, license_scan, line_dedup, near_duplicates, sentence_pieces, token_counts
from headway.llm import toxicity

DOCS = "doc_id long, text string, start int, row string"


def documents(spark, texts):
    """Rows with null ids, repeated rows and columns named like the operators' own."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in texts], DOCS)


def sentences(seed, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 8))) for _ in range(n))


def test_repeated_lines_keep_their_first_copy(spark):
    shared = ["one line", "two line", "three line", "four line"]
    long_line = sentences(1, 60)
    docs = documents(spark, [
        (1, "\n".join(["own a", *shared])), (2, "\n".join([*shared, "own b"])), (3, "two line\nthree line"),
        (4, long_line), (5, f"before\n{long_line}"), (6, None), (7, ""), (None, "\n\n\n"), (8, "\n\n\n"), (8, "\n\n\n")])
    out = line_dedup.drop_repeated_lines(docs, removed="removed")
    assert out.columns == [*docs.columns, "removed"]
    got = sorted(((r.doc_id or 0, r.text, r.removed) for r in out.collect()), key=str)
    assert got == sorted([
        (1, "\n".join(["own a", *shared]), 0), (2, "own b", 4), (3, "two line\nthree line", 0), (4, long_line, 0),
        (5, "before", 1), (6, None, 0), (7, "", 0), (0, "\n\n\n", 0), (8, "\n\n\n", 0), (8, "\n\n\n", 0)], key=str)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_two_lines_that_make_a_long_passage_are_removed(spark):
    first, second = sentences(1, 30), sentences(2, 25)
    docs = documents(spark, [(1, f"{first}\n{second}"), (2, f"own a\n{first}\n{second}"), (3, f"{second}\nown b"),
                             (4, "short\nlines"), (5, "short\nlines")])
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: f"{first}\n{second}", 2: "own a", 3: f"{second}\nown b", 4: "short\nlines", 5: "short\nlines"}


def test_license_phrases_equal_a_plain_search(spark):
    rnd = random.Random(3)
    pieces = ["MIT License", "mit", "license", "Apache-License", "general public license", "GENERAL public", "é", "word", "."]
    texts = [" ".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 30))) for _ in range(60)] + [None, ""]
    notice = ("this program is free software, you can redistribute it and modify it under the terms of the "
              "gnu general public licence as published by the free software foundation")
    got = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, [*enumerate(texts), (99, notice)])).collect()}
    assert len(got) == len(texts) + 1
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(k, label) for label, p in license_scan.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(p.split())] == p.split()]
        r = got[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert got[99].labels == "gpl" and not got[99].base_labels and 0 < got[99].score < 1


def test_each_license_notice_gets_its_own_label_only(spark):
    rnd = random.Random(4)
    notices = license_scan.NOTICES
    texts = [f"{sentences(k, 9)} {n}. {sentences(k + 50, 9)}" for k, n in enumerate(notices.values())]
    expected = [{label} for label in notices]
    for k in range(40):  # several notices in one text, each found by a plain comparison of words
        picked = [rnd.choice(list(notices)) for _ in range(rnd.randint(2, 5))]
        texts.append(" ".join(f"{notices[p]} {sentences(100 + k, 6)}" for p in picked))
        expected.append(set(picked))
    texts += ["All rights reserved. " * 500, "licensed under a CC BY-NC", "Licensed under CC", "Licensed under CC BY 4.0"]
    expected += [{"all-rights-reserved"}, {"cc-by-nc"}, set(), {"cc-by"}]
    got = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, enumerate(texts))).collect()}
    for k, labels in enumerate(expected):
        assert set(filter(None, got[k].labels.split(","))) == labels, texts[k][:200]
        assert 0 <= got[k].score <= 1
    empty = license_scan.scan_licenses(documents(spark, []))
    assert empty.count() == 0


def exact_classes(texts):
    """The first text of each text's class, from the similarity of all pairs."""
    def runs(text):
        w = text.split()
        return collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))

    parent = list(range(len(texts)))

    def top(i):
        return i if parent[i] == i else top(parent[i])

    bags = {i: runs(t) for i, t in enumerate(texts) if t and t.strip()}
    for i, a in bags.items():
        for j, b in bags.items():
            if i < j and top(i) != top(j):
                shared = sum((a & b).values())
                if shared / (sum(a.values()) + sum(b.values()) - shared) >= 0.8:
                    parent[max(top(i), top(j))] = min(top(i), top(j))
    return {i: top(i) for i in range(len(texts))}


@pytest.mark.parametrize("copies", [1, 40])
def test_near_duplicates_equal_exact_similarity(spark, copies):
    rnd, texts = random.Random(5), []
    for group in range(6):
        words = sentences(group, 120).split()
        for _ in range(8):
            changed = list(words)
            for _ in range(rnd.choice([0, 1, 1, 2, 6, 20])):
                changed[rnd.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    texts += [sentences(50, 3)] * copies + ["two words", None, "", "  "]

    got = near_duplicates.near_duplicate_classes(documents(spark, enumerate(texts)))
    assert {r.doc_id: r.class_id for r in got.collect()} == exact_classes(texts)


def test_near_duplicates_far_from_the_centre_of_a_large_group(spark):
    rnd, words, texts = random.Random(11), sentences(60, 300).split(), []
    for n in range(160):
        changed = list(words)
        for at in rnd.sample(range(300), rnd.randint(3, 12)):
            changed[at] = f"changed{n}"
        texts.append(" ".join(changed))
    got = near_duplicates.near_duplicate_classes(documents(spark, enumerate(texts)))
    assert {r.doc_id: r.class_id for r in got.collect()} == exact_classes(texts)


def test_weighted_signatures_are_unbiased():
    texts = ["a b c d e f g h " * 30, "a b c d e f g h " * 10 + sentences(2, 90)]
    owner, runs, counts = near_duplicates.shingles(texts * 200)
    bags = [dict(zip(runs[owner == k].tolist(), counts[owner == k].tolist())) for k in (0, 1)]
    shared = sum(min(n, bags[1].get(r, 0)) for r, n in bags[0].items())
    exact = shared / (sum(bags[0].values()) + sum(bags[1].values()) - shared)
    agreements = []
    for salt in range(40):
        values = near_duplicates.weighted_signatures(*near_duplicates.shingles(texts)[:1],
                                                     runs[owner < 2] + salt * 1_000_003, counts[owner < 2], 2)
        agreements.append((values[0] == values[1]).mean())
    assert abs(sum(agreements) / 40 - exact) < 0.03


def test_leaks_need_question_and_answer(spark):
    question, answer = sentences(1, 20), sentences(2, 8)
    items = spark.createDataFrame([(5, f"{question}. {answer}."), (6, None), (7, "...")], "item_id long, text string")
    docs = documents(spark, [
        (1, f"{sentences(3, 300)} {question}, {answer} {sentences(4, 80)}"), (2, f"{sentences(3, 90)} {question}"),
        (3, sentences(9, 500)), (4, None), (5, ""), (None, f"{question} {answer}".upper())])
    got = decontamination.benchmark_leaks(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 5), (None, 5)}
    assert decontamination.benchmark_leaks(docs, items.limit(0)).count() == 0


def test_retrieval_equals_plain_scores_however_items_are_split(spark, monkeypatch):
    rnd = random.Random(8)
    vocabulary = [f"w{min(rnd.randrange(400), rnd.randrange(400))}" for _ in range(600)]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(4, 150))) for _ in range(60)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    docs = [[], ["unknown"], *([w for part in (rnd.choices(vocabulary, k=rnd.randint(0, 200)), rnd.choice(texts).split(),
                                               rnd.choices(vocabulary, k=90)) for w in part if rnd.random() < 0.95]
                               for _ in range(40))]
    step, parts = decontamination.STEP_WORDS, [(i, p) for i, t in enumerate(texts) for p in decontamination.item_parts(t)]
    known = decontamination.Statistics(len(parts), sum(len(p) for _, p in parts) / len(parts),
                                       collections.Counter(w for _, p in parts for w in set(p)))
    expected = collections.Counter()
    for d, words in enumerate(docs):
        for at in range(max(-(-len(words) // step) - 1, 1)):
            passage = set(words[at * step:(at + 2) * step])
            for i, p in parts:
                weights = decontamination.ItemIndex._weights(p, known)
                if sum(x for w, x in weights.items() if w in passage) >= decontamination.LEAST_SCORE * sum(weights.values()):
                    expected[d, at, i] += 1
    assert len(expected) > 40
    monkeypatch.setattr(decontamination, "PASSAGES", 2)
    for size in (1000, 7):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        got = collections.Counter((d, at, index.items[i][0]) for index in decontamination._indexes(items)
                                  for d, at, i, _ in index.retrieve(docs))
        assert got == expected


ODD_TEXTS = [None, "", " ", "  two  blanks ", "a\n\n b\tc\r\n", "日本語 テスト", "😀😀 x", "a" * 3000, " " * 500, "<s> </s> <0x0A>"]


def test_pieces_equal_the_library_and_decode_back(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=sentence_pieces.default_model())
    texts = [*ODD_TEXTS, "9 m². x²y .a a_b 12ab ½.", *(f"The {sentences(i, 40)}, Université of {i * 37}!" for i in range(30))]
    ids = documents(spark, enumerate(texts)).withColumn("ids", sentence_pieces.encode_pieces(F.col("text")))
    for r in ids.withColumn("back", sentence_pieces.decode_pieces(F.col("ids"))).collect():
        assert r.back == r.text
        assert r.ids == (None if r.text is None else library.encode(r.text))


def test_section_tokens_add_up_to_the_whole_text(spark):
    encoding, _ = token_counts.load_encoding(token_counts.default_ranks())
    rows = documents(spark, enumerate(ODD_TEXTS)).select("text", token_counts.section_tokens(F.col("text")).alias("s")).collect()
    for r in rows:
        text = r.text or ""
        assert len(r.s) == text.count("\n") + 1
        assert sum(s.n_tokens for s in r.s) == len(encoding.encode_ordinary(text))
        assert sum(s.n_bytes for s in r.s) == len(text.encode())


def test_toxicity_on_held_out_rows(spark):
    rnd = random.Random(1)  # invented words stand for insults
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        words = sentences(i, 30).split()
        if toxic:
            words[rnd.randrange(30)] = rnd.choice(["vilewort", "grimword"])
        rows.append((i, " ".join(words), int(toxic), int(toxic or i % 7 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, rude int")
    chain = toxicity.fit_chain(table.where("doc_id < 400"), ("rude", "toxic"))
    held_out = chain.predict(table.where("doc_id >= 400")).collect()
    assert sum((r.p_toxic >= 0.5) == bool(r.toxic) for r in held_out) >= 0.98 * len(held_out)
    odd = chain.predict(documents(spark, [(1, None), (None, "")])).collect()
    assert all(0 < r.p_toxic < 0.5 for r in odd)
    empty = toxicity.fit_chain(table.limit(0), ("rude", "toxic"))
    assert empty.predict(table.limit(1)).first().p_toxic == 0.5


def test_training_texts_are_not_shuffled(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 0.5 if i % 5 else None, 0) for i in range(100, 300)],
                                   "doc_id long, quality double, toxic int")
    monkeypatch.setattr(toxicity, "_fit_drawn", lambda drawn, categories: drawn)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        drawn = toxicity.chain_for(docs, labels)
        plan = drawn._jdf.queryExecution().executedPlan().toString()
        assert plan.index("BroadcastHashJoin") < plan.index("SortMergeJoin")
        assert sorted(r.doc_id for r in drawn.collect()) == [i for i in range(100, 200) if i % 5]
        monkeypatch.setattr(toxicity, "TRAINING_DOCUMENTS", 20)
        assert 5 <= toxicity.chain_for(docs, labels).count() <= 40
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_components_of_chains_and_stars(spark):
    from headway.llm.components import connected_components

    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(205, 201), (205, 203), (201, 202)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 130)}, 202: 201, 203: 201, 205: 201}


def test_white_space_of_any_length_is_counted(spark, monkeypatch):
    encoding, _ = token_counts.load_encoding(token_counts.default_ranks())
    # Short runs, encoded apart as well, give the same tokens as the whole text.
    monkeypatch.setattr(token_counts, "LONG_SPACE", re.compile(token_counts.LONG_SPACE.pattern.replace("100000", "3")))
    for text in ("a    b", "a \n\n\n b  ", "   ", "    \n", "x\t\t\t\ty\u3000\u3000\u3000 z", "a   b   c"):
        assert token_counts.encode_whole(text, encoding).tolist() == encoding.encode(text)
    monkeypatch.undo()
    docs = documents(spark, [(1, "a" + " " * 1_000_000 + "b")])
    [section] = docs.select(token_counts.section_tokens(F.col("text")).alias("s")).first().s
    assert section.n_bytes == 1_000_002 and section.n_tokens > 2


@pytest.mark.parametrize("method, answer, reason", [
    ("is_byte", False, "single bytes"),
    ("get_score", -7.25, "ranked by merges"),
    ("decode", "fin A", "changes characters"),
])
def test_piece_models_of_other_kinds_are_refused(monkeypatch, method, answer, reason):
    sentencepiece = pytest.importorskip("sentencepiece")
    monkeypatch.setattr(sentencepiece.SentencePieceProcessor, method, lambda self, *args: answer)
    with pytest.raises(ValueError, match=reason):
        sentence_pieces.PieceModel(sentence_pieces.default_model())
