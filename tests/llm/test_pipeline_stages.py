"""Each stage of the corpus pipeline on small invented documents."""

import random

import pytest

import corpus_pipeline

# Columns named like those that the stages add on the way.
DOCS = ("doc_id long, text string, n_chars long, removed_lines int, key string, p_toxic double, piece_ids string, "
        "class_id int")


def documents(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), 5, "k", 0.5, "p", 3) for i, t in rows], DOCS)


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 8))) for _ in range(n))


def kept(docs, stage, spark, folder=""):
    out = stage(spark, docs, str(folder))
    assert out.columns[:len(docs.columns)] == docs.columns
    rows = out.collect()
    assert all((r.removed_lines, r.key, r.p_toxic, r.piece_ids, r.class_id) == (5, "k", 0.5, "p", 3) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str)


def test_toxic_documents_go(spark, tmp_path):
    # Made-up stand-ins for rude and for clean words.
    texts = [(i, f"{prose(i, 20)} {'grumblefoo snarlbar' if i % 2 else 'pleasant morning'}") for i in range(200)]
    spark.createDataFrame([(i, 1 - i % 2, i % 2) for i, _ in texts], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, [*texts, (900, None), (901, ""), (None, "pleasant morning"), (902, "grumblefoo snarlbar")])
    ids = {i for i, _ in kept(docs, corpus_pipeline.drop_toxic, spark, tmp_path)}
    assert ids >= {i for i, _ in texts if i % 2 == 0} | {None} and not ids & {902, *range(1, 200, 2)}


def test_documents_that_lose_all_their_text_go(spark):
    passage = prose(1, 60)
    docs = documents(spark, [(1, passage), (2, f"{passage}\n\t"), (3, f"own\n{passage}"), (4, None), (5, ""), (6, " \n")])
    assert kept(docs, corpus_pipeline.drop_repeated_passages, spark) == sorted(
        [(1, passage), (3, "own"), (4, None), (5, ""), (6, " \n")], key=str)


def test_one_document_of_each_class_stays(spark):
    a, b, c = prose(1, 80), prose(2, 80), prose(3, 80)
    docs = documents(spark, [(1, a), (2, a), (3, f"{a} more"), (4, b), (4, b), (4, c), (None, a), (None, prose(5, 80)),
                             (None, prose(5, 80)), (7, None), (7, None), (8, "")])
    assert kept(docs, corpus_pipeline.keep_one_of_each_class, spark) == sorted(
        [(1, a), (4, b), (4, c), (None, prose(5, 80)), (7, None), (8, "")], key=str)


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item = f"{prose(1, 15)}? {prose(2, 15)}."
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(1, f"{prose(3, 50)} {item} {prose(4, 50)}"), (1, prose(5, 50)), (None, item), (3, None)])
    assert kept(docs, corpus_pipeline.drop_benchmark_leaks, spark, tmp_path) == sorted([(1, prose(5, 50)), (3, None)], key=str)


def test_encoded_documents_give_back_their_text(spark):
    docs = documents(spark, [(1, "Some  text\nof two lines"), (2, ""), (3, None)])
    out = corpus_pipeline.encode(spark, docs, "")
    assert out.columns == [*docs.columns, "piece_ids_", "decoded_text"]
    assert {r.doc_id: r.decoded_text for r in out.collect()}[1] == "Some  text\nof two lines"


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_repeated_passages, corpus_pipeline.keep_one_of_each_class,
                                   corpus_pipeline.encode])
def test_no_documents_give_none(spark, stage):
    assert stage(spark, documents(spark, []), "").count() == 0
