"""Ranked search by exact integer scores, reading lists sorted by impact until nothing can change any more."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.tables import read_table
from headway.llm.terms import LETTERS_AND_DIGITS, numbered, slices, words_of
from headway.session import job_dir

HITS = 10
# Entries read from each list before the first look at the bounds.
FIRST_READ = 256
# Searches answered together.
PACK_ITEMS = 1000

POSTINGS = "segment long, term string, places array<int>, counts array<int>"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An inverted index per segment of documents: for each term the places and counts.

    Places number the documents of a segment in the order of their ids, nulls
    last, which also breaks ties. The row without a term holds all ids and
    the number of terms of each document.
    """
    task = TaskContext.get().partitionId() << 32
    for n, part in enumerate(slices(batches)):
        part = part.take(pc.sort_indices(part["id"], null_placement="at_end"))
        owner, words = words_of(part["text"], LETTERS_AND_DIGITS)
        codes, terms = numbered(words)
        found, counts = np.unique(codes * len(part) + owner, return_counts=True)
        lists = np.searchsorted(found // len(part), np.arange(len(terms) + 1)).astype(np.int32)
        lengths = np.bincount(owner, minlength=len(part)).astype(np.int32)
        ids = part["id"]

        def with_whole(values: np.ndarray, last: np.ndarray) -> pa.ListArray:
            return pa.ListArray.from_arrays(pa.array([*lists, len(values) + len(last)], pa.int32()),
                                            pa.array(np.concatenate([values, last]).astype(np.int32)))

        ids = pa.ListArray.from_arrays(pa.array([0] * (len(terms) + 1) + [len(ids)], pa.int32()), ids)
        yield pa.record_batch([pa.array(np.full(len(terms) + 1, task + n)),
                               pa.concat_arrays([terms, pa.nulls(1, terms.type)]),
                               with_whole(found % len(part), np.empty(0)), with_whole(counts, lengths), ids],
                              names=["segment", "term", "places", "counts", "ids"])


def _terms_of_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        owner, words = words_of(part["text"], LETTERS_AND_DIGITS)
        codes, terms = numbered(words)
        found, times = np.unique(owner * len(terms) + codes, return_counts=True)
        yield pa.record_batch([part["item"].take(pa.array(found // max(len(terms), 1))),
                               terms.take(pa.array(found % max(len(terms), 1))), pa.array(times)],
                              names=["item", "term", "times"])


def best_places(lists: list[tuple[np.ndarray, np.ndarray]], n_places: int, hits: int,
                first_read: int = FIRST_READ) -> tuple[np.ndarray, np.ndarray]:
    """The places with the highest sums over all lists, and these sums.

    Each list has places and their impacts, highest first, and is only read from
    the front. What was read of a place is the lower bound of its score; what the
    lists that it was not yet met in can still hold is added for the upper bound.
    Reading ends when the scores of the best are final and no other place can
    reach them, equal scores going to the smaller place. Scores of 0 are no hits.
    """
    lower, depth, step = np.zeros(n_places, np.int64), 0, first_read
    while True:
        for places, impacts in lists:
            lower[places[depth:depth + step]] += impacts[depth:depth + step]
        depth += step
        step = depth
        open_lists = [(places, int(impacts[depth])) for places, impacts in lists if len(impacts) > depth]
        missing = np.full(n_places, sum(most for _, most in open_lists), np.int64)
        for places, most in open_lists:
            missing[places[:depth]] -= most
        best = np.arange(n_places)
        if n_places > hits:
            # All places that tie with the last hit stay in until the order decides.
            best = np.flatnonzero(lower >= np.partition(lower, n_places - hits)[n_places - hits])
        best = best[np.lexsort((best, -lower[best]))][:hits]
        best = best[lower[best] > 0]
        if not open_lists:
            return best, lower[best]
        if len(best) < hits or missing[best].any():
            continue
        upper = lower + missing
        upper[best] = -1
        last = best[-1]
        if not ((upper > lower[last]) | ((upper == lower[last]) & (np.arange(n_places) < last))).any():
            return best, lower[best]


def _search(documents: int, terms: int, hits: int) -> Callable[[pa.Table], pa.Table]:
    """Finds the best documents of one segment for each item of a pack."""
    def search(rows: pa.Table) -> pa.Table:
        whole = rows.filter(rows["term"].is_null())
        lengths, ids = whole["counts"][0].values.to_numpy().astype(np.int64), whole["ids"][0].values
        damping = 25 + 75 * lengths * documents // terms
        lists: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        rows = rows.filter(rows["term"].is_valid())
        for places, counts, weight, items in zip(rows["places"], rows["counts"], rows["weight"].to_pylist(),
                                                 rows["items"].to_pylist()):
            places, counts = places.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            impacts = weight * (1_000_000_000 * counts // (1000 * counts + 8 * damping[places]))
            order = np.argsort(-impacts, kind="stable")
            places, impacts = places[order], impacts[order]
            for item in items:
                lists.setdefault(item["item"], []).append((places, impacts * item["times"]))
        items, found, scores = [], [], []
        for item, own in lists.items():
            places, sums = best_places(own, len(lengths), hits)
            items.append(np.full(len(places), item))
            found.append(places)
            scores.append(sums)
        flat = [np.concatenate(side).astype(np.int64) if side else np.empty(0, np.int64)
                for side in (items, found, scores)]
        return pa.table({"item": flat[0], "id": ids.take(pa.array(flat[1])), "score": flat[2]})

    return search


def search_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text", hits: int = HITS) -> DataFrame:
    """The ``hits`` documents with the highest score for each item: its id, ``rank``, document id, ``score``.

    Terms are runs of letters and digits, with ASCII capitals in lower case. A
    document scores, for each term of the item with repeats, the term's weight
    (the rarer, the higher) times a share that grows with its count in the
    document and shrinks with the document's length. All but the logarithm in the
    weight is integer arithmetic. Scores of 0 are no hits; equal scores go by
    ascending document id, null ids last.

    Documents are indexed in segments of bounded size, each is searched on its
    own, and the best of all segments are ranked, so no common term or
    large source gathers in one task. Null texts have no terms. Each row of
    ``items`` is a search of its own, those without any hit have no rows.
    Repeated documents are ranked one after another.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "ranked-search")
    (items.select(F.monotonically_increasing_id().alias("item"), F.col(item_id).alias("key"),
                  F.col(item_text).alias("text")).write.parquet(f"{folder}/items"))
    items = spark.read.parquet(f"{folder}/items")
    packs = items.count() // PACK_ITEMS + 1
    (items.select("item", "text").mapInArrow(_terms_of_items, "item long, term string, times long")
     .groupBy(F.pmod(F.xxhash64("item"), F.lit(packs)).alias("pack"), "term")
     .agg(F.collect_list(F.struct("item", "times")).alias("items")).write.parquet(f"{folder}/wanted"))
    wanted = spark.read.parquet(f"{folder}/wanted")

    # The whole index passes through, the lists of terms that no item has are not stored.
    id_type = docs.schema[doc_id].dataType
    index = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        _segments, f"{POSTINGS}, ids array<{id_type.simpleString()}>")
    terms = wanted.select("term").distinct().withColumn("known", F.lit(True))
    (index.join(terms, "term", "left").where(F.col("known") | F.col("term").isNull()).drop("known")
     .write.parquet(f"{folder}/index"))
    index = spark.read.parquet(f"{folder}/index")

    lengths = F.when(F.col("term").isNull(), F.col("counts"))
    documents, all_terms = index.agg(
        F.coalesce(F.sum(F.size(F.filter(lengths, lambda n: n > 0))), F.lit(0)),
        F.coalesce(F.sum(F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)), F.lit(0))).first()
    weight = F.floor(1000 * F.ln(F.lit(2 * documents + 2) / (2 * F.sum(F.size("places")) + 1)))
    weights = index.where("term IS NOT NULL").groupBy("term").agg(weight.alias("weight"))
    postings = index.join(weights, "term").join(wanted, "term")
    segments = (index.where("term IS NULL")
                .withColumn("pack", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(packs - 1).cast("long")))))
    search = _search(documents, max(all_terms, 1), hits)
    found = (postings.unionByName(segments, allowMissingColumns=True).groupBy("segment", "pack")
             .applyInArrow(search, f"item long, id {id_type.simpleString()}, score long"))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= hits)
            .join(items.select("item", "key"), "item")
            .select(F.col("key").alias(item_id), "rank", F.col("id").alias(doc_id), "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of the whole corpus that match each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
