"""How far the vocabularies of a language's sources lie apart, from an exact recount of its frequent terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.perfect_hash import PerfectHash
from headway.llm.tables import read_table
from headway.llm.terms import LETTERS, distinct, numbered, slices, words_of
from headway.session import job_dir

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
# Terms of a language that share one hash table.
TABLE_TERMS = 1 << 18
# Hash tables sent to the executors at a time; larger vocabularies take several passes over the texts.
BROADCAST_BYTES = 64 << 20
# Counters that a task holds before it hands their counts on.
MOST_COUNTERS = 1 << 23
# Sources times terms compared in one task.
BLOCK_CELLS = 1 << 21


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Languages, terms, and the number of documents of this part that hold the term."""
    for part in slices(batches):
        owner, words = words_of(part["text"], LETTERS)
        codes, terms = numbered(words)
        langs, names = numbered(part["lang"])
        held = distinct(owner * len(terms) + codes)
        pairs, docs = np.unique(langs[held // max(len(terms), 1)] * len(terms) + held % max(len(terms), 1),
                                return_counts=True)
        yield pa.record_batch([names.take(pa.array(pairs // max(len(terms), 1))),
                               terms.take(pa.array(pairs % max(len(terms), 1))), pa.array(docs)],
                              names=["lang", "term", "docs"])


def _build_table(key: tuple[pa.Scalar, ...], terms: pa.Table) -> pa.Table:
    """One hash table, its terms in the order of their slots."""
    table = PerfectHash.build(terms["term"].combine_chunks())
    return pa.table({"lang": [key[0].as_py()], "part": [key[1].as_py()], "seed": [table.seed],
                     "sizes": pa.array([table.sizes], pa.list_(pa.int64())),
                     "taken": [np.packbits(table.taken).tobytes()],
                     "terms": pa.array([table.words.to_pylist()], pa.list_(pa.string()))})


class _Recount:
    """Counts the occurrences of the terms of some hash tables, in one dense row of slots per group and table."""

    def __init__(self, sent: Broadcast):
        self.sent = sent

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, list[PerfectHash]] = {}
        for t in self.sent.value.to_batches():
            for lang, seed, sizes, taken, terms in zip(t["lang"].to_pylist(), t["seed"].to_pylist(),
                                                       t["sizes"].to_pylist(), t["taken"].to_pylist(), t["terms"]):
                bits = np.unpackbits(np.frombuffer(taken, np.uint8), count=sum(sizes)).astype(bool)
                tables.setdefault(lang, []).append(PerfectHash(seed, sizes, bits, terms.values))
        counts: dict[tuple[str, str, int], np.ndarray] = {}
        held = 0
        for part in slices(batches):
            part = part.sort_by([("lang", "ascending"), ("source", "ascending")])
            owner, words = words_of(part["text"], LETTERS)
            langs, sources = part["lang"].to_pylist(), part["source"].to_pylist()
            new = [i for i in range(len(part)) if not i or (langs[i], sources[i]) != (langs[i - 1], sources[i - 1])]
            for lang in dict.fromkeys(langs):
                groups = [i for i in new if langs[i] == lang]
                ends = [*new, len(part)]
                first, last = np.searchsorted(owner, [groups[0], ends[new.index(groups[-1]) + 1]])
                codes, terms = numbered(words[first:last])
                at = [*(np.searchsorted(owner, groups) - first), last - first]
                for n, table in enumerate(tables.get(lang, [])):
                    slots = table.slots(terms)[codes]
                    for i, a, b in zip(groups, at, at[1:]):
                        key = (lang, sources[i], n)
                        if key not in counts:
                            counts[key] = np.zeros(len(table.words), np.int64)
                            held += len(table.words)
                        own = slots[a:b]
                        np.add.at(counts[key], own[own >= 0], 1)
                        if held > MOST_COUNTERS:
                            yield from self._rows(counts, tables)
                            counts, held = {}, 0
        yield from self._rows(counts, tables)

    @staticmethod
    def _rows(counts: dict, tables: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source, n), row in counts.items():
            there = np.flatnonzero(row)
            yield pa.record_batch([pa.array([lang] * len(there), pa.string()),
                                   pa.array([source] * len(there), pa.string()),
                                   tables[lang][n].words.take(pa.array(there)), pa.array(row[there])],
                                  names=["lang", "source", "term", "count"])


def _frequent_terms(texts: DataFrame, least_documents: int, folder: str) -> DataFrame:
    """``lang`` and ``term`` of all terms in at least so many documents of their language."""
    (texts.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, docs long")
     .groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents)
     .select("lang", "term").write.parquet(f"{folder}/terms"))
    return texts.sparkSession.read.parquet(f"{folder}/terms")


def _recounted(texts: DataFrame, terms: DataFrame, sizes: DataFrame, folder: str) -> DataFrame:
    """Occurrences of the terms per language and source, without those that are 0."""
    spark = texts.sparkSession
    parts = F.ceil(F.col("terms") / TABLE_TERMS)
    (terms.join(sizes, "lang").withColumn("part", F.pmod(F.crc32("term"), parts))
     .groupBy("lang", "part").applyInArrow(_build_table, "lang string, part long, seed long, sizes array<long>, "
                                                         "taken binary, terms array<string>")
     .write.parquet(f"{folder}/tables"))
    tables = spark.read.parquet(f"{folder}/tables")
    # One row per table of up to TABLE_TERMS terms, so this order is over few rows.
    size = F.length("taken") + F.aggregate("terms", F.lit(0), lambda n, t: n + 4 + F.octet_length(t))
    order = Window.orderBy("lang", "part").rowsBetween(Window.unboundedPreceding, 0)
    passes = tables.select("lang", "part", F.floor(F.sum(size).over(order) / BROADCAST_BYTES).alias("pass"))
    passes.write.parquet(f"{folder}/passes")
    passes = spark.read.parquet(f"{folder}/passes")
    for n in range((passes.agg(F.max("pass")).first()[0] or 0) + 1):
        sent = tables.join(passes.where(F.col("pass") == n), ["lang", "part"], "left_semi").toArrow()
        (texts.mapInArrow(_Recount(spark.sparkContext.broadcast(sent)),
                          "lang string, source string, term string, count long")
         .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"))
         .write.parquet(f"{folder}/counts/pass={n}"))
    return spark.read.parquet(f"{folder}/counts").drop("pass")


def _share(count: Column, total: Column) -> Column:
    """Smoothed share of a term, in parts of 1,000,000,000 and never 0, exact at any size."""
    wide = F.lit(1_000_000_000).cast("decimal(19,0)")
    return F.call_function("div", wide * (count + 2), (total + 2 * F.col("terms")).cast("decimal(19,0)")) + 1


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _distances(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Summed gaps of each pair of sources, over the terms of one block.

    Rows without a term give the share that each source has for terms it lacks.
    """
    whole = rows["term"].is_null().combine_chunks()
    sources = rows.filter(whole)
    names = sources["source"].combine_chunks()
    rows = rows.filter(pa.compute.invert(whole))
    codes, terms = numbered(rows["term"].combine_chunks())
    shares = np.repeat(sources["share"].to_numpy()[:, None], len(terms), axis=1)
    at = pa.compute.index_in(rows["source"], value_set=names).to_numpy().astype(np.int64)
    shares[at, codes] = rows["share"].to_numpy()
    one, other, value = [], [], []
    for i in range(len(names)):
        gap = ((shares[i + 1:] - shares[i]) ** 2 // (shares[i + 1:] + shares[i])).sum(axis=1)
        others = np.arange(i + 1, len(names))
        one += [np.full(len(others), i), others]
        other += [others, np.full(len(others), i)]
        value += [gap, gap]
    one, other, value = (np.concatenate(side).astype(np.int64) for side in (one, other, value))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": value})


def source_divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    A first pass over the texts finds the terms in at least ``least_documents``
    documents of their language. They are stored in perfect hash tables, which go
    to all executors, and a second pass counts them per source in dense slots.
    From the counts come smoothed shares p and q of 1,000,000,000, and gaps
    (p - q)^2 div (p + q). Columns: ``lang``, ``source``, ``part``, ``item``,
    ``value``, ``rank`` (from 1, largest value first, then by item).

    * part ``pair``: the item is each other source of the language, the value the
      sum of gaps over all terms kept (0 if there are none).
    * part ``term``: the ``top_terms`` terms with the largest gap to the whole
      language, among those the source uses more than the language does.

    Terms are runs of letters, with ASCII capitals in lower case. Null languages,
    sources and texts count as empty. Repeated rows count each time.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "source-divergence")
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for name, c in (("lang", lang), ("source", source), ("text", text))))
    terms = _frequent_terms(texts, least_documents, folder)
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    counts = _recounted(texts, terms, sizes, folder)

    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(sizes, "lang", "left").fillna(0, ["total", "terms"]))
    whole = Window.partitionBy("lang")
    groups = (groups.withColumn("lang_total", F.sum("total").over(whole))
              .withColumn("blocks", F.ceil((F.col("terms") * F.count("*").over(whole) + 1) / BLOCK_CELLS)))
    groups.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    shares = (counts.join(groups, ["lang", "source"])
              .withColumn("share", _share(F.col("count"), F.col("total")))
              .withColumn("block", F.pmod(F.crc32("term"), "blocks")))

    without = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"))).otherwise(0)
    blocks = groups.select("lang", "source", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
                           .alias("block"), F.lit(None).cast("string").alias("term"), without.alias("share"))
    pairs = (blocks.unionByName(shares.select(blocks.columns)).groupBy("lang", "block")
             .applyInArrow(_distances, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    overall = _share(F.sum("count").over(Window.partitionBy("lang", "term")), F.col("lang_total"))
    apart = (shares.withColumn("overall", overall).where(F.col("share") > F.col("overall"))
             .select("lang", "source", F.col("term").alias("item"),
                     _gap(F.col("share"), F.col("overall")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                           F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(apart, "term").where(F.col("rank") <= top_terms))


def divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances and distinctive terms of the sources of the whole corpus."""
    return source_divergence(read_table(spark, data_dir, "documents"))
