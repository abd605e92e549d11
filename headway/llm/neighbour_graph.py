"""Nearest neighbours of vectors: a neighbour graph by NN-descent, searched greedily."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.tables import read_table
from headway.session import job_dir

NEIGHBOURS = 40
FIRST_ROUNDS = 5
SLAB = 512
# Best new neighbours that one meeting of neighbours proposes to each of them.
PROPOSALS = 6
BEAM = 100
EXPANDED = 30
# The graph is done once a round changes no more than this share of its edges; the search makes up for the rest.
GRAPH_SETTLED = 0.1
# The search is done once a step changes no more than this share of what it has found.
SETTLED = 0.01

EDGE = "node long, other long, score float"


def usable_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (vec_id, v) whose vector has finite components only, not all zero."""
    v = F.col(vector).cast("array<double>")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(key).alias("vec_id"), v.alias("v"))
            .where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & ~F.coalesce(bad, F.lit(True))
                   & F.exists("v", lambda x: x != 0)))


def _best(edges: DataFrame, most: int, by: str = "node") -> DataFrame:
    """The ``most`` best edges of each node; tasks drop the rest before the shuffle."""
    order = Window.partitionBy(by).orderBy(F.col("score").desc(), "other")
    return edges.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).drop("rank")


def _top(scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``most`` largest scores in each row, without the diagonal."""
    np.fill_diagonal(scores, -np.inf)
    most = min(most, scores.shape[1] - 1)
    columns = np.argpartition(-scores, most - 1, axis=1)[:, :most] if most > 0 else np.empty((len(scores), 0), int)
    return np.repeat(np.arange(len(scores)), columns.shape[1]), columns.reshape(-1)


def _packed(vector: list[float], largest: float) -> bytes:
    """A vector in half precision behind its own scale, relative to the largest component of all vectors."""
    v = np.array(vector) / largest
    scale = np.abs(v).max()
    return np.float32(scale).tobytes() + (v / (scale or 1)).astype(np.float16).tobytes()


def _matrix(column: pa.Array) -> np.ndarray:
    rows = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)
    return rows[:, 4:].copy().view(np.float16).astype(np.float32) * rows[:, :4].copy().view(np.float32)


def _edges(ids: np.ndarray, others: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(ids), pa.array(others), pa.array(scores.astype(np.float32))],
                           names=["node", "other", "score"])


def _slab_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Best neighbours within runs of SLAB consecutive rows (vec_id, packed)."""
    for batch in batches:
        for a in range(0, len(batch), SLAB):
            part = batch[a:a + SLAB]
            ids, m = part["vec_id"].to_numpy(), _matrix(part["packed"])
            scores = m @ m.T
            i, j = _top(scores, NEIGHBOURS // 2)
            yield _edges(ids[i], ids[j], scores[i, j])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours of one node get to know each other: the best pairs that beat what a side has.

    Pairs in which both have been neighbours of the node before have met already.
    """
    for batch in batches:
        for members in batch["members"]:
            rows = members.values
            ids, m = rows.field("other").to_numpy(), _matrix(rows.field("packed"))
            if len(ids) < 2:
                continue
            new = rows.field("new").to_numpy(zero_copy_only=False)
            scores = np.where(new[:, None] | new, m @ m.T, -np.inf)
            i, j = _top(scores, PROPOSALS)
            better = scores[i, j] > rows.field("worst").to_numpy()[i]
            if better.any():
                yield _edges(ids[i[better]], ids[j[better]], scores[i[better], j[better]])


def neighbour_graph(nodes: DataFrame, folder: str) -> DataFrame:
    """Edges (node, other, score) between each of ``nodes`` (vec_id, v) and about NEIGHBOURS nearest ones.

    The same number of edges leads back from a node to those that name it.

    The first edges come from slabs: rows in the order of a random projection,
    compared within runs of SLAB rows. Then NN-descent joins each node's
    neighbours, and as many nodes that name it as a neighbour, with their
    vectors; neighbours of a neighbour are likely to be neighbours. Only pairs with a new
    neighbour meet. Rounds go on until few edges change, so larger tables get more of them. Edges are scored on
    half-precision copies, scaled so that values of any size fit. Each round is a table in ``folder``.
    """
    spark = nodes.sparkSession
    size = F.array_max(F.transform("v", F.abs))
    first = nodes.agg(F.max(F.size("v")).alias("n"), F.max(size).alias("largest")).first()

    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array([_packed(v, first.largest) for v in column.to_pylist()], pa.binary())

    nodes.select("vec_id", F.arrow_udf(pack, "binary")("v").alias("packed"), "v").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    random = np.random.default_rng(7)
    edges = spark.createDataFrame([], EDGE)
    for _ in range(FIRST_ROUNDS if first.n else 0):
        direction = F.array(*(F.lit(float(x)) for x in random.normal(size=first.n)))
        along = F.aggregate(F.zip_with("v", direction, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
        edges = edges.unionByName(nodes.select("vec_id", "packed", along.alias("along"))
                                  .repartitionByRange("along").sortWithinPartitions("along")
                                  .select("vec_id", "packed").mapInArrow(_slab_neighbours, EDGE))
    edges = edges.withColumn("new", F.lit(True))
    for turn in count():
        pairs = edges.groupBy("node", "other").agg(F.max("score").alias("score"), F.min("new").alias("new"))
        _best(pairs, NEIGHBOURS).write.parquet(f"{folder}/edges-{turn}")
        edges = spark.read.parquet(f"{folder}/edges-{turn}")
        size = edges.agg(F.count_if("new").alias("new"), F.count("*").alias("all")).first()
        if size["new"] <= GRAPH_SETTLED * size["all"]:
            edges = edges.drop("new")
            named_by = _best(edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "score"), NEIGHBOURS)
            edges.unionByName(named_by).distinct().write.parquet(f"{folder}/graph")
            return spark.read.parquet(f"{folder}/graph")
        # Nodes that many others name meet a sample of them; the others reach them from their own side.
        named_by = _best(edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "new",
                                      F.xxhash64("node", "other").alias("score")), NEIGHBOURS)
        worst = edges.groupBy("node").agg(F.min("score").alias("worst"))
        known = (nodes.select(F.col("vec_id").alias("other"), "packed")
                 .join(worst.withColumnRenamed("node", "other"), "other", "left")
                 .withColumn("worst", F.coalesce("worst", F.lit(float("-inf")).cast("float"))))
        members = (edges.drop("score").unionByName(named_by.drop("score"))
                   .groupBy("node", "other").agg(F.max("new").alias("new"))
                   .join(known, "other").groupBy("node")
                   .agg(F.collect_list(F.struct("other", "packed", "worst", "new")).alias("members")))
        met = members.select("members").mapInArrow(_meetings, EDGE)
        edges = edges.withColumn("new", F.lit(False)).unionByName(met.withColumn("new", F.lit(True)))


def _inner(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def greedy_search(queries: DataFrame, edges: DataFrame, nodes: DataFrame, folder: str) -> DataFrame:
    """Best nodes found per query (query_id, other, score) from ``queries`` (query_id, q, start).

    The search starts at the neighbours of the node ``start``. In each step the
    query's best nodes that are not yet expanded are replaced by their
    neighbours, scored in double precision, and the BEAM best go on, until a step
    brings few new nodes.
    """
    spark = queries.sparkSession
    vectors = nodes.select(F.col("vec_id").alias("other"), "v")
    asked = queries.select("query_id", "q")
    frontier = queries.select("query_id", F.col("start").alias("node"))
    beam = None
    for step in count():
        reached = frontier.join(edges.select("node", "other"), "node").select("query_id", "other")
        if step == 0:
            reached = reached.unionByName(queries.select("query_id", F.col("start").alias("other")))
        reached = reached.distinct()
        if beam is not None:
            reached = reached.join(beam.select("query_id", "other"), ["query_id", "other"], "left_anti")
        scored = (reached.join(vectors, "other").join(asked, "query_id")
                  .select("query_id", "other", _inner(F.col("q"), F.col("v")).alias("score"),
                          F.lit(False).alias("expanded")))
        if beam is not None:
            scored = beam.withColumn("expanded", F.col("expanded") | F.col("next")).drop("next").unionByName(scored)
        order = Window.partitionBy("query_id").orderBy("expanded", F.col("score").desc(), "other")
        (_best(scored, BEAM, "query_id").withColumn("next", ~F.col("expanded") & (F.row_number().over(order) <= EXPANDED))
         .write.parquet(f"{folder}/beam-{step}"))
        before, beam = beam, spark.read.parquet(f"{folder}/beam-{step}")
        new = beam.join(before, ["query_id", "other"], "left_anti") if before is not None else beam
        if new.count() <= SETTLED * beam.count():
            return beam.select("query_id", "other", "score")
        frontier = beam.where("next").select("query_id", F.col("other").alias("node"))


def nearest_vectors(vectors: DataFrame, queries: Column, most: int = 20, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The ``most`` rows with the largest inner product for each row that ``queries`` selects.

    Columns query_id, rank (from 1), vec_id and score; the query itself is left
    out and ties go to the smaller vec_id. Equal vectors are one node of the
    graph, searched once, and each node lists its smallest ids, so any number of
    copies costs one search. Vectors that are null or zero, or hold null or non-finite
    components, take no part, nor do rows without an id. The result is
    approximate; vectors should be of similar length.
    """
    spark, folder = vectors.sparkSession, job_dir(vectors.sparkSession, "neighbour-graph")
    usable_vectors(vectors, key, vector).withColumn("wanted", F.coalesce(queries, F.lit(False))) \
        .select("vec_id", "v", "wanted", F.xxhash64("v").alias("h1"), F.hash("v").alias("h2")) \
        .write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    # The smallest ids of each distinct vector: enough for a full answer besides the query itself.
    order = Window.partitionBy("h1", "h2").orderBy("vec_id")
    listed = (rows.select("h1", "h2", "vec_id").withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= most + 1))
    firsts = rows.groupBy("h1", "h2").agg(F.min("vec_id").alias("node"))
    members = listed.join(firsts, ["h1", "h2"]).select(F.col("node").alias("other"), "vec_id")
    nodes = rows.join(firsts.select(F.col("node").alias("vec_id")), "vec_id").select("vec_id", "v")
    edges = neighbour_graph(nodes, folder)
    wanted = rows.where("wanted").join(firsts, ["h1", "h2"]).select(F.col("vec_id").alias("query_id"), "node")
    asked = nodes.join(wanted.select(F.col("node").alias("vec_id")).distinct(), "vec_id").select(
        F.col("vec_id").alias("query_id"), F.col("v").alias("q"), F.col("vec_id").alias("start"))
    found = greedy_search(asked, edges, nodes, folder).join(members, "other").withColumnRenamed("query_id", "node")
    # One more than asked for, since each query leaves itself out.
    nearest = F.row_number().over(Window.partitionBy("node").orderBy(F.col("score").desc(), "vec_id"))
    found = found.withColumn("rank", nearest).where(F.col("rank") <= most + 1).drop("rank")
    found = wanted.join(found, "node").where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of the embeddings."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
