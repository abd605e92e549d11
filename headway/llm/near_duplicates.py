"""Classes of nearly equal documents, by weighted signatures of their word runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.components import connected_components
from headway.llm.tables import read_table
from headway.session import job_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
REGISTERS = BANDS * ROWS
# Texts of a bucket that all others of the bucket are compared with first.
CENTRES = 1
# About as many texts of a bucket stand on each side of a block, in which all are compared.
BLOCK = 256
# Pairs whose signatures agree less are not read in full; four standard errors below SIMILARITY.
LEAST_AGREEMENT = 0.64
BATCH = 512

SIGNATURE = "struct<text_key:binary,buckets:array<long>,sketch:binary>"
PLACE = ["bucket", "row", "column"]
MEMBER = "bucket long, row long, column long, text_key binary, class binary, buckets array<long>, sketch binary"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Bytes that belong to words in lower-case text: digits, letters and all beyond ASCII.
IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct run of SHINGLE_WORDS words.

    Words are compared in lower case. A text with fewer words is one run of all
    its words; one without words has none. At most 1024 texts at a time.
    """
    data = [(t or "").lower().encode() for t in texts]
    joined = np.frombuffer(b" ".join(data) + b" ", dtype=np.uint8)
    border = np.diff(IN_WORD[joined].view(np.int8), prepend=0)
    starts, ends = np.flatnonzero(border == 1), np.flatnonzero(border == -1)
    if not len(starts):
        return (np.empty(0, dtype=np.int64),) * 3
    base = int(MULTIPLIER)
    sums = np.cumsum(joined.astype(np.uint64) * _powers(base, len(joined)))
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    words = _mixed((sums[ends - 1] - before) * _powers(pow(base, -1, 1 << 64), len(joined))[starts])

    text_ends = np.cumsum([len(d) + 1 for d in data])
    text_of = np.searchsorted(text_ends, starts, side="right")
    n_words = np.bincount(text_of, minlength=len(texts))
    # Blank words after each text let a short one fill a single run.
    gap = SHINGLE_WORDS - 1
    spaced = np.zeros(len(words) + gap * (len(texts) + 1), dtype=np.uint64)
    spaced[np.arange(len(words)) + gap * text_of] = words
    n_runs = np.where(n_words > 0, np.maximum(n_words - gap, 1), 0)
    owner = np.repeat(np.arange(len(texts)), n_runs)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
    at = first + (np.cumsum(n_words) - n_words + gap * np.arange(len(texts)))[owner]
    runs = np.zeros(len(at), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        runs = runs * MULTIPLIER + spaced[at + k]
    key = np.sort((owner.astype(np.uint64) << np.uint64(54)) | (_mixed(runs) >> np.uint64(10)))
    new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    counts = np.diff(np.append(new, len(key)))
    return (key[new] >> np.uint64(54)).astype(np.int64), key[new] & np.uint64((1 << 54) - 1), counts


def weighted_signatures(owner: np.ndarray, runs: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """REGISTERS values per text; two texts agree in each with the chance of their weighted Jaccard similarity.

    The weights (counts) are cut into unit levels, and those into the intervals
    0, 1, 2-3, 4-7 and so on. Each run and interval has a Poisson process of
    points in time, with a rate of the interval's width; a point falls on one
    level and one register, both drawn by hash. A register keeps the earliest
    point among the levels that the text's weight covers. Points are made in
    order of time up to a limit at which nearly all registers are filled; texts
    with an empty register go on to a later limit.
    """
    registers = np.full((n, REGISTERS), np.inf)
    weight = np.bincount(owner, weights=counts, minlength=n)
    limit = REGISTERS * (np.log(REGISTERS) + 5) / np.maximum(weight, 1)
    width = np.ones(len(runs), dtype=np.int64)
    start = np.zeros(len(runs), dtype=np.int64)
    parts = [(owner, runs, counts, start, width)]
    step = 1
    while (more := counts > step).any():
        owner_k, runs_k, counts_k = owner[more], runs[more], counts[more]
        parts.append((owner_k, _mixed(runs_k + np.array([step], dtype=np.uint64) * MULTIPLIER), counts_k,
                      np.full(len(runs_k), step), np.full(len(runs_k), step)))
        step *= 2
    owner, seed, counts, start, width = map(np.concatenate, zip(*parts))
    todo = weight > 0
    while todo.any():
        use = np.flatnonzero(todo[owner])
        time = np.zeros(len(use))
        state = seed[use]
        registers[todo] = np.inf
        while len(use):
            state = _mixed(state + MULTIPLIER)
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / width[use]
            early = time <= limit[owner[use]]
            use, time, state = use[early], time[early], state[early]
            drawn = _mixed(state ^ MULTIPLIER)
            level = start[use] + ((drawn >> np.uint64(40)).astype(np.int64) * width[use] >> 24)
            held = level < counts[use]
            slot = (drawn & np.uint64(0xFFFFFFFF)).astype(np.int64) * REGISTERS >> 32
            np.minimum.at(registers.reshape(-1), (owner[use] * REGISTERS + slot)[held], time[held])
        todo &= np.isinf(registers).any(axis=1)
        limit[todo] *= 2
    return registers


def _signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Per text: a key of its exact wording, one bucket per band, and a byte per register."""
    for column in batches:
        out = []
        for a in range(0, len(column), BATCH):
            texts = column[a:a + BATCH].to_pylist()
            owner, runs, counts = shingles(texts)
            full = np.bincount(owner, minlength=len(texts)) > 0
            bits = _mixed(weighted_signatures(owner, runs, counts, len(texts)).view(np.uint64))
            bands = bits.reshape(len(texts), BANDS, ROWS)
            buckets = np.zeros((len(texts), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                buckets = _mixed(buckets * MULTIPLIER + bands[:, :, k])
            sketch = (bits >> np.uint64(56)).astype(np.uint8)
            out += [{"text_key": xxhash.xxh3_128_digest((t or "").encode()),
                     "buckets": buckets[i].view(np.int64).tolist() if full[i] else [],
                     "sketch": sketch[i].tobytes()} for i, t in enumerate(texts)]
        yield pa.array(out, pa.struct([("text_key", pa.binary()), ("buckets", pa.list_(pa.int64())),
                                       ("sketch", pa.binary())]))


def _agreement(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pair in batches:
        left, right = (np.frombuffer(b"".join(side.to_pylist()), np.uint8).reshape(-1, REGISTERS) for side in pair)
        yield pa.array((left == right).mean(axis=1))


def _similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Exact weighted Jaccard similarity of pairs of texts."""
    for left, right in batches:
        out = []
        for a in range(0, len(left), BATCH):
            sides = [shingles(side[a:a + BATCH].to_pylist()) for side in (left, right)]
            n = len(left[a:a + BATCH])
            total = sum(np.bincount(owner, weights=counts, minlength=n) for owner, _, counts in sides)
            keys = [owner.astype(np.uint64) << np.uint64(54) | runs for owner, runs, _ in sides]
            common, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            shared = np.bincount((common >> np.uint64(54)).astype(np.int64),
                                 weights=np.minimum(sides[0][2][i], sides[1][2][j]), minlength=n)
            out.append(shared / np.maximum(total - shared, 1))
        yield pa.array(np.concatenate(out) if out else np.empty(0))


def _candidates(signatures: DataFrame, folder: str) -> DataFrame:
    """Pairs of different texts to compare first: each text of a bucket with the bucket's centres.

    The centres are the texts that share buckets with most others, which stand
    closest to what the copies have in common. The pairs grow with the number of
    texts, not with the square of a group's size, and join most copies.
    """
    entries = signatures.select("text_key", F.explode("buckets").alias("bucket"))
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("texts")).where(F.col("texts") > 1)
    entries.join(sizes, "bucket").write.parquet(f"{folder}/shared-buckets")
    shared = signatures.sparkSession.read.parquet(f"{folder}/shared-buckets")
    company = shared.groupBy("text_key").agg(F.sum("texts").alias("company"))
    order = Window.partitionBy("bucket").orderBy(F.col("company").desc(), "text_key")
    centres = (shared.join(company, "text_key").withColumn("rank", F.row_number().over(order))
               .where(F.col("rank") <= CENTRES).select("bucket", F.col("text_key").alias("centre")))
    return (shared.join(centres, "bucket").where(F.col("text_key") != F.col("centre"))
            .select(F.least("text_key", "centre").alias("node"), F.greatest("text_key", "centre").alias("other"))
            .distinct())


def _save_texts(docs: DataFrame, text: str, folder: str) -> DataFrame:
    """``text_key`` and ``text`` of every text that shares a bucket with another, once each.

    Copies are dropped before the texts are shuffled, and all later steps read this one table.
    """
    wanted = docs.sparkSession.read.parquet(f"{folder}/shared-buckets").select("text_key").distinct()
    key = F.arrow_udf(_text_keys, "binary")
    (docs.select(key(F.col(text)).alias("text_key"), F.col(text).alias("text")).dropDuplicates(["text_key"])
     .join(wanted, "text_key").write.parquet(f"{folder}/texts"))
    return docs.sparkSession.read.parquet(f"{folder}/texts")


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs of texts that are similar when compared in full."""
    alike = F.arrow_udf(_similarity, "double")
    for side in ("node", "other"):
        pairs = pairs.join(texts.toDF(side, f"{side}_text"), side)
    return pairs.where(alike("node_text", "other_text") >= similarity).select("node", "other")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from rows in the order of PLACE."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest is not None else rows
        if not len(rows):
            continue
        place = np.stack([rows[c].to_numpy() for c in PLACE])
        starts = [0, *(np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1)]
        for a, b in zip(starts, starts[1:]):
            yield rows[a:b]
        rest = rows[starts[-1]:]
    if rest is not None and len(rest):
        yield rest


def _open_pairs(block: pa.Table, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block in different classes whose signatures agree enough, best first.

    Texts may share several buckets; the pair counts in the first of them only.
    """
    n = len(block)
    sketch = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint8).reshape(n, REGISTERS)
    classes = np.unique(np.array(block["class"].to_pylist(), dtype=object), return_inverse=True)[1]
    agreement = np.zeros((n, n), dtype=np.uint8)
    for register in sketch.T:
        agreement += register[:, None] == register
    i, j = np.nonzero(np.triu((agreement >= least * REGISTERS) & (classes[:, None] != classes), 1))
    buckets = np.array(block["buckets"].to_pylist(), dtype=np.int64)
    first = (buckets[i] == buckets[j]).argmax(axis=1)
    here = buckets[i, first] == block["bucket"][0].as_py()
    i, j = i[here], j[here]
    order = np.argsort(-agreement[i, j].astype(np.int64), kind="stable")
    return i[order], j[order]


def _block_links(block: pa.Table, least: float, similarity: float) -> Iterator[tuple[bytes, bytes]]:
    """Similar texts of a block, as many pairs as it takes to join their classes."""
    pairs = _open_pairs(block, least)
    if not len(pairs[0]):
        return
    owner, runs, counts = shingles(block["text"].to_pylist())
    ends = np.searchsorted(owner, np.arange(len(block) + 1))
    weight = np.bincount(owner, weights=counts, minlength=len(block))
    keys, joined = block["text_key"].to_pylist(), {}
    classes = block["class"].to_pylist()

    def top(c: bytes) -> bytes:
        while c in joined:
            c = joined[c]
        return c

    for i, j in zip(*(side.tolist() for side in pairs)):
        a, b = top(classes[i]), top(classes[j])
        if a == b or min(weight[i], weight[j]) < similarity * max(weight[i], weight[j]):
            continue
        left, right = slice(ends[i], ends[i + 1]), slice(ends[j], ends[j + 1])
        _, x, y = np.intersect1d(runs[left], runs[right], assume_unique=True, return_indices=True)
        shared = np.minimum(counts[left][x], counts[right][y]).sum()
        if shared / (weight[i] + weight[j] - shared) >= similarity:
            joined[a] = b
            yield keys[i], keys[j]


def _links_between_classes(signatures: DataFrame, classes: DataFrame, texts: DataFrame, similarity: float,
                           least: float, folder: str) -> DataFrame:
    """Links between texts that share a bucket but are in different ``classes`` (text_key, component).

    Within a bucket, every text outside the largest class meets all texts of the
    bucket. Both sides are dealt out to blocks, so no task gets a whole large
    bucket. Only texts with a partner whose signature agrees are read in full.
    """
    spark = signatures.sparkSession
    members = (spark.read.parquet(f"{folder}/shared-buckets").select("bucket", "text_key")
               .join(classes, "text_key", "left")
               .select("bucket", "text_key", F.coalesce("component", "text_key").alias("class")))
    mixed = (members.groupBy("bucket", "class").agg(F.count("*").alias("n"))
             .groupBy("bucket").agg(F.count("*").alias("classes"), F.sum("n").alias("texts"), F.max("n").alias("most"),
                                    F.max_by("class", F.struct("n", "class")).alias("largest"))
             .where(F.col("classes") > 1)
             .select("bucket", "largest", F.ceil(F.col("texts") / BLOCK).alias("rows"),
                     F.ceil((F.col("texts") - F.col("most")) / BLOCK).alias("columns")))
    row, column = (F.pmod(F.xxhash64("text_key"), F.col(c)) for c in ("rows", "columns"))
    along = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1),
                        lambda c: F.struct(row.alias("row"), c.alias("column")))
    across = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1),
                         lambda r: F.struct(r.alias("row"), column.alias("column")))
    places = F.when(F.col("class") == F.col("largest"), along).otherwise(F.array_union(along, across))

    def with_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            if len(found := np.unique(np.concatenate(_open_pairs(block, least)))):
                yield from block.take(found).combine_chunks().to_batches()

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            if links := list(_block_links(block, least, similarity)):
                yield pa.record_batch([pa.array(side, pa.binary()) for side in zip(*links)], names=["node", "other"])

    (members.join(mixed, "bucket").select("bucket", "text_key", "class", F.inline(places))
     .join(signatures.select("text_key", "buckets", "sketch"), "text_key")
     .select(*PLACE, "text_key", "class", "buckets", "sketch")
     .repartition(*PLACE).sortWithinPartitions(*PLACE).mapInArrow(with_partner, MEMBER)
     .write.parquet(f"{folder}/open"))
    met = spark.read.parquet(f"{folder}/open")
    (met.join(texts, "text_key").repartition(*PLACE).sortWithinPartitions(*PLACE)
     .mapInArrow(linked, "node binary, other binary").write.parquet(f"{folder}/links/between"))
    return spark.read.parquet(f"{folder}/links/between")


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_key``, ``class_id`` and ``class_size``.

    Documents belong together if their word runs have a weighted Jaccard
    similarity of ``similarity`` or more, directly or through others. Equal texts
    count as one text throughout. Signatures propose pairs, which are then
    verified on the whole texts: first each text with the centres of its buckets,
    then all texts that share a bucket and are not yet in one class. ``class_id`` is the smallest document id of the
    class, ``class_size`` its number of rows.

    Null and blank texts are alone in their class, whose id is their own. Rows
    with null ids take part; a class of such rows only has a null id. Repeated
    rows belong to one class.
    """
    spark, folder = docs.sparkSession, job_dir(docs.sparkSession, "near-duplicates")
    signature = F.arrow_udf(_signatures, SIGNATURE)
    (docs.select(F.col(doc_id).alias("doc"), signature(F.col(text)).alias("s")).select("doc", "s.*")
     .write.parquet(f"{folder}/signatures"))
    signatures = spark.read.parquet(f"{folder}/signatures")
    distinct = signatures.where(F.size("buckets") > 0).dropDuplicates(["text_key"])

    least = LEAST_AGREEMENT - (SIMILARITY - similarity)
    pairs = _candidates(distinct, folder)
    texts = _save_texts(docs, text, folder)
    sketches = distinct.select("text_key", "sketch")
    for side in ("node", "other"):
        pairs = pairs.join(sketches.toDF(side, f"{side}_sketch"), side)
    agreement = F.arrow_udf(_agreement, "double")
    (pairs.select("node", "other", agreement("node_sketch", "other_sketch").alias("agreement"))
     .where(F.col("agreement") >= least).write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")

    # First each text with the one it agrees with most, then the pairs that still join two classes.
    best = (pairs.select(F.explode(F.array("node", "other")).alias("text_key"), "agreement",
                         F.struct("node", "other").alias("pair"))
            .groupBy("text_key").agg(F.max_by("pair", F.struct("agreement", "pair")).alias("pair"))
            .select("pair.*").distinct())
    _verified(best, texts, similarity).write.parquet(f"{folder}/links/first")
    links = spark.read.parquet(f"{folder}/links/first")
    classes = _hubs(links)
    rest = pairs.select("node", "other").join(best, ["node", "other"], "left_anti")
    for side in ("node", "other"):
        rest = (rest.join(classes.toDF(side, f"{side}_class"), side, "left")
                .withColumn(f"{side}_class", F.coalesce(f"{side}_class", side)))  # equal only if joined
    rest = rest.where(F.col("node_class") != F.col("other_class")).select("node", "other")
    _verified(rest, texts, similarity).write.parquet(f"{folder}/links/second")
    links = links.unionByName(spark.read.parquet(f"{folder}/links/second"))

    classes = connected_components(links)
    between = _links_between_classes(distinct, classes.withColumnRenamed("node", "text_key"), texts, similarity,
                                     least, folder)
    links = classes.withColumnRenamed("component", "other").unionByName(between)
    classes = connected_components(links).withColumnRenamed("node", "text_key")
    members = (signatures.select("doc", "text_key", (F.size("buckets") == 0).alias("blank"))
               .join(classes, "text_key", "left")
               .withColumn("component", F.coalesce("component", "text_key")))
    sizes = members.where(~F.col("blank")).groupBy("component").agg(
        F.min("doc").alias("class_id"), F.count("*").alias("class_size"))
    return members.join(sizes, "component", "left").select(
        F.col("doc").alias(doc_id), "text_key",
        F.when(F.col("blank"), F.col("doc")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(F.col("blank"), F.lit(1)).otherwise(F.col("class_size")).alias("class_size"))


def _hubs(links: DataFrame) -> DataFrame:
    """For each linked text the lowest text within two steps; texts with the same one are joined."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    lowest = both.groupBy("node").agg(F.min("other").alias("low")).select(
        F.col("node").alias("other"), F.least("node", "low").alias("low"))
    return both.join(lowest, "other").groupBy("node").agg(F.min("low").alias("component"))


def _text_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([xxhash.xxh3_128_digest((t or "").encode()) for t in texts.to_pylist()], pa.binary())


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of nearly equal documents that each document belongs to."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop("text_key")
