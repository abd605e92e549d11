"""Benchmark items that leaked into training documents, found by BM25 retrieval and overlap."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table

K1, B = 1.2, 0.75
# Documents are read in steps of this many words; a passage is two steps, so any
# run of one step's length lies whole in some passage.
STEP_WORDS = 64
LEAST_SCORE = 0.7
LEAST_OVERLAP = 0.8
GRAM_WORDS = 3
BLOCK_ITEMS = 4
BATCH = 500
PASSAGES = 1024
# Items and characters of one index; a larger benchmark is searched index by index.
INDEX_ITEMS, INDEX_CHARACTERS = 2_000, 8_000_000

WORD = re.compile(r"\w+")
ANSWER = re.compile(r"(?:\n\s*(?:answer|a)\s*:|(?<=[.!?])\s+(?=\S))", re.I)
HIT = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double,first_word:long>>"


def _grams(words: list[str], n: int = GRAM_WORDS) -> set[tuple[str, ...]]:
    return set(zip(*(words[k:] for k in range(n))))


def overlap(part: list[str], near: list[str]) -> float:
    """Share of the word triples of ``part`` (of all its words, if fewer) that ``near`` holds."""
    n = min(GRAM_WORDS, len(part))
    wanted = _grams(part, n) if n else set()
    return len(wanted & _grams(near, n)) / len(wanted) if wanted else 1.0


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's question and of its answer: what follows the last "Answer:" or sentence end."""
    marks = [m for m in ANSWER.finditer(text) if WORD.search(text, m.end())]
    cut = marks[-1].end() if marks else len(text)
    return WORD.findall(text[:cut].lower()), WORD.findall(text[cut:].lower())


def item_parts(text: str | None) -> list[list[str]]:
    """The parts in which an item is indexed: STEP_WORDS words each, so that a passage can hold a part whole."""
    question, answer = question_and_answer(text or "")
    words = question + answer
    return [words[i:i + STEP_WORDS] for i in range(0, len(words), STEP_WORDS)
            if i == 0 or len(words) - i >= STEP_WORDS // 2]


class Statistics(NamedTuple):
    """What BM25 weights need to know of all items: the number of parts, their mean length, and in how many a word is."""
    parts: int
    mean: float
    frequency: dict[str, int]


class ItemIndex:
    """Inverted BM25 index of test items with the largest score of every term in every block.

    Parts of items are put in blocks by their full score, which keeps the
    thresholds of a block close together. Only blocks that hold a term have a
    maximum for it, so the index grows in proportion to the items.
    """

    def __init__(self, items: list[tuple[int, str]], statistics: Statistics):
        self.items, scored = [], []
        for item_id, text in items:
            if parts := item_parts(text):
                self.items.append((item_id, *question_and_answer(text)))
                for words in parts:
                    weights = self._weights(words, statistics)
                    scored.append((sum(weights.values()), len(self.items) - 1, weights))
        scored.sort(key=lambda x: x[:2])
        self.terms = {w: i for i, w in enumerate(sorted({w for _, _, weights in scored for w in weights}))}
        blocks = [scored[i:i + BLOCK_ITEMS] for i in range(0, len(scored), BLOCK_ITEMS)]
        self.block_least = np.array([b[0][0] for b in blocks]) * LEAST_SCORE
        self.full = [[full for full, _, _ in b] for b in blocks]
        self.item_of = [[item for _, item, _ in b] for b in blocks]
        self.postings: list[dict[int, list[tuple[int, float]]]] = [defaultdict(list) for _ in blocks]
        for k, block in enumerate(blocks):
            for slot, (_, _, weights) in enumerate(block):
                for w, weight in weights.items():
                    self.postings[k][self.terms[w]].append((slot, weight))
        maxima = sorted((t, k, max(weight for _, weight in found)) for k, terms in enumerate(self.postings)
                        for t, found in terms.items())
        term, self.block, self.maximum = (np.array(x) for x in zip(*maxima)) if maxima else (np.zeros(0, int),) * 3
        self.lists = np.searchsorted(term, np.arange(len(self.terms) + 1))  # where the blocks of each term begin
        self.highest = np.maximum.reduceat(self.maximum, self.lists[:-1]) if maxima else np.zeros(0)

    @staticmethod
    def _weights(words: list[str], known: Statistics) -> dict[str, float]:
        norm = K1 * (1 - B + B * len(words) / known.mean)
        return {w: math.log(1 + (known.parts - known.frequency[w] + 0.5) / (known.frequency[w] + 0.5))
                * n * (K1 + 1) / (n + norm) for w, n in Counter(words).items()}

    def _candidates(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and blocks that may reach their threshold, from the distinct terms of each passage.

        In the order of their highest scores, the first terms of a passage cannot
        reach any threshold together. Blocks that hold none of the other terms are
        skipped, and the first ones add no more than their highest scores.
        """
        order = np.lexsort((self.highest[term], passage))
        passage, term = passage[order], term[order]
        total = np.cumsum(self.highest[term])
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        sizes = np.diff(np.append(starts, len(passage)))
        total -= np.repeat(total[starts] - self.highest[term[starts]], sizes)
        pivotal = total >= self.block_least[0] * (1 - 1e-9)
        weak = np.zeros(passage[-1] + 1)
        np.maximum.at(weak, passage[~pivotal], total[~pivotal])
        passage, term = passage[pivotal], term[pivotal]
        lengths = self.lists[term + 1] - self.lists[term]
        at = np.arange(lengths.sum()) + np.repeat(self.lists[term] - np.cumsum(lengths) + lengths, lengths)
        met, place = np.unique(np.repeat(passage, lengths) * len(self.full) + self.block[at], return_inverse=True)
        bound = np.bincount(place, weights=self.maximum[at], minlength=len(met))
        passage, block = np.divmod(met, len(self.full))
        reached = bound + weak[passage] >= self.block_least[block] * (1 - 1e-9)
        return passage[reached], block[reached]

    def retrieve(self, documents: list[list[str]]) -> Iterator[tuple[int, int, int, float]]:
        """Document, step, item and share of its full score, for every passage above the threshold.

        The block maxima of a passage's terms bound the score of any item in the
        block. Only blocks whose bound reaches their threshold are scored.
        """
        if not self.items:
            return
        sizes = np.array([len(words) for words in documents])
        terms = np.fromiter((self.terms.get(w, -1) for words in documents for w in words),
                            dtype=np.int64, count=sizes.sum())
        steps = np.maximum(-(-sizes // STEP_WORDS), 1)
        first_step = np.cumsum(steps) - steps
        place = np.arange(len(terms)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        step_of = np.repeat(first_step, sizes) + place // STEP_WORDS
        document_of = np.repeat(np.arange(len(sizes)), steps)
        goes_on = np.append(document_of[1:] == document_of[:-1], False)
        starts = goes_on | (steps == 1)[document_of]  # a passage is two steps, so the last of several starts none
        step_of, terms = step_of[terms >= 0], terms[terms >= 0]
        for a in range(0, len(document_of), PASSAGES):  # some passages at a time, to bound memory
            low, high = np.searchsorted(step_of, [a, a + PASSAGES + 1])
            own, some = step_of[low:high], terms[low:high]
            first, second = starts[own] & (own < a + PASSAGES), (own > a) & goes_on[own - 1]
            pairs = np.concatenate([(own[first] - a) * len(self.terms) + some[first],
                                    (own[second] - 1 - a) * len(self.terms) + some[second]])
            passage, term = np.divmod(np.unique(pairs), len(self.terms))
            if not len(passage):
                continue
            for at, block in zip(*(x.tolist() for x in self._candidates(passage, term))):
                low, high = np.searchsorted(passage, [at, at + 1])
                score = [0.0] * len(self.full[block])
                for t in term[low:high].tolist():
                    for slot, weight in self.postings[block].get(t, ()):
                        score[slot] += weight
                doc = int(document_of[a + at])
                for slot, full in enumerate(self.full[block]):
                    if score[slot] >= LEAST_SCORE * full:
                        yield doc, int(a + at - first_step[doc]), self.item_of[block][slot], score[slot] / full

    def leaks(self, texts: list[str | None]) -> list[list[dict]]:
        """Verified items of each text, best score first."""
        documents = [WORD.findall((t or "").lower()) for t in texts]
        found: list[dict[int, dict]] = [{} for _ in texts]
        for doc, step, item, share in self.retrieve(documents):
            item_id, *parts = self.items[item]
            size = sum(map(len, parts))
            near = documents[doc][max(0, step * STEP_WORDS - size):(step + 2) * STEP_WORDS + size]
            of_question, of_answer = (overlap(part, near) for part in parts)
            if min(of_question, of_answer) >= LEAST_OVERLAP and share > found[doc].get(item, {"score": 0})["score"]:
                found[doc][item] = {"item_id": item_id, "score": share, "question_overlap": of_question,
                                    "answer_overlap": of_answer, "first_word": step * STEP_WORDS}
        return [sorted(hits.values(), key=lambda h: (-h["score"], h["item_id"] or 0)) for hits in found]


def _part_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([item_parts(t) for t in texts.to_pylist()], pa.list_(pa.list_(pa.string())))


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of bounded size that together hold all items.

    Weights rest on the statistics of all items, so they do not depend on how
    the items are split. The driver holds the items and words of one index.
    """
    total = items.agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("characters")).first()
    splits = max(1, -(-total.n // INDEX_ITEMS), -(-(total.characters or 0) // INDEX_CHARACTERS))
    words = F.arrow_udf(_part_words, "array<array<string>>")
    parts = items.select(F.pmod(F.xxhash64("item_id", "text"), F.lit(splits)).alias("split"),
                         F.explode(words(F.col("text"))).alias("words"))
    sizes = parts.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("mean")).first()
    frequency = (parts.select("split", F.explode(F.array_distinct("words")).alias("word"))
                 .groupBy("word").agg(F.count("*").alias("n"), F.collect_set("split").alias("splits")))
    for k in range(splits):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(splits)) == k)
        known = frequency.where(F.array_contains("splits", F.lit(k).cast("long"))).select("word", "n").collect()
        yield ItemIndex(sorted(((r.item_id, r.text) for r in part.select("item_id", "text").collect()),
                               key=lambda r: (r[0] is None, r[0], r[1] or "")),
                        Statistics(sizes.n, sizes["mean"], dict(map(tuple, known))))


def _search(index: ItemIndex):
    """Column function that gives the verified items of each text."""
    hit = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()),
                              ("answer_overlap", pa.float64()), ("first_word", pa.int64())]))

    @F.arrow_udf(HIT)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            hits = []
            for a in range(0, len(texts), BATCH):
                hits += index.leaks(texts[a:a + BATCH].to_pylist())
            yield pa.array(hits, hit)

    return leaks


def benchmark_leaks(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs of a document and a test item whose question and answer it contains.

    Every passage of every document queries a BM25 index of the items. Items
    that reach LEAST_SCORE of their own full score are verified: at least
    LEAST_OVERLAP of the word triples of the question, and as many of the
    answer, must stand near the passage. Columns: the id, ``item_id``,
    ``score`` (share of the full score), both overlaps, and ``first_word``, where
    the passage starts.

    Null and empty texts and items without words match nothing. Items with
    equal texts are all reported. Rows with null or repeated ids are searched
    each on its own.
    """
    return reduce(DataFrame.unionByName, (
        docs.select(F.col(doc_id).alias("key"), _search(index)(F.col(text)).alias("hits"))
        .select("key", F.inline("hits")).withColumnRenamed("key", doc_id) for index in _indexes(items)))


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
