"""Toxicity of documents, predicted by a chain of linear classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table

FOLDS = 3
# At most about this many labelled documents train the chain.
TRAINING_DOCUMENTS = 15_000
# Words that tell most about a category; the classifiers look at these only.
WORDS_PER_CATEGORY = 300
LEAST_DOCUMENTS = 5
RIDGE = 1.0
CATEGORIES = ("low_quality", "toxic")
THRESHOLD = 0.5


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))


def _present(words: Column, vocabulary: list[str]) -> Column:
    return F.array_intersect(words, F.array(*map(F.lit, vocabulary)).cast("array<string>"))


@dataclass
class LinearModel:
    """A logistic model over word presence and the probabilities of earlier categories."""

    bias: float
    words: dict[str, float]
    earlier: list[float]

    def probability(self, present: Column, earlier: list[Column]) -> Column:
        weights = F.create_map(*(F.lit(x) for pair in self.words.items() for x in pair)) if self.words else None
        logit = F.lit(self.bias)
        if weights is not None:
            logit += F.aggregate(present, F.lit(0.0), lambda total, w: total + F.coalesce(weights[w], F.lit(0.0)))
        for weight, p in zip(self.earlier, earlier):
            logit += weight * p
        return 1 / (1 + F.exp(-logit))


@dataclass
class ToxicityChain:
    """Fitted classifiers in chain order; each reads the probabilities of those before it."""

    models: dict[str, LinearModel]

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with one probability per category, in columns ``p_<category>``.

        Whole texts are read; null and empty ones are scored as texts without
        words. Columns of ``docs`` with the name of an added column are replaced.
        """
        added = [f"p_{c}" for c in self.models]
        vocabulary = sorted({w for m in self.models.values() for w in m.words})
        df = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in added)).alias("row"),
                         _present(_words(F.col(text)), vocabulary).alias("present"))
        for i, model in enumerate(self.models.values()):
            df = df.withColumn(added[i], model.probability(F.col("present"), [F.col(c) for c in added[:i]]))
        return df.select("row.*", *added)


def _fit(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic weights with a ridge penalty on all but the first (bias) column, by Newton steps."""
    weights, penalty = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], RIDGE)
    penalty[0] = 1e-3
    for _ in range(25):
        p = _probabilities(inputs, weights)
        slope = inputs.T @ (p - labels) + penalty * weights
        curve = np.diag(penalty)
        for a in range(0, len(inputs), 1024):  # some rows at a time, to bound memory
            part = inputs[a:a + 1024]
            curve += part.T @ (part * (p[a:a + 1024] * (1 - p[a:a + 1024]))[:, None])
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _probabilities(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))


def _telling_words(sample: DataFrame, categories: tuple[str, ...], most: int) -> list[str]:
    """The ``most`` words per category whose presence depends most on it (chi-square)."""
    totals = sample.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    counts = (sample.select("words", *categories).withColumn("word", F.explode("words"))
              .where(F.col("word") != "").groupBy("word")
              .agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories))
              .where(F.col("n") >= LEAST_DOCUMENTS))
    found = set()
    for c in categories:
        share = (totals[c] or 0) / max(totals["n"], 1)
        spread = share * (1 - share)
        if spread:
            chi = F.pow(F.col(c) - F.col("n") * share, 2) / (F.col("n") * spread)
            found |= {r.word for r in counts.orderBy(chi.desc(), "word").select("word").limit(most).collect()}
    return sorted(found)


def _marked(docs: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    return docs.where(reduce(Column.__and__, (F.col(c).isNotNull() for c in categories)))


def _is_drawn(key: str, marked: int, most: int) -> Column:
    """Whether a document is among the about ``most`` of ``marked`` ones that train."""
    return F.pmod(F.xxhash64(F.lit("draw"), F.col(key)), F.lit(1_000_000)) < most / max(marked, 1) * 1_000_000


def fit_chain(labelled: DataFrame, categories: tuple[str, ...], text: str = "text", key: str = "doc_id",
              folds: int = FOLDS, most: int = TRAINING_DOCUMENTS) -> ToxicityChain:
    """Fit one classifier per category (columns of 0 and 1) in the order given.

    Later classifiers learn from probabilities that the earlier ones gave to
    documents outside their own training folds, as they will see them for new
    documents. About ``most`` labelled documents, drawn by a hash of ``key``,
    are used if there are more; the driver holds only their labels and which of
    the chosen words they contain. Rows with a null label are left out. Without
    labelled rows every probability is one half.
    """
    usable = _marked(labelled, categories)
    return _fit_drawn(usable.where(_is_drawn(key, usable.count(), most)), categories, text, key, folds)


def _fit_drawn(drawn: DataFrame, categories: tuple[str, ...], text: str = "text", key: str = "doc_id",
               folds: int = FOLDS) -> ToxicityChain:
    sample = drawn.select(
        *(F.col(c).cast("double").alias(c) for c in categories),
        F.pmod(F.xxhash64(F.lit("fold"), F.col(key)), F.lit(folds)).alias("fold"), _words(F.col(text)).alias("words"))
    vocabulary = _telling_words(sample, categories, WORDS_PER_CATEGORY)
    rows = sample.select(*categories, "fold", _present(F.col("words"), vocabulary).alias("words")).toPandas()

    place = {w: i + 1 for i, w in enumerate(vocabulary)}
    inputs = np.zeros((len(rows), len(vocabulary) + 1), dtype=np.float32)
    inputs[:, 0] = 1
    for i, words in enumerate(rows["words"]):
        inputs[i, [place[w] for w in words]] = 1
    fold, models = rows["fold"].to_numpy(), {}
    for category in categories:
        labels = rows[category].to_numpy()
        weights = _fit(inputs, labels)
        split = len(vocabulary) + 1
        models[category] = LinearModel(float(weights[0]), dict(zip(vocabulary, weights[1:split].tolist())),
                                       weights[split:].tolist())
        outside = np.zeros(len(rows))
        for k in range(folds):
            outside[fold == k] = _probabilities(inputs[fold == k], _fit(inputs[fold != k], labels[fold != k]))
        inputs = np.column_stack([inputs, outside.astype(np.float32)])
    return ToxicityChain(models)


def chain_for(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """The chain of low quality and toxicity, fitted to the labelled ones of ``docs``.

    The training documents are drawn by their ids. Only then are their texts looked up,
    by the few marks drawn, so no text is shuffled.
    """
    marks = _marked(labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"),
                                  F.col("toxic").alias("toxic")), CATEGORIES)
    ids = docs.select("doc_id")
    drawn = marks.where(_is_drawn("doc_id", ids.join(marks, "doc_id").count(), TRAINING_DOCUMENTS))
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn.join(ids, "doc_id", "left_semi")), "doc_id")
    return _fit_drawn(texts, CATEGORIES)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of low quality and toxicity for every document, and the verdict on toxicity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = chain_for(docs, read_table(spark, data_dir, "labels"))
    scored = chain.predict(docs).drop("text")
    return scored.withColumn("is_toxic", F.col("p_toxic") >= THRESHOLD)
