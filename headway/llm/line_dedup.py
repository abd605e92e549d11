"""Removal of passages that repeat across documents, found by windows of three lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table

WINDOW_LINES = 3
PASSAGE_WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _document_key(doc_id: str, text: str) -> list[Column]:
    """Two columns that tell documents apart even where an id is null or used twice."""
    return [F.col(doc_id).alias("key_id"), F.xxhash64(F.col(text)).alias("key_text")]


def _windows(docs: DataFrame, doc_id: str, text: str, window: int, passage_words: int) -> DataFrame:
    """Hash, first line and length of every window of each document.

    A window is ``window`` consecutive lines. Fewer lines, none of them blank,
    make a window too if they hold ``passage_words`` words or more. Two hashes
    of different kinds make up the key, so that windows of a large corpus do
    not meet by chance.
    """
    line = F.col("lines")
    compared = F.transform(line, lambda x: F.btrim(x, F.lit(" \t\r")))

    def hashes(*parts: Column) -> list[Column]:
        return [F.xxhash64(*parts).alias("h1"), F.hash(*parts).alias("h2")]

    def run(first: Column, i: Column) -> Column:
        parts = [first, *(F.get(line, i + k) for k in range(1, window))]
        whole = (i + window <= F.size(line)) & (F.length(F.concat(*parts)) > 0)
        return F.when(whole, F.struct(*hashes(*parts), i.alias("start"), F.lit(window).alias("span")))

    def words(x: Column) -> Column:
        return F.length(x) - F.length(F.replace(x, F.lit(" "))) + 1

    def passages(span: int) -> Column:
        def passage(x: Column, i: Column) -> Column:
            parts = [x, *(F.get(line, i + k) for k in range(1, span))]
            enough = sum(map(words, parts[1:]), words(x)) >= passage_words
            for part in parts:
                enough = enough & (F.length(part) > 0)
            return F.when(enough, F.struct(*hashes(*parts), i.alias("start"), F.lit(span).alias("span")))
        return F.transform(line, passage)

    return (docs.select(*_document_key(doc_id, text), _lines(F.col(text)).alias("lines"))
            .withColumn("lines", compared)
            .select("key_id", "key_text",
                    F.explode(F.concat(F.transform(line, run), *map(passages, range(1, window)))).alias("w"))
            .where(F.col("w").isNotNull())
            .select("key_id", "key_text", "w.*"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        window: int = WINDOW_LINES, passage_words: int = PASSAGE_WORDS,
                        removed: str | None = None) -> DataFrame:
    """``docs`` with the lines of repeated windows removed after their first occurrence.

    Overlapping windows of ``window`` lines are hashed and counted over all
    documents. The first occurrence of a window, by document id and then by
    position, stays; the lines that any later occurrence covers are removed.
    Every distinct line so survives at least once. Lines are compared without
    surrounding blanks. ``removed`` names an added column with the number of
    removed lines.

    Null texts stay null, and texts of fewer lines than a window only lose long
    passages. Windows of blank lines do not count. Documents with a null id come
    first in the order. Rows equal in id and text count as one document and get
    the same result. All other columns pass through unchanged.
    """
    windows = _windows(docs, doc_id, text, window, passage_words)
    place = F.struct("key_id", "key_text", "start")
    repeated = (windows.groupBy("h1", "h2", "span")
                .agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where(~F.col("first").eqNullSafe(F.col("last"))).drop("last"))
    covered = (windows.join(repeated, ["h1", "h2", "span"])
               .where(~place.eqNullSafe(F.col("first")))
               .groupBy("key_id", "key_text")
               .agg(F.array_distinct(F.flatten(F.collect_set(
                   F.sequence("start", F.col("start") + F.col("span") - 1)))).alias("gone")))

    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                         *_document_key(doc_id, text))
    joined = packed.alias("d").join(
        covered.alias("c"),
        F.col("d.key_id").eqNullSafe(F.col("c.key_id")) & F.col("d.key_text").eqNullSafe(F.col("c.key_text")),
        "left").select("row", "gone")
    lines = _lines(F.col("row")[text])
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    new_text = F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    out = [new_text.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    if removed:
        out.append(F.coalesce(F.size("gone"), F.lit(0)).alias(removed))
    return joined.select(*out)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document already holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, removed="removed_lines")
