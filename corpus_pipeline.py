"""Turn raw documents into clean, encoded training documents, one stage after another.

Each stage takes the session, the documents that the stage before kept, and the
folder of the landed tables. ``run`` saves the documents after every stage and
reads them back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import decontamination, line_dedup, near_duplicates, sentence_pieces, toxicity
from headway.llm.tables import read_table
from headway.session import job_dir


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``docs`` has a column called so."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key of id and text, so that missing and repeated ids do no harm; missing ids sort last."""
    key = _free_name(docs, "key")
    return docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
                                         F.xxhash64("text").alias("hash"))), key


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic. Null and empty texts count as texts without words."""
    chain = toxicity.chain_for(docs, read_table(spark, data_dir, "labels"))
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "text")
    return chain.predict(packed).where(F.col("p_toxic") < toxicity.THRESHOLD).select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those that lose all their text go.

    Documents that were null or blank before stay as they are.
    """
    removed = _free_name(docs, "removed_lines")
    thinned = line_dedup.drop_repeated_lines(docs, removed=removed)
    changed = F.col(removed) > 0
    return (thinned.where(~changed | F.col("text").rlike(r"\S"))
            .withColumn("n_chars", F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates.

    One of several rows with the same id and text stays, also where they have no id or no text.
    """
    keyed, key = _keyed(docs)
    classes = near_duplicates.near_duplicate_classes(keyed, key)
    others = classes.where(F.col(key) != F.col("class_id")).select(key)
    return keyed.join(others, key, "left_anti").dropDuplicates([key]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    keyed, key = _keyed(docs)
    leaks = decontamination.benchmark_leaks(keyed, read_table(spark, data_dir, "benchmark"), key)
    return keyed.join(leaks.select(key).distinct(), key, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids, and the text that the ids give back.

    The columns are ``piece_ids`` and ``decoded_text``, with an underscore added where the documents have such a column.
    """
    ids, decoded = _free_name(docs, "piece_ids"), _free_name(docs, "decoded_text")
    encoded = docs.withColumn(ids, sentence_pieces.encode_pieces(F.col("text")))
    return encoded.withColumn(decoded, sentence_pieces.decode_pieces(F.col(ids)))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed documents after all stages."""
    docs, folder = read_table(spark, data_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
