"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.session import job_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its lowest node) for links in columns ``node`` and ``other``.

    In every round each node links itself and all its neighbours to the lowest
    among them instead, until nothing changes. This turns each component into a
    star around its lowest node in a number of rounds that grows with the
    logarithm of its size. Each round is a table in shared storage, so a lost
    executor costs no earlier round.
    """
    spark, folder = links.sparkSession, job_dir(links.sparkSession, "components")
    edges, before = links.where(F.col("node") != F.col("other")), None
    for turn in range(100):
        both = edges.select("node", "other").unionByName(edges.select(F.col("other").alias("node"),
                                                                      F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
        edges = (both.join(lowest, "node").withColumn("lowest", F.least("node", "lowest"))
                 .select(F.explode(F.array("node", "other")).alias("node"), F.col("lowest").alias("other"))
                 .where(F.col("node") != F.col("other")).distinct())
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == before:
            break
        before = now
    return edges.select("node", F.col("other").alias("component"))
