"""Connected components of link tables that fit no single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked node its component's smallest node: ``node``, ``component`` (the smallest itself is left out).

    ``links`` has two whole-number columns. Rounds of large stars (a node's
    larger neighbours move to its smallest one) and small stars (so do its
    smaller ones) leave one star for each component after about log n rounds.
    Each round is checkpointed to the session's shared folder.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c).cast("bigint") for c in links.columns[:2])
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .where("node > to").distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("to").alias("component"))
        before = state
        around = edges.union(edges.select("to", "node"))
        least = around.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        large = (around.where("to > node").join(least, "node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        smallest = large.groupBy("node").agg(F.min("to").alias("least"))
        moved = large.join(smallest, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = moved.union(smallest).distinct().checkpoint()
