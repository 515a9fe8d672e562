"""Replacements for products that are out of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copurchase.operators.cooccurrence import pair_counts
from copurchase.operators.mining import count_baskets, json_bytes, materialize, maybe_broadcast, min_count


def substitute_products(incidence: DataFrame, kinds: DataFrame, min_support: float = 0.001, n: int = 10) -> DataFrame:
    """For each product, others of its kind that are bought with the same companions but seldom with it.

    Companions are products that share more baskets than chance would give them.
    ``kinds`` has ``item`` and ``kind``; an item may have several. Substitutes
    rank by the share of companions in common (Jaccard). Products below
    ``min_support`` are left out, which bounds all tables after the first.
    """
    n_baskets = count_baskets(incidence)
    reach = incidence.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count(min_support, n_baskets))
    reach = materialize(reach)
    small = maybe_broadcast(reach, json_bytes(reach))
    pairs = (pair_counts(incidence.join(small, "item", "left_semi"))
             .join(small.select(F.col("item").alias("item_a"), F.col("n").alias("n_a")), "item_a")
             .join(small.select(F.col("item").alias("item_b"), F.col("n").alias("n_b")), "item_b")
             .where(F.col("co_count") * n_baskets > F.col("n_a") * F.col("n_b")))
    both = F.array(F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("companion")),
                   F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("companion")))
    companions = materialize(pairs.select(F.inline(both)))
    sizes = companions.groupBy("item").agg(F.count(F.lit(1)).alias("n_companions"))
    own = companions.join(kinds.where("kind IS NOT NULL").select("item", "kind").distinct(), "item")
    other = own.select(F.col("item").alias("substitute"), "companion", "kind")
    shared = (own.join(other, ["companion", "kind"]).where(F.col("item") != F.col("substitute"))
              .groupBy("item", "substitute", "kind").agg(F.count(F.lit(1)).alias("n_common"))
              .groupBy("item", "substitute").agg(F.max("n_common").alias("n_common"))
              .join(companions.withColumnRenamed("companion", "substitute"), ["item", "substitute"], "left_anti"))
    union = F.col("n_companions") + F.col("n_others") - F.col("n_common")
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "substitute")
    return (shared.join(sizes, "item").join(sizes.toDF("substitute", "n_others"), "substitute")
            .withColumn("similarity", F.col("n_common") / union).withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= n).select("item", "rank", "substitute", "similarity", "n_common"))
