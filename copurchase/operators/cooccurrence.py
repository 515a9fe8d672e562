"""Product co-occurrence: how many baskets hold both of two products.

The count is the sparse product XᵀX of the basket incidence matrix: a self-join
of distinct ``(transaction_id, item)`` pairs on the transaction, keeping
``item < other``, then a grouped count with partial aggregation before the
shuffle. Each unordered pair is counted once and mirrored. A transaction with
very many items is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copurchase.operators.mining import json_bytes, materialize, maybe_broadcast


def pair_counts(incidence: DataFrame) -> DataFrame:
    """Unordered pairs ``(item_a < item_b)`` with the number of baskets holding both."""
    a = incidence.select("transaction_id", F.col("item").alias("item_a"))
    b = incidence.select("transaction_id", F.col("item").alias("item_b"))
    return (a.join(b, "transaction_id").where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("co_count")))


def cooccurrence(incidence: DataFrame) -> DataFrame:
    """Ordered pairs ``(item, other)``, item != other, with ``co_count > 0``; both directions."""
    pairs = pair_counts(incidence)
    # Both directions from one computation of the pair counts.
    both = F.array(F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("other")),
                   F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("other")))
    return (pairs.select(F.inline(both), "co_count")
            .select("item", "other", "co_count"))


def cooccurrence_of(incidence: DataFrame, products: DataFrame) -> DataFrame:
    """Ordered pairs ``(item, other)`` with their counts, only for items in ``products`` (a table with a column ``item``).

    Only baskets that hold a listed product are paired up, and only from its side,
    so the work grows with how often listed products are sold.
    """
    asked = products.select("item").distinct()
    own = incidence.join(maybe_broadcast(asked, json_bytes(asked)), "item", "left_semi")
    others = incidence.select("transaction_id", F.col("item").alias("other"))
    return (own.select("transaction_id", "item").join(others, "transaction_id").where(F.col("item") != F.col("other"))
            .groupBy("item", "other").agg(F.count(F.lit(1)).alias("co_count")))


def counts_of_pairs(incidence: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``co_count`` of each given pair ``(item_a < item_b)``; pairs never in one basket are left out.

    Only products of some pair are paired up within their baskets, so the work
    grows with the baskets, however many pairs are given and however popular their
    products are. A small table of pairs is applied before counting, a large one after it.
    """
    pairs = materialize(pairs.select("item_a", "item_b").distinct())
    asked = pairs.select(F.explode(F.array("item_a", "item_b")).alias("item")).distinct()
    sold = incidence.join(maybe_broadcast(asked, json_bytes(asked)), "item", "left_semi")
    return pair_counts(sold).join(maybe_broadcast(pairs, json_bytes(pairs)), ["item_a", "item_b"], "left_semi")


def similar_products(cooc: DataFrame, n: int = 10) -> DataFrame:
    """For each item, the ``n`` products most often in the same basket.

    Ranked by co_count descending, ties by the other product ascending; the item
    itself and zero counts never appear.
    """
    w = Window.partitionBy("item").orderBy(F.desc("co_count"), F.asc("other"))
    return (cooc.where(F.col("co_count") > 0)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("item", "rank", "other", "co_count"))
