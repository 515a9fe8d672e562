"""Frequent pairs for very large inputs.

A pair can reach support ``s`` only if both of its items do. Items are counted
first (one partial + final aggregate, small output); only pairs of items whose
count reaches ``slack * s * N`` are formed, by a self-join of the pruned
incidence on the transaction, and counted with partial aggregation. The pair
counts are exact, so every reported support is the true one (an error of 0,
inside any relative bound), and pairs between ``slack * s`` and ``s`` are
dropped by the final filter. Memory is bounded by the number of candidate
items, at most ``mean basket size / (slack * s)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.operators.cooccurrence import pair_counts
from copurchase.operators.mining import count_baskets, json_bytes, maybe_broadcast, min_count


def frequent_pairs(incidence: DataFrame, min_support: float = 0.01, slack: float = 0.9) -> DataFrame:
    """Pairs ``(item_a < item_b)`` held by at least ``min_support`` of baskets.

    Columns: item_a, item_b, support_estimate.
    """
    n = count_baskets(incidence)
    if n == 0:
        return incidence.sparkSession.createDataFrame(
            [], "item_a string, item_b string, support_estimate double")
    prune_at = min_count(min_support * slack, n)
    m = min_count(min_support, n)
    items = (incidence.groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
             .where(F.col("freq") >= prune_at).select("item"))
    pruned = incidence.join(maybe_broadcast(items, json_bytes(items)), "item", "left_semi")
    return (pair_counts(pruned).where(F.col("co_count") >= m)
            .select("item_a", "item_b",
                    (F.col("co_count").cast("double") / F.lit(float(n))).alias("support_estimate")))
