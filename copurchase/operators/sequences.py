"""What customers buy on later visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.operators.mining import json_bytes, materialize, maybe_broadcast, min_count


def follow_up_purchases(purchases: DataFrame, min_support: float = 0.01, min_confidence: float = 0.1) -> DataFrame:
    """Pairs of products that customers buy one after the other, and how many days lie between.

    ``purchases`` has ``customer``, ``item`` and ``bought`` (a time). A customer
    follows A with B if they buy B later than they first buy A; B may be A.
    Products that too few customers buy are left out first, as no pair with them
    has enough; that bounds the pairs of even the largest customer. Pairs are
    counted before any days are gathered, so only those of kept pairs are shuffled.
    """
    dates = materialize(purchases.groupBy("customer", "item").agg(F.array_sort(F.collect_set("bought")).alias("dates")))
    n = dates.select("customer").distinct().count()
    least = min_count(min_support, n)
    buyers = dates.groupBy("item").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= least)
    known = dates.join(maybe_broadcast(buyers, json_bytes(buyers)), "item")
    first = known.select("customer", "item", F.col("dates")[0].alias("since"), "buyers")
    later = known.select("customer", F.col("item").alias("next_item"), "dates", F.col("buyers").alias("next_buyers"))
    pairs = first.join(later, "customer").where(F.element_at("dates", -1) > F.col("since"))
    confidence = F.col("n_customers") / F.col("buyers")
    kept = materialize(pairs.groupBy("item", "next_item", "buyers", "next_buyers").agg(F.count(F.lit(1)).alias("n_customers"))
                       .where((F.col("n_customers") >= least) & (confidence >= min_confidence)))
    n_bytes = json_bytes(kept)
    then = F.filter("dates", lambda date: date > F.col("since"))[0]
    days = F.expr("timestampdiff(MICROSECOND, since, then)") / F.lit(86_400e6)
    medians = (pairs.join(maybe_broadcast(kept.select("item", "next_item"), n_bytes), ["item", "next_item"], "left_semi")
               .withColumn("then", then).groupBy("item", "next_item").agg(F.median(days).alias("median_days")))
    return (medians.join(maybe_broadcast(kept, n_bytes), ["item", "next_item"])
            .select("item", "next_item", "n_customers", confidence.alias("confidence"),
                    (confidence * n / F.col("next_buyers")).alias("lift"), "median_days"))
