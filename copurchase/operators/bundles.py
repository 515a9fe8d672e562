"""What sets of products bought together bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.operators.recommend import join_by_rarest


def bundle_revenue(lines: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Revenue of each set of two or more products: the worth of their lines in the baskets that hold all of them.

    ``lines`` has ``transaction_id``, ``item`` and ``worth``; ``itemsets`` comes
    from mining. Other products in those baskets do not count. The share is taken
    of all lines; those of different sets overlap.
    """
    worths = F.map_from_entries(F.collect_list(F.struct("item", "worth")))
    # Dealt out first, because few lines of a file part repeat: summed up there, a task would hold nearly all of them.
    baskets = (lines.repartition("transaction_id", "item").groupBy("transaction_id", "item").agg(F.sum("worth").alias("worth"))
               .groupBy("transaction_id").agg(worths.alias("worths")).withColumn("held", F.map_keys("worths")))
    sets = itemsets.where(F.size("items") > 1).select("items", F.col("freq").alias("n_baskets"))
    held = join_by_rarest(baskets, "held", sets, "items").where(F.size(F.array_except("items", "held")) == 0)
    worth = F.aggregate("items", F.lit(0.0), lambda total, item: total + F.element_at("worths", item))
    total = lines.agg(F.sum("worth")).first()[0]
    return (held.groupBy("items", "n_baskets").agg(F.sum(worth).alias("revenue"))
            .withColumn("revenue_share", F.col("revenue") / F.lit(total or None).cast("double")))
