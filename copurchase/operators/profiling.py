"""Profiles of line-item tables.

Counting profiles work on rows as stored (repeated rows count again); the
transaction profiles (reach, basket sizes) count distinct values. Every profile
is one grouped aggregation with partial aggregation before its shuffle, so a
hot product or category only grows one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copurchase.functions.binning import equal_width_histogram
from copurchase.operators.baskets import incidence
from copurchase.operators.ordering import global_rank


def detect_singleton_baskets(lines: DataFrame, id_col: str = "transaction_id") -> bool:
    """True when every transaction id occurs on exactly one row."""
    row = lines.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(id_col).alias("d")).first()
    return row["n"] == row["d"]


def singleton_flags(tables: dict[str, DataFrame], id_col: str = "transaction_id") -> DataFrame:
    """One row per named table: ``table_name, singleton``, each a single aggregate."""
    parts = [df.agg((F.count(F.lit(1)) == F.count_distinct(id_col)).alias("singleton"))
             .select(F.lit(name).alias("table_name"), "singleton")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_summary(lines: DataFrame, item_col: str, id_col: str = "transaction_id",
                    category_col: str | None = "category") -> DataFrame:
    """Rows and distinct transactions, products and categories (null without a category)."""
    cat = (F.count_distinct(category_col) if category_col and category_col in lines.columns
           else F.lit(None).cast("bigint"))
    return lines.agg(F.count(F.lit(1)).alias("n_rows"),
                     F.count_distinct(id_col).alias("n_transactions"),
                     F.count_distinct(item_col).alias("n_products"),
                     cat.alias("n_categories"))


# Sketch size for distinct-count estimates: 2^14 slots, about 0.8% relative error.
HLL_LG_CONFIG_K = 14


def approx_distinct(col: str, lg_config_k: int = HLL_LG_CONFIG_K):
    """Estimated distinct non-null values of ``col`` from a mergeable HLL sketch.

    Small groups keep exact hash lists inside the sketch, so their estimates
    are near exact; large ones use a fixed-size sketch. Partial sketches merge
    across tasks, so memory per task stays bounded whatever the input size.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")


def approx_dataset_summary(lines: DataFrame, item_col: str, id_col: str = "transaction_id",
                           category_col: str = "category") -> DataFrame:
    """Exact row count and sketch estimates of the distinct counts, in one pass."""
    return lines.agg(F.count(F.lit(1)).alias("n_rows"),
                     approx_distinct(id_col).alias("n_transactions"),
                     approx_distinct(item_col).alias("n_products"),
                     approx_distinct(category_col).alias("n_categories"))


def product_reach(items: DataFrame) -> DataFrame:
    """For every item, the number of distinct transactions holding it."""
    return (incidence(items).groupBy("item")
            .agg(F.count(F.lit(1)).alias("n_transactions")))


def approx_product_reach(items: DataFrame) -> DataFrame:
    """For every item, a sketch estimate of its distinct transactions (one pass, no distinct)."""
    return (items.where(F.col("item").isNotNull()).groupBy("item")
            .agg(approx_distinct("transaction_id").alias("n_transactions")))


def basket_sizes(items: DataFrame) -> DataFrame:
    """For every transaction, the number of distinct items."""
    return incidence(items).groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n_items"))


def transaction_stats(items: DataFrame) -> DataFrame:
    """Mean and max basket size and mean product reach, in one row.

    Both means come from the distinct (transaction, item) pairs: mean basket
    size = pairs / transactions and mean reach = pairs / items.
    """
    inc = incidence(items)
    sizes = inc.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n"))
    # Both sides are one row and share the distinct pairs.
    n_items = inc.select("item").distinct().agg(F.count("*").alias("n_items")).withColumn("one", F.lit(1))
    stats = sizes.agg(F.avg("n").alias("mean_basket_size"), F.max("n").cast("bigint").alias("max_basket_size"),
                      F.sum("n").alias("pairs")).withColumn("one", F.lit(1))
    return stats.join(n_items, "one").select(
        "mean_basket_size", "max_basket_size",
        F.when(F.col("n_items") > 0, F.col("pairs") / F.col("n_items")).alias("mean_product_reach"))


def basket_size_histogram(items: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of distinct items per transaction in equal-width bins."""
    return equal_width_histogram(basket_sizes(items), "n_items", bins, "n_baskets")


def _top_counts(df: DataFrame, col: str, n: int | None, out_col: str) -> DataFrame:
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.desc("n_rows"), F.asc(col)]
    if n is None:
        # Every row ranked: a distributed rank over (-n_rows, value), not a one-task window.
        keyed = counts.withColumn("_key", F.struct((-F.col("n_rows")).alias("k"), F.col(col).alias("v")))
        return (global_rank(keyed, "_key").select(F.col("rank").cast("int").alias("rank"),
                                                  F.col(col).alias(out_col), "n_rows"))
    counts = counts.orderBy(*order).limit(n)
    return counts.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         F.col(col).alias(out_col), F.col("n_rows"))


def top_products(items: DataFrame, n: int | None = 10) -> DataFrame:
    """Items on the most rows (repeats included), ranked, ties by item; ``n=None`` gives all."""
    return _top_counts(items, "item", n, "item").withColumnRenamed("n_rows", "n_lines")


def approx_top_products(items: DataFrame, n: int = 10, max_tracked: int = 10000) -> DataFrame:
    """Estimate the ``n`` items on the most rows in one pass with bounded memory.

    Uses Spark's ``approx_top_k`` frequent-items sketch, which tracks at most
    ``max_tracked`` items per partial aggregate and merges sketches across tasks.
    """
    top = items.where(F.col("item").isNotNull()).select(
        F.expr(f"approx_top_k(item, {int(n)}, {int(max_tracked)})").alias("top"))
    rows = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("item"), F.col("t.count").cast("double").alias("n_lines_estimate"))
    w = Window.orderBy(F.desc("n_lines_estimate"), F.asc("item"))
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "item", "n_lines_estimate")


def top_brands(lines: DataFrame, n: int | None = 10) -> DataFrame:
    """Brands on the most rows, ranked, ties by brand; null brands left out."""
    return _top_counts(lines, "brand", n, "brand")


def category_distribution(lines: DataFrame) -> DataFrame:
    """Rows per category and each category's share of all categorised rows."""
    counts = lines.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"))
    # The window sees one row for each category.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("category", "n_rows", (F.col("n_rows") / total).alias("share"))


def price_by_category(lines: DataFrame) -> DataFrame:
    """Mean, least and greatest sale price per category, and the gaps to the mean."""
    agg = (lines.where(F.col("category").isNotNull() & F.col("sale_price").isNotNull())
           .groupBy("category").agg(F.avg("sale_price").alias("mean_price"),
                                    F.min("sale_price").cast("double").alias("min_price"),
                                    F.max("sale_price").cast("double").alias("max_price")))
    return agg.select("category", "mean_price", "min_price", "max_price",
                      (F.col("max_price") - F.col("mean_price")).alias("above_mean"),
                      (F.col("mean_price") - F.col("min_price")).alias("below_mean")
                      ).orderBy(F.desc("mean_price"), "category")


def subcategory_counts(lines: DataFrame) -> DataFrame:
    """Rows per sub-category (one row per name, whatever its category)."""
    return (lines.where(F.col("sub_category").isNotNull()).groupBy("sub_category")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def category_hierarchy(lines: DataFrame) -> DataFrame:
    """Rows per (category, sub-category), plus one subtotal row per category (a rollup)."""
    rolled = (lines.where(F.col("category").isNotNull() & F.col("sub_category").isNotNull())
              .rollup("category", "sub_category")
              .agg(F.count(F.lit(1)).alias("n_rows"), F.grouping_id().alias("gid")))
    return rolled.where(F.col("gid") < 3).select(
        "category", "sub_category", (F.col("gid") == 1).alias("is_subtotal"), "n_rows")


def rating_histogram(lines: DataFrame, bins: int = 10) -> DataFrame:
    """Histogram of non-null ratings in equal-width bins."""
    return equal_width_histogram(lines, "rating", bins, "n_rows")


def rating_by_category(lines: DataFrame) -> DataFrame:
    """Mean rating per category over rows with both values, with the number of such rows."""
    return (lines.where(F.col("category").isNotNull() & F.col("rating").isNotNull())
            .groupBy("category").agg(F.avg("rating").alias("mean_rating"),
                                     F.count(F.lit(1)).alias("n_rated"))
            .orderBy(F.desc("mean_rating"), "category"))


def preview_lines(lines: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the stated order, numbered from 1 (a top-k, not a sort)."""
    top = lines.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias("position"),
                      *lines.columns)
