"""Jobs over catalogue-style line items (``shop_lines``) and query carts (``carts``).

Shop baskets hold the distinct non-null ``product`` values of an order, as
stored. Rules for recommendations are mined once per job at support 0.01,
confidence 0.1 and lift 1.0, stored in the checkpoint folder, and matched
against every cart in one distributed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.operators import baskets, cooccurrence, graphs, mining, profiling, recommend, rules, substitutes
from copurchase.sources.tables import read_table, store_table

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.1
MIN_LIFT = 1.0
BRAND_MIN_CONFIDENCE = 0.15
MINER = "apriori"


def shop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_lines")


def carts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "carts")


def shop_incidence(spark: SparkSession, data_dir: str, item_col: str = "product") -> DataFrame:
    """Distinct ``(transaction_id, item)`` with a non-null item (product or brand)."""
    return baskets.incidence(baskets.select_items(shop_lines(spark, data_dir), item_col))


def mine_rules(incidence: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE, min_lift: float = MIN_LIFT,
               method: str = MINER) -> DataFrame:
    """Kept rules of an incidence table, stored in the checkpoint folder."""
    sets = mining.frequent_itemsets(incidence, min_support, method)
    found = rules.filter_rules(rules.association_rules(sets, min_confidence), min_lift)
    return mining.materialize(found.select(*rules.MAIN_COLUMNS))


def shop_rules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule table that cart recommendations use."""
    return mine_rules(shop_incidence(spark, data_dir))


def shop_rules(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rules among shop products, written for recommendation jobs to ``out_path`` (or a new folder)."""
    return store_table(shop_rules_table(spark, data_dir), out_path, "shop-rules")


def brand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between brands bought in the same order (brands as stored)."""
    return mine_rules(shop_incidence(spark, data_dir, "brand"), MIN_SUPPORT, BRAND_MIN_CONFIDENCE,
                      MIN_LIFT)


def cart_matches(spark: SparkSession, data_dir: str, n_rules: int | None = None,
                 rules_path: str | None = None) -> DataFrame:
    """Matches of all carts with the rules stored at ``rules_path``, or with newly mined ones."""
    found = spark.read.parquet(rules_path) if rules_path else shop_rules_table(spark, data_dir)
    return recommend.match_rules(carts(spark, data_dir), found, "lift", n_rules,
                                 rules_bytes=mining.json_bytes(found))


# ---------------------------------------------------------------------------
# Recommendations


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_matches(spark, data_dir).drop("cart")


def recommend_for_carts(spark: SparkSession, data_dir: str, rules_path: str | None = None,
                        out_path: str | None = None) -> DataFrame:
    """Recommendations per cart, written to ``out_path`` (or a new folder)."""
    found = recommend.recommend(cart_matches(spark, data_dir, 5, rules_path), 5)
    return store_table(found, out_path, "recommendations")


def recommend_by_measure(spark: SparkSession, data_dir: str,
                         measures: tuple[str, ...] = ("confidence", "support")) -> DataFrame:
    """Recommendations per cart from its five best rules by each measure (``ranked_by``)."""
    matches = recommend.match_by_measures(carts(spark, data_dir), shop_rules_table(spark, data_dir), measures, 5)
    return matches.select("basket_id", "ranked_by", F.col("match_rank").alias("rule_rank"),
                          F.explode(F.array_except("consequents", "cart")).alias("item"),
                          "antecedents", "support", "confidence", "lift")


def large_scale_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent product sets of shop orders, mined with FP-Growth."""
    return mining.frequent_itemsets(shop_incidence(spark, data_dir), MIN_SUPPORT, "fpgrowth")


def recommend_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_distinct(cart_matches(spark, data_dir, 5), 5).drop("antecedents")


def focus_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.focus_products(cart_matches(spark, data_dir, 5), 5)


def focus_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-occurrence grids of each cart's focus products."""
    focus = mining.materialize(recommend.focus_products(cart_matches(spark, data_dir, 5), 5))
    return recommend.focus_cooccurrence(focus, shop_incidence(spark, data_dir))


def recommendation_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.recommendation_graph_edges(cart_matches(spark, data_dir, 10), 10)


def recommendation_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.recommendation_graph_nodes(cart_matches(spark, data_dir, 10), 10)


def cooccurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooccurrence.cooccurrence(shop_incidence(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooccurrence.similar_products(cooccurrence.cooccurrence(shop_incidence(spark, data_dir)), 10)


def similar_to_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product name of the catalogue, the ten products most often in the same order."""
    listed = read_table(spark, data_dir, "product_catalog").select(F.col("product_name").alias("item")).distinct()
    return cooccurrence.similar_products(cooccurrence.cooccurrence_of(shop_incidence(spark, data_dir), listed), 10)


def substitute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, up to ten of its sub-category to offer when it is out of stock."""
    kinds = shop_lines(spark, data_dir).select(F.col("product").alias("item"), F.col("sub_category").alias("kind"))
    return substitutes.substitute_products(shop_incidence(spark, data_dir), kinds)


# ---------------------------------------------------------------------------
# Profiles of the raw shop lines


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.dataset_summary(shop_lines(spark, data_dir), "product")


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_dataset_summary(shop_lines(spark, data_dir), "product")


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_distribution(shop_lines(spark, data_dir))


def price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.price_by_category(shop_lines(spark, data_dir))


def subcategory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.subcategory_counts(shop_lines(spark, data_dir))


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_hierarchy(shop_lines(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_brands(shop_lines(spark, data_dir), 10)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rating_histogram(shop_lines(spark, data_dir), 10)


def rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.rating_by_category(shop_lines(spark, data_dir))


#: Columns that the profiles read.
PROFILED = ["transaction_id", "product", "category", "sub_category", "brand", "sale_price", "rating"]
# Each profile as a function of the shop lines, for the one-job report.
PROFILES = {
    "dataset_summary": lambda lines: profiling.dataset_summary(lines, "product"),
    "category_distribution": profiling.category_distribution,
    "price_by_category": profiling.price_by_category,
    "subcategory_counts": profiling.subcategory_counts,
    "category_hierarchy": profiling.category_hierarchy,
    "top_brands": lambda lines: profiling.top_brands(lines, 10),
    "rating_histogram": lambda lines: profiling.rating_histogram(lines, 10),
    "rating_by_category": profiling.rating_by_category,
}


def profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every shop-line profile and write each as its own parquet table.

    The columns that profiles read are cached for the run. Returns one row per
    profile: its name, output path and row count (read back from the table).
    """
    from copurchase.session import new_run_dir
    out = (out_dir or new_run_dir(spark, "profile-report")).rstrip("/")
    lines = shop_lines(spark, data_dir).select(*PROFILED).persist()
    written = []
    try:
        for name, profile in PROFILES.items():
            path = f"{out}/{name}"
            profile(lines).write.mode("overwrite").parquet(path)
            written.append((name, path))
    finally:
        lines.unpersist()
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("profile"), F.lit(path).alias("path"), "n_rows")
             for name, path in written]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report
