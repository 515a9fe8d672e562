"""Jobs over invoice-style line items (the ``invoice_lines`` table).

An invoice is a basket; its items are line labels ``<stock code> <name>``
(``Unknown`` without a code). Each job takes ``(spark, data_dir)`` and returns
a DataFrame; thresholds are keyword arguments with the defaults used for
invoice analysis (support 0.01, confidence 0.3, lift 1.0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.functions.labels import invoice_item_label
from copurchase.operators import baskets, bundles, graphs, mining, profiling, recommend, rules, sequences
from copurchase.operators.catalogue import link_catalogue
from copurchase.sources.cleaning import clean_lines
from copurchase.sources.tables import read_table, store_table

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.3
MIN_LIFT = 1.0
MINER = "apriori"
#: Thresholds that the sweep combines.
SWEEP = {"supports": [0.01, 0.02, 0.05], "confidences": [0.1, 0.3, 0.5], "lifts": [1.0, 2.0, 5.0]}
BACKTEST_FROM = "2024-10-01"

CHANGE_SCHEMA = ("quarter date, antecedents array<string>, consequents array<string>, change string, "
                 "confidence_before double, lift_before double, confidence_after double, lift_after double")

PREVIEW_ORDER = ["date_time", "transaction_id", "stock_code", "product_name", "quantity",
                 "sale_price", "customer_id", "country"]


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(transaction_id, item)`` per invoice line."""
    return baskets.invoice_items(invoice_lines(spark, data_dir))


def invoice_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.incidence(invoice_items(spark, data_dir))


def mine_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                  method: str = MINER) -> DataFrame:
    """Frequent invoice itemsets (the miners return them stored in the checkpoint folder)."""
    return mining.frequent_itemsets(invoice_items(spark, data_dir), min_support, method)


def mine_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE, min_lift: float | None = MIN_LIFT,
               method: str = MINER) -> DataFrame:
    """Association rules of invoice baskets; ``min_lift=None`` skips the lift filter."""
    sets = mine_itemsets(spark, data_dir, min_support, method)
    found = rules.association_rules(sets, min_confidence)
    if min_lift is not None:
        found = rules.filter_rules(found, min_lift)
    return found


# ---------------------------------------------------------------------------
# Line and basket profiles


def select_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned invoice lines projected to ``(transaction_id, item)``."""
    return baskets.select_items(clean_lines(invoice_lines(spark, data_dir)))


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five cleaned invoice lines by time, then every other column."""
    return profiling.preview_lines(clean_lines(invoice_lines(spark, data_dir)), PREVIEW_ORDER, 5)


def invoice_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct invoices and distinct products; no categories in this table."""
    lines = invoice_lines(spark, data_dir).select("transaction_id", invoice_item_label().alias("item"))
    return profiling.dataset_summary(lines, "item", category_col=None)


def encode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.encode_baskets(invoice_items(spark, data_dir))


def item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.item_vocabulary(invoice_items(spark, data_dir))


def onehot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.onehot_matrix(invoice_items(spark, data_dir), 20, 20)


def basket_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.basket_listing(invoice_items(spark, data_dir))


def product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.product_reach(invoice_items(spark, data_dir))


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_product_reach(invoice_items(spark, data_dir))


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.basket_sizes(invoice_items(spark, data_dir))


def transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.transaction_stats(invoice_items(spark, data_dir))


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.basket_size_histogram(invoice_items(spark, data_dir), 20)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_products(invoice_items(spark, data_dir), 10)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_top_products(invoice_items(spark, data_dir), 10)


def detect_singleton_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each line-item table has one row per transaction id."""
    tables = {name: read_table(spark, data_dir, name).select("transaction_id")
              for name in ("invoice_lines", "scan_log")}
    return profiling.singleton_flags(tables)


# ---------------------------------------------------------------------------
# Itemsets


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                      method: str = MINER) -> DataFrame:
    return mine_itemsets(spark, data_dir, min_support, method)


def itemset_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.itemset_table(mine_itemsets(spark, data_dir))


def itemset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.itemset_summary(mine_itemsets(spark, data_dir))


def support_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.support_distribution(mine_itemsets(spark, data_dir))


def top_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.top_itemsets(mine_itemsets(spark, data_dir), 10)


def itemsets_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.itemsets_by_size(mine_itemsets(spark, data_dir))


def pair_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.pair_graph_edges(mine_itemsets(spark, data_dir), 50)


def pair_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = mine_itemsets(spark, data_dir)
    return graphs.pair_graph_nodes(graphs.pair_graph_edges(sets, 50), sets)


# ---------------------------------------------------------------------------
# Rules


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rules at confidence 0.3 with their counts; no lift filter."""
    found = mine_rules(spark, data_dir, min_lift=None)
    return found.select("antecedents", "consequents", "support", "confidence", "lift",
                        "freq_rule", "freq_antecedents", "freq_consequents")


def kept_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules kept at support 0.01, confidence 0.3 and lift 1.0 (the main columns)."""
    return mine_rules(spark, data_dir).select(*rules.MAIN_COLUMNS)


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_metrics(mine_rules(spark, data_dir))


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_summary(mine_rules(spark, data_dir))


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.top_rules(mine_rules(spark, data_dir), 15)


def rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_table(mine_rules(spark, data_dir))


def rule_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.rule_graph_edges(mine_rules(spark, data_dir), 50)


def rule_graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.rule_graph_degrees(graphs.rule_graph_edges(mine_rules(spark, data_dir), 50))


def approx_frequent_pairs(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                          slack: float = 0.9) -> DataFrame:
    """Pairs in at least ``min_support`` of invoices, for very large inputs.

    See :func:`copurchase.operators.approx.frequent_pairs`.
    """
    from copurchase.operators.approx import frequent_pairs
    return frequent_pairs(invoice_incidence(spark, data_dir), min_support, slack)


def levelwise_frequent_itemsets(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                min_support: float = MIN_SUPPORT) -> DataFrame:
    """Resumable level-wise mining; state goes to ``state_dir`` (default: a new shared folder)."""
    from copurchase.session import new_run_dir
    state = state_dir or new_run_dir(spark, "levelwise")
    return mining.levelwise_frequent_itemsets(invoice_items(spark, data_dir), min_support, state)


def supports_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The support values behind a box plot of itemsets by length."""
    return mining.supports_by_length(mine_itemsets(spark, data_dir))


def rule_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept rule as a point of support, confidence and lift."""
    return rules.rule_points(mine_rules(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many itemsets and rules each combination of thresholds leaves."""
    return rules.threshold_sweep(mine_itemsets(spark, data_dir, min(SWEEP["supports"])), **SWEEP)


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that hang together in the network of kept rules."""
    return graphs.product_groups(mine_rules(spark, data_dir))


def recommend_for_customers(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Products that each known customer has not bought yet, from the five best rules for all they bought.

    The table is written to ``out_path`` (or a new folder).
    """
    bought = (invoice_lines(spark, data_dir).where("customer_id IS NOT NULL")
              .groupBy(F.col("customer_id").alias("basket_id")).agg(F.collect_set(invoice_item_label()).alias("items")))
    found = recommend.recommend_distinct(recommend.match_rules(bought, mine_rules(spark, data_dir), "lift", 5), 5)
    columns = ["item", "rule_rank", "antecedents", "lift", "confidence"]
    return store_table(found.select(F.col("basket_id").alias("customer_id"), *columns), out_path, "customer-recommendations")


def recommendation_backtest(spark: SparkSession, data_dir: str, cutoff: str = BACKTEST_FROM) -> DataFrame:
    """How well rules from invoices before ``cutoff`` recommend products of later ones."""
    dated = (invoice_lines(spark, data_dir).groupBy(F.col("transaction_id").cast("string").alias("transaction_id"))
             .agg(F.array_sort(F.collect_set(invoice_item_label())).alias("items"), F.min("date_time").alias("first")))
    later = F.col("first") >= F.lit(cutoff).cast("timestamp_ntz")
    earlier = dated.where(~later).select("transaction_id", F.explode("items").alias("item"))
    found = rules.association_rules(mining.frequent_itemsets(earlier, MIN_SUPPORT, MINER), MIN_CONFIDENCE)
    return recommend.backtest(dated.where(later), rules.filter_rules(found, MIN_LIFT), 5)


def bundle_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each set of products in at least 1% of invoices brings in."""
    worth = F.coalesce(F.col("quantity") * F.col("sale_price"), F.lit(0.0))
    lines = invoice_lines(spark, data_dir).select(F.col("transaction_id").cast("string").alias("transaction_id"),
                                                  invoice_item_label().alias("item"), worth.alias("worth"))
    return bundles.bundle_revenue(lines, mine_itemsets(spark, data_dir))


def enrich_invoice_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Invoice lines with the catalogue's spelling, category and brand, written to ``out_path`` (or a new folder)."""
    linked = link_catalogue(invoice_lines(spark, data_dir), read_table(spark, data_dir, "product_catalog"))
    return store_table(linked, out_path, "enriched-lines")


def follow_up_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers buy on a later visit than a product, and after how many days."""
    bought = F.collect_set(F.struct(F.col("customer_id").alias("customer"), invoice_item_label().alias("item")))
    visits = invoice_lines(spark, data_dir).groupBy("transaction_id").agg(F.min("date_time").alias("bought"), bought.alias("sold"))
    return sequences.follow_up_purchases(visits.select(F.inline("sold"), "bought").where("customer IS NOT NULL"))


def rule_changes(spark: SparkSession, data_dir: str, min_support: float = 0.02, min_baskets: int = 3) -> DataFrame:
    """Invoice rules that appeared, vanished or held from each quarter to the next.

    Each quarter is mined on its own, at the given share and number of its baskets.
    """
    dated = (invoice_lines(spark, data_dir).groupBy(F.col("transaction_id").cast("string").alias("transaction_id"))
             .agg(F.trunc(F.min("date_time"), "quarter").alias("quarter"), F.collect_set(invoice_item_label()).alias("items")))
    dated = mining.materialize(dated)
    quarters = sorted(r["quarter"] for r in dated.select("quarter").distinct().collect())
    found = None
    for period, quarter in enumerate(quarters):
        own = dated.where(F.col("quarter") == F.lit(quarter)).select("transaction_id", F.explode("items").alias("item"))
        kept = rules.association_rules(mining.frequent_itemsets(own, min_support, MINER), MIN_CONFIDENCE).where(F.col("freq_rule") >= min_baskets)
        kept = rules.filter_rules(kept, MIN_LIFT).select(F.lit(period).alias("period"), *rules.MAIN_COLUMNS)
        found = kept if found is None else found.union(kept)
    if found is None:
        return spark.createDataFrame([], CHANGE_SCHEMA)
    first_day = F.element_at(F.array(*map(F.lit, quarters)), F.col("period") + 1)
    return rules.rule_changes(found, len(quarters)).select(first_day.alias("quarter"), *[c.split()[0] for c in CHANGE_SCHEMA.split(", ")[1:]])
