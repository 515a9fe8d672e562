"""Product graphs as node and edge tables (no drawing)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copurchase.operators.rules import lift_order
from copurchase.session import shared_dir


def pair_graph_edges(itemsets: DataFrame, n: int = 50) -> DataFrame:
    """Undirected edges: the ``n`` frequent pairs with the highest support.

    Ranked by freq descending, ties by the sorted pair ascending.
    """
    order = [F.desc("freq"), F.asc("items")]
    top = itemsets.where(F.size("items") == 2).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.element_at("items", 1).alias("source"),
                      F.element_at("items", 2).alias("target"), "support")


def pair_graph_nodes(edges: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Every endpoint of the pair graph with its own (single-item) support."""
    ends = edges.select(F.explode(F.array("source", "target")).alias("item")).distinct()
    singles = itemsets.where(F.size("items") == 1).select(F.element_at("items", 1).alias("item"),
                                                           "support")
    return ends.join(singles, "item", "left").select("item", "support")


def _edges_from_ranked(ranked: DataFrame, keys: list[str], with_confidence: bool) -> DataFrame:
    """Edges from ranked rules; a shared edge keeps the worst-ranked rule's measures."""
    exploded = (ranked.select(*keys, "rank", "lift", "confidence",
                              F.explode("antecedents").alias("source"), "targets")
                .select(*keys, "rank", "lift", "confidence", "source",
                        F.explode("targets").alias("target")))
    fields = ["lift", "confidence"] if with_confidence else ["lift"]
    worst = F.max_by(F.struct(*fields), "rank")
    agg = exploded.groupBy(*keys, "source", "target").agg(worst.alias("w"),
                                                           F.max("lift").alias("max_lift"))
    return agg.select(*keys, "source", "target", *[F.col(f"w.{f}").alias(f) for f in fields],
                      "max_lift")


def rule_graph_edges(rules: DataFrame, n: int = 50) -> DataFrame:
    """Directed edges from the ``n`` rules with the highest lift.

    Each rule gives an edge from every antecedent item to every consequent item.
    An edge given by several rules keeps the lift and confidence of the
    worst-ranked of them (later rules overwrite earlier ones) and ``max_lift``.
    """
    top = rules.orderBy(*lift_order()).limit(n)
    ranked = top.select(F.row_number().over(Window.orderBy(*lift_order())).alias("rank"),
                        "antecedents", F.col("consequents").alias("targets"), "lift", "confidence")
    return _edges_from_ranked(ranked, [], True)


def rule_graph_degrees(edges: DataFrame) -> DataFrame:
    """In-degree plus out-degree of each node of a directed edge table."""
    ends = edges.select(F.col("source").alias("item")).unionAll(edges.select(F.col("target").alias("item")))
    return ends.groupBy("item").agg(F.count(F.lit(1)).alias("degree"))


def recommendation_graph_edges(matches: DataFrame, n_rules: int = 10) -> DataFrame:
    """Per cart, edges from antecedent items to new consequent items of its top matches."""
    ranked = (matches.where(F.col("match_rank") <= n_rules)
              .select("basket_id", F.col("match_rank").alias("rank"), "antecedents",
                      F.array_except("consequents", "cart").alias("targets"), "lift", "confidence"))
    return _edges_from_ranked(ranked, ["basket_id"], False)


def recommendation_graph_nodes(matches: DataFrame, n_rules: int = 10) -> DataFrame:
    """Per cart with a match: its items (selected) and the items its top matches recommend."""
    top = matches.where(F.col("match_rank") <= n_rules)
    owned = (top.where(F.col("match_rank") == 1)
             .select("basket_id", F.explode("cart").alias("item"), F.lit(True).alias("selected")))
    new = (top.select("basket_id", F.explode(F.array_except("consequents", "cart")).alias("item"))
           .distinct().select("basket_id", "item", F.lit(False).alias("selected")))
    return owned.unionByName(new)


def product_groups(rules: DataFrame) -> DataFrame:
    """Products that rules tie together, directly or over other products.

    Each product starts in its own group and takes the first group name (by byte
    order) among its neighbours, then the group of that group's product, until
    nothing changes. Rounds are checkpointed to the shared folder. Returns
    ``item``, ``group_id`` (the group's first product) and ``group_size``.
    """
    shared_dir(rules.sparkSession)
    held = rules.select(F.array_sort(F.concat("antecedents", "consequents")).alias("items")).distinct()
    links = held.select(F.col("items")[0].alias("item"), F.explode("items").alias("other"))
    links = links.union(links.select("other", "item")).distinct().checkpoint()
    groups = links.groupBy("item").agg(F.min("other").alias("group_id")).checkpoint()
    while True:
        near = (links.join(groups.withColumnRenamed("item", "other"), "other")
                .groupBy("item").agg(F.min("group_id").alias("near")))
        far = near.select(F.col("item").alias("near"), F.col("near").alias("far"))
        moved = (near.join(far, "near", "left").join(groups, "item")
                 .select("item", F.least("near", "far", "group_id").alias("group_id"), F.col("group_id").alias("before")).checkpoint())
        groups = moved.select("item", "group_id")
        if moved.where("group_id != before").isEmpty():
            break
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_id").select("item", "group_id", "group_size")
