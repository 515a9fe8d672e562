"""Hand-checked results on five small baskets, and threshold edge cases."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from copurchase.operators import baskets, cooccurrence, graphs, mining, recommend, rules

FIVE = [
    ("T1", ["Bread", "Milk"]),
    ("T2", ["Beer", "Bread", "Diapers", "Eggs"]),
    ("T3", ["Beer", "Cola", "Diapers", "Milk"]),
    ("T4", ["Beer", "Bread", "Diapers", "Milk"]),
    ("T5", ["Bread", "Cola", "Diapers", "Milk"]),
]


def items_frame(spark, data):
    rows = [(tid, item) for tid, items in data for item in items]
    return spark.createDataFrame(rows, "transaction_id string, item string")


def as_sets(df):
    return {tuple(r["items"]): r["freq"] for r in df.collect()}


def brute_force_itemsets(data, min_support):
    """Every subset of every basket, counted; kept when freq >= min_support * N."""
    n = len(data)
    counts = {}
    for _, items in data:
        distinct = sorted(set(i for i in items if i is not None))
        for k in range(1, len(distinct) + 1):
            for combo in itertools.combinations(distinct, k):
                counts[combo] = counts.get(combo, 0) + 1
    m = mining.min_count(min_support, n)
    return {s: c for s, c in counts.items() if c >= m}


@pytest.mark.parametrize("method", ["apriori", "fpgrowth"])
def test_five_baskets_itemsets(spark, method):
    inc = baskets.incidence(items_frame(spark, FIVE))
    found = as_sets(mining.frequent_itemsets(inc, 0.4, method))
    assert len(found) == 17
    assert found[("Bread",)] == 4 and found[("Cola",)] == 2
    assert found[("Beer", "Diapers")] == 3
    assert found[("Cola", "Diapers", "Milk")] == 2
    assert found == brute_force_itemsets(FIVE, 0.4)


def five_rules(spark):
    inc = baskets.incidence(items_frame(spark, FIVE))
    sets = mining.frequent_itemsets(inc, 0.4)
    return rules.association_rules(sets, 0.5)


def test_five_baskets_rules(spark):
    found = five_rules(spark)
    assert found.count() == 40
    kept = rules.filter_rules(found, 1.0)
    assert kept.count() == 20
    assert kept.where(F.size("consequents") == 2).count() == 7
    summary = rules.rule_summary(kept).first()
    assert summary["mean_confidence"] == pytest.approx(0.754167, abs=1e-6)
    assert summary["mean_lift"] == pytest.approx(1.263889, abs=1e-6)
    one = found.where((F.col("antecedents") == F.array(F.lit("Bread"), F.lit("Milk")))
                      & (F.col("consequents") == F.array(F.lit("Diapers")))).first()
    assert one["confidence"] == pytest.approx(2 / 3)
    assert one["lift"] == pytest.approx(5 / 6)


def test_five_baskets_recommendations(spark):
    kept = rules.filter_rules(five_rules(spark), 1.0)
    carts = spark.createDataFrame([("cola", ["Cola"]), ("cola_milk", ["Cola", "Milk", None, "Milk"]),
                                   ("eggs", ["Eggs"]), ("empty", []), ("none", None)],
                                  "basket_id string, items array<string>")
    matches = recommend.match_rules(carts, kept)
    recs = recommend.recommend(matches, 5).collect()
    by_cart = {}
    for r in recs:
        by_cart.setdefault(r["basket_id"], []).append((r["rule_rank"], r["item"], round(r["lift"], 6)))
    assert sorted(by_cart["cola"]) == [(1, "Diapers", round(5 / 3, 6)), (1, "Milk", round(5 / 3, 6)),
                                       (2, "Diapers", 1.25), (3, "Milk", 1.25)]
    assert sorted(by_cart["cola_milk"]) == [(1, "Diapers", round(5 / 3, 6)), (2, "Diapers", 1.25),
                                            (3, "Diapers", 1.25), (4, "Diapers", 1.25)]
    assert "eggs" not in by_cart and "empty" not in by_cart and "none" not in by_cart
    for r in recs:
        assert r["item"] not in {"cola": ["Cola"], "cola_milk": ["Cola", "Milk"]}[r["basket_id"]]


def test_five_baskets_cooccurrence_and_rule_graph(spark):
    inc = baskets.incidence(items_frame(spark, FIVE))
    cooc = cooccurrence.cooccurrence(inc)
    assert cooc.count() == 26
    counts = {(r["item"], r["other"]): r["co_count"] for r in cooc.collect()}
    assert counts[("Beer", "Eggs")] == 1 and counts[("Diapers", "Milk")] == 3
    assert all(counts[(b, a)] == c for (a, b), c in counts.items())
    kept = rules.filter_rules(five_rules(spark), 1.0)
    edges = graphs.rule_graph_edges(kept, 50)
    assert edges.count() == 14
    cd = edges.where((F.col("source") == "Cola") & (F.col("target") == "Diapers")).first()
    assert cd["lift"] == pytest.approx(1.25) and cd["max_lift"] == pytest.approx(5 / 3)
    degrees = {r["item"]: r["degree"] for r in graphs.rule_graph_degrees(edges).collect()}
    assert degrees == {"Diapers": 8, "Beer": 6, "Milk": 6, "Bread": 4, "Cola": 4}


@pytest.mark.parametrize("method", ["apriori", "fpgrowth"])
def test_threshold_on_a_whole_count_is_inclusive(spark, method):
    data = [(f"a{i}", ["a", "b"]) for i in range(7)] + [(f"b{i}", ["b"]) for i in range(93)]
    inc = baskets.incidence(items_frame(spark, data))
    found = as_sets(mining.frequent_itemsets(inc, 0.07, method))
    assert found == {("a",): 7, ("b",): 100, ("a", "b"): 7}


def test_repeated_lines_count_once(spark):
    data = [("t1", ["a", "a", "b"])]
    items = items_frame(spark, data)
    assert baskets.basket_listing(items).first()["n_items"] == 3
    assert baskets.encode_baskets(items).first()["items"] == ["a", "b"]
    assert as_sets(mining.frequent_itemsets(baskets.incidence(items), 0.5)) == {
        ("a",): 1, ("b",): 1, ("a", "b"): 1}


def test_confidence_one_gives_infinite_conviction(spark):
    data = [("t1", ["a", "b"]), ("t2", ["a", "b"]), ("t3", ["b"])]
    sets = mining.frequent_itemsets(baskets.incidence(items_frame(spark, data)), 0.5)
    metrics = rules.rule_metrics(rules.association_rules(sets, 0.5))
    a_to_b = metrics.where(F.col("antecedents") == F.array(F.lit("a"))).first()
    assert a_to_b["confidence"] == 1.0 and math.isinf(a_to_b["conviction"])
    assert a_to_b["representativity"] == 1.0


def test_support_above_every_item_gives_empty_typed_results(spark):
    inc = baskets.incidence(items_frame(spark, FIVE))
    for method in ("apriori", "fpgrowth"):
        sets = mining.frequent_itemsets(inc, 0.99, method)
        assert sets.count() == 0
        assert sets.columns == ["items", "freq", "n_baskets", "support", "itemset_length"]
    sets = mining.frequent_itemsets(inc, 0.99)
    found = rules.association_rules(sets, 0.5)
    assert found.count() == 0
    carts = spark.createDataFrame([("c", ["Bread"])], "basket_id string, items array<string>")
    recs = recommend.recommend(recommend.match_rules(carts, found), 5)
    assert recs.count() == 0
    assert recs.columns == ["basket_id", "rule_rank", "item", "antecedents", "lift", "confidence"]


def test_labels_keep_separators_inside_names(spark):
    data = [("t1", ["MUG, BLUE", "PLATE"]), ("t2", ["MUG, BLUE", "PLATE"])]
    sets = mining.frequent_itemsets(baskets.incidence(items_frame(spark, data)), 0.5)
    table = {tuple(r["items"]): r["itemsets"] for r in mining.itemset_table(sets).collect()}
    assert table[("MUG, BLUE", "PLATE")] == "MUG, BLUE, PLATE"


def test_top_products_all_items_ranked(spark):
    from copurchase.operators import profiling
    rows = [("t1", "b"), ("t1", "a"), ("t2", "a"), ("t3", "c"), ("t3", "b"), ("t4", "a")]
    items = spark.createDataFrame(rows, "transaction_id string, item string")
    got = [(r["rank"], r["item"], r["n_lines"]) for r in profiling.top_products(items, None).collect()]
    assert sorted(got) == [(1, "a", 3), (2, "b", 2), (3, "c", 1)]


def test_same_rows_with_and_without_broadcasts(spark, monkeypatch):
    """Tables above the size limit join by a shuffle and give the same itemsets, rules and matches."""
    inc = baskets.incidence(items_frame(spark, FIVE))
    carts = spark.createDataFrame([("c1", ["Beer", "Bread"]), ("c2", ["Milk", "Tea"])], "basket_id string, items array<string>")

    def mined():
        sets = mining.frequent_itemsets(inc, 0.4)
        found = rules.association_rules(sets, 0.3)
        matches = recommend.match_rules(carts, found)
        return [sorted(map(str, df.collect())) for df in (sets, found, matches)]

    small = mined()
    assert all(small)
    monkeypatch.setattr(mining, "BROADCAST_BYTES", -1)
    assert mined() == small
