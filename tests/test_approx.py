"""Approximate jobs checked against exact counts on the same tables."""

import os

from pyspark.sql import functions as F

from copurchase.plans import invoice, shop


def test_approx_dataset_summary_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    est = shop.approx_dataset_summary(spark, data_dir).first()
    exact = shop.dataset_summary(spark, data_dir).first()
    assert est["n_rows"] == exact["n_rows"]
    for col in ("n_transactions", "n_products", "n_categories"):
        assert abs(est[col] - exact[col]) <= 0.05 * exact[col]


def test_approx_product_reach_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    est = {r["item"]: r["n_transactions"] for r in invoice.approx_product_reach(spark, data_dir).collect()}
    exact = {r["item"]: r["n_transactions"] for r in invoice.product_reach(spark, data_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_top_products_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    est = invoice.approx_top_products(spark, data_dir).collect()
    items = invoice.invoice_items(spark, data_dir)
    total = items.count()
    exact = {r["item"]: r["n"] for r in items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    listed = {r["item"] for r in est}
    assert len(est) <= 10 and [r["rank"] for r in est] == list(range(1, len(est) + 1))
    for r in est:
        assert abs(r["n_lines_estimate"] - exact[r["item"]]) <= 0.001 * total
    assert {k for k, v in exact.items() if v > tenth + 0.001 * total} <= listed


def test_approx_frequent_pairs_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    pairs = {(r["item_a"], r["item_b"]): r["support_estimate"]
             for r in invoice.approx_frequent_pairs(spark, data_dir).collect()}
    sets = invoice.frequent_itemsets(spark, data_dir, min_support=0.009)
    true = {tuple(r["items"]): r["support"] for r in sets.where(F.size("items") == 2).collect()}
    for k, v in true.items():
        if v >= 0.011:
            assert k in pairs
    for k, v in pairs.items():
        assert k[0] < k[1]
        assert k in true and abs(v - true[k]) <= 0.1 * true[k]
