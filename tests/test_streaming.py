"""Streaming jobs: files arrive in rounds, the stream restarts, results equal batch."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from copurchase.operators import baskets, cooccurrence, recommend
from copurchase.streaming import batchlog, jobs
from copurchase.streaming.batchlog import read_batches, write_batch

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)

# Made-up invoice lines: invoice 1 gets a late line in the second round, one row repeats.
ROUND_1 = [
    ("1", "A", "mug", 1.0, T0, 1.0, "c1", "Albion"),
    ("1", "B", "cup", 1.0, T0, 2.0, "c1", "Albion"),
    ("2", "A", "mug", 2.0, T0, 1.0, None, None),
    ("2", "A", "mug", 2.0, T0, 1.0, None, None),
]
ROUND_2 = [
    ("3", None, "plate", 1.0, T0, None, "c2", "Dovre"),
    ("1", "C", None, 1.0, T0, 3.0, "c1", "Albion"),
    ("3", "B", "cup", 1.0, T0, 2.0, "c2", "Dovre"),
]


def _write_round(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _run_rounds(spark, scratch, rounds, schema, run):
    source, out, ckpt = (os.path.join(scratch, d) for d in ("source", "out", "ckpt"))
    os.makedirs(source)
    result = None
    for i, rows in enumerate(rounds):
        _write_round(spark, rows, schema, os.path.join(source, f"round{i}"), "part")
        result = run(os.path.join(source, "*", "part"), out, ckpt)
    return result


def test_invoice_ingest_survives_restart(spark, scratch):
    table = _run_rounds(spark, scratch, [ROUND_1, ROUND_2], jobs.INVOICE_SCHEMA,
                        lambda s, o, c: jobs.run_invoice_ingest(spark, s, o, c))
    rows = table.collect()
    assert len(rows) == 7
    assert Counter(r["product_name"] for r in rows)["A mug"] == 3
    assert {r["product_name"] for r in rows} >= {"C Unknown", "Unknown", "B cup"}


def test_basket_assembly_takes_late_lines(spark, scratch):
    result = _run_rounds(spark, scratch, [ROUND_1, ROUND_2], jobs.INVOICE_SCHEMA,
                         lambda s, o, c: jobs.run_basket_assembly(spark, s, o, c))
    got = {r["transaction_id"]: r["items"] for r in result.collect()}
    lines = spark.createDataFrame(ROUND_1 + ROUND_2, jobs.INVOICE_SCHEMA)
    want = {r["transaction_id"]: r["items"]
            for r in baskets.encode_baskets(baskets.invoice_items(lines)).collect()}
    assert got == want
    assert got["1"] == ["A mug", "B cup", "C Unknown"]


def test_top_products_counts_all_rounds(spark, scratch):
    result = _run_rounds(spark, scratch, [ROUND_1, ROUND_2], jobs.INVOICE_SCHEMA,
                         lambda s, o, c: jobs.run_top_products(spark, s, o, c))
    top = [(r["rank"], r["item"], r["n_lines"]) for r in result.collect()]
    assert top[0] == (1, "A mug", 3)
    assert (2, "B cup", 2) in top


SHOP = ("transaction_id bigint, product string, category string, sub_category string, brand string, "
        "sale_price double, market_price double, type string, rating double, description string")


def shop_row(tid, product):
    return (tid, product, "Home", None, None, 1.0, 1.0, "Standard", None, None)


def test_pair_counts_with_orders_split_over_rounds(spark, scratch):
    r1 = [shop_row(1, "a"), shop_row(1, "b"), shop_row(2, "a"), shop_row(2, None)]
    r2 = [shop_row(1, "c"), shop_row(1, "a"), shop_row(2, "b"), shop_row(3, "b"), shop_row(3, "c")]
    r3 = [shop_row(3, "a"), shop_row(3, "a")]
    result = _run_rounds(spark, scratch, [r1, r2, r3], SHOP,
                         lambda s, o, c: jobs.run_pair_counts(spark, s, o, c))
    got = {(r["item"], r["other"]): r["co_count"] for r in result.collect()}
    lines = spark.createDataFrame(r1 + r2 + r3, SHOP)
    inc = baskets.incidence(baskets.select_items(lines, "product"))
    want = {(r["item"], r["other"]): r["co_count"] for r in cooccurrence.cooccurrence(inc).collect()}
    assert got == want
    assert got[("a", "b")] == 3


def test_cart_recommendations_stream(spark, scratch):
    rules = spark.createDataFrame(
        [(["a"], ["b"], 0.5, 0.8, 2.0), (["a"], ["c", "d"], 0.3, 0.6, 3.0), (["b"], ["a"], 0.5, 0.9, 1.5)],
        "antecedents array<string>, consequents array<string>, support double, confidence double, lift double")
    c1 = [("k1", ["a"]), ("k2", ["a", "c", None])]
    c2 = [("k3", []), ("k4", None), ("k5", ["b", "b"])]
    result = _run_rounds(spark, scratch, [c1, c2], jobs.CART_SCHEMA,
                         lambda s, o, c: jobs.run_cart_recommendations(spark, s, rules, o, c))
    got = sorted((r["basket_id"], r["rule_rank"], r["item"]) for r in result.collect())
    carts = spark.createDataFrame(c1 + c2, jobs.CART_SCHEMA)
    batch = recommend.recommend(recommend.match_rules(carts, rules), 5)
    want = sorted((r["basket_id"], r["rule_rank"], r["item"]) for r in batch.collect())
    assert got == want
    assert ("k1", 1, "c") in got and ("k2", 1, "d") in got
    assert F is not None


def test_unfinished_batch_is_not_read(spark, scratch):
    base = os.path.join(scratch, "log")
    for batch in (0, 1):
        write_batch(spark.range(3).selectExpr("id AS n"), base, batch)
    os.remove(os.path.join(base, "batch=1", "_SUCCESS"))
    assert {r["batch"] for r in read_batches(spark, base, "n bigint").collect()} == {0}


def test_merged_batches_read_like_single_ones(spark, scratch, monkeypatch):
    monkeypatch.setattr(batchlog, "MERGED", 3)
    base = os.path.join(scratch, "log")
    latest = lambda rows: rows.groupBy("item").agg(F.max_by("n", "batch").alias("n"))
    for batch in range(11):
        # Item 0 changes with every batch; the others are seen once.
        write_batch(spark.createDataFrame([(0, batch), (batch + 1, 7)], "item bigint, n bigint"), base, batch, latest)
        if batch == 8:  # a replay after everything was merged changes nothing
            write_batch(spark.createDataFrame([(0, batch), (batch + 1, 7)], "item bigint, n bigint"), base, batch, latest)
    log = read_batches(spark, base, "item bigint, n bigint")
    assert {r["batch"] for r in log.collect()} == {8, 9, 10}  # nine merged batches and two single ones
    assert {tuple(r) for r in latest(log).collect()} == {(0, 10), *((k, 7) for k in range(1, 12))}
    os.remove(os.path.join(base, "merged", "span=9", "batch=8", "_SUCCESS"))
    again = read_batches(spark, base, "item bigint, n bigint")
    assert {r["batch"] for r in again.collect()} == {2, 5, 8, 9, 10}
    assert {tuple(r) for r in latest(again).collect()} == {tuple(r) for r in latest(log).collect()}
