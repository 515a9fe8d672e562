"""Refreshing rules with new lines equals mining all lines at once; versions commit atomically."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from copurchase.operators import baskets, mining, rules
from copurchase.plans import refresh

SCHEMA = ("transaction_id string, stock_code string, product_name string, quantity double, "
          "date_time timestamp_ntz, sale_price double, customer_id string, country string")
T = dt.datetime(2024, 1, 1)


def line(tid, code, name):
    return (tid, code, name, 1.0, T, 1.0, None, None)


# Made-up invoices; invoice 4 is extended by the second load.
LOAD_1 = [line("1", "A", "mug"), line("1", "B", "cup"), line("2", "A", "mug"), line("2", "B", "cup"),
          line("3", "A", "mug"), line("4", "B", "cup")]
LOAD_2 = [line("4", "A", "mug"), line("5", "A", "mug"), line("5", "B", "cup"), line("5", "C", None),
          line("6", None, "plate")]


def rule_set(df):
    return {(tuple(r["antecedents"]), tuple(r["consequents"]), round(r["lift"], 9)) for r in df.collect()}


def test_two_loads_equal_one(spark, scratch):
    store = os.path.join(scratch, "store")
    first = refresh.refresh_invoice_rules(spark, spark.createDataFrame(LOAD_1, SCHEMA), store, 0.3, 0.3, 1.0)
    assert refresh.committed_version(spark, os.path.join(store, "rules")) == 1
    second = refresh.refresh_invoice_rules(spark, spark.createDataFrame(LOAD_2, SCHEMA), store, 0.3, 0.3, 1.0)
    assert refresh.committed_version(spark, os.path.join(store, "rules")) == 2
    everything = spark.createDataFrame(LOAD_1 + LOAD_2, SCHEMA)
    sets = mining.frequent_itemsets(baskets.invoice_items(everything), 0.3)
    once = rules.filter_rules(rules.association_rules(sets, 0.3), 1.0)
    assert rule_set(second) == rule_set(once)
    stored = {r["transaction_id"]: r["items"] for r in refresh.current_baskets(spark, store).collect()}
    assert stored["4"] == ["A mug", "B cup"]


def test_uncommitted_version_is_invisible(spark, scratch):
    store = os.path.join(scratch, "store")
    refresh.refresh_invoice_rules(spark, spark.createDataFrame(LOAD_1, SCHEMA), store, 0.3, 0.3, 1.0)
    before = rule_set(refresh.read_rules(spark, store))
    # A version whose data is written but whose marker is not yet in place.
    partial = spark.createDataFrame([(["x"], ["y"], 1.0, 1.0, 9.0)],
                                    "antecedents array<string>, consequents array<string>, "
                                    "support double, confidence double, lift double")
    partial.write.parquet(os.path.join(store, "rules", "v=2"))
    assert rule_set(refresh.read_rules(spark, store)) == before


def test_many_loads_are_merged_and_lose_nothing(spark, scratch, monkeypatch):
    monkeypatch.setattr(refresh, "MERGED", 2)
    store = os.path.join(scratch, "store")
    loads = [LOAD_1[:3], LOAD_1[3:], LOAD_2[:2], LOAD_2[2:], [line("1", "D", "fork")]]
    for rows in loads:
        last = refresh.refresh_invoice_rules(spark, spark.createDataFrame(rows, SCHEMA), store, 0.3, 0.3, 1.0)
    folders, n_loads = refresh._basket_folders(spark, store)
    assert n_loads == 5 and [name[0] for name in folders] == ["0", "2"]
    lines = baskets.invoice_items(spark.createDataFrame(sum(loads, []), SCHEMA))
    assert ({tuple(map(str, r)) for r in refresh.current_baskets(spark, store).collect()}
            == {tuple(map(str, r)) for r in baskets.encode_baskets(lines).collect()})
    once = rules.filter_rules(rules.association_rules(mining.frequent_itemsets(lines, 0.3), 0.3), 1.0)
    assert rule_set(last) == rule_set(once)


def test_refreshes_at_the_same_time_keep_both_loads(spark, scratch):
    store = os.path.join(scratch, "store")
    with ThreadPoolExecutor(2) as pool:
        list(pool.map(lambda rows: refresh.refresh_invoice_rules(spark, spark.createDataFrame(rows, SCHEMA), store, 0.3, 0.3, 1.0),
                      [LOAD_1, LOAD_2]))
    lines = baskets.invoice_items(spark.createDataFrame(LOAD_1 + LOAD_2, SCHEMA))
    once = rules.filter_rules(rules.association_rules(mining.frequent_itemsets(lines, 0.3), 0.3), 1.0)
    assert rule_set(refresh.read_rules(spark, store)) == rule_set(once)
