"""Work that must not outgrow the tables: what is read, joined and held by one task."""

import pytest

from copurchase.operators import baskets, bundles, mining, profiling, recommend, synth


def nodes(plan):
    """The operators of a physical plan."""
    return [plan, *[node for i in range(plan.children().size()) for node in nodes(plan.children().apply(i))]]


@pytest.fixture()
def static(spark):
    """Plans stay as they are made, so that their operators can be looked at."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def grouped_at_the_source(df):
    """Whether file parts are grouped before their rows are dealt out."""
    return any("Aggregate" in node.nodeName() and not any("Exchange" in child.nodeName() for child in nodes(node))
               for node in nodes(df._jdf.queryExecution().executedPlan()))


LINES = [(f"t{i % 4}", f"mug {i % 3}", 1.0) for i in range(24)]
LINES_SCHEMA = "transaction_id string, item string, worth double"


def test_product_reach_deals_lines_out_before_grouping(spark, static):
    reach = profiling.product_reach(spark.createDataFrame(LINES, LINES_SCHEMA))
    assert not grouped_at_the_source(reach)
    assert {(r["item"], r["n_transactions"]) for r in reach.collect()} == {("mug 0", 4), ("mug 1", 4), ("mug 2", 4)}


def test_bundle_revenue_deals_lines_out_before_grouping(spark, static):
    lines = spark.createDataFrame(LINES, LINES_SCHEMA)
    sets = spark.createDataFrame([(["mug 0", "mug 1"], 4)], "items array<string>, freq bigint")
    revenue = bundles.bundle_revenue(lines, sets)
    sums = [node.toString() for node in nodes(revenue._jdf.queryExecution().executedPlan())
            if "Aggregate" in node.nodeName() and "partial_sum(worth" in node.simpleString(1000)]
    assert sums and all("Exchange" in plan for plan in sums)
    assert [(r["items"], r["revenue"]) for r in revenue.collect()] == [(["mug 0", "mug 1"], 16.0)]


def test_levelwise_mining_reads_lines_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    lines = spark.createDataFrame(spark.sparkContext.parallelize([row[:2] for row in LINES], 2).map(seen), "transaction_id string, item string")
    found = mining.levelwise_frequent_itemsets(lines, 0.5, f"{scratch}/state").collect()
    assert len(found) == 7 and read.value == len(LINES)


def test_focus_grid_looks_each_pair_up_once(spark, static, monkeypatch):
    monkeypatch.setattr(mining, "BROADCAST_BYTES", 0)
    focus = spark.createDataFrame([("k1", ["a", "b", "c", "d"]), ("k2", ["a", "b"]), ("k3", ["a"])], "basket_id string, focus array<string>")
    sold = baskets.incidence(spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "a"), ("2", "b"), ("2", "d"), ("3", "x")], "transaction_id string, item string"))
    grid = recommend.focus_cooccurrence(focus, sold)
    cells = {(r["basket_id"], r["item"], r["other"]): r["co_count"] for r in grid.collect()}
    together = {("a", "b"): 2, ("a", "d"): 1, ("b", "d"): 1}
    assert cells == {(k, x, y): together.get((min(x, y), max(x, y)), 0) for k, items in (("k1", "abcd"), ("k2", "ab")) for x in items for y in items}
    joined = [node.metrics().get("numOutputRows").get().value() for node in nodes(grid._jdf.queryExecution().executedPlan()) if "Join" in node.nodeName()]
    assert joined == [4 * 5 // 2 + 2 * 3 // 2]


def test_planted_rows_are_stored_in_few_parts(spark):
    row = {"category": "c", "sub_category": "s", "brand": "b", "sale_price": 1.0, "market_price": 1.0, "type": "t", "rating": 4.0, "description": "d"}
    lines = spark.createDataFrame([(i, name, *row.values()) for i in range(1, 9) for name in ("tea", "milk")],
                                  "transaction_id bigint, product string, category string, sub_category string, brand string, sale_price double, "
                                  "market_price double, type string, rating double, description string").coalesce(1)
    planted = synth.plant_associations(lines, [(1, "tea", "milk"), (2, "milk", "tea"), (3, "Tea", "Milk")])
    assert planted.where("planted_pair_id IS NOT NULL").count() == 12
    assert planted.rdd.getNumPartitions() <= 4
