"""Line generation laws and planted co-purchases against a plain-Python version."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from copurchase.operators import synth

CATALOG_SCHEMA = ("stock_code string, product_name string, category string, sub_category string, "
                  "brand string, market_price double, type string, rating double, description string")
LINE_SCHEMA = ("transaction_id bigint, product string, category string, sub_category string, "
               "brand string, sale_price double, market_price double, type string, rating double, "
               "description string")


@pytest.fixture()
def catalog(spark):
    rows = [(f"{10000 + i}", f"ITEM {i}", "Home", None if i % 3 else "Kitchen", "Brandly",
             1.0 + i, "Standard", None if i % 4 == 0 else 1.0 + (i % 40) / 10, "text")
            for i in range(30)]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def test_synth_transactions_laws(spark, catalog):
    n_rows, n_tx = 3000, 60
    rows = synth.synth_transactions(catalog, n_rows, n_tx, seed=5).collect()
    assert len(rows) == n_rows
    assert {r["transaction_id"] for r in rows} <= set(range(1, n_tx + 1))
    names = {f"ITEM {i}": 1.0 + i for i in range(30)}
    variants = 0
    for r in rows:
        base, _, suffix = r["product"].partition(" - Variant ")
        assert base in names
        if suffix:
            variants += 1
            assert suffix in {"1", "2", "3", "4"}
        price = names[base]
        assert 0.9 * price - 0.005 <= r["sale_price"] < 1.1 * price + 0.005
        assert r["rating"] is None or 1.0 <= r["rating"] <= 5.0
    assert abs(variants / n_rows - 0.5) < 0.03
    counts = Counter(r["transaction_id"] for r in rows)
    # Weight 1/sqrt(t): transaction 1 is drawn about twice as often as transaction 4.
    assert 1.4 < counts[1] / counts[4] < 2.8


def test_synth_is_the_same_whatever_the_partitioning(spark, catalog):
    a = synth.synth_transactions(catalog, 500, 20, seed=9).collect()
    b = synth.synth_transactions(catalog.repartition(7), 500, 20, seed=9).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    c = synth.synth_transactions(catalog, 500, 20, seed=10).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def brute_force_plant(rows, pairs):
    """The planting rules written out directly over Python tuples."""
    current = [r + (None,) for r in rows]

    def donor_key(r):
        return (r[0], r[1], r[5], (r[8] is not None, r[8]), (r[9] is not None, r[9]))

    for pair_id, x, y in sorted(pairs):
        orders = sorted({r[0] for r in current if r[1] is not None and x.lower() in r[1].lower()})
        chosen = orders[: len(orders) // 2]
        donors = [r for r in current if r[1] is not None and y.lower() in r[1].lower()]
        if not chosen or not donors:
            continue
        d = min(donors, key=donor_key)
        current += [(t,) + d[1:10] + (pair_id,) for t in chosen]
    return current


def test_plant_associations_matches_brute_force(spark):
    # Made-up shop lines; some names repeat, one is null, case differs.
    rows = [
        (1, "Blue Doorstop", "Home", "Decor", "Ab", 2.0, 2.0, "Standard", 3.0, "d"),
        (1, "Red mug", "Kitchen", "Cups", "Ab", 1.0, 1.0, "Standard", None, None),
        (2, "GREEN DOORSTOP", "Home", "Decor", "Ab", 2.0, 2.0, "Standard", 3.0, "d"),
        (3, "doorstop", "Home", "Decor", "Ab", 2.0, 2.0, "Standard", 3.0, "d"),
        (3, None, "Home", None, None, 1.0, 1.0, "Standard", None, None),
        (4, "Candle Holder", "Home", "Light", "Cd", 3.0, 3.0, "Premium", 4.0, "c"),
        (5, "candle holder - Variant 2", "Home", "Light", "Cd", 3.5, 3.0, "Premium", 4.1, "c"),
        (6, "Doorstop", "Home", "Decor", "Ab", 2.0, 2.0, "Standard", 3.0, "d"),
        (6, "Doorstop", "Home", "Decor", "Ab", 2.0, 2.0, "Standard", 3.0, "d"),
        (7, "Key Ring", "Gifts", "Small", "Ef", 0.5, 0.5, "Standard", 2.0, None),
    ]
    pairs = [(1, "doorstop", "Candle Holder"), (2, "candle", "key ring"), (3, "nothing", "mug")]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    got = synth.plant_associations(lines, pairs).collect()
    expected = brute_force_plant(rows, pairs)
    assert Counter(map(tuple, got)) == Counter(expected)
    assert any(r["planted_pair_id"] == 2 for r in got)


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i * 7 % 101,) for i in range(101)], "v bigint")
    ranked = synth.global_rank(df, "v").collect()
    assert sorted((r["rank"], r["v"]) for r in ranked) == [(i + 1, i) for i in range(101)]


def test_unrated_products_stay_unrated(spark, catalog):
    half = catalog.withColumn("rating", F.when(F.col("product_name").endswith("1"), F.col("rating")))
    rated = {r.product_name: r.rating is not None for r in half.collect()}
    rows = synth.synth_transactions(half, 500, 20, seed=3).collect()
    assert all((r["rating"] is not None) == rated[r["product"].partition(" - Variant ")[0]] for r in rows)


def test_ranks_over_thousands_of_partitions(spark):
    from copurchase.operators.ordering import global_rank

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3000")
    try:
        rows = global_rank(spark.range(0, 5000, 5), "id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert all(r["rank"] == r["id"] // 5 + 1 for r in rows) and len(rows) == 1000
