"""The resumable level-wise miner: stops, restarts and agrees with one-shot mining."""

import os

from copurchase.operators import baskets, mining
from copurchase.plans import invoice


def as_dict(df):
    return {tuple(r["items"]): (r["freq"], r["n_baskets"]) for r in df.collect()}


def test_resume_after_each_level_gives_the_same_rows(spark, data_root, scratch):
    items = invoice.invoice_items(spark, os.path.join(data_root, "sf0.01"))
    expected = as_dict(mining.frequent_itemsets(items, 0.01, "apriori"))
    assert max(len(k) for k in expected) >= 3
    state = os.path.join(scratch, "state")
    partial = as_dict(mining.levelwise_frequent_itemsets(items, 0.01, state, stop_after_level=1))
    assert partial and all(len(k) == 1 for k in partial)
    assert os.path.exists(os.path.join(state, "level-1.done"))
    assert not os.path.exists(os.path.join(state, "level-2.done"))
    partial2 = as_dict(mining.levelwise_frequent_itemsets(items, 0.01, state, stop_after_level=2))
    assert max(len(k) for k in partial2) == 2
    resumed = as_dict(mining.levelwise_frequent_itemsets(items, 0.01, state))
    assert resumed == expected
    again = as_dict(mining.levelwise_frequent_itemsets(items, 0.01, state))
    assert again == expected


def test_unfinished_level_is_recomputed(spark, scratch):
    rows = [("t1", "a"), ("t1", "b"), ("t1", "c"), ("t2", "a"), ("t2", "b"), ("t3", "a")]
    items = baskets.incidence(spark.createDataFrame(rows, "transaction_id string, item string"))
    state = os.path.join(scratch, "state")
    mining.levelwise_frequent_itemsets(items, 0.5, state, stop_after_level=1)
    # A level whose tables exist but whose marker is missing counts as unfinished.
    os.makedirs(os.path.join(state, "level-2", "itemsets"), exist_ok=True)
    found = as_dict(mining.levelwise_frequent_itemsets(items, 0.5, state))
    assert found == {("a",): (3, 3), ("b",): (2, 3), ("a", "b"): (2, 3)}


def test_other_parameters_are_refused(spark, scratch):
    import pytest
    rows = [("t1", "a"), ("t2", "a")]
    items = spark.createDataFrame(rows, "transaction_id string, item string")
    state = os.path.join(scratch, "state")
    mining.levelwise_frequent_itemsets(items, 0.5, state)
    with pytest.raises(ValueError):
        mining.levelwise_frequent_itemsets(items, 0.9, state)


def test_other_baskets_are_refused(spark, scratch):
    import pytest
    schema = "transaction_id string, item string"
    state = os.path.join(scratch, "state")
    mining.levelwise_frequent_itemsets(spark.createDataFrame([("t1", "a"), ("t2", "a")], schema), 0.5, state)
    mining.levelwise_frequent_itemsets(spark.createDataFrame([("t2", "a"), ("t1", "a"), ("t1", "a")], schema), 0.5, state)
    with pytest.raises(ValueError):
        mining.levelwise_frequent_itemsets(spark.createDataFrame([("t1", "a"), ("t2", "b")], schema), 0.5, state)
