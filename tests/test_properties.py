"""Properties on random baskets: both miners equal brute force; rules and pairs are consistent."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from copurchase.operators import baskets, cooccurrence, mining, recommend, rules
from test_golden import brute_force_itemsets

ITEMS = list("abcdefg")
basket_lists = st.lists(st.lists(st.sampled_from(ITEMS), min_size=0, max_size=6), min_size=1, max_size=25)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, data):
    rows = [(f"t{i}", item) for i, items in enumerate(data) for item in items]
    return spark.createDataFrame(rows, "transaction_id string, item string")


@SETTINGS
@given(data=basket_lists, support=st.sampled_from([0.1, 0.2, 0.3]))
def test_miners_equal_brute_force(spark, data, support):
    data = [items for items in data if items]
    if not data:
        return
    inc = baskets.incidence(frame(spark, data))
    expected = brute_force_itemsets([(str(i), d) for i, d in enumerate(data)], support)
    for method in ("apriori", "fpgrowth"):
        got = {tuple(r["items"]): r["freq"] for r in mining.frequent_itemsets(inc, support, method).collect()}
        assert got == expected
    for itemset in expected:
        for drop in range(len(itemset)):
            assert itemset[:drop] + itemset[drop + 1:] in expected or len(itemset) == 1


@SETTINGS
@given(data=basket_lists)
def test_lift_and_cooccurrence_are_symmetric_and_owned_items_never_recommended(spark, data):
    data = [items for items in data if items]
    if not data:
        return
    inc = baskets.incidence(frame(spark, data))
    sets = mining.frequent_itemsets(inc, 0.1)
    found = {(tuple(r["antecedents"]), tuple(r["consequents"])): r["lift"]
             for r in rules.association_rules(sets, 0.0).collect()}
    for (a, c), lift in found.items():
        assert abs(found[(c, a)] - lift) < 1e-9
    counts = {(r["item"], r["other"]): r["co_count"] for r in cooccurrence.cooccurrence(inc).collect()}
    assert all(counts[(b, a)] == n for (a, b), n in counts.items())
    carts = spark.createDataFrame([(f"k{i}", d) for i, d in enumerate(data[:5])],
                                  "basket_id string, items array<string>")
    kept = rules.association_rules(sets, 0.0)
    for r in recommend.recommend(recommend.match_rules(carts, kept), 5).collect():
        assert r["item"] not in data[int(r["basket_id"][1:])]
