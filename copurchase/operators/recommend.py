"""Rule-based recommendations for a whole table of carts.

A rule A -> C matches a cart when A is inside the cart and C is not wholly
inside it (a partly owned consequent still matches). Matching is an equi-join
of each cart item against one antecedent item of every rule, the one that the
fewest rules need, followed by a subset test on arrays; the rule table is bounded by the
mining thresholds and is broadcast when it is small, so carts are not shuffled
for the join. A larger table joins by a shuffle, with every item's carts dealt
over several keys. Ranking per cart is a
window with a row-number limit, which Spark evaluates as a partial top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copurchase.functions.sets import clean_set
from copurchase.operators import mining
from copurchase.operators.cooccurrence import counts_of_pairs
from copurchase.operators.mining import json_bytes, materialize, maybe_broadcast

RANK_COLUMNS = ("lift", "confidence", "support")
#: Keys over which a join by shuffle deals the carts of one item; rules are copied to each.
SALTS = 16


def cart_sets(carts: DataFrame, items_col: str = "items") -> DataFrame:
    """``(basket_id, cart)``: distinct non-null items, sorted; empty carts dropped."""
    return (carts.select("basket_id", clean_set(items_col).alias("cart"))
            .where(F.size("cart") > 0))


def join_by_rarest(holders: DataFrame, held: str, wanted: DataFrame, needed: str, n_bytes: int | None = None) -> DataFrame:
    """Pair rows whose array ``held`` may contain all of another row's array ``needed``.

    Each row of ``wanted`` is looked up by one of its items, the one that the
    fewest of these rows need, as popular items are in many. ``n_bytes`` is the
    size of ``wanted``, if known; the first column of ``holders`` is their id.
    """
    columns = wanted.columns
    exploded = wanted.select("*", F.explode(needed).alias("key"))
    counts = exploded.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    keyed = (exploded.join(counts, "key").groupBy(*columns).agg(F.min(F.struct("n", "key")).alias("least"))
             .select(F.col("least.key").alias("key"), *columns))
    rows = holders.select("*", F.explode(held).alias("key"))
    if (json_bytes(wanted) if n_bytes is None else n_bytes) <= mining.BROADCAST_BYTES:
        return rows.join(F.broadcast(keyed), "key").drop("key")
    salted = keyed.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.hash(holders.columns[0]), F.lit(SALTS))).join(salted, ["key", "salt"]).drop("key", "salt")


RULE_COLUMNS = ["antecedents", "consequents", *RANK_COLUMNS]


def applicable_rules(carts: DataFrame, rules: DataFrame, rules_bytes: int | None = None) -> DataFrame:
    """All rules that apply to each cart, not ranked: basket_id, cart and the rules' columns."""
    return join_by_rarest(cart_sets(carts), "cart", rules.select(*RULE_COLUMNS), "antecedents", rules_bytes).where(
        (F.size(F.array_except("antecedents", "cart")) == 0) & (F.size(F.array_except("consequents", "cart")) > 0))


def _rank(by: str) -> Column:
    if by not in RANK_COLUMNS:
        raise ValueError(f"rank by one of {RANK_COLUMNS}")
    order = Window.partitionBy("basket_id").orderBy(F.desc(by), F.asc("antecedents"), F.asc("consequents"))
    return F.row_number().over(order).cast("int")


MATCH_COLUMNS = ["basket_id", "cart", "match_rank", "antecedents", "consequents", "support", "confidence", "lift"]


def match_rules(carts: DataFrame, rules: DataFrame, by: str = "lift",
                n_rules: int | None = None, rules_bytes: int | None = None) -> DataFrame:
    """All rules that apply to each cart, ranked per cart (``match_rank`` 1 = best).

    Ties are broken by antecedents, then consequents. With ``n_rules`` only the
    best ``n_rules`` matches of each cart are kept. Output columns: basket_id,
    cart, match_rank, antecedents, consequents, support, confidence, lift.
    """
    ranked = applicable_rules(carts, rules, rules_bytes).withColumn("match_rank", _rank(by))
    if n_rules is not None:
        ranked = ranked.where(F.col("match_rank") <= n_rules)
    return ranked.select(*MATCH_COLUMNS)


def match_by_measures(carts: DataFrame, rules: DataFrame, measures: tuple[str, ...] = RANK_COLUMNS, n_rules: int = 5,
                      rules_bytes: int | None = None) -> DataFrame:
    """Each cart's best ``n_rules`` matches by each of several measures (``ranked_by``), from one pass over the carts."""
    ranks = {f"{m}_rank": _rank(m) for m in measures}
    ranked = applicable_rules(carts, rules, rules_bytes).select("*", *[rank.alias(name) for name, rank in ranks.items()])
    each = F.array(*[F.struct(F.lit(m).alias("ranked_by"), F.col(f"{m}_rank").alias("match_rank")) for m in measures])
    best = F.filter(each, lambda e: e["match_rank"] <= n_rules)
    return ranked.select("*", F.inline(best)).select("ranked_by", *MATCH_COLUMNS)


def recommend(matches: DataFrame, n_rules: int = 5) -> DataFrame:
    """One row per new consequent item of each cart's best ``n_rules`` matches.

    An item may appear under two rules. Columns: basket_id, rule_rank, item,
    antecedents, lift, confidence.
    """
    return (matches.where(F.col("match_rank") <= n_rules)
            .select("basket_id", F.col("match_rank").alias("rule_rank"),
                    F.explode(F.array_except("consequents", "cart")).alias("item"),
                    "antecedents", "lift", "confidence"))


def recommend_distinct(matches: DataFrame, n_rules: int = 5) -> DataFrame:
    """Each recommended item once per cart, with the best-ranked rule recommending it."""
    recs = recommend(matches, n_rules)
    best = F.min_by(F.struct("rule_rank", "antecedents", "lift", "confidence"), "rule_rank")
    return recs.groupBy("basket_id", "item").agg(best.alias("b")).select("basket_id", "item", "b.*")


def focus_products(matches: DataFrame, n_rules: int = 5) -> DataFrame:
    """Per cart with a match: cart items plus consequents of its top ``n_rules`` rules."""
    top = matches.where(F.col("match_rank") <= n_rules)
    return (top.groupBy("basket_id")
            .agg(F.first("cart").alias("cart"), F.collect_list("consequents").alias("cons"))
            .select("basket_id",
                    F.array_sort(F.array_distinct(F.concat("cart", F.flatten("cons")))).alias("focus")))


def focus_cooccurrence(focus: DataFrame, incidence: DataFrame) -> DataFrame:
    """The full co-occurrence grid among each cart's focus products, zeros included.

    Only carts whose focus holds more than one item get a grid; the diagonal is 0.
    Of the baskets in ``incidence``, only pairs in some grid are counted. Each pair of
    a grid is looked up once and then gives both of its cells.
    """
    pairs = (focus.where(F.size("focus") > 1)
             .select("basket_id", F.explode("focus").alias("item_a"), "focus")
             .select("basket_id", "item_a", F.explode(F.filter("focus", lambda item: item >= F.col("item_a"))).alias("item_b")))
    # Stored, because its size decides how the grids are joined to it.
    counts = materialize(counts_of_pairs(incidence, pairs.where("item_a < item_b")))
    cell = lambda item, other: F.struct(F.col(item).alias("item"), F.col(other).alias("other"))
    cells = F.when(F.col("item_a") == F.col("item_b"), F.array(cell("item_a", "item_b"))).otherwise(
        F.array(cell("item_a", "item_b"), cell("item_b", "item_a")))
    return (pairs.join(maybe_broadcast(counts, json_bytes(counts)), ["item_a", "item_b"], "left")
            .select("basket_id", F.inline(cells), F.coalesce("co_count", F.lit(0)).cast("bigint").alias("co_count")))


def backtest(baskets: DataFrame, rules: DataFrame, n_rules: int = 5, rules_bytes: int | None = None) -> DataFrame:
    """How often the best ``n_rules`` rules recommend a product taken out of a basket.

    ``baskets`` has ``transaction_id`` and ``items`` (sorted sets). Every item of
    every basket with two or more is taken out once. Rules are matched to whole
    baskets first: one whose items are all there only matches once an item of its
    consequent is out, any other matches whichever item outside its antecedents
    is out. One row for each measure that can rank the rules.
    """
    whole = baskets.where(F.size("items") > 1).select("transaction_id", "items")
    matched = (join_by_rarest(whole, "items", rules.select(*RULE_COLUMNS), "antecedents", rules_bytes)
               .where(F.size(F.array_except("antecedents", "items")) == 0))
    out = F.when(F.size(F.array_except("consequents", "items")) == 0, F.col("consequents")).otherwise(
        F.array_except("items", "antecedents"))
    cases = matched.select("transaction_id", F.explode(out).alias("out"), "antecedents", "consequents", *RANK_COLUMNS)
    ranks = {m: F.row_number().over(Window.partitionBy("transaction_id", "out").orderBy(F.desc(m), "antecedents", "consequents"))
             for m in RANK_COLUMNS}
    found = F.array_contains("consequents", F.col("out"))
    hits = (cases.select("transaction_id", "out", found.alias("found"), *[r.alias(f"{m}_rank") for m, r in ranks.items()])
            .groupBy("transaction_id", "out")
            .agg(*[F.max((F.col("found") & (F.col(f"{m}_rank") <= n_rules)).cast("int")).alias(m) for m in RANK_COLUMNS])
            .agg(F.count("*").alias("n_answered"), *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in RANK_COLUMNS]))
    total = whole.agg(F.coalesce(F.sum(F.size("items")), F.lit(0)).alias("n_cases"))
    rows = F.inline(F.array(*[F.struct(F.lit(m).alias("ranked_by"), F.col(m).alias("n_hits")) for m in RANK_COLUMNS]))
    # Both sides are one row.
    return (total.withColumn("one", F.lit(1)).join(hits.withColumn("one", F.lit(1)), "one")
            .select("n_cases", "n_answered", rows)
            .select("ranked_by", "n_cases", "n_answered", "n_hits",
                    F.when(F.col("n_cases") > 0, F.col("n_hits") / F.col("n_cases")).alias("hit_rate")))
