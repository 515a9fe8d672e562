"""Association rules from frequent itemsets.

Every frequent set S with two or more items is split into all non-empty
disjoint pairs (A, C) with A u C = S; consequents may hold several items. The
splits are made inside each row (bit masks over the sorted items), then joined
back to the itemset table on the array keys to fetch freq(A) and freq(C). By
downward closure every subset of a frequent set is frequent, so the inner joins
never drop a split.

Measures use whole counts, ``confidence = f(S) / f(A)`` and
``lift = f(S) * N / (f(A) * f(C))``, so a rule exactly on a threshold is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copurchase.functions.sets import set_label
from copurchase.operators.mining import json_bytes, maybe_broadcast, min_count

RULE_SCHEMA = ("antecedents array<string>, consequents array<string>, support double, "
               "confidence double, lift double, freq_rule bigint, freq_antecedents bigint, "
               "freq_consequents bigint, n_baskets bigint")

MAIN_COLUMNS = ["antecedents", "consequents", "support", "confidence", "lift"]

METRIC_COLUMNS = ["antecedents", "consequents", "support", "confidence", "lift",
                  "antecedent_support", "consequent_support", "leverage", "conviction",
                  "zhangs_metric", "jaccard", "certainty", "kulczynski", "representativity"]


def _splits(itemsets: DataFrame) -> DataFrame:
    """All (A, C) splits of each itemset with at least two items."""
    multi = itemsets.where(F.size("items") >= 2)
    # Masks 1 .. 2^k - 2 select every proper, non-empty antecedent of a k-itemset.
    masks = F.expr("sequence(1L, shiftleft(1L, size(items)) - 2L)")
    with_mask = multi.select("items", F.col("freq").alias("freq_rule"), "n_baskets",
                             F.explode(masks).alias("mask"))
    # Bit i of the mask puts the i-th item in the antecedent.
    return with_mask.select(
        F.expr("filter(items, (x, i) -> shiftright(mask, i) & 1 = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> shiftright(mask, i) & 1 = 0)").alias("consequents"),
        "freq_rule", "n_baskets")


def association_rules(itemsets: DataFrame, min_confidence: float = 0.5,
                      itemset_bytes: int | None = None) -> DataFrame:
    """Every rule A -> C from frequent itemsets with confidence >= ``min_confidence``.

    ``itemsets`` has the mining schema (items, freq, n_baskets, ...). The lookup
    side (all frequent sets) is broadcast when its measured size is small.
    """
    sets = itemsets.select("items", "freq")
    n_bytes = json_bytes(sets) if itemset_bytes is None else itemset_bytes
    ante = maybe_broadcast(sets.toDF("antecedents", "freq_antecedents"), n_bytes)
    cons = maybe_broadcast(sets.toDF("consequents", "freq_consequents"), n_bytes)
    joined = _splits(itemsets).join(ante, "antecedents").join(cons, "consequents")
    f_s = F.col("freq_rule").cast("double")
    f_a = F.col("freq_antecedents").cast("double")
    f_c = F.col("freq_consequents").cast("double")
    n = F.col("n_baskets").cast("double")
    rules = joined.select(
        "antecedents", "consequents",
        (f_s / n).alias("support"),
        (f_s / f_a).alias("confidence"),
        ((f_s * n) / (f_a * f_c)).alias("lift"),
        F.col("freq_rule").cast("bigint").alias("freq_rule"),
        F.col("freq_antecedents").cast("bigint").alias("freq_antecedents"),
        F.col("freq_consequents").cast("bigint").alias("freq_consequents"),
        F.col("n_baskets").cast("bigint").alias("n_baskets"))
    return rules.where(F.col("confidence") >= F.lit(float(min_confidence)))


def filter_rules(rules: DataFrame, min_lift: float = 1.0) -> DataFrame:
    """Keep rules with lift >= ``min_lift``."""
    return rules.where(F.col("lift") >= F.lit(float(min_lift)))


def rule_metrics(rules: DataFrame) -> DataFrame:
    """All interest measures of each rule.

    With s = support, a = antecedent support, c = consequent support:
    leverage s - ac; conviction (1 - c) / (1 - confidence), +inf at confidence 1;
    Zhang's metric leverage / max(s(1 - a), a(c - s)), 0 when that is 0;
    Jaccard s / (a + c - s); certainty (confidence - c) / (1 - c), 0 when c = 1;
    Kulczynski (s/a + s/c) / 2; representativity 1 (no missing cells).
    """
    n = F.col("n_baskets").cast("double")
    s = F.col("support")
    a = F.col("freq_antecedents").cast("double") / n
    c = F.col("freq_consequents").cast("double") / n
    conf = F.col("confidence")
    lev = s - a * c
    zhang_den = F.greatest(s * (F.lit(1.0) - a), a * (c - s))
    return rules.select(
        "antecedents", "consequents", "support", "confidence", "lift",
        a.alias("antecedent_support"), c.alias("consequent_support"),
        lev.alias("leverage"),
        F.when(conf >= 1.0, F.lit(float("inf")))
        .otherwise((F.lit(1.0) - c) / (F.lit(1.0) - conf)).alias("conviction"),
        F.when(zhang_den == 0, F.lit(0.0)).otherwise(lev / zhang_den).alias("zhangs_metric"),
        (s / (a + c - s)).alias("jaccard"),
        F.when(c >= 1.0, F.lit(0.0)).otherwise((conf - c) / (F.lit(1.0) - c)).alias("certainty"),
        ((s / a + s / c) / 2).alias("kulczynski"),
        F.lit(1.0).alias("representativity"))


def rule_summary(rules: DataFrame) -> DataFrame:
    """Number of rules, mean confidence and mean lift (means null without rules)."""
    return rules.agg(F.count(F.lit(1)).alias("n_rules"),
                     F.avg("confidence").alias("mean_confidence"),
                     F.avg("lift").alias("mean_lift"))


def lift_order():
    """Rule ranking: lift descending, ties by antecedents then consequents."""
    return [F.desc("lift"), F.asc("antecedents"), F.asc("consequents")]


def top_rules(rules: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` rules with the highest lift, numbered and worded as sentences."""
    top = rules.orderBy(*lift_order()).limit(n)
    w = Window.orderBy(*lift_order())
    sentence = F.concat(F.lit("If a customer buys "), set_label("antecedents"),
                        F.lit(", then they will likely buy "), set_label("consequents"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), sentence.alias("sentence"),
                      F.round("support", 3).alias("support"),
                      F.round("confidence", 3).alias("confidence"),
                      F.round("lift", 3).alias("lift"))


def rule_table(rules: DataFrame) -> DataFrame:
    """Both sets, their labels and the three main measures, ordered by lift."""
    return (rules.select("antecedents", "consequents", "support", "confidence", "lift",
                         set_label("antecedents").alias("antecedents_label"),
                         set_label("consequents").alias("consequents_label"))
            .orderBy(*lift_order()))


def rule_points(rules: DataFrame) -> DataFrame:
    """The three main measures of each rule with the sizes of its two sets."""
    return rules.select("antecedents", "consequents", F.size("antecedents").alias("antecedent_size"),
                        F.size("consequents").alias("consequent_size"), "support", "confidence", "lift")


def rule_changes(rules: DataFrame, periods: int) -> DataFrame:
    """Rules that appeared, vanished or held from each period to the next.

    ``rules`` has a ``period`` (from 0, below ``periods``) beside the main columns. Each period but
    the first has a row for every rule found in it or in the one before: ``change``
    is ``new``, ``lost`` or ``kept``.
    """
    def side(name: str, shift: int) -> DataFrame:
        return rules.select((F.col("period") + shift).alias("period"), "antecedents", "consequents",
                            F.col("confidence").alias(f"confidence_{name}"), F.col("lift").alias(f"lift_{name}"))

    change = F.when(F.col("lift_before").isNull(), "new").when(F.col("lift_after").isNull(), "lost").otherwise("kept")
    return (side("before", 1).join(side("after", 0), ["period", "antecedents", "consequents"], "full")
            .where((F.col("period") > 0) & (F.col("period") < periods)).withColumn("change", change))


def threshold_sweep(itemsets: DataFrame, supports: list[float], confidences: list[float],
                    lifts: list[float]) -> DataFrame:
    """What each combination of thresholds leaves of the itemsets and their rules.

    ``itemsets`` are mined at the lowest of the supports. Every rule is counted
    in each combination whose thresholds it reaches; combinations without rules
    have null means.
    """
    spark = itemsets.sparkSession
    n = itemsets.agg(F.max("n_baskets")).first()[0] or 0
    least = {s: min_count(s, n) for s in supports}
    grid = spark.createDataFrame([(s, c, x) for s in supports for c in confidences for x in lifts],
                                 "min_support double, min_confidence double, min_lift double")

    def reached(name: str, values: dict[float, float], measure: str):
        cells = [F.when(F.col(measure) >= F.lit(least), F.lit(float(value))) for value, least in values.items()]
        return F.explode(F.array_compact(F.array(*cells))).alias(name)

    sets = itemsets.select(reached("min_support", least, "freq")).groupBy("min_support").agg(F.count("*").alias("n_itemsets"))
    kept = (association_rules(itemsets, min(confidences))
            .select("*", reached("min_support", least, "freq_rule"))
            .select("*", reached("min_confidence", {c: c for c in confidences}, "confidence"))
            .select("*", reached("min_lift", {x: x for x in lifts}, "lift")))
    keys = grid.columns
    rules = kept.groupBy(*keys).agg(F.count("*").alias("n_rules"), F.avg("confidence").alias("mean_confidence"),
                                    F.avg("lift").alias("mean_lift"))
    products = (kept.select(*keys, F.explode(F.concat("antecedents", "consequents")).alias("item"))
                .groupBy(*keys).agg(F.count_distinct("item").alias("n_products")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_itemsets", "n_rules", "n_products")]
    return (grid.join(sets, "min_support", "left").join(rules, keys, "left").join(products, keys, "left")
            .select(*keys, *counts, "mean_confidence", "mean_lift"))
