"""Synthetic line items from a catalogue, and planted co-purchases.

All randomness is a seeded hash of the row's own key (see
:mod:`copurchase.functions.seeded`), so a seed gives the same rows however the
work is partitioned or retried.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copurchase.functions.seeded import seeded_int, seeded_uniform
from copurchase.operators.mining import json_bytes, materialize, maybe_broadcast
from copurchase.operators.ordering import global_rank
from copurchase.session import shared_dir

SYNTH_COLUMNS = ["transaction_id", "product", "category", "sub_category", "brand", "sale_price",
                 "market_price", "type", "rating", "description"]

# Constant term of the expansion sum_{i<=t} i^(-1/2) ~ 2 sqrt(t) + zeta(1/2) + ...
_ZETA_HALF = -1.4603545088095868
#: Below this the expansion is not exact enough, and the sums are listed.
_LISTED = 16
_FIRST_SUMS = [sum(i ** -0.5 for i in range(1, t + 1)) for t in range(_LISTED)]


def weight_sum(t: int) -> float:
    """Total weight of the transactions 1..t, each 1/sqrt(t)."""
    if t < _LISTED:
        return _FIRST_SUMS[t]
    return 2 * t ** 0.5 + _ZETA_HALF + t ** -0.5 / 2 - t ** -1.5 / 24 + t ** -3.5 / 384


def _weight_sum(t: Column) -> Column:
    """:func:`weight_sum` as an expression."""
    x = F.greatest(t, F.lit(1)).cast("double")
    series = 2 * F.sqrt(x) + F.lit(_ZETA_HALF) + F.pow(x, F.lit(-0.5)) / 2 - F.pow(x, F.lit(-1.5)) / 24 + F.pow(x, F.lit(-3.5)) / 384
    listed = F.element_at(F.array(*map(F.lit, _FIRST_SUMS)), F.least(t, F.lit(_LISTED - 1)).cast("int") + 1)
    return F.when(t < _LISTED, listed).otherwise(series)


def draw_transactions(rows: DataFrame, n_transactions: int, seed: int, key: str = "row") -> DataFrame:
    """Add ``transaction_id`` in 1..n_transactions drawn with weight 1/sqrt(t).

    Each row's target is seeded-uniform in the total weight; its transaction is
    the first whose running sum reaches the target. The running sum has a closed
    form, whose inverse is at most one too low, so a row needs nothing but itself.
    """
    target = (F.lit(1.0) - seeded_uniform(seed, F.col(key), "transaction")) * F.lit(weight_sum(n_transactions))
    guess = F.greatest(F.lit(1), F.floor(F.pow((target - F.lit(_ZETA_HALF)) / 2, F.lit(2))).cast("bigint"))
    first = F.when(_weight_sum(guess) >= target, guess).otherwise(guess + 1)
    return rows.withColumn("transaction_id", F.least(first, F.lit(n_transactions)).cast("bigint"))


def synth_transactions(catalog: DataFrame, n_rows: int, n_transactions: int, seed: int = 0) -> DataFrame:
    """A catalogue-style line-item table of ``n_rows`` rows drawn from ``catalog``.

    Per row: a transaction 1..n_transactions with weight 1/sqrt(t); a uniform
    catalogue row; half the time the name gets `` - Variant k`` (k uniform 1..4);
    sale and market price are the list price times their own uniform factor in
    [0.9, 1.1), rounded to cents; rating moves by a uniform -0.5..0.5, clamped to
    1..5 and rounded to one decimal (null stays null); other columns are copied.
    """
    spark = catalog.sparkSession
    c = catalog.count()
    if c == 0 or n_rows <= 0:
        return spark.createDataFrame([], _synth_schema())
    indexed = global_rank(catalog.select("stock_code", "product_name", "category", "sub_category", "brand", "market_price", "type", "rating",
                                         "description"), "stock_code").withColumn("catalog_index", F.col("rank") - 1).drop("rank", "stock_code")
    rows = spark.range(n_rows).select(F.col("id").alias("row"))
    rows = rows.withColumn("catalog_index", seeded_int(seed, 0, c - 1, F.col("row"), "product"))
    drawn = draw_transactions(rows, n_transactions, seed).join(maybe_broadcast(indexed, json_bytes(catalog)), "catalog_index")
    variant = seeded_uniform(seed, F.col("row"), "variant") < 0.5
    k = seeded_int(seed, 1, 4, F.col("row"), "variant-number")
    product = F.when(variant, F.concat(F.col("product_name"), F.lit(" - Variant "), k.cast("string"))) \
        .otherwise(F.col("product_name"))
    factor_sale = F.lit(0.9) + F.lit(0.2) * seeded_uniform(seed, F.col("row"), "sale")
    factor_market = F.lit(0.9) + F.lit(0.2) * seeded_uniform(seed, F.col("row"), "market")
    shift = seeded_uniform(seed, F.col("row"), "rating") - F.lit(0.5)
    # greatest and least skip nulls, so an unrated product has to be kept unrated.
    rating = F.when(F.col("rating").isNotNull(),
                    F.round(F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("rating") + shift)), 1))
    return drawn.select(
        F.col("transaction_id").cast("bigint").alias("transaction_id"), product.alias("product"),
        "category", "sub_category", "brand",
        F.round(F.col("market_price") * factor_sale, 2).alias("sale_price"),
        F.round(F.col("market_price") * factor_market, 2).alias("market_price"),
        "type", rating.alias("rating"), "description")


def _synth_schema() -> str:
    return ("transaction_id bigint, product string, category string, sub_category string, "
            "brand string, sale_price double, market_price double, type string, rating double, "
            "description string")


def _matches(*patterns: str) -> Column:
    """Whether the product holds any of the patterns, in any case; its lower-case form is made once."""
    any_in = lambda name: reduce(or_, [name.contains(F.lit(pattern.lower())) for pattern in patterns])
    return F.col("product").isNotNull() & F.exists(F.array(F.lower("product")), any_in)


def plant_associations(lines: DataFrame, pairs: list[tuple[int, str, str]]) -> DataFrame:
    """Copy a product matching Y into the first half of the orders holding one matching X.

    ``pairs`` are ``(pair_id, X, Y)`` and apply in pair_id order, each seeing the
    rows planted before it. Matching is a case-insensitive literal substring
    test. The orders are the distinct transaction ids with a match for X,
    ascending, of which the first ``floor(n / 2)`` are chosen; the donor is the
    least Y row by (transaction_id, product, sale_price, rating, description),
    nulls first. Each chosen order gets a copy of the donor with its own
    transaction id and ``planted_pair_id``. Input rows are kept as they are.
    """
    shared_dir(lines.sparkSession)
    base = lines.select(*SYNTH_COLUMNS).withColumn("planted_pair_id", F.lit(None).cast("int"))
    if not pairs:
        return base
    # One pass over the table finds the rows that any pattern matches; each pair then reads only these.
    matching = materialize(base.where(_matches(*[pattern for _, x, y in pairs for pattern in (x, y)])))
    current, planted = matching, base
    for pair_id, x, y in sorted(pairs):
        donor_key = F.struct(*[F.col(c) for c in
                               ["transaction_id", "product", "sale_price", "rating", "description",
                                "category", "sub_category", "brand", "market_price", "type"]])
        # One pass gives both the number of orders holding X and the donor row for Y.
        stats = current.agg(
            F.count_distinct(F.when(_matches(x), F.col("transaction_id"))).alias("n_orders"),
            F.min(F.when(_matches(y), donor_key)).alias("d")).first()
        take = stats["n_orders"] // 2
        donor_row = stats["d"]
        if take == 0 or donor_row is None:
            continue
        orders = current.where(_matches(x)).select("transaction_id").distinct()
        chosen = global_rank(orders, "transaction_id").where(F.col("rank") <= take)
        donor = donor_row.asDict()
        copies = chosen.select(
            F.col("transaction_id"),
            *[F.lit(donor[c]).cast(t).alias(c) for c, t in
              [("product", "string"), ("category", "string"), ("sub_category", "string"),
               ("brand", "string"), ("sale_price", "double"), ("market_price", "double"),
               ("type", "string"), ("rating", "double"), ("description", "string")]],
            F.lit(pair_id).cast("int").alias("planted_pair_id")).select(*SYNTH_COLUMNS, "planted_pair_id")
        # Stored once, in as few parts as the rows need, since every later pair reads them.
        copies = copies.hint("rebalance").checkpoint()
        current, planted = current.unionByName(copies), planted.unionByName(copies)
    return planted
