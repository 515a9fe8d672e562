"""From line items to baskets.

A basket is one transaction's set of items. Operators here take a two-column
``(transaction_id, item)`` DataFrame (see :func:`select_items`) so that every
downstream job starts from the same narrow projection, which Catalyst prunes
down to two columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.functions.labels import invoice_item_label


def select_items(lines: DataFrame, item_col: str | None = None,
                 id_col: str = "transaction_id") -> DataFrame:
    """Project line items to ``(transaction_id string, item string)``.

    The item column defaults to ``product_name`` when present, else ``product``.
    Every input row gives one output row; nothing is de-duplicated.
    """
    if item_col is None:
        if "product_name" in lines.columns:
            item_col = "product_name"
        elif "product" in lines.columns:
            item_col = "product"
        else:
            raise ValueError("line items need a product_name or product column")
    return lines.select(F.col(id_col).cast("string").alias("transaction_id"),
                        F.col(item_col).cast("string").alias("item"))


def invoice_items(lines: DataFrame) -> DataFrame:
    """Invoice lines as ``(transaction_id, item)`` with the composed item label.

    Equal to :func:`select_items` over the cleaned lines, computed straight from
    the raw columns so the scan reads only three of them.
    """
    return lines.select(F.col("transaction_id").cast("string").alias("transaction_id"),
                        invoice_item_label().alias("item"))


def incidence(items: DataFrame) -> DataFrame:
    """Distinct ``(transaction_id, item)`` pairs with a non-null item.

    This is the sparse form of the one-hot basket matrix. Rows are dealt out by
    both columns before repeats are dropped: a transaction with very many lines is
    spread over partitions by item, and no task holds all pairs of a large file
    part in memory, few of which would repeat there.
    """
    pairs = items.where(F.col("item").isNotNull()).select("transaction_id", "item")
    return pairs.repartition("transaction_id", "item").distinct()


def encode_baskets(items: DataFrame) -> DataFrame:
    """One row per transaction with a non-null item: its items, sorted and distinct.

    A single grouping on the transaction; ``collect_set`` drops repeats in the
    partial aggregate before the shuffle.
    """
    return (items.where(F.col("item").isNotNull()).groupBy("transaction_id")
            .agg(F.array_sort(F.collect_set("item")).alias("items")))


def item_vocabulary(items: DataFrame) -> DataFrame:
    """All distinct non-null items, frequent or not."""
    return items.where(F.col("item").isNotNull()).select("item").distinct()


def basket_listing(items: DataFrame) -> DataFrame:
    """Each transaction's items with repeats kept, sorted, and the list length."""
    return (items.groupBy("transaction_id")
            .agg(F.array_sort(F.collect_list("item")).alias("items"))
            .select("transaction_id", "items", F.size("items").cast("int").alias("n_items")))


def onehot_matrix(items: DataFrame, n_rows: int = 20, n_cols: int = 20) -> DataFrame:
    """Presence grid of the first ``n_rows`` baskets against the first ``n_cols`` items.

    Baskets and items are the smallest by byte order. Output is long form,
    ``(transaction_id, item, present)``. Only the ``n_cols`` chosen labels reach
    the driver; the ``n_rows`` transactions are found first and only they are grouped.
    """
    cols = [r["item"] for r in item_vocabulary(items).select("item").orderBy("item").limit(n_cols).collect()]
    known = items.where(F.col("item").isNotNull())
    first = known.select("transaction_id").distinct().orderBy("transaction_id").limit(n_rows)
    top = encode_baskets(known.join(F.broadcast(first), "transaction_id", "left_semi"))
    if not cols:
        return top.select("transaction_id", F.lit(None).cast("string").alias("item"),
                          F.lit(None).cast("boolean").alias("present")).where(F.lit(False))
    cells = F.array(*[F.struct(F.lit(c).alias("item"),
                               F.array_contains("items", F.lit(c)).alias("present")) for c in cols])
    return top.select("transaction_id", F.inline(cells))
