"""Links invoice lines to the product catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copurchase.operators.mining import json_bytes, maybe_broadcast

ADDED = ["category", "sub_category", "brand"]


def _spelled(column: Column) -> Column:
    return F.upper(F.trim(column))


def _entries(catalog: DataFrame, by: str) -> DataFrame:
    """Catalogue rows by a column whose value no other row shares, whatever its case and outer spaces."""
    row = F.struct("stock_code", "product_name", *ADDED)
    found = (catalog.where(F.col(by).isNotNull()).groupBy(_spelled(F.col(by)).alias(f"{by}_key"))
             .agg(F.count(F.lit(1)).alias("n"), F.first(row).alias(f"by_{by}")).where("n = 1").drop("n"))
    return maybe_broadcast(found, json_bytes(found))


def link_catalogue(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Give each line the catalogue's code, name, category, sub-category and brand of its product.

    A line's product is the catalogue row with its stock code or, failing that,
    with its name. ``matched_by`` is ``code``, ``name`` or null; lines without a
    match keep their own code and name. Every line gives one row.
    """
    codes, names = _entries(catalog, "stock_code"), _entries(catalog, "product_name")
    linked = (lines.join(codes, _spelled(lines["stock_code"]) == codes["stock_code_key"], "left")
              .join(names, F.col("by_stock_code").isNull() & (_spelled(lines["product_name"]) == names["product_name_key"]), "left"))
    code, name = F.col("by_stock_code"), F.col("by_product_name")
    entry = F.coalesce(code, name)
    own = {c: F.when(entry.isNotNull(), entry[c]).otherwise(lines[c]).alias(c) for c in ("stock_code", "product_name")}
    added = [entry[c].alias(c) for c in ADDED]
    rest = [lines[c] for c in lines.columns if c not in ("transaction_id", "stock_code", "product_name", *ADDED)]
    return linked.select(lines["transaction_id"], *own.values(), *added, *rest,
                         F.when(code.isNotNull(), "code").when(name.isNotNull(), "name").alias("matched_by"))
