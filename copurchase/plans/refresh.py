"""Incremental refresh of the invoice rules as new lines arrive.

The store folder holds two tables, ``baskets`` and ``rules``, whose data lies in
folders with names of their own. A folder counts once its marker
``<table>/_committed/<name>`` is renamed into place, after the data is fully
written, so readers never see a half-written table and a failed refresh leaves
the previous rules in force.

Each load adds one folder with the item sets it brought for its invoices; an
invoice's basket is the union of its sets. Ten loads are merged into one folder,
ten of those into a larger one, and so on, so few folders are read however many
loads there were. Merged folders are not read any more; they stay until an
operator removes them.

Refreshes may run at the same time. Each commits its load before it lists all
loads and mines them, so the rules mined from most loads know every load that
others know, and these are in force.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.operators import baskets as basket_ops
from copurchase.operators import mining, rules
from copurchase.plans import invoice

BASKET_SCHEMA = "transaction_id string, items array<string>"
#: Loads, or merged folders of one size, that are merged into the next larger one.
MERGED = 10


def _committed(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of a table's committed folders, each a number, a dash and a random part."""
    fs, folder, _ = mining.hadoop_fs(spark, f"{table_dir.rstrip('/')}/_committed")
    names = [found.getPath().getName() for found in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted((name for name in names if name[0].isdigit()), key=lambda name: (_number(name), name))


def _number(name: str) -> int:
    return int(name.split("-")[0])


def _add(spark: SparkSession, table_dir: str, number: int, data: DataFrame, replaced: Sequence[str] = ()) -> None:
    """Write a new folder and commit it, in place of those that it replaces."""
    name = f"{number}-{uuid.uuid4().hex}"
    data.write.parquet(f"{table_dir}/{name}")
    mining.write_text_file(spark, f"{table_dir}/_committed/{name}", "\n".join(replaced))


def committed_version(spark: SparkSession, table_dir: str) -> int | None:
    """The number of loads that the rules in force were mined from, or None."""
    return max(map(_number, _committed(spark, table_dir)), default=None)


def read_rules(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The rules table in force: that mined from most loads."""
    table_dir = f"{store_dir.rstrip('/')}/rules"
    names = _committed(spark, table_dir)
    schema = "antecedents array<string>, consequents array<string>, support double, confidence double, lift double"
    return spark.read.schema(schema).parquet(f"{table_dir}/{names[-1]}") if names else None


def _basket_folders(spark: SparkSession, store_dir: str) -> tuple[list[str], int]:
    """The folders that hold all baskets, without those merged into others, and the number of loads in them.

    A folder's number tells how often its loads were merged: 0 for a single load.
    """
    table_dir = f"{store_dir.rstrip('/')}/baskets"
    names = _committed(spark, table_dir)
    replaced = {old for name in names if _number(name)
                for old in mining.read_text_file(spark, f"{table_dir}/_committed/{name}").split("\n")}
    return [name for name in names if name not in replaced], sum(_number(name) == 0 for name in names)


def _read_items(spark: SparkSession, store_dir: str, folders: list[str]) -> DataFrame:
    paths = [f"{store_dir.rstrip('/')}/baskets/{name}" for name in folders]
    stored = spark.read.schema(BASKET_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], BASKET_SCHEMA)
    return stored.select("transaction_id", F.explode("items").alias("item"))


def current_items(spark: SparkSession, store_dir: str) -> DataFrame:
    """``(transaction_id, item)`` of all loads so far; an item that came in two loads may have two rows."""
    return _read_items(spark, store_dir, _basket_folders(spark, store_dir)[0])


def current_baskets(spark: SparkSession, store_dir: str) -> DataFrame:
    """The baskets of all loads so far, one row per invoice."""
    return basket_ops.encode_baskets(current_items(spark, store_dir))


def _merge_loads(spark: SparkSession, store_dir: str) -> None:
    """Merge folders of one size wherever there are enough. Two runs that merge the same ones do no harm: item sets just overlap."""
    size = 0
    while len(own := [name for name in _basket_folders(spark, store_dir)[0] if _number(name) == size]) >= MERGED:
        _add(spark, f"{store_dir}/baskets", size + 1, basket_ops.encode_baskets(_read_items(spark, store_dir, own)), own)
        size += 1


def refresh_invoice_rules(spark: SparkSession, new_lines: DataFrame, store_dir: str,
                          min_support: float = invoice.MIN_SUPPORT,
                          min_confidence: float = invoice.MIN_CONFIDENCE,
                          min_lift: float = invoice.MIN_LIFT) -> DataFrame:
    """Add ``new_lines`` to the stored baskets, mine them all, and replace the rules table.

    The rules equal mining all lines received so far at once. Returns the rules
    now in force.
    """
    store = store_dir.rstrip("/")
    _add(spark, f"{store}/baskets", 0, basket_ops.encode_baskets(basket_ops.invoice_items(new_lines)))
    _merge_loads(spark, store)
    folders, loads = _basket_folders(spark, store)
    sets = mining.frequent_itemsets(_read_items(spark, store, folders), min_support)
    kept = rules.filter_rules(rules.association_rules(sets, min_confidence), min_lift)
    _add(spark, f"{store}/rules", loads, kept.select(*rules.MAIN_COLUMNS))
    return read_rules(spark, store)
