"""Synthetic demo data from the product catalogue, with planted co-purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copurchase.operators import synth
from copurchase.session import new_run_dir
from copurchase.sources.tables import read_table

SEED = 42
ROWS_PER_PRODUCT = 20
TRANSACTIONS_PER_PRODUCT = 2


def planted_pairs(spark: SparkSession, data_dir: str) -> list[tuple[int, str, str]]:
    """The pair table as ``(pair_id, antecedent, consequent)``: a small parameter table."""
    rows = read_table(spark, data_dir, "planted_pairs").orderBy("pair_id").collect()
    return [(r["pair_id"], r["antecedent"], r["consequent"]) for r in rows]


def synth_transactions(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """20 lines per catalogue product over 2 orders per product, drawn from the catalogue."""
    catalog = read_table(spark, data_dir, "product_catalog")
    c = catalog.count()
    return synth.synth_transactions(catalog, ROWS_PER_PRODUCT * c, TRANSACTIONS_PER_PRODUCT * c, seed)


def plant_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop lines with the planted pairs added, in pair order."""
    return synth.plant_associations(read_table(spark, data_dir, "shop_lines"),
                                    planted_pairs(spark, data_dir))


def synth_demo_dataset(spark: SparkSession, data_dir: str, out_path: str | None = None,
                       seed: int = SEED) -> DataFrame:
    """Generate lines from the catalogue, plant the pairs, and write the table for mining.

    The generated lines are written once and planting reads them back, so the
    per-pair passes of planting scan a stored table instead of regenerating it.
    """
    path = (out_path or new_run_dir(spark, "demo-lines")).rstrip("/")
    synth_transactions(spark, data_dir, seed).write.mode("overwrite").parquet(f"{path}/generated")
    lines = spark.read.parquet(f"{path}/generated")
    planted = synth.plant_associations(lines, planted_pairs(spark, data_dir))
    planted.write.mode("overwrite").parquet(f"{path}/planted")
    return spark.read.parquet(f"{path}/planted")
