"""Export jobs: mine invoice itemsets and rules and write them as CSV folders.

Each job writes under ``out_dir`` (default: a new folder in the shared work
folder) and returns what a reader gets back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copurchase.operators import rules as rule_ops
from copurchase.plans import invoice
from copurchase.session import new_run_dir
from copurchase.sources.export import export_itemsets, export_rules

RULE_EXPORT_COLUMNS = ["antecedents", "consequents", "support", "confidence", "lift", "leverage"]
RULE_EXPORT_SCHEMA = ("antecedents string, consequents string, support double, confidence double, "
                      "lift double, leverage double")
ITEMSET_EXPORT_SCHEMA = "itemsets string, support double, itemset_length int"
MAIN_RULE_SCHEMA = "antecedents string, consequents string, support double, confidence double, lift double"


def read_csv_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .schema(schema).csv(path))


def export_rules_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Kept invoice rules with the chosen measures (including leverage) as a CSV folder."""
    path = out_dir or new_run_dir(spark, "rules-csv")
    found = rule_ops.rule_metrics(invoice.mine_rules(spark, data_dir))
    export_rules(found, path, RULE_EXPORT_COLUMNS)
    return read_csv_folder(spark, path, RULE_EXPORT_SCHEMA)


def export_itemsets_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Frequent invoice itemsets (label, support, length) as a CSV folder."""
    path = out_dir or new_run_dir(spark, "itemsets-csv")
    export_itemsets(invoice.mine_itemsets(spark, data_dir), path)
    return read_csv_folder(spark, path, ITEMSET_EXPORT_SCHEMA)


def mine_invoice_rules_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              min_support: float = invoice.MIN_SUPPORT,
                              min_confidence: float = invoice.MIN_CONFIDENCE,
                              min_lift: float = invoice.MIN_LIFT) -> DataFrame:
    """Mine itemsets and kept rules once, export both, and return the kept rules.

    Writes ``<out_dir>/rules`` and ``<out_dir>/itemsets``; empty results still
    get a header row.
    """
    base = (out_dir or new_run_dir(spark, "mined")).rstrip("/")
    sets = invoice.mine_itemsets(spark, data_dir, min_support)
    found = rule_ops.filter_rules(rule_ops.association_rules(sets, min_confidence), min_lift)
    found = found.select(*rule_ops.MAIN_COLUMNS).checkpoint(eager=True)
    export_itemsets(sets, f"{base}/itemsets")
    export_rules(found, f"{base}/rules")
    return found
