"""CSV export of rules and itemsets.

Sets are written as labels (items joined by ``", "``); values holding a comma
or a quote are quoted with quotes doubled, so the folder reads back as written.
Output is a folder of part files with a header row, written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from copurchase.functions.sets import set_label

DEFAULT_RULE_COLUMNS = ["antecedents", "consequents", "support", "confidence", "lift"]
DEFAULT_ITEMSET_COLUMNS = ["itemsets", "support", "itemset_length"]


def _labelled(df: DataFrame, columns: list[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in columns if c not in types]
    if missing:
        raise ValueError(f"unknown columns for export: {missing}")
    return df.select(*[set_label(c).alias(c) if isinstance(types[c], ArrayType) else F.col(c)
                       for c in columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a flat table as a CSV folder with a header; empty tables keep the header."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def export_rules(rules: DataFrame, path: str, columns: list[str] | None = None) -> DataFrame:
    """Write the chosen rule columns (default: both sets, support, confidence, lift)."""
    out = _labelled(rules, columns or DEFAULT_RULE_COLUMNS)
    write_csv(out, path)
    return out


def export_itemsets(itemsets: DataFrame, path: str, columns: list[str] | None = None) -> DataFrame:
    """Write the chosen itemset columns (default: itemsets label, support, length)."""
    named = itemsets.withColumnRenamed("items", "itemsets") if "itemsets" not in itemsets.columns \
        else itemsets.drop("items")
    out = _labelled(named, columns or DEFAULT_ITEMSET_COLUMNS)
    write_csv(out, path)
    return out


def read_exported(spark, path: str) -> DataFrame:
    """Read an exported CSV folder back (numbers inferred)."""
    return (spark.read.option("header", True).option("escape", '"').option("inferSchema", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
