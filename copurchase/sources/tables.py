"""Named parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copurchase.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet``; projections and filters are pushed to the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store_table(table: DataFrame, path: str | None, name: str) -> DataFrame:
    """Write a table to ``path`` (or a new shared folder) and return the stored copy."""
    path = path or new_run_dir(table.sparkSession, name)
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.parquet(path)
