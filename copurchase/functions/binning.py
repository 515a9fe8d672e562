"""Equal-width histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(df: DataFrame, value_col: str, bins: int, count_name: str) -> DataFrame:
    """Count non-null values of ``value_col`` in ``bins`` equal-width bins over min..max.

    A value x falls in bin ``min(bins, floor((x - lo) / w) + 1)`` with
    ``w = (hi - lo) / bins``, so the maximum lands in the last bin. Constant data
    gives a single bin 1 spanning lo..hi. Only non-empty bins are returned, as
    ``bin int, lower double, upper double, <count_name> bigint``.

    Rows are counted by value first, so the input is read once; the range and the
    bins come from those counts.
    """
    counts = (df.select(F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("n")))
    # One row, so every task can hold it.
    span = counts.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).withColumn("one", F.lit(1))
    lo, hi = F.col("lo"), F.col("hi")
    width = (hi - lo) / F.lit(float(bins))
    b = F.when(lo == hi, F.lit(1)).otherwise(F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins))).cast("int")
    return (counts.withColumn("one", F.lit(1)).join(F.broadcast(span), "one")
            .groupBy(b.alias("bin"), "lo", "hi").agg(F.sum("n").alias(count_name))
            .select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"),
                    F.when(lo == hi, hi).otherwise(lo + F.col("bin") * width).alias("upper"), count_name))
