"""Global ordering without a one-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from copurchase.session import shared_dir


def global_rank(df: DataFrame, col: str) -> DataFrame:
    """Add ``rank`` (1-based position in ascending ``col`` order) without a one-task sort.

    Rows are range-partitioned and sorted inside partitions; each partition's
    row count gives the offset of the next (a table of one row per partition),
    and a row's rank is its partition offset plus its position inside.
    """
    shared_dir(df.sparkSession)
    n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(n_parts, col).sortWithinPartitions(col)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33))
    # One row for each partition, so one task can add them up and every task can hold them.
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("_part")) - F.col("n")
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    return (ordered.join(F.broadcast(sizes.select("_part", before.alias("_before"))), "_part")
            .withColumn("rank", F.col("_before") + local + 1).drop("_mid", "_part", "_before"))
