"""Frequent itemset mining.

Support of a set X is the number of baskets holding all of X (``freq``) over the
number of baskets ``N``. X is frequent when ``freq >= min_support * N`` exactly;
the least such integer count is computed with rational arithmetic
(:func:`min_count`), so a threshold that sits on a whole count is kept.

Two miners give the same rows:

* :func:`apriori` - level-wise and purely relational. Frequent items get
  numbers, and each basket is kept once, as the sorted numbers of its frequent
  items. Each level takes up the rows that the one before left: frequent sets
  are broadcast when small, so baskets stay where they are and only
  candidate counts shuffle, after partial aggregation.
  :func:`levelwise_frequent_itemsets` does the same and can resume.
* :func:`fpgrowth` - Spark ML's parallel FP-Growth.

Output schema: ``items array<string>, freq bigint, n_baskets bigint,
support double, itemset_length int``, items sorted by byte order.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable
from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.operators.baskets import encode_baskets
from copurchase.session import shared_dir

ITEMSET_SCHEMA = "items array<string>, freq bigint, n_baskets bigint, support double, itemset_length int"

#: Largest table, in bytes of its JSON text, that is broadcast to every executor.
#: Frequent sets and rules are bounded by the support threshold, not by the input:
#: there are at most E[C(|basket|, k)] / min_support frequent k-itemsets. Larger
#: tables join by a shuffle.
BROADCAST_BYTES = 64 << 20


def min_count(min_support: float, n_baskets: int) -> int:
    """Least integer ``m`` with ``m / n_baskets >= min_support`` (at least 1).

    The threshold is read as the decimal number it was written as, so
    ``0.07`` of 100 baskets is exactly 7.
    """
    if min_support < 0:
        raise ValueError("min_support must be >= 0")
    exact = Fraction(repr(float(min_support))) * int(n_baskets)
    return max(1, math.ceil(exact))


def count_baskets(incidence: DataFrame) -> int:
    """Number of distinct transactions in an incidence table."""
    return incidence.select("transaction_id").distinct().count()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and return the stored copy.

    The data is cached only while the checkpoint is written, so it is computed
    once; afterwards lineage is cut and the rows live on shared storage, which
    survives the loss of an executor. Hash partitioning is kept.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored


def measure(df: DataFrame) -> tuple[int, int]:
    """The table's row count, and the bytes of its rows as JSON, an upper estimate of their size in memory."""
    rows, n_bytes = df.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return rows, n_bytes or 0


def json_bytes(df: DataFrame) -> int:
    return measure(df)[1]


def maybe_broadcast(df: DataFrame, n_bytes: int, limit: int | None = None) -> DataFrame:
    """Hint a broadcast only when the side's measured size is within ``limit`` (``BROADCAST_BYTES``)."""
    return F.broadcast(df) if n_bytes <= (BROADCAST_BYTES if limit is None else limit) else df


def _finish(levels: DataFrame, n_baskets: int) -> DataFrame:
    return levels.select(
        F.col("items"),
        F.col("freq").cast("bigint").alias("freq"),
        F.lit(n_baskets).cast("bigint").alias("n_baskets"),
        (F.col("freq").cast("double") / F.lit(float(n_baskets))).alias("support"),
        F.size("items").cast("int").alias("itemset_length"))


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], ITEMSET_SCHEMA)


def basket_sets(items: DataFrame) -> DataFrame:
    """``(transaction_id, items)``: each basket's distinct non-null items, sorted."""
    return encode_baskets(items)


def _frequent_items(baskets: DataFrame, m: int) -> DataFrame:
    """``(item, freq, number)`` of the items in at least ``m`` baskets."""
    return (baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
            .where(F.col("freq") >= m).withColumn("number", F.monotonically_increasing_id()))


def _numbered_baskets(baskets: DataFrame, items: DataFrame) -> DataFrame:
    """``tail``: the sorted numbers of each basket's frequent items, for baskets with two or more."""
    numbers = maybe_broadcast(items.select("item", "number"), json_bytes(items))
    return (baskets.select("transaction_id", F.explode("items").alias("item")).join(numbers, "item")
            .groupBy("transaction_id").agg(F.array_sort(F.collect_list("number")).alias("tail"))
            .where(F.size("tail") > 1).select("tail"))


def _grow(rows: DataFrame) -> DataFrame:
    """Extend each row's frequent set by every item of its tail; the new tail holds the items after that one."""
    return (rows.select("itemset", "tail", F.posexplode("tail").alias("pos", "next")).where("pos + 1 < size(tail)")
            .select(F.concat("itemset", F.array("next")).alias("itemset"), F.expr("slice(tail, pos + 2, size(tail))").alias("tail")))


def _count(rows: DataFrame, m: int) -> DataFrame:
    """``(itemset, next, freq)``: the sets one item longer than those of the rows that are in at least ``m`` baskets."""
    return (rows.select("itemset", F.explode("tail").alias("next")).groupBy("itemset", "next")
            .agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= m))


def _keep_frequent(rows: DataFrame, sets: DataFrame, n_bytes: int) -> DataFrame:
    """Cut tails down to items that made a frequent set, because no other item can be in a longer one."""
    grown = sets.groupBy("itemset").agg(F.collect_list("next").alias("nexts"))
    return rows.join(maybe_broadcast(grown, n_bytes), "itemset").select("itemset", F.array_intersect("tail", "nexts").alias("tail"))


def _mine(baskets: DataFrame, m: int, n_baskets: int, max_len: int | None,
          keep: Callable[[str, Callable[[], DataFrame]], DataFrame]) -> DataFrame:
    """All itemsets in at least ``m`` baskets, at most ``max_len`` items long.

    ``keep(name, make)`` stores the table that ``make`` returns, or finds it stored already.
    """
    items = keep("level-1", lambda: _frequent_items(baskets, m))
    single = items.select(F.array("item").alias("items"), "freq")
    levels, used = [], []
    if max_len is None or max_len > 1:
        numbered = keep("baskets", lambda: _numbered_baskets(baskets, items))
        # Every row stands for a frequent set in a basket; its tail holds the basket's later items that the set can grow by.
        rows = _grow(numbered.withColumn("itemset", F.array().cast("array<bigint>")))
        length, n_sets = 2, 2
        # A frequent set has as many frequent subsets one item shorter as it has items.
        while n_sets >= length and (max_len is None or length <= max_len):
            found = keep(f"level-{length}", lambda: _count(rows, m))
            for older in used[:-1]:
                older.unpersist()
            n_sets, n_bytes = measure(found)
            levels.append(found)
            # The next level starts from these rows; a lost part is made anew from the stored baskets.
            rows = _grow(_keep_frequent(rows, found, n_bytes)).persist(StorageLevel.MEMORY_AND_DISK)
            used.append(rows)
            length += 1
        for older in used:
            older.unpersist()
    if not levels:
        return _finish(single, n_baskets)
    sets = levels[0]
    for found in levels[1:]:
        sets = sets.union(found)
    labelled = (sets.select(F.concat("itemset", F.array("next")).alias("itemset"), "freq")
                .select("itemset", "freq", F.explode("itemset").alias("number"))
                .join(items.select("number", "item"), "number").groupBy("itemset", "freq")
                .agg(F.array_sort(F.collect_list("item")).alias("items")))
    return _finish(single.union(labelled.select("items", "freq")), n_baskets)


def apriori(incidence: DataFrame, min_support: float = 0.05, max_len: int | None = None) -> DataFrame:
    """All frequent itemsets of a ``(transaction_id, item)`` table, level by level.

    ``max_len`` optionally bounds the itemset length (the default has no bound).
    The numbered baskets and the frequent sets of each level are checkpointed.
    """
    spark = incidence.sparkSession
    shared_dir(spark)
    baskets = basket_sets(incidence).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = baskets.count()
        if n == 0:
            return _empty(spark)
        found = _mine(baskets, min_count(min_support, n), n, max_len, lambda name, make: make().checkpoint())
        return found.checkpoint()
    finally:
        baskets.unpersist()


def fpgrowth(incidence: DataFrame, min_support: float = 0.05, n_baskets: int | None = None,
             num_partitions: int | None = None) -> DataFrame:
    """All frequent itemsets using Spark ML's parallel FP-Growth.

    The inclusive threshold is passed as ``(m - 0.5) / N`` so Spark's
    ``ceil(minSupport * N)`` lands exactly on ``m``.
    """
    from pyspark.ml.fpm import FPGrowth

    spark = incidence.sparkSession
    shared_dir(spark)
    baskets = basket_sets(incidence).persist(StorageLevel.MEMORY_AND_DISK)
    n = baskets.count() if n_baskets is None else n_baskets
    if n == 0:
        baskets.unpersist()
        return _empty(spark)
    m = min_count(min_support, n)
    est = FPGrowth(itemsCol="items", minSupport=(m - 0.5) / n, minConfidence=1.0)
    if num_partitions:
        est = est.setNumPartitions(num_partitions)
    model = est.fit(baskets)
    found = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq"))
    stored = _finish(found, n).checkpoint(eager=True)
    baskets.unpersist()
    return stored


def frequent_itemsets(incidence: DataFrame, min_support: float = 0.05, method: str = "apriori",
                      max_len: int | None = None) -> DataFrame:
    """Frequent itemsets with the chosen miner (``apriori`` or ``fpgrowth``)."""
    if method == "apriori":
        return apriori(incidence, min_support, max_len=max_len)
    if method == "fpgrowth":
        if max_len is not None:
            return fpgrowth(incidence, min_support).where(F.col("itemset_length") <= max_len)
        return fpgrowth(incidence, min_support)
    raise ValueError(f"unknown mining method: {method}")


# ---------------------------------------------------------------------------
# Resumable level-wise mining


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file in one step: write a hidden temporary, then rename it."""
    fs, hpath, jvm = hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{hpath.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(hpath) or not fs.rename(tmp, hpath):
        raise RuntimeError(f"{path} was written by another run")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def levelwise_frequent_itemsets(incidence: DataFrame, min_support: float, state_dir: str,
                                max_len: int | None = None,
                                stop_after_level: int | None = None) -> DataFrame:
    """Apriori that keeps each finished level durably in ``state_dir`` and resumes.

    Each table of the run goes to a folder of its own; a marker such as
    ``level-2.done`` that names the folder is put in place once it is whole. A
    rerun with the same ``state_dir`` reads marked tables and computes the others.
    ``stop_after_level`` ends the run early, as a stop would, leaving the state
    ready to resume.

    The run's parameters and a fingerprint of its baskets (whatever their row
    order and repeats) are stored with the state and checked on resume.
    """
    baskets = basket_sets(incidence).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _resume(baskets, min_support, state_dir.rstrip("/"), max_len, stop_after_level)
    finally:
        baskets.unpersist()


def _resume(baskets: DataFrame, min_support: float, base: str, max_len: int | None, stop_after_level: int | None) -> DataFrame:
    spark = baskets.sparkSession
    hashes = F.expr("aggregate(items, 0L, (found, item) -> found ^ xxhash64(transaction_id, item))")
    n, *pairs = baskets.agg(F.count("*"), F.coalesce(F.sum(F.size("items")), F.lit(0)), F.bit_xor(hashes)).first()
    wanted = {"min_support": float(min_support), "max_len": max_len, "fingerprint": f"{pairs[0]}-{pairs[1]}"}
    manifest_text = read_text_file(spark, f"{base}/manifest.json")
    if manifest_text:
        manifest = json.loads(manifest_text)
        for key, value in wanted.items():
            if manifest.get(key) != value:
                raise ValueError(f"{base} holds a run with another {key}")
    else:
        write_text_file(spark, f"{base}/manifest.json", json.dumps(wanted | {"n_baskets": n}))
    if n == 0:
        return _empty(spark)

    def keep(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        folder = read_text_file(spark, f"{base}/{name}.done")
        if folder is None:
            folder = f"{name}-{uuid.uuid4().hex[:12]}"
            make().write.parquet(f"{base}/{folder}")
            write_text_file(spark, f"{base}/{name}.done", folder)
        return spark.read.parquet(f"{base}/{folder}")

    lengths = [length for length in (max_len, stop_after_level) if length is not None]
    return _mine(baskets, min_count(min_support, n), n, min(lengths, default=None), keep)


# ---------------------------------------------------------------------------
# Views over a frequent itemset table


def itemset_table(itemsets: DataFrame) -> DataFrame:
    """Label, support and length of each itemset, by support descending."""
    from copurchase.functions.sets import set_label
    return (itemsets.select("items", set_label("items").alias("itemsets"), "support",
                            F.col("itemset_length").cast("int").alias("itemset_length"))
            .orderBy(F.desc("support"), "items"))


def itemset_summary(itemsets: DataFrame) -> DataFrame:
    """Number of itemsets and the largest length (null when there are none)."""
    return itemsets.agg(F.count(F.lit(1)).alias("n_itemsets"),
                        F.max("itemset_length").cast("int").alias("max_length"))


def support_distribution(itemsets: DataFrame) -> DataFrame:
    """Least, quartiles (exact, linear interpolation), median and greatest support per length."""
    q = F.percentile("support", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (itemsets.groupBy("itemset_length")
            .agg(F.min("support").alias("min_support_value"), q.alias("q"),
                 F.max("support").alias("max_support_value"))
            .select(F.col("itemset_length").cast("int").alias("itemset_length"), "min_support_value",
                    F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
                    "max_support_value"))


def top_itemsets(itemsets: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` itemsets with the highest support, ties by items, ranked from 1."""
    from pyspark.sql import Window
    top = itemsets.orderBy(F.desc("freq"), F.asc("items")).limit(n)
    w = Window.orderBy(F.desc("freq"), F.asc("items"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "items", "freq", "support")


def itemsets_by_size(itemsets: DataFrame) -> DataFrame:
    """Number of itemsets of each length, ascending."""
    return (itemsets.groupBy(F.col("itemset_length").cast("int").alias("itemset_length"))
            .agg(F.count(F.lit(1)).alias("n_itemsets")).orderBy("itemset_length"))


def supports_by_length(itemsets: DataFrame) -> DataFrame:
    """All support values of each itemset length, ascending, one entry per itemset."""
    return (itemsets.groupBy(F.col("itemset_length").cast("int").alias("itemset_length"))
            .agg(F.count(F.lit(1)).alias("n_itemsets"), F.array_sort(F.collect_list("support")).alias("supports")))
