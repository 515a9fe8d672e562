"""A table kept as one folder per micro-batch, for exactly-once ``foreachBatch`` sinks.

Each micro-batch writes its rows to ``<base>/batch=<id>`` with overwrite, so a
batch that Spark replays after a failure replaces its own earlier attempt
instead of adding to it. Readers see the union of finished batches, those whose
folder has the marker that Spark writes last (with the ``batch`` column from the
folder names), and merge them as the table needs.

A log that is given a way to merge rows stays short: every tenth batch also
stores the merged rows of the last ten in ``<base>/merged``, every hundredth those
of the last hundred, and so on. Readers take the largest finished folders, so they
open few, and each row is written again once for each power of ten. Folders that
a larger one covers are not read any more; they stay until an operator removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from copurchase.operators.mining import hadoop_fs

#: Batches, or merged folders of one size, that are merged into the next larger one.
MERGED = 10


def write_batch(df: DataFrame, base: str, batch_id: int, merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write one micro-batch's rows (idempotent for a given batch id).

    ``merge`` turns the rows of several batches, which have a ``batch`` column,
    into fewer rows with the columns of ``df`` that mean the same.
    """
    base = base.rstrip("/")
    df.write.mode("overwrite").parquet(f"{base}/batch={int(batch_id)}")
    span = MERGED
    while merge and (batch_id + 1) % span == 0:
        folders = _finished(df.sparkSession, base, batch_id + 1 - span, span)
        merged = merge(_read(df.sparkSession, base, folders)).select(df.columns)
        merged.write.mode("overwrite").parquet(f"{base}/merged/span={span}/batch={int(batch_id)}")
        span *= MERGED


def _finished(spark: SparkSession, base: str, since: int = 0, below: int | None = None) -> list[tuple[int, int]]:
    """The fewest finished folders that cover all batches from ``since`` on, as (last batch, span)."""
    fs, single, jvm = hadoop_fs(spark, f"{base}/batch=*/_SUCCESS")
    merged = jvm.org.apache.hadoop.fs.Path(f"{base}/merged/span=*/batch=*/_SUCCESS")
    folders = [found.getPath().getParent() for markers in (single, merged) for found in fs.globStatus(markers) or []]
    value = lambda path: int(path.getName().split("=")[1])
    pieces = [(value(f), value(f.getParent()) if f.getParent().getName().startswith("span=") else 1) for f in folders]
    cover, done = [], since - 1
    for last, span in sorted(pieces, key=lambda piece: (piece[0] - piece[1], -piece[1])):
        if last - span >= done and (below is None or span < below):
            cover.append((last, span))
            done = last
    return cover


def _read(spark: SparkSession, base: str, folders: list[tuple[int, int]], schema: str | None = None) -> DataFrame:
    """The rows of some folders, with a ``batch`` column: for merged rows, the last of their batches."""
    reader = lambda root: (spark.read.schema(schema) if schema else spark.read).option("basePath", root)
    single = [f"{base}/batch={last}" for last, span in folders if span == 1]
    merged = [f"{base}/merged/span={span}/batch={last}" for last, span in folders if span > 1]
    tables = [reader(root).parquet(*paths).drop("span") for root, paths in ((base, single), (f"{base}/merged", merged)) if paths]
    return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])


def read_batches(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """All finished batches, with a ``batch`` column."""
    base, full = base.rstrip("/"), f"{schema}, batch bigint"
    folders = _finished(spark, base)
    return _read(spark, base, folders, full) if folders else spark.createDataFrame([], full)


def run_available(writer) -> None:
    """Start a stream writer on everything available now and wait until it has finished."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
