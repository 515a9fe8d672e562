"""Removes long byte strings that occur more than once, found by prefix doubling."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copurchase.llm.blocks import text_blocks, text_bytes
from copurchase.session import new_run_dir

THRESHOLD = 400
#: Text bytes that a task ranks at a time (a longer text stands alone).
BLOCK_BYTES = 1 << 20
#: Share of stretches searched for contents with very many copies, and the most that are told apart.
SEARCHED, FREQUENT = 0.01, 1000

_random = np.random.default_rng(40_009)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_LEFT, _RIGHT = (np.uint64(int(x) | 1) for x in _random.integers(1, 1 << 63, 2, np.uint64))
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)


def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One rank for each pair of ranks."""
    ranks = left * _LEFT
    ranks ^= ranks >> np.uint64(31)
    ranks += right
    ranks *= _RIGHT
    ranks ^= ranks >> np.uint64(32)
    return ranks


def double(ranks: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Ranks of the ``wanted`` bytes from each position, from ranks of ``length`` bytes.

    A rank is paired with the one that begins where its own string ends; the
    last offset is shortened so that both together span the wanted length.
    """
    while length < wanted:
        offset = min(length, wanted - length)
        ranks = pair(ranks[:max(len(ranks) - offset, 0)], ranks[offset:])
        length += offset
    return ranks


def smallest_from(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values that begin at each position."""
    rows = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max, np.uint64)
    rows.ravel()[:len(values)] = values
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    count = len(values) - width + 1
    return np.minimum(ahead[:count], behind[width - 1:width - 1 + count])


class Strings:
    """All strings of ``threshold`` bytes in some texts: where each begins, and the half that leads it."""

    def __init__(self, texts: pa.Array, threshold: int):
        data, self.bounds = text_bytes(texts)
        self.threshold, self.half = threshold, (threshold + 1) // 2
        self.halves = double(_BYTE[data], 1, self.half)
        self.ranks = double(self.halves, self.half, threshold)
        ends = np.repeat(self.bounds[1:], np.diff(self.bounds))[:len(self.ranks)]
        self.starts = np.flatnonzero(np.arange(len(self.ranks)) + threshold <= ends)
        self.leading = np.zeros(0, np.int64)
        if len(self.starts):
            # The upper bits choose the half; the lower ones tell where it begins and prefer the first of equals.
            marked = self.halves & _HIGH | np.arange(len(self.halves), dtype=np.uint64)
            self.leading = (smallest_from(marked, threshold - self.half + 1) & _LOW).astype(np.int64)

    def stretches(self, starts: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut starts where ``shared`` changes: index of each first one, number, and a rank of all bytes covered."""
        cuts = np.flatnonzero((np.diff(shared, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        number = np.diff(cuts, append=len(starts))
        content = pair(pair(self.ranks[starts[cuts]], self.ranks[starts[cuts] + number - 1]), number.astype(np.uint64))
        return cuts, number, content.view(np.int64)


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts with a key that only equal rows share."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.xxhash64(F.col(id_col)).alias("id_key"), F.xxhash64(text).alias("text_key"),
                       F.col(id_col).alias("doc_id"), text.alias("text"))


def _contents(stretches: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Contents that occur more than once, and one stretch of each content that shares its rank with another."""
    found = stretches.groupBy("content").agg(F.count("*").alias("copies"), F.min("rank").alias("rank"),
                                             F.min(F.struct(*columns)).alias("one"))
    shared = found.groupBy("rank").count().where("count > 1").select("rank")
    return found.where("copies > 1").select("content"), found.join(shared, "rank", "left_semi")


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query as soon as it ends: the results are written, so nothing reads them again."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _frequent_contents(stretches: DataFrame) -> list[int]:
    """Contents with very many copies. A sample finds them, and none that occurs only once."""
    counts = stretches.select("content").sample(SEARCHED, seed=1).groupBy("content").count().where("count > 1")
    return [r["content"] for r in counts.orderBy(F.desc("count"), "content").limit(FREQUENT).collect()]


def repeated_starts(texts: DataFrame, threshold: int) -> DataFrame:
    """Where strings of ``threshold`` bytes begin that also begin elsewhere: keys, ``start`` (from 0) and ``number`` of starts in a row.

    Ranks double in three rounds, and Spark sorts what each leaves. Tasks first
    double the ranks of all positions of their texts to half the threshold. Each
    string is led by the smallest rank inside it, and neighbouring strings mostly
    share that half, so one row stands for such a stretch. A half that occurs
    once ends there: no string led by it can repeat. Stretches equal in all their
    bytes repeat whole. Where the bytes around a shared half differ, one stretch
    of each content goes on in short parts, ranked by nearly the whole threshold,
    under the same rules; what is still open is compared start by start. Ranks
    are 64-bit hashes, since repeats need equal ranks but no order.
    """
    spark = texts.sparkSession
    folder = new_run_dir(spark, "repeats")
    keys = ["id_key", "text_key"]
    step = max(1, threshold // 25)

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            strings = Strings(block.column("text"), threshold)
            leading = strings.leading[strings.starts]
            cuts, number, content = strings.stretches(strings.starts, leading)
            first = strings.starts[cuts]
            text = np.searchsorted(strings.bounds, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(block.column(k).take(pa.array(text)) for k in keys), pa.array(first - strings.bounds[text], pa.int32()),
                 pa.array(number, pa.int32()), pa.array(strings.halves[leading[cuts]].view(np.int64)), pa.array(content)],
                [*keys, "start", "number", "rank", "content"])

    (texts.select(*keys, "text").mapInArrow(halves, "id_key long, text_key long, start int, number int, rank long, content long")
     .write.parquet(f"{folder}/stretches"))
    stretches = spark.read.parquet(f"{folder}/stretches")
    copied, differing = _contents(stretches, *keys, "start", "number")
    differing = differing.groupBy("one.id_key", "one.text_key").agg(
        F.collect_list(F.struct("one.start", "one.number", (F.col("copies") == 1).alias("open"))).alias("parts"))

    def nearly_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            strings = Strings(block.column("text"), threshold)
            # Every string of a part holds these bytes.
            cores = double(strings.halves, strings.half, threshold - step + 1)
            parts = block.column("parts")
            fields = parts.flatten()
            number = fields.field("number").to_numpy()
            text = np.repeat(np.arange(block.num_rows), parts.value_lengths().to_numpy())
            part = np.repeat(np.arange(len(number)), number)
            starts = (strings.bounds[text] + fields.field("start").to_numpy() - np.cumsum(number) + number)[part] + np.arange(len(part))
            back = (strings.leading[starts] - starts) // step
            cuts, number, content = strings.stretches(starts, back + part * threshold)
            text, first = text[part[cuts]], starts[cuts]
            core = strings.leading[first] - back[cuts] * step
            ranks = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(starts)), pa.int32()), pa.array(strings.ranks[starts].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(block.column(k).take(pa.array(text)) for k in keys), pa.array(first - strings.bounds[text], pa.int32()),
                 pa.array(number, pa.int32()), pa.array(cores[core].view(np.int64)), pa.array(content),
                 fields.field("open").take(pa.array(part[cuts])), ranks],
                [*keys, "start", "number", "rank", "content", "open", "ranks"])

    (texts.select(*keys, "text").join(differing, keys)
     .mapInArrow(nearly_whole, "id_key long, text_key long, start int, number int, rank long, content long, open boolean, ranks array<long>")
     .write.parquet(f"{folder}/parts"))
    parts = spark.read.parquet(f"{folder}/parts")
    copied_parts, open_parts = _contents(parts, *keys, "start", "open", "ranks")
    (open_parts.select("one.*", "copies").select(*keys, "start", (F.col("open") & (F.col("copies") == 1)).alias("open"), F.posexplode("ranks").alias("at", "rank"))
     .select(*keys, (F.col("start") + F.col("at")).alias("start"), "open", "rank").write.parquet(f"{folder}/starts"))
    starts = spark.read.parquet(f"{folder}/starts")
    # Only one stretch of each content came this far, and none holds a string twice.
    again = starts.groupBy("rank").count().where("count > 1").select("rank")
    columns = [*keys, "start", "number"]
    # These are known to repeat; in a join, each would bring all its copies into one task.
    frequent = F.col("content").isin(_frequent_contents(stretches))
    return (stretches.where(frequent).select(*columns)
            .union(stretches.where(~frequent).join(copied, "content", "left_semi").select(*columns))
            .union(parts.where("open").join(copied_parts, "content", "left_semi").select(*columns))
            .union(starts.where("open").join(again, "rank", "left_semi").select(*keys, "start", F.lit(1).alias("number"))))


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            threshold: int = THRESHOLD) -> DataFrame:
    """Cut every byte that a string of ``threshold`` bytes covers which also starts anywhere else.

    Strings lie within one document; both may lie in the same one and overlap.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (maximal removed
    runs as ``start`` and ``length``) and ``kept`` (the other bytes, which may
    part a character). A null text counts as empty. Rows with null or repeated
    ids are documents of their own; an empty table gives no rows; other columns
    are ignored. The threshold is two bytes or more; a document must fit in
    memory about 60 times over.
    """
    texts = _keyed(docs, id_col, text_col)
    keys = ["id_key", "text_key"]
    with _shuffles_removed(docs.sparkSession):
        repeated = repeated_starts(texts, threshold)
    found = repeated.groupBy(*keys).agg(F.collect_list(F.struct("start", "number")).alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=BLOCK_BYTES):
            data, bounds = text_bytes(block.column("text"))
            starts = block.column("starts")
            row = np.repeat(np.arange(block.num_rows), pc.fill_null(starts.value_lengths(), 0).to_numpy())
            begin = bounds[row] + starts.flatten().field("start").to_numpy()
            end = begin + starts.flatten().field("number").to_numpy() + threshold - 1
            size = len(data) + 1
            gone = np.cumsum(np.bincount(begin, minlength=size) - np.bincount(end, minlength=size))[:-1] > 0
            text = np.repeat(np.arange(block.num_rows), np.diff(bounds))
            new = np.diff(text, prepend=-1) != 0
            first = np.flatnonzero(gone & (new | ~np.concatenate([[False], gone[:-1]])))
            last = np.flatnonzero(gone & np.concatenate([new[1:] | ~gone[1:], [True]])[:len(gone)])
            spans = pa.StructArray.from_arrays([pa.array(first - bounds[text[first]], pa.int32()), pa.array(last + 1 - first, pa.int32())],
                                               ["start", "length"])
            each = np.searchsorted(first, bounds)
            kept = np.concatenate([[0], np.cumsum(~gone)])[bounds]
            left = pa.Array.from_buffers(pa.large_binary(), block.num_rows, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(bounds)), pa.array(np.diff(bounds) - np.diff(kept)),
                 pa.ListArray.from_arrays(pa.array(each, pa.int32()), spans), left.cast(pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    return texts.join(found, keys, "left").select("doc_id", "text", "starts").mapInArrow(
        cut, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, n_removed long, "
             "spans array<struct<start:int,length:int>>, kept binary")
