"""Removes repeated word windows: each passage stays in the first document that has it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copurchase.llm.blocks import text_blocks, text_bytes

WINDOW = 13
#: Windows that a task sorts at a time, and that a part of the hash range holds on average.
BLOCK_WINDOWS = 1_500_000
LAST_ID = np.iinfo(np.int64).max

_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(20_011)
_BYTE = np.where(_BLANK, 0, _random.integers(1, 1 << 63, 256, np.uint64) | np.uint64(1))
#: Odd bases of the polynomial hashes of words (over bytes) and windows (over words), modulo 2**64.
_WORD_BASE, _WINDOW_BASE = (int(x) | 1 for x in _random.integers(1, 1 << 63, 2, np.uint64))


def _mix(h: np.ndarray) -> np.ndarray:
    """Spread differences over all bits."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    return h


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(count, np.uint64)
    powers[1:] = base
    return np.multiply.accumulate(powers)


class Words:
    """Words of some texts, in a row: hashes, byte ranges, and how many each text has."""

    def __init__(self, texts: pa.Array):
        data, bounds = text_bytes(texts)
        keep = ~_BLANK[data]
        begins, ends = keep.copy(), keep.copy()
        begins[1:] &= ~keep[:-1]
        ends[:-1] &= ~keep[1:]
        inner = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
        begins[inner], ends[inner - 1] = keep[inner], keep[inner - 1]  # words end with their text
        self.begins, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.begins, bounds)
        self.hashes = np.zeros(0, np.uint64)
        if len(self.begins):
            at = np.arange(self.begins[0], len(data), dtype=np.int32)
            at -= np.repeat(self.begins, np.diff(self.begins, append=len(data))).astype(np.int32)
            terms = _BYTE[data[self.begins[0]:]]
            terms *= _powers(_WORD_BASE, int(at.max()) + 1)[at]
            self.hashes = _mix(np.add.reduceat(terms, self.begins - self.begins[0]))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and Rabin-Karp hash of every window that lies in one text."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        rolled = self.hashes[:count].copy()
        for k in range(1, size):
            rolled *= np.uint64(_WINDOW_BASE)
            rolled += self.hashes[k:count + k]
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))[:count]
        first = np.flatnonzero(np.arange(count) + size <= last)
        return first, _mix(rolled[first])


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers in few bytes: byte planes of their differences, compressed."""
    planes = np.diff(values.view(np.uint64), prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * count, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(planes.reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def id_part(ids: np.ndarray | Column, parts: int) -> np.ndarray | Column:
    """Spread ids over parts; the same rule for columns and arrays."""
    prime = (1 << 31) - 1
    if isinstance(ids, Column):
        mixed = F.pmod(F.pmod(ids, F.lit(prime)) * F.lit(1_103_515_245), F.lit(prime))
        return F.floor(mixed * F.lit(parts) / F.lit(prime)).cast("int")
    return (ids % prime * 1_103_515_245 % prime * parts / prime).astype(np.int64)


_PACKED = "part int, decided boolean, size int, hashes binary, ids binary"


def _rows(part: np.ndarray, decided: bool, hashes: np.ndarray, ids: np.ndarray) -> Iterator[tuple]:
    """One packed row for each stretch of equal parts."""
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(part)]):
        yield int(part[a]), decided, int(b - a), pack(hashes[a:b]), pack(ids[a:b])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.bool_(), pa.int32(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                      ["part", "decided", "size", "hashes", "ids"])


def _later(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by hash, the first entry of each hash, and whether an entry's id is above its hash's smallest."""
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
    smallest = np.minimum.reduceat(ids, first) if len(first) else ids[:0]
    later = ids > np.repeat(smallest, np.diff(first, append=len(ids)))
    return order, first, later


def remove_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            window: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a window of ``window`` words which also starts in a document with a smaller id.

    Every window's Rabin-Karp hash (64 bits) is counted: tasks reduce their own
    windows to one entry for each hash, with the smallest id, so a passage in a
    third of all documents sends one entry from each task. Parts of the hash
    range then find the smallest id over all; what they decide goes back to the
    documents, where overlapping windows merge into maximal intervals.

    Returns ``doc_id``, ``text`` (what is left, with its white space),
    ``n_words``, ``n_removed``, ``removed`` (maximal intervals as first word
    and count) and the struct ``row`` with all other input columns. Windows are
    judged on the input texts. Words are what stands between ASCII white space.
    A null text has no words and stays null. A null id counts as the largest;
    rows with equal ids never remove words from each other. An empty table
    gives no rows. Ids must be whole numbers; a document must fit in memory
    about 40 times over.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST_ID)).alias("id"), F.col(text_col).alias("text"),
                       F.struct(F.col(id_col), *[docs[f"`{c}`"] for c in docs.columns if c not in (id_col, text_col)]).alias("row"))
    size = docs.select(F.sum(F.length(text_col)).alias("n")).first()["n"] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (6 * BLOCK_WINDOWS) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of some documents: one entry a hash to its part, all later ones decided at once."""
        from pyspark import TaskContext

        hashes, ids, held, turn = [], [], 0, TaskContext.get().partitionId()

        def entries() -> pa.RecordBatch:
            nonlocal turn
            h, i = np.concatenate(hashes), np.concatenate(ids)
            order, _, later = _later(h, i)
            h, i = h[order], i[order]
            gone = np.flatnonzero(later)
            by_id = gone[np.argsort(i[gone], kind="stable")]
            turn += 1
            stay = np.flatnonzero(~later)
            stay = stay[np.diff(h[stay], prepend=~h[stay[:1]]) != 0]
            part = (h[stay] >> np.uint64(32)).astype(np.int64) * parts >> 32
            return _batch([*_rows(part, False, h[stay], i[stay]), *_rows(np.full(len(by_id), turn % parts), True, h[by_id], i[by_id])])

        for block in text_blocks(batches, limit=2 << 20):
            words = Words(block.column("text"))
            first, rolled = words.windows(window)
            if len(first):
                owner = np.repeat(np.arange(block.num_rows), np.diff(words.bounds))[first]
                hashes.append(rolled)
                ids.append(block.column("id").to_numpy()[owner])
                held += len(first)
            if held >= BLOCK_WINDOWS:
                yield entries()
                hashes, ids, held = [], [], 0
        if held:
            yield entries()

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows to remove, packed for the parts of their documents."""
        hashes, ids = [], []

        def gone(h: np.ndarray, i: np.ndarray) -> pa.RecordBatch:
            part = id_part(i, parts)
            order = np.lexsort((i, part))
            return _batch(list(_rows(part[order], True, h[order], i[order])))

        for row in (r for batch in batches for r in batch.to_pylist()):
            h, i = unpack(row["hashes"], row["size"]), unpack(row["ids"], row["size"]).view(np.int64)
            if row["decided"]:
                yield gone(h, i)
            else:
                hashes.append(h)
                ids.append(i)
        if hashes:
            h, i = np.concatenate(hashes), np.concatenate(ids)
            order, _, later = _later(h, i)
            if later.any():
                yield gone(h[order][later], i[order][later])

    interval = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("words", T.IntegerType())])
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("removed", T.ArrayType(interval)), rows.schema["row"]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Removals come first in a part, then its documents."""
        found, known = [], None
        key = lambda h, i: h ^ (i.view(np.uint64) * np.uint64(_WORD_BASE))
        for batch in batches:
            is_doc = batch.column("hashes").is_null().to_numpy(zero_copy_only=False)
            for row in batch.select(["size", "hashes", "ids"]).filter(pa.array(~is_doc)).to_pylist():
                found.append(key(unpack(row["hashes"], row["size"]), unpack(row["ids"], row["size"]).view(np.int64)))
            if not is_doc.any():
                continue
            if known is None:
                known = np.sort(np.concatenate([*found, np.zeros(0, np.uint64)]))
                found = []
            for block in text_blocks(iter([batch.filter(pa.array(is_doc))]), limit=2 << 20):
                yield _cut_block(block, known, key, window, schema)

    counted = rows.select("id", "text").mapInArrow(count, _PACKED)
    decided = counted.repartitionById(parts, F.col("part")).mapInArrow(decide, _PACKED)
    both = (rows.withColumn("part", id_part(F.col("id"), parts))
            .unionByName(decided.drop("decided"), allowMissingColumns=True))
    placed = both.repartitionById(parts, F.col("part")).sortWithinPartitions(F.col("hashes").isNull())
    return placed.mapInArrow(cut, schema).select(F.col(f"row.`{id_col}`").alias("doc_id"), *schema.names)


def _cut_block(block: pa.RecordBatch, known: np.ndarray, key, window: int, schema: T.StructType) -> pa.RecordBatch:
    texts = block.column("text")
    words = Words(texts)
    count = len(words.hashes)
    owner = np.repeat(np.arange(block.num_rows), np.diff(words.bounds))
    mark = np.zeros(count + 1, np.int32)
    if len(known):
        first, rolled = words.windows(window)
        wanted = key(rolled, block.column("id").to_numpy()[owner[first]])
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        first = first[known[at] == wanted]
        mark[first] += 1
        mark[first + window] -= 1
    gone = np.cumsum(mark[:count]) > 0
    # Maximal runs of removed words, each within one text.
    start = gone & ~np.concatenate([[False], gone[:-1]])
    inner = words.bounds[1:-1][words.bounds[1:-1] < count]
    start[inner] |= gone[inner]
    run = np.flatnonzero(start)
    stop = gone & ~np.concatenate([gone[1:], [False]])
    before = inner[inner > 0] - 1
    stop[before] |= gone[before]
    length = np.flatnonzero(stop) + 1 - run
    runs_of = np.bincount(owner[run], minlength=block.num_rows)
    offsets = np.concatenate([[0], np.cumsum(runs_of)])
    _, byte_bounds = text_bytes(texts)
    left = texts.to_pylist() if len(run) else None
    for doc in np.flatnonzero(runs_of):
        source, base, parts, at = left[doc].encode(), byte_bounds[doc], [], 0
        for k in range(offsets[doc], offsets[doc + 1]):
            after = run[k] + length[k]
            parts.append(source[at:words.begins[run[k]] - base])
            at = words.begins[after] - base if after < words.bounds[doc + 1] else len(source)
        left[doc] = b"".join([*parts, source[at:]]).decode()
    removed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(run - words.bounds[owner[run]], pa.int32()), pa.array(length, pa.int32())], ["first", "words"]))
    n_removed = np.bincount(owner, weights=gone, minlength=block.num_rows).astype(np.int64)
    return pa.RecordBatch.from_arrays([texts if left is None else pa.array(left, texts.type), pa.array(np.diff(words.bounds)),
                                       pa.array(n_removed), removed, block.column("row")], schema.names)
