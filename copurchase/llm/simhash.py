"""Near-duplicate groups by SimHash fingerprints, searched in a Gray-ordered index."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.llm.blocks import text_blocks
from copurchase.llm.components import connected_components
from copurchase.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Entries below one node of the index.
FANOUT = 8
#: Fingerprints with the same shared bits that one task compares; those of larger groups are grouped anew by more bits.
GROUP_LIMIT = 20_000
#: How many more blocks of bits than may differ each step makes. With eight blocks for 2 bits, the last
#: step's groups share 48 bits, so that none can have more than 65,536 fingerprints.
STEPS = (1, 3, 6)
#: Fingerprints that one task holds, about.
PART_ROWS = 500_000
LAST_ID = np.iinfo(np.int64).max


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's word shingles; 0 for a text without words."""
    words = text.lower().split()
    if len(words) > shingle_words:
        shingles = [b" ".join(s) for s in zip(*(words[k:] for k in range(shingle_words)))]
    else:
        shingles = [b" ".join(words)] if words else []
    counts = np.zeros(64, np.int64)
    for at in range(0, len(shingles), 1 << 16):
        hashes = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles[at:at + (1 << 16)]])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(shingles)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` (a null one as the largest number) and the 64-bit ``print`` of each whole text."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block.column("text").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array([fingerprint(t or b"", shingle_words) for t in texts], pa.int64())], ["doc_id", "print"])

    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST_ID)).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(prints, "doc_id bigint, print bigint")


class GrayIndex:
    """Fingerprints sorted by Gray rank, below nodes that hold the bits their entries share.

    Neighbours in Gray order differ in few bits, so nodes share many. A node
    keeps only the shared bits that its parent has not; a search adds up the
    differences on the way down and leaves a whole node once they exceed the limit.
    Neighbours have to be equal in the bits of ``exact``, which lead the order.
    """

    def __init__(self, values: np.ndarray, exact: np.uint64 = np.uint64(0)):
        self.exact = exact
        rank = values & ~exact
        for shift in (1, 2, 4, 8, 16, 32):  # the position at which the reflected code reaches a value
            rank ^= rank >> np.uint64(shift)
        self.order = np.lexsort((rank, values & exact))
        ones = zeros = values[self.order]
        zeros = ~zeros
        levels = [(ones, zeros)]
        while len(ones) > FANOUT:
            starts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
            levels.append((ones, zeros))
        self.levels = []
        above = None
        for ones, zeros in reversed(levels):
            shared = ones | zeros
            own = shared if above is None else shared & ~np.repeat(above, FANOUT)[:len(shared)]
            self.levels.append((ones, own))
            above = shared

    def search(self, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, entry) at most ``max_bits`` apart."""
        top = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(values)), top), np.tile(np.arange(top), len(values))
        apart = np.zeros(len(query), np.uint8)
        for depth, (ones, own) in enumerate(self.levels):
            if depth:
                count = np.minimum(FANOUT, len(ones) - node * FANOUT)
                query, apart = np.repeat(query, count), np.repeat(apart, count)
                inside = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
                node = np.repeat(node * FANOUT, count) + inside
            differ = (values[query] ^ ones[node]) & own[node]
            apart = apart + np.bitwise_count(differ)
            keep = (apart <= max_bits) & (differ & self.exact == 0)
            query, node, apart = query[keep], node[keep], apart[keep]
        return query, self.order[node]


def spanning_links(values: np.ndarray, max_bits: int, exact: np.uint64) -> list[tuple[int, int]]:
    """Links that connect all entries which a chain of near pairs connects; at most one for each entry."""
    index, links = GrayIndex(values, exact), []
    parent = np.arange(len(values))
    start, size = 0, 64
    while start < len(values):
        query, entry = index.search(values[start:start + size], max_bits)
        roots = np.stack([parent[query + start], parent[entry]])
        roots = np.unique(roots[:, roots[0] != roots[1]], axis=1)
        for a, b in roots.T.tolist():
            while parent[a] != a:
                a = parent[a]
            while parent[b] != b:
                b = parent[b]
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((a, b))
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up
        start += size
        size = int(np.clip(4_000_000 // (len(query) // size * FANOUT + 64), 64, 8192))
    return links


def shared_bits(blocks: int, max_bits: int) -> list[int]:
    """All ways to leave out ``max_bits`` of ``blocks`` blocks of bits, as signed masks; near fingerprints agree in one of them."""
    parts = [(1 << end) - (1 << start) for start, end in pairwise(64 * k // blocks for k in range(blocks + 1))]
    masks = [(1 << 64) - 1 - sum(out) for out in combinations(parts, max_bits)]
    return [mask - (mask >> 63 << 64) for mask in masks]


def near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` between the ``id`` of distinct ``print`` values that connect all near ones.

    Fingerprints meet in a task if they agree in all blocks of bits but
    ``max_bits``, and are searched there in a Gray-ordered index. Where more than
    ``GROUP_LIMIT`` agree, these are cut into more blocks, of which they have to share more.
    """
    spark = distinct.sparkSession

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = list(batches)
        if not tables:
            return
        masks, ids, values = (np.concatenate([t.column(c).to_numpy() for t in tables]) for c in ("mask", "id", "print"))
        for mask in np.unique(masks):
            own = ids[masks == mask]
            if links := spanning_links(values[masks == mask].view(np.uint64), max_bits, mask.view(np.uint64)):
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(own[b])], ["a", "b"])

    links, rows = spark.createDataFrame([], "a bigint, b bigint"), distinct
    for step in STEPS:
        masks = shared_bits(max_bits + step, max_bits)
        placed = (rows.select("id", "print", F.explode(F.array(*map(F.lit, masks)).cast("array<bigint>")).alias("mask"))
                  .withColumn("shared", F.col("print").bitwiseAND(F.col("mask"))))
        large = None
        if step != STEPS[-1]:
            large = (placed.groupBy("mask", "shared").count().where(F.col("count") > GROUP_LIMIT)
                     .select("mask", "shared").checkpoint())
            large = None if large.isEmpty() else large
        usual = placed if large is None else placed.join(large, ["mask", "shared"], "left_anti")
        parts = max(spark.sparkContext.defaultParallelism, rows.count() * len(masks) // PART_ROWS + 1)
        links = links.union(usual.repartition(parts, "mask", "shared").select("mask", "id", "print")
                            .mapInArrow(search, "a bigint, b bigint"))
        if large is None:
            break
        rows = placed.join(large, ["mask", "shared"], "left_semi").select("id", "print").distinct().checkpoint()
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints a chain of steps of at most ``max_bits`` differing bits connects.

    Copies count once: each distinct fingerprint stands for its smallest id.

    Returns ``doc_id``, ``print`` (64 bits as a signed number) and
    ``component_id``, the smallest id in the group. Null and wordless texts
    have fingerprint zero and form a group. Null ids count as the largest id;
    repeated rows share a group; an empty table gives no rows.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits has to be 0, 1 or 2")
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("id")).checkpoint()
    groups = connected_components(near_links(distinct, max_bits))
    known = (distinct.join(groups, distinct["id"] == groups["node"], "left")
             .select(F.col("print").alias("known"), F.coalesce("component", "id").alias("component_id")))
    back = lambda c: F.nullif(F.col(c), F.lit(LAST_ID)).alias(c)
    return prints.join(known, prints["print"] == known["known"]).select(back("doc_id"), "print", back("component_id"))
