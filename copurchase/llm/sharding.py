"""Splits documents into shards of near-equal size without parting equal texts."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.session import shared_dir

#: Hex digits of the text key that the first summary groups by, and that each further one adds.
FIRST_DIGITS, MORE_DIGITS = 3, 2
#: Parts in which the rows of a shard are numbered.
SLOT_PARTS = 4096


class Slices:
    """Sizes of consecutive key ranges; a range of one key is atomic, others may still be cut inside."""

    def __init__(self, rows: list[tuple[str, int, bool]]):
        self.rows = sorted(rows)
        self.ends = list(accumulate(size for _, size, _ in self.rows))

    def cuts(self, capacity: int, shards: int, inside: bool) -> list[int] | None:
        """Greedy shard ends (as total size), or None if ``capacity`` is too small.

        With ``inside``, ranges that are not atomic may be cut anywhere: no real partition can do better.
        """
        ends, at = [], 0
        for _ in range(shards):
            k = bisect_right(self.ends, at + capacity)
            reached = at + capacity if inside and k < len(self.ends) and not self.rows[k][2] else self.ends[k - 1] if k else 0
            at = max(at, reached)
            ends.append(at)
            if k == len(self.ends):
                return ends + [at] * (shards - len(ends))
        return None

    def least_capacity(self, shards: int, inside: bool) -> int:
        low, high = 0, self.ends[-1]
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, inside):
                high = middle
            else:
                low = middle + 1
        return low


def shard_limits(groups: DataFrame, shards: int) -> list[str]:
    """Cut keys in order into ``shards`` ranges whose largest total size is the smallest possible.

    ``groups`` has ``key`` (hex digits) and ``size``. A binary search tries
    capacities, each checked greedily, on sizes summed by leading digits: some
    thousand rows at any scale. Ranges in which a cut may fall are then summed by
    more digits, until no cut can fall inside a range of several keys. Returns
    the first key of each shard but the first.
    """
    def summed(rows: DataFrame, digits: int) -> list[tuple[str, int, bool]]:
        return [(r["low"], r["size"], r["low"] == r["high"]) for r in rows.groupBy(F.substring("key", 1, digits).alias("part")).agg(
            F.min("key").alias("low"), F.max("key").alias("high"), F.sum("size").alias("size")).collect()]

    digits = FIRST_DIGITS
    rows = summed(groups, digits)
    while rows:
        slices = Slices(rows)
        least, real = slices.least_capacity(shards, True), slices.least_capacity(shards, False)
        # Where the cuts may lie for any capacity between the two.
        low, high = [0] * shards, slices.cuts(real, shards, True)
        at = 0
        for k in range(shards):
            j = bisect_right(slices.ends, at + least)
            at = slices.ends[j - 1] if j else 0
            low[k] = at
        open_parts = [row[0][:digits] for row, end in zip(slices.rows, slices.ends) if not row[2]
                      and any(a < end and end - row[1] < b for a, b in zip(low, high))]
        if not open_parts:
            ends = slices.cuts(real, shards, False)
            firsts = [*(row[0] for row in slices.rows), "g"]  # above all hex digits
            return [firsts[bisect_right(slices.ends, end)] for end in ends[:-1]]
        finer = groups.where(F.substring("key", 1, digits).isin(open_parts))
        rows = [row for row in rows if row[2] or row[0][:digits] not in set(open_parts)] + summed(finer, digits + MORE_DIGITS)
        digits += MORE_DIGITS
    return ["g"] * (shards - 1)


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put documents into shards of near-equal bytes, equal texts together.

    A document's size is its UTF-8 bytes plus one. Equal texts form an atomic
    group; groups stand in the order of their text's MD5, and each shard takes a
    range of them, such that the largest shard is as small as it can be. So a
    document's shard follows from its text and the limits alone, without a join.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``
    (0, 1, ... within the shard). A null text counts as an empty one. Rows with
    null or repeated ids get slots of their own; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    facts = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("key")).checkpoint()
    limits = shard_limits(facts.groupBy("key").agg(F.sum("size").alias("size")), shards)
    shard = sum((F.when(F.col("key") >= limit, 1).otherwise(0) for limit in limits), F.lit(0))
    part = F.pmod(F.xxhash64("doc_id", F.monotonically_increasing_id()), F.lit(SLOT_PARTS)).cast("int")
    placed = facts.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), part.alias("part")).checkpoint()
    counts = placed.groupBy("shard", "part").count()
    # At most shards x SLOT_PARTS rows, whatever the number of documents.
    before = counts.selectExpr("shard", "part", "sum(count) OVER (PARTITION BY shard ORDER BY part) - count AS before")
    numbered = placed.selectExpr("*", "row_number() OVER (PARTITION BY shard, part ORDER BY doc_id, text_crc32) - 1 AS inside")
    return (numbered.join(F.broadcast(before), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("inside")).alias("slot")))
