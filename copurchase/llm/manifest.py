"""A Merkle manifest: one digest for a whole data set, and for each document a proof that leads to it.

Every group of documents (such as a source) has a tree of its own, whose roots
are the leaves of one more tree. A parent's digest is the SHA-256 of its
children's digests in a row. Trees are grown and folded in blocks of a few
thousand nodes, so a group of any size is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copurchase.session import shared_dir

CHILDREN = 3
#: Levels that one task grows at a time; a block of 7 has up to 2,187 nodes at its foot.
LEVELS = 7

_PATH = T.ArrayType(T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())]))
_KEY = pa.struct([("known", pa.bool_()), ("name", pa.string())])


def digest(*columns: Column) -> Column:
    """SHA-256 of some values, each as its UTF-8 byte count, a colon and its text; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    counted = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*[F.coalesce(c, F.lit("-")) for c in counted]), 256)


class Tree:
    """The lowest levels over some nodes. Every parent keeps its hash state before each of its children."""

    def __init__(self, nodes: list[bytes], levels: int):
        self.floors = []
        for _ in range(levels):
            states, parents = [], []
            for at in range(0, len(nodes), CHILDREN):
                state = hashlib.sha256()
                for node in nodes[at:at + CHILDREN]:
                    states.append(state.copy())
                    state.update(node)
                parents.append(state.hexdigest().encode())
            self.floors.append((nodes, states))
            nodes = parents
        self.top = nodes

    def siblings(self, at: int) -> Iterator[tuple[bytes, bytes]]:
        """The siblings left and right of a node and of each of its ancestors."""
        for nodes, _ in self.floors:
            first = at - at % CHILDREN
            yield b"".join(nodes[first:at]), b"".join(nodes[at + 1:first + CHILDREN])
            at //= CHILDREN

    def fold(self, at: int, node: bytes) -> bytes:
        """The top after a change of one node: states resume at its slot, so left siblings are not hashed again."""
        for nodes, states in self.floors:
            state = states[at].copy()
            state.update(node)
            state.update(b"".join(nodes[at + 1:at - at % CHILDREN + CHILDREN]))
            node, at = state.hexdigest().encode(), at // CHILDREN
        return node


def _needed(width: int, levels: int) -> int:
    """Levels of a block in a floor of ``width`` nodes: none above a single node, ``levels`` at most."""
    return next((k for k in range(levels) if CHILDREN ** k >= width), levels)


def _placed(nodes: DataFrame) -> DataFrame:
    """Add each node's ``place`` in its ``key`` by ``sort``, and how many nodes the key has (``width``).

    A sort by ranges and the counts of each part give the places, so no key is in one task.
    """
    shared_dir(nodes.sparkSession)
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = ["key", "sort", "digest"]
    in_order = (nodes.repartitionByRange(parts, *columns).sortWithinPartitions(*columns)
                .withColumn("row", F.monotonically_increasing_id()).checkpoint().withColumn("part", F.shiftright("row", 33)))
    sizes = in_order.groupBy("key", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    whole = Window.partitionBy("key")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    sizes = sizes.select("key", "part", F.sum("n").over(whole).alias("width"), (before - F.col("first")).alias("shift"))
    return (in_order.join(sizes, ["key", "part"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("row", "part", "shift"))


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """Bring each block's nodes together in order, behind the block's own row if there is one."""
    return (nodes.withColumn("block", F.floor(F.col("place") / CHILDREN ** levels)).repartition("key", "block")
            .sortWithinPartitions("key", "block", F.col("digest").isNotNull(), "place"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one block after another."""
    held: list[dict] = []
    for row in (row for batch in batches for row in batch.to_pylist()):
        if held and (row["key"], row["block"]) != (held[0]["key"], held[0]["block"]):
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def _climb(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Floors of all keys' trees, one for every ``levels`` levels, and each key's root."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The top of every block, as a node of the next floor."""
        for rows in _blocks(batches):
            width = rows[0]["width"]
            top, = Tree([r["digest"].encode() for r in rows], _needed(width, levels)).top
            yield pa.RecordBatch.from_arrays([pa.array([rows[0]["key"]], _KEY), pa.array([rows[0]["block"]]),
                                              pa.array([-(-width // CHILDREN ** levels)]), pa.array([top.decode()])], schema.names)

    schema = nodes.select("key", "place", "width", "digest").schema
    floors, widest = [nodes], nodes.agg(F.max("width")).first()[0] or 0
    while True:
        tops = _in_blocks(floors[-1].select(*schema.names), levels).mapInArrow(grow, schema).checkpoint()
        widest = -(-widest // CHILDREN ** levels)
        if widest <= 1:
            return floors, tops
        floors.append(tops.withColumns({"sort": F.lit(None).cast("int"), "changed": F.lit(None).cast("string")}))


def _prove(floor: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Each node's siblings up to the root (``path``), and the root that its ``changed`` digest leads to (``folded``).

    ``above`` has the path of every block's top, and the root of its group.
    """
    schema = T.StructType([*floor.select("key", "sort", "place", "digest").schema, T.StructField("subroot", T.StringType()),
                           T.StructField("path", _PATH), T.StructField("folded", T.StringType())])

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field(name).type for name in ("key", "sort", "place", "digest", "subroot", "path", "digest")]
        for top, *rows in _blocks(chain([first], batches)):
            tree = Tree([r["digest"].encode() for r in rows], _needed(rows[0]["width"], levels))
            higher = [(hashlib.sha256(step["left"].encode()), step["right"].encode()) for step in top["path"]]
            paths, folded = [], []
            for at, row in enumerate(rows):
                paths.append([{"left": a.decode(), "right": b.decode()} for a, b in tree.siblings(at)] + top["path"])
                node = row["changed"] and tree.fold(at, row["changed"].encode())
                for state, right in higher if node else ():
                    state = state.copy()
                    state.update(node)
                    state.update(right)
                    node = state.hexdigest().encode()
                folded.append(node and node.decode())
            columns = [*([r[name] for r in rows] for name in ("key", "sort", "place", "digest")), [top["subroot"]] * len(rows), paths, folded]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

    tops = above.select("key", (F.col("place") * CHILDREN ** levels).alias("place"), "path", "subroot")
    return _in_blocks(floor.unionByName(tops, allowMissingColumns=True), levels).mapInArrow(prove, schema)


def merkle_manifest(docs: DataFrame, leaf: Column, changed: Column | None = None, id_col: str = "doc_id",
                    group_col: str = "source", levels: int = LEVELS) -> DataFrame:
    """Digest a whole table, group by group, with a proof for each row.

    ``leaf`` is a row's digest (see :func:`digest`). A group's leaves stand in
    the order of their ids; the groups' roots stand in the order of the groups'
    names (bytewise). Nulls come first in both. With ``changed``, another digest
    for some rows, each of these takes its row's place on its own, and the root
    that would result shows whether the row still belongs to the data.

    Returns ``id_col``, ``group_col``, ``leaf``, ``subroot`` (of the group),
    ``root``, ``path`` (the digests left and right of the row's node at each
    level, from the leaf up) and ``folded`` (the root with the changed digest;
    null without one). Rows with equal ids stand in the order of their digests,
    and repeated rows each have a leaf. A single row is its own root. An empty
    table gives no rows. Texts of any length are digested within Spark and never
    leave their task.
    """
    key = F.struct(F.col(group_col).isNotNull().alias("known"), F.coalesce(F.col(group_col).cast("string"), F.lit("")).alias("name"))
    none = F.lit(None).cast("string")
    leaves = _placed(docs.select(key.alias("key"), F.col(id_col).alias("sort"), leaf.alias("digest"),
                                 (none if changed is None else changed).alias("changed")))
    floors, subroots = _climb(leaves, levels)
    everything = F.struct(F.lit(True).alias("known"), F.lit("").alias("name"))
    subroots = subroots.select(everything.alias("key"), F.col("key").alias("sort"), "digest", none.alias("changed"))
    tops, roots = _climb(_placed(subroots), levels)
    root = roots.first()
    paths = roots.select("key", "place", F.array().cast(_PATH).alias("path"), none.alias("subroot"))
    for floor in reversed(tops):
        paths = _prove(floor, paths, levels)
    paths = paths.select(F.col("sort").alias("key"), F.lit(0).cast("bigint").alias("place"), "path", F.col("digest").alias("subroot"))
    for floor in reversed(floors):
        paths = _prove(floor, paths, levels)
    return paths.select(F.col("sort").alias(id_col), F.when(F.col("key.known"), F.col("key.name")).alias(group_col), F.col("digest").alias("leaf"),
                        "subroot", F.lit(root and root["digest"]).cast("string").alias("root"), "path", "folded")
