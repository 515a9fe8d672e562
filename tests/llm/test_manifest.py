"""The Merkle manifest against trees grown in one piece."""

import hashlib

import pytest
from pyspark.sql import functions as F

from copurchase.llm.manifest import digest, merkle_manifest

#: Made up for the tests: sources of several sizes, a null source and id, equal rows and odd texts.
ROWS = ([(k, f"text {k}", "many") for k in range(40)] + [(k, "é\n" * k, None) for k in range(4)]
        + [(1, None, "one"), (None, "", "Ä"), (5, "same", "Ä"), (5, "same", "Ä"), (5, "other", "Ä")])


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def grown(nodes):
    """The root over some digests and each one's siblings, level by level."""
    members, paths = [[k] for k in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(at, min(at + 3, len(nodes))) for at in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for member in members[k]:
                    paths[member].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        nodes = [sha(*nodes[run[0]:run[-1] + 1]) for run in runs]
        members = [sum((members[k] for k in run), []) for run in runs]
    return nodes[0], paths


def fold(node, path):
    for left, right in path:
        node = sha(left, node, right)
    return node


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_every_proof_leads_to_the_root(spark, levels):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, source string").withColumn("digest", F.lit("clash"))
    changed = F.when(F.col("doc_id") % 2 == 0, digest(F.col("doc_id"), F.lit("new")))
    got = merkle_manifest(docs, digest(F.col("doc_id"), F.col("text")), changed, levels=levels).collect()
    wanted, tops = [], []
    for source in sorted({r[2] for r in ROWS}, key=lambda s: (s is not None, (s or "").encode())):
        leaves = sorted((i is not None, i or 0, leaf_of(i, text)) for i, text, s in ROWS if s == source)
        subroot, paths = grown([leaf for *_, leaf in leaves])
        tops.append(subroot)
        wanted += [(i if known else None, source, leaf, subroot, path) for (known, i, leaf), path in zip(leaves, paths)]
    root, above = grown(tops)
    wanted = [(i, source, leaf, subroot, root, path + above[tops.index(subroot)]) for i, source, leaf, subroot, path in wanted]
    assert sorted(map(str, [tuple(r)[:5] + ([tuple(s) for s in r.path],) for r in got])) == sorted(map(str, wanted))
    for r in got:
        assert fold(r.leaf, r.path) == root
        assert r.folded == (None if r.doc_id is None or r.doc_id % 2 else fold(leaf_of(r.doc_id, "new"), r.path))


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "a", "s")], "doc_id bigint, text string, source string")
    row, = merkle_manifest(docs, digest(F.col("text"))).collect()
    assert row.leaf == row.subroot == row.root == leaf_of("a") and row.path == []
    assert merkle_manifest(docs.limit(0), digest(F.col("text"))).count() == 0
