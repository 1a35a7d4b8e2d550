"""The manifest against a plain recursive tree. All texts are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from coldrank.llm import merkle
from coldrank.session import ship_package

ROWS = "doc_id long, text string, lang string, root string"


def hashed(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """(root, path of each node) by grouping eight neighbours until one is left."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for i, leaves in enumerate(below):
            for leaf in leaves:
                run = runs[i // 8]
                paths[leaf].append((i % 8, run[: i % 8] + run[i % 8 + 1 :]))
        below = [sum(below[i : i + 8], []) for i in range(0, len(below), 8)]
        nodes = [hashed(*run) for run in runs]
    return nodes[0], paths


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_equals_a_recursive_tree(spark, levels):
    rows = [(i, f"text {i} é", "la", None) for i in range(577)] + [(i, "x", "", None) for i in range(9)] + [(7, None, None, None)]
    rows += [(None, "", "é", None), (5, "", "é", None), (5, "", "é", None), (5, None, "é", None)] + [(1, "one", f"lang{i}", None) for i in range(20)]
    want = []
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted(((r[0] is not None, r[0] or 0, hashed(field(r[0]), field(r[1]))) for r in rows if r[2] == lang)) for lang in langs]
    trees = [tree([leaf for *_, leaf in group]) for group in groups]
    root, top = tree([subroot for subroot, _ in trees])
    for group, (subroot, paths), above in zip(groups, trees, top, strict=True):
        want += [(leaf, subroot, root, [(at, "".join(others)) for at, others in path + above]) for (*_, leaf), path in zip(group, paths, strict=True)]
    ship_package(spark)
    table = spark.createDataFrame(rows, ROWS).repartition(3).withColumn("leaf", merkle.leaf([F.col("doc_id"), F.col("text")]))
    found = merkle.manifest(table, F.col("lang"), F.col("doc_id"), levels).withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found) == sorted(want)
    assert {r.folded for r in found} == {root}
    assert merkle.manifest(table.limit(0), F.col("lang"), F.col("doc_id")).count() == 0


def test_positions_are_those_of_the_log():
    for leaves in (1, 2, 8, 9, 64, 65, 100, 512):
        digests = [hashed(str(i)) for i in range(leaves)]
        levels = merkle.height(leaves)
        log = merkle.append_nodes(digests, levels)
        assert log[-1] == tree(digests)[0]
        for place in range(leaves):
            assert log[merkle.position(0, place, leaves)] == digests[place]
            read = [(at, [log[p] for p in others]) for at, others in merkle.siblings(place, leaves, levels)]
            assert read == tree(digests)[1][place]
