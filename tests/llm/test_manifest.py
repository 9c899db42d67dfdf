"""Merkle proofs against trees built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from opinio.llm import manifest


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes, fanout):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_sha("".join(below[i : i + fanout])) for i in range(0, len(below), fanout)])
    return levels


def _siblings(levels, at, fanout):
    found = []
    for level in levels[:-1]:
        first = at // fanout * fanout
        found += level[first:at] + level[at + 1 : first + fanout]
        at //= fanout
    return found


@pytest.mark.parametrize("fanout, block", [(2, 4096), (2, 4), (3, 9), (5, 4096)])
def test_proofs_equal_trees_built_node_by_node(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    sizes = {None: 1, "": 2, "-": 7, "=": 27, "a": 100, "é": 3}
    rows = [(g, i, _sha(f"{g}{i}"), "extra") for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "group string, order long, node string, size string").withColumnRenamed("size", "note")
    found = manifest.merkle_proofs(leaves.repartition(3), fanout).select(
        "*", manifest.fold(F.col("node"), F.col("path")).alias("folded"), manifest.proof_digest(F.col("path")).alias("proof"),
        manifest.fold(F.lit(_sha("forged")), F.col("path")).alias("forged"),
    ).collect()
    trees = {g: _levels([_sha(f"{g}{i}") for i in range(n)], fanout) for g, n in sizes.items()}
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    top = _levels([trees[g][-1][0] for g in order], fanout)
    assert len(found) == len(rows)
    for r in found:
        g = r["group"]
        assert (r["subroot"], r["root"], r["folded"], r["note"]) == (trees[g][-1][0], top[-1][0], top[-1][0], "extra")
        siblings = _siblings(trees[g], r["order"], fanout) + _siblings(top, order.index(g), fanout)
        assert r["proof"] == _sha("".join(siblings))
        assert r["forged"] != r["root"]


def test_repeated_rows_are_leaves_of_their_own(spark):
    node = _sha("same")
    rows = manifest.merkle_proofs(spark.createDataFrame([(None, None, node)] * 3, "group string, order long, node string")).collect()
    pair, single = _sha(node + node), _sha(node)
    assert {r["root"] for r in rows} == {_sha(pair + single)} and len(rows) == 3


def test_null_and_empty_values_differ(spark):
    rows = spark.createDataFrame([(None, "a"), ("", "a"), ("a", ""), ("1:a", None), ("é", None)], "x string, y string")
    found = [r[0] for r in rows.select(manifest.row_digest([F.col("x"), F.col("y")])).collect()]
    assert found == [_sha("-1:a"), _sha("0:1:a"), _sha("1:a0:"), _sha("3:1:a-"), _sha("2:é-")]


def test_no_leaves(spark):
    assert manifest.merkle_proofs(spark.createDataFrame([], "group string, order long, node string")).count() == 0
