"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. The leaves of a group (say, a language) form a tree in
which every `fanout` consecutive nodes have one parent, and the groups' roots
form a tree above them. Conditional aggregates spread the children of a parent
into one column for each slot. Hashing the columns together gives the parent;
leaving a node's own slot out gives its siblings, which are its proof.

Rows are numbered within their group from what a range partitioning by group
and order yields, so no task holds a whole group. Several levels are built in
one pass over blocks of at most `BLOCK` leaves; the blocks' top nodes are the
leaves of the next pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.operators.joins import bounded_broadcast
from opinio.session import read_table, stage_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK = 4096  # leaves of one pass that must meet in a task
_PATH = "array<struct<before string, after string>>"


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text
    ]), 256)


def fold(node: Column, path: Column) -> Column:
    """The root that a node leads to with the siblings on its path."""
    return F.aggregate(path, node, lambda below, at: F.sha2(F.concat(at["before"], below, at["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["before"], at["after"])), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's `index` in its group and the group's `size`.

    `leaves`: (group, order, node, ...), read from files.
    """
    tie = leaves.withColumn("tie", F.monotonically_increasing_id())
    ranged = tie.repartitionByRange("group", "order", "node", "tie").sortWithinPartitions("group", "order", "node", "tie").drop("tie")
    # The ids of a partition are consecutive, and its number is in their upper bits.
    placed = stage_table(ranged.withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("at", 33)
    runs = placed.groupBy("group", part.alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    runs = runs.select("group", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(group).alias("size"))
    return (
        placed.withColumn("part", part).join(bounded_broadcast(runs), ["group", "part"])
        .withColumn("index", F.col("at") + F.col("shift")).drop("at", "part", "shift")
    )


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """`nodes` with `top`, the node that stands `levels` above each, and the `path` to it.

    A group's last node is the top of its own tree, however few levels that took.
    """
    columns = [*nodes.columns, "block"]
    rows = nodes.withColumn("block", F.floor(F.col("index") / fanout**levels)).repartition("group", "block").select(*columns, F.col("node").alias("top"))
    steps = [f"step{level}" for level in range(levels)]
    slots = [f"slot{i}" for i in range(fanout)]
    for level, step in enumerate(steps):
        place = F.floor(F.col("index") / fanout**level)
        # Partitioned by group and block, the rows stay where they are.
        family = Window.partitionBy("group", "block", F.floor(F.col("index") / fanout ** (level + 1)))
        spread = rows.select("*", *[F.max(F.when(place % fanout == i, F.col("top"))).over(family).alias(s) for i, s in enumerate(slots)])
        many = F.col("size") > fanout**level
        side = lambda own: F.concat_ws("", *[F.when(own(i), F.col(s)) for i, s in enumerate(slots)])
        siblings = F.struct(side(lambda i: place % fanout > i).alias("before"), side(lambda i: place % fanout < i).alias("after"))
        rows = spread.select(
            *columns, *steps[:level], F.when(many, siblings).alias(step),
            F.when(many, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("top")).alias("top"),
        )
    return rows.select(*columns, "top", F.array_compact(F.array(*steps)).alias("path"))


def _with_roots(nodes: DataFrame, fanout: int, largest: int) -> tuple[DataFrame, DataFrame]:
    """`nodes` (group, index, size, node, ...) with the group's `root` and the `path` to it; and (group, root)."""
    if largest <= 1:
        return nodes.select("*", F.col("node").alias("root"), F.array().cast(_PATH).alias("path")), nodes.select("group", F.col("node").alias("root"))
    levels = 1
    while fanout**levels < largest and fanout ** (levels + 1) <= BLOCK:
        levels += 1
    width = fanout**levels
    climbed = _climb(nodes, fanout, levels)
    tops = stage_table(
        climbed.where(F.col("index") % width == 0)
        .select("group", F.col("block").alias("index"), F.ceil(F.col("size") / width).alias("size"), F.col("top").alias("node")),
        "manifest-nodes",
    )
    above, roots = _with_roots(tops, fanout, -(-largest // width))
    above = above.select("group", F.col("index").alias("block"), "root", F.col("path").alias("onward"))
    joined = climbed.join(bounded_broadcast(above), ["group", "block"])
    return joined.select(*nodes.columns, "root", F.concat("path", "onward").alias("path")), roots


def _trees(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    numbered = _numbered(leaves)
    return _with_roots(numbered, fanout, numbered.agg(F.max("size")).first()[0] or 0)


def merkle_proofs(leaves: DataFrame, fanout: int = 2) -> DataFrame:
    """The root of every leaf's group, the root of all, and the path to it.

    `leaves`: `group` (string or null), `order` (any type that sorts), `node`
    (hexadecimal digest) and any other columns, which stay. Null groups come first, then
    groups by their bytes; leaves of equal order stand by their digests, so
    repeated rows are leaves of their own. Adds `subroot`, `root` and `path`
    (siblings before and after the node, from the leaf up). A single leaf is
    its own root, with an empty path. No leaves give no rows.
    """
    if not 2 <= fanout <= BLOCK:
        raise ValueError(f"fanout must lie between 2 and {BLOCK}")
    name = F.coalesce(F.concat(F.lit("="), "group"), F.lit("-"))  # keeps the order and joins where null
    below, subroots = _trees(leaves.withColumn("group", name), fanout)
    above, _ = _trees(subroots.select(F.lit("").alias("group"), F.col("group").alias("order"), F.col("root").alias("node")), fanout)
    above = above.select(F.col("order").alias("group"), F.col("root").alias("all"), F.col("path").alias("onward"))
    group = F.when(F.startswith("group", F.lit("=")), F.substring("group", 2, 1 << 30))
    return below.join(bounded_broadcast(above), "group").select(
        *[group.alias(c) if c == "group" else F.col(c) for c in leaves.columns],
        F.col("root").alias("subroot"), F.col("all").alias("root"), F.concat("path", "onward").alias("path"),
    )


def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' proofs, and what they say of a copy in which some sizes were changed.

    The copy adds 1 to `n_chars` where 7 divides the CRC-32 of the document's id.
    """
    docs = read_table(spark, tables_dir, "documents")
    changed = F.col("n_chars").cast("decimal(20,0)") + F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0)
    leaf = row_digest([F.col(f) for f in FIELDS])
    found = row_digest([changed if f == "n_chars" else F.col(f) for f in FIELDS])
    leaves = stage_table(
        docs.select("doc_id", F.col("lang").alias("group"), F.col("doc_id").alias("order"), leaf.alias("node"), found.alias("found")),
        "manifest-digests",
    )
    return merkle_proofs(leaves).select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        fold(F.col("found"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
