"""Exact near-duplicate join of documents on word 5-grams.

Two documents link if their shingle sets have a Jaccard similarity of at
least 0.75. If tokens are put in any one order for all documents, linked
documents share a token among the first quarter (the prefix) of both. This
join demands that for several orders at once: rarest first, ascending and
descending fingerprints.

1. Shared shingles are counted for each document. Fewer than three quarters
   of its own, and it can link with nothing: most documents end here.
2. Documents with equal sets become one class.
3. Within each prefix token, every class is compared with the token's most
   typical class only, and what stays apart with a few members of the largest
   component. That settles large groups of near copies in linear work.
4. What is left are pairs from different components that share a prefix
   token. For the first token that a linked pair shares, what both sets still
   hold from there on must suffice for the similarity; that bounds the sizes
   a partner may have. Pairs within the bounds are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.llm.components import connected_components
from opinio.llm.shingles import shingle_sets, small_batches
from opinio.llm.vectors import sorted_runs
from opinio.operators.joins import bounded_broadcast, estimated_bytes
from opinio.session import read_table, stage_table

_PERCENT = 75
_SAMPLES = 8
_PART_BYTES = 16 << 20  # of the documents' files, for each part of the shingle counts


def _shared_shingles(docs: DataFrame) -> DataFrame:
    """(id, n_shingles, set_key, shared): how many of a document's shingles others have too.

    Shingles travel in packed blocks, dealt by their upper half; the lower
    half tells them apart within a part. (Two that agree in both by chance
    only make a document pass to the next step.) A shingle that several
    documents of one batch have is sent once for all of them.
    """
    # A part is tallied in one worker's memory, so there are as many as the data needs.
    parts = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (estimated_bytes(docs) or 0) // _PART_BYTES)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(small_batches(batches)):
            block = task << 32 | number
            ids = batch.column(0).to_numpy()
            sets = shingle_sets(batch.column(1).to_pylist())
            sizes = np.array([len(s) for s in sets], np.int64)
            # Fingerprints are random, so their sum in bits tells sets apart.
            keys = np.array([np.bitwise_xor.reduce(s) for s in sets], np.uint64)
            tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(ids)), sizes)
            order = np.argsort(tokens, kind="stable")
            same = np.concatenate([[False], tokens[order][1:] == tokens[order][:-1]]) if len(tokens) else np.zeros(0, bool)
            repeated = np.zeros(len(tokens), bool)
            repeated[order] = same | np.concatenate([same[1:], [False]]) if len(tokens) else same
            rows = [{
                "block": block, "part": number % parts, "ids": ids.tobytes(), "counts": sizes.tobytes(), "keys": keys.tobytes(),
                "shared": np.bincount(owner[repeated], minlength=len(ids)).astype(np.int64).tobytes(),
            }]
            common = np.unique(tokens[repeated])
            tokens, owner = tokens[~repeated], owner[~repeated]
            place = ((tokens >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(place, kind="stable")
            tokens, owner, place = tokens[order].astype(np.uint32), owner[order], place[order]
            cuts = np.searchsorted(place, np.arange(parts + 1))
            common_place = (common >> np.uint64(32)) % np.uint64(parts)
            for part in range(parts):
                a, b = cuts[part], cuts[part + 1]
                whose, counts = np.unique(owner[a:b], return_counts=True)
                seen = common[common_place == part].astype(np.uint32)
                if b > a or len(seen):
                    rows.append({
                        "block": block, "part": part, "ids": ids[whose].tobytes(), "counts": counts.astype(np.int64).tobytes(),
                        "tokens": tokens[a:b].tobytes(), "common": seen.tobytes(),
                    })
            for i in range(0, len(rows), 16):
                yield pa.RecordBatch.from_pylist(rows[i : i + 16], schema=_BLOCKS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["tokens"] is None:
                    yield pa.RecordBatch.from_pylist([{c: row[c] for c in _COUNTED.names}], schema=_COUNTED)
                    continue
                if held and held[0]["part"] != row["part"]:
                    yield tally(held)
                    held = []
                held.append(row)
        if held:
            yield tally(held)

    def tally(rows: list[dict]) -> pa.RecordBatch:
        ids, counts = (np.frombuffer(b"".join(r[c] for r in rows), np.int64) for c in ("ids", "counts"))
        tokens, common = (np.frombuffer(b"".join(r[c] for r in rows), np.uint32) for c in ("tokens", "common"))
        everything = np.sort(np.concatenate([tokens, common]))
        twice = np.unique(np.concatenate([everything[1:][everything[1:] == everything[:-1]], common]))
        found = np.zeros(len(tokens), bool)
        if len(twice):
            found = twice[np.minimum(np.searchsorted(twice, tokens), len(twice) - 1)] == tokens
        shared = np.add.reduceat(found, np.cumsum(counts) - counts, dtype=np.int64) if len(counts) else counts
        ends = np.cumsum([len(r["ids"]) // 8 for r in rows]).tolist()
        return pa.RecordBatch.from_pylist([
            {"block": r["block"], "ids": r["ids"], "shared": shared[a:b].tobytes()} for r, a, b in zip(rows, [0, *ends], ends)
        ], schema=_COUNTED)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up what the parts found for each document of a block."""
        for run in sorted_runs(batches, ["block"]):
            rows = run.to_pylist()
            whole = next(r for r in rows if r["counts"] is not None)
            ids, sizes, keys, shared = (np.frombuffer(whole[c], np.int64) for c in ("ids", "counts", "keys", "shared"))
            shared, order = shared.copy(), np.argsort(ids)
            for row in rows:
                if row is not whole:
                    place = order[np.searchsorted(ids[order], np.frombuffer(row["ids"], np.int64))]
                    np.add.at(shared, place, np.frombuffer(row["shared"], np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, sizes, keys, shared)], ["id", "n_shingles", "set_key", "shared"])

    blocks = docs.mapInArrow(
        scatter, "block long, part int, ids binary, counts binary, keys binary, shared binary, tokens binary, common binary"
    )
    return (
        blocks.repartition(parts, "part").sortWithinPartitions("part")
        .mapInArrow(count, "block long, ids binary, counts binary, keys binary, shared binary")
        .repartition(parts, "block").sortWithinPartitions("block")
        .mapInArrow(total, "id long, n_shingles long, set_key long, shared long")
        .groupBy("id").agg(F.max("n_shingles").alias("n_shingles"), F.max("set_key").alias("set_key"), F.sum("shared").alias("shared"))
    )


_COUNTED = pa.schema([("block", pa.int64()), *[(c, pa.binary()) for c in ("ids", "counts", "keys", "shared")]])
_BLOCKS = pa.schema([("block", pa.int64()), ("part", pa.int32()), *[(c, pa.binary()) for c in ("ids", "counts", "keys", "shared", "tokens", "common")]])


def _prefix_length(size: Column) -> Column:
    return (size - F.ceil(size * _PERCENT / 100) + 1).cast("int")


def _size_class(size: Column) -> Column:
    """Sizes that differ by about a twentieth fall into one class."""
    return F.floor(F.log(size) / F.log(F.lit(1.05))).cast("int")


def _open_pairs(lists: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that may still be similar enough.

    A pair of similarity 0.75 shares at least 3/7 of the sum of its sizes, and
    no more than either set holds from the first shared token on (`rest`).
    """
    share = F.lit(100 + _PERCENT)
    most = F.least(F.floor(F.col("size") * 100 / _PERCENT), F.floor(F.col("rest") * share / _PERCENT) - F.col("size"))
    strays = (
        lists.where("component != largest")
        .select("token", F.col("id").alias("x"), F.col("component").alias("component_x"),
                F.ceil(F.col("size") * _PERCENT / 100).alias("from"), most.alias("to"), F.col("size").alias("size_x"))
        .where(F.col("from") <= F.col("to"))
        .withColumn("size_class", F.explode(F.sequence(_size_class(F.col("from")), _size_class(F.col("to")))))
    )
    return (
        strays.join(lists.withColumn("size_class", _size_class(F.col("size"))), ["token", "size_class"])
        .where(F.col("component") != F.col("component_x")).where(F.col("size").between(F.col("from"), F.col("to")))
        .where(F.col("rest") * share >= (F.col("size") + F.col("size_x")) * _PERCENT)
        .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")).distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough.

    Sizes and the prefixes under both fingerprint orders are tested before
    the sets themselves.
    """
    side = lambda name: sets.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("tokens").alias(f"tokens_{name}"))
    a, b = F.col("size_a"), F.col("size_b")
    first = lambda name: F.slice(f"tokens_{name}", F.lit(1), _prefix_length(F.col(f"size_{name}")))
    last = lambda name: F.slice(f"tokens_{name}", -_prefix_length(F.col(f"size_{name}")), _prefix_length(F.col(f"size_{name}")))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(F.least(a, b) * 100 >= F.greatest(a, b) * _PERCENT)
        .where(F.arrays_overlap(first("a"), first("b")) & F.arrays_overlap(last("a"), last("b")))
        .where(both * 100 >= (a + b - both) * _PERCENT).select("a", "b")
    )


def _mixed_lists(postings: DataFrame, links: DataFrame) -> DataFrame:
    """The postings of tokens that several components share, with the component that most of them belong to."""
    placed = postings.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    members = placed.groupBy("token", "component").agg(F.count("*").alias("n"))
    mixed = members.groupBy("token").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("kinds")).where("kinds > 1")
    return stage_table(placed.join(mixed, "token").select("token", "id", "size", "rest", "component", "largest"), "shingle-lists")


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The near-duplicate component of every document.

    Returns one row for each id: id, n_shingles (distinct shingles) and
    component_id (smallest id reachable by links, itself included). Documents
    without words, or with a null text, link with nothing. Ids are integers,
    not null, and taken as unique.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    profile = stage_table(_shared_shingles(texts), "shingle-counts")
    able = profile.where((F.col("n_shingles") > 0) & (F.col("shared") * 100 >= F.col("n_shingles") * _PERCENT))
    classes = stage_table(able.groupBy("set_key", "n_shingles").agg(F.min("id").alias("first"), F.count("*").alias("n")), "shingle-classes")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [np.sort(s.view(np.int64)) for s in shingle_sets(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                ["id", "size", "tokens"],
            )

    chosen = bounded_broadcast(classes.select(F.col("first").alias("id")))
    sets = stage_table(texts.join(chosen, "id", "left_semi").mapInArrow(to_sets, "id long, size long, tokens array<long>"), "shingle-sets")

    # Rarest first: shingles of one class only cannot lead to another, so they fill the prefix but are not kept.
    tokens = sets.select("id", "size", F.explode("tokens").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = tokens.join(common, "token").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("holders", "token"))).alias("ranked"))
    left = _prefix_length(F.col("size")) - (F.col("size") - F.size("ranked"))
    typical = F.aggregate("ranked", F.lit(0).cast("long"), lambda total, at: total + at["holders"]) / F.col("size")
    postings = stage_table(
        ranked.where(left > 0).select(
            "id", "size", typical.alias("typical"), F.size("ranked").alias("shared"),
            F.posexplode(F.slice("ranked", F.lit(1), left.cast("int"))).alias("place", "at"),
        ).select("id", "size", "typical", (F.col("shared") - F.col("place")).alias("rest"), F.col("at.token").alias("token")),
        "shingle-postings",
    )

    # The member whose shingles most others have is likely what the others were copied from.
    hubs = postings.groupBy("token").agg(F.max_by("id", "typical").alias("a"))
    near = _verified(
        postings.join(hubs, "token").where(F.col("id") != F.col("a")).select("a", F.col("id").alias("b")).distinct(), sets
    )
    links = stage_table(near, "shingle-links")
    lists = _mixed_lists(postings, links)

    # Strays are first compared with a few members of the component that holds most of their list.
    order = Window.partitionBy("component").orderBy(F.xxhash64("id"), "id")
    samples = (
        lists.select("id", "component").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= _SAMPLES)
        .select(F.col("component").alias("largest"), F.col("id").alias("x"))
    )
    tries = lists.where("component != largest").select("id", "largest").distinct().join(samples, "largest")
    links = stage_table(
        links.union(_verified(tries.select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b")), sets)), "shingle-links"
    )
    lists = _mixed_lists(postings, links)
    every = links.union(_verified(_open_pairs(lists), sets))
    components = connected_components(every).withColumnRenamed("node", "first")
    roots = (
        classes.join(components, "first", "left")
        .select("set_key", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )
    linked = able.join(roots, ["set_key", "n_shingles"]).select("id", "component_id")
    return profile.join(linked, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` with one document, that with the smallest id, of every group of near duplicates."""
    others = link_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def run_link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return link_documents(read_table(spark, tables_dir, "documents"))
