"""Near-duplicate embeddings by random-hyperplane signs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.components import connected_components
from opinio.llm.vectors import matrix, sorted_runs, unit_rows, usable_vectors
from opinio.session import read_table, stage_table

TABLES, BITS = 16, 10  # a pair at cosine 0.95 meets in some table with probability 0.9988
_BLOCK = 1_500  # rows of a bucket that are compared with as many others in one step


def _compare(run: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Links within one bucket (or between two blocks of it): rows, links of each, smallest linked id.

    A pair that already met in an earlier table is not counted again.
    """
    lo, hi, table = (run[name][0].as_py() for name in ("lo", "hi", "table"))
    units = unit_rows(matrix(run["vector"].combine_chunks()))
    ids, copies, block = (run[name].to_numpy() for name in ("id", "copies", "block"))
    signs = matrix(run["signs"].combine_chunks())
    near = units @ units.T >= threshold
    np.fill_diagonal(near, False)
    if lo != hi:
        near &= block[:, None] != block[None, :]
    if not near.any():
        return None
    for earlier in range(table):
        near &= signs[:, earlier, None] != signs[None, :, earlier]
    rows = np.flatnonzero(near.any(axis=1))
    near = near[np.ix_(rows, rows)]
    order = np.argsort(ids[rows])
    near = near[np.ix_(order, order)]
    rows = rows[order]
    label = np.arange(len(rows))
    while len(rows):  # spread the smallest row of each component within the block
        spread = np.minimum(label, label[near.argmax(axis=1)])
        for i in range(len(rows)):
            spread[i] = min(spread[i], spread[near[i]].min())
        if (spread == label).all():
            break
        label = spread
    return ids[rows], near @ copies[rows], ids[rows][label]


def link_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95,
    tables: int = TABLES, bits: int = BITS,
) -> DataFrame:
    """Near-duplicate links and components of all vectors.

    Vectors meet where all `bits` signs against random hyperplanes agree in
    one of `tables` tables; pairs that meet are checked by exact cosine.
    Equal vectors are compared once. A crowded bucket is cut into blocks whose
    pairs are dealt to different tasks; only counts and one link for each
    vector leave a block. Returns one row for each input row: id, n_links,
    component_id (smallest id reachable) and kept (id is that smallest one).
    Vectors without a defined cosine (see `usable_vectors`) link with nothing.
    """
    sound = usable_vectors(vectors, id_col, vector_col)
    kind = sound.schema["vector"].dataType.elementType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = unit_rows(matrix(batch.column("vector")))
            if planes is None:
                planes = np.random.default_rng(20_240).normal(size=(rows.shape[1], tables * bits))
            up = (rows @ planes > 0).reshape(len(rows), tables, bits)
            signs = (up << np.arange(bits)).sum(axis=2).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(signs), pa.list_(pa.int32()))], [*batch.schema.names, "signs"]
            )

    signed = stage_table(
        sound.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "vector")
        .mapInArrow(sign, f"id long, copies long, vector array<{kind}>, signs array<int>"),
        "signed-vectors",
    )
    # At most tables * 2**bits rows, whatever the input.
    crowded = signed.select(F.posexplode("signs").alias("table", "bucket")).groupBy("table", "bucket").count().where("count > 1")
    pairs = (
        signed.select("*", F.posexplode("signs").alias("table", "bucket"))
        .join(F.broadcast(crowded), ["table", "bucket"])
        .withColumn("blocks", F.ceil(F.col("count") / _BLOCK).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("table", "bucket", F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi"),
                "block", "id", "copies", "signs", "vector")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in sorted_runs(batches, ["table", "bucket", "lo", "hi"]):
            if run.num_rows > 1 and (found := _compare(run, threshold)):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["id", "links", "least"])

    place = ["table", "bucket", "lo", "hi"]
    links = stage_table(
        pairs.repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "id long, links long, least long"),
        "vector-links",
    )
    components = connected_components(links.select("id", "least"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        signed.select("vector", "id", "copies").join(counts, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    found = sound.join(classes, "vector").select("id", "n_links", "component_id")
    return (
        vectors.select(F.col(id_col).alias("id")).join(found.dropDuplicates(["id"]), "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def run_link_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
