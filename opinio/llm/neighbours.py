"""Approximate nearest neighbours along shifted Hilbert curves.

Each of `CURVES` curves projects all vectors onto a few random directions,
shifts them and orders them along a Hilbert curve. Neighbours in space mostly
lie in a query's window of at least one curve; windows of all curves are
merged and ranked by exact cosine.

Independent vectors of many dimensions are almost equally far from each
other, so no projection keeps their order well. Windows are therefore a share
of the table, and the work for a fixed share of queries grows with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.llm.vectors import matrix, unit_rows, usable_vectors
from opinio.session import read_table, stage_table

CURVES = 12
_DIRECTIONS, _BITS = 7, 9  # 63 bits of key
_ARCS, _REACH = 20, 2  # a curve is cut into 20 arcs; a query reads its own and 2 on either side
_LEAST_ARC = 200  # rows an arc has at least
_TILE = 4_096  # rows handled as one matrix


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of `cells` (integers below 2**bits).

    The state of the walk is a reflection and exchange of axes, applied from
    the coarsest bit to the finest; the interleaved Gray code is then undone.
    """
    x = cells.astype(np.uint32).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint32(1 << level), np.uint32((1 << level) - 1)
        for axis in range(len(x)):
            upper = (x[axis] & bit) != 0
            swap = np.where(upper, np.uint32(0), (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[axis] ^= swap
    key, parity = np.zeros(x.shape[1], np.uint64), np.zeros(x.shape[1], np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            parity ^= ((x[axis] >> np.uint32(level)) & np.uint32(1)).astype(np.uint64)
            key = key << np.uint64(1) | parity
    return key.astype(np.int64)


def _curve_keys(units: np.ndarray, curve: int) -> np.ndarray:
    random = np.random.default_rng([7, curve])
    size = units.shape[1]
    directions = random.normal(size=(size, min(_DIRECTIONS, size)))
    directions /= np.sqrt((directions**2).sum(axis=0))
    # A coordinate of a random unit vector has deviation 1/sqrt(size); the curve spans 4 on either side.
    place = units @ directions * np.sqrt(size) / 8 + 0.5 + random.uniform(-0.1, 0.1, directions.shape[1])
    return hilbert_keys((np.clip(place, 0, 1 - 1e-9) * (1 << _BITS)).astype(np.uint32), _BITS)


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> Iterator[tuple]:
    """Each query's k best of a tile; ties go to the smaller id."""
    for a in range(0, len(queries), 512):
        scores = queries[a : a + 512] @ rows.T
        scores[query_ids[a : a + 512, None] == ids[None, :]] = -np.inf
        n = min(k, scores.shape[1])
        bar = np.partition(scores, -n, axis=1)[:, -n]
        for i, row in enumerate(scores):
            # Scores of one product may differ in the last place, so near-ties are computed anew.
            near = np.flatnonzero((row >= bar[i] - 1e-12) & (row > -np.inf))
            exact = (rows[near] * queries[a + i]).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            yield query_ids[a + i], ids[near][best], exact[best]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    curves: int = CURVES,
) -> DataFrame:
    """The `k` nearest other vectors, by cosine, of the rows where `is_query` holds.

    `is_query` is a condition on `id_col`. Returns (query_id, rank from 1,
    vec_id, score), nearest first, ties by smaller id. Vectors without a
    defined cosine (see `usable_vectors`) neither ask nor answer. Ids are
    taken as unique.
    """
    sound = usable_vectors(vectors, id_col, vector_col)
    marked = sound.join(vectors.where(is_query).select(F.col(id_col).alias("id")).distinct().withColumn("asks", F.lit(True)), "id", "left")
    kind = sound.schema["vector"].dataType.elementType.simpleString()
    width = np.float32 if kind == "float" else np.float64

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = unit_rows(matrix(batch.column("vector")))
                for curve in range(curves):
                    keys = pa.array(_curve_keys(units, curve))
                    names = [*batch.schema.names, "curve", "key"]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([curve] * len(units), pa.int32()), keys], names)

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq = TaskContext.get().partitionId(), 0
        for batch in batches:
            curve = batch.column("curve").to_numpy()
            for a, b in _tiles(curve):
                rows = matrix(batch.column("vector").slice(a, b - a)).astype(width)
                ids = batch.column("id").slice(a, b - a).to_numpy()
                asks = batch.column("asks").slice(a, b - a).is_valid().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "seq": seq, "curve": int(curve[a]), "n": b - a, "ids": ids.tobytes(),
                    "rows": rows.tobytes(), "query_ids": ids[asks].tobytes(), "queries": rows[asks].tobytes(),
                }], schema=_TILES)
                seq += 1

    tiles = stage_table(
        marked.select("id", "vector", "asks")
        .mapInArrow(place, f"id long, vector array<{kind}>, asks boolean, curve int, key long")
        .repartitionByRange("curve", "key", "id").sortWithinPartitions("curve", "key", "id")
        .mapInArrow(tile, "part int, seq int, curve int, n long, ids binary, rows binary, query_ids binary, queries binary"),
        "curve-tiles",
    )
    total = (tiles.agg(F.sum("n")).first()[0] or 0) // curves
    arcs = min(_ARCS, max(1, total // _LEAST_ARC))
    along = Window.partitionBy("curve").orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.sum("n").over(along) - F.col("n") / 2
    arc = F.least(F.floor(middle * arcs / max(total, 1)), F.lit(arcs - 1)).cast("int")
    placed = tiles.join(tiles.select("part", "seq", arc.alias("arc")), ["part", "seq"])
    windows = placed.where(F.length("query_ids") > 0).select(
        "curve", "query_ids", "queries",
        F.explode(F.sequence(F.col("arc") - _REACH, F.col("arc") + _REACH)).alias("arc"),
    )

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query_ids, ids = (np.frombuffer(batch.column(c)[i].as_py(), np.int64) for c in ("query_ids", "ids"))
                queries, rows = (
                    unit_rows(np.frombuffer(batch.column(c)[i].as_py(), width).reshape(n, -1))
                    for c, n in (("queries", len(query_ids)), ("rows", len(ids)))
                )
                found = [(np.full(len(v), q), v, s) for q, v, s in _nearest(query_ids, queries, ids, rows, k)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"]
                )

    found = (
        windows.join(placed.select("curve", "arc", "ids", "rows"), ["curve", "arc"])
        .select("query_ids", "queries", "ids", "rows").mapInArrow(rank, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


_TILES = pa.schema([
    ("part", pa.int32()), ("seq", pa.int32()), ("curve", pa.int32()), ("n", pa.int64()),
    *[(c, pa.binary()) for c in ("ids", "rows", "query_ids", "queries")],
])


def _tiles(curve: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of at most a tile's rows on one curve."""
    cuts = [0, *(np.flatnonzero(np.diff(curve)) + 1).tolist(), len(curve)]
    for a, b in zip(cuts, cuts[1:]):
        for start in range(a, b, _TILE):
            yield start, min(start + _TILE, b)


def run_nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all embeddings."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
