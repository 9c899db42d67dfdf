"""Token-id files: bit-plane shuffled, compressed, indexed by document.

A file set is a folder of Parquet files whose rows are chunks of whole
documents. A chunk's ids are cut into blocks of `BLOCK` ids; each block is
transposed into planes (all lowest bytes, then all second bytes, ... or the
same by bits), and every plane is compressed by itself. High planes hold few
different values and shrink to almost nothing. `plane_sizes` is the index of
the planes in `payload`; `doc_ids` and `lengths` say where documents lie.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.llm.subwords import library_encoder, pack_ids
from opinio.session import new_work_path, read_table

BLOCK = 65_536  # ids in a block
CHUNK = 4 * BLOCK  # ids after which a chunk is closed, at the next document's end
SCHEMA = (
    "part int, seq int, first_id long, doc_ids array<long>, lengths array<long>, "
    "planes string, plane_sizes array<int>, payload binary"
)


def to_planes(ids: np.ndarray, planes: str) -> list[bytes]:
    """A block of ids as planes of bytes or of bits, lowest first."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    if planes == "byte":
        return [c.tobytes() for c in columns]
    return [row.tobytes() for c in columns for row in np.packbits([c >> b & 1 for b in range(8)], axis=1)]


def from_planes(rows: list[bytes], count: int, planes: str) -> np.ndarray:
    """The ids that `to_planes` was given."""
    columns = np.stack([np.frombuffer(r, np.uint8) for r in rows])
    if planes == "bit":
        bits = np.unpackbits(columns, axis=1, count=count).reshape(4, 8, count)
        columns = np.packbits(bits, axis=1, bitorder="little").reshape(4, count)
    return np.ascontiguousarray(columns.T).view("<u4").ravel()


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int | None = 0, planes: str = "byte", level: int = 3
) -> None:
    """Encode `docs` (doc_id, text) and write their ids in ascending doc_id order.

    `planes`: "byte" or "bit". `end_id` is put after every document (None:
    nothing). A null text counts as empty; rows without doc_id come first.
    """
    if planes not in ("byte", "bit"):
        raise ValueError("planes must be 'byte' or 'bit'")
    end = b"" if end_id is None else pack_ids([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compress = library_encoder(tokenizer), zstandard.ZstdCompressor(level=level).compress
        part, state = TaskContext.get().partitionId(), {"seq": 0, "first": 0}
        doc_ids, ids = [], []

        def chunk() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(ids), "<u4")
            packed = [
                compress(p) for i in range(0, len(flat), BLOCK) for p in to_planes(flat[i : i + BLOCK], planes)
            ]
            row = {
                "part": part, "seq": state["seq"], "first_id": state["first"], "doc_ids": list(doc_ids),
                "lengths": [len(x) // 4 for x in ids], "planes": planes,
                "plane_sizes": [len(p) for p in packed], "payload": b"".join(packed),
            }
            state["seq"] += 1
            state["first"] += len(flat)
            doc_ids.clear()
            ids.clear()
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(encoder(text.as_py()) + end)
                held += len(ids[-1]) // 4
                if held >= CHUNK:
                    yield chunk()
                    held = 0
        if doc_ids:
            yield chunk()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(encode, SCHEMA).write.parquet(path)


_ARROW = pa.schema([
    ("part", pa.int32()), ("seq", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("planes", pa.string()), ("plane_sizes", pa.list_(pa.int32())),
    ("payload", pa.binary()),
])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a file set: (doc_id, start, n_tokens, ids binary).

    `start` counts the ids of all documents before it. Chunks are read
    independently; only one total per part (a task of the writer) is summed
    up and broadcast.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                lengths, payload = np.array(chunk["lengths"], np.int64), chunk["payload"]
                ends = np.cumsum(chunk["plane_sizes"], dtype=np.int64)
                packed = [payload[e - s : e] for s, e in zip(chunk["plane_sizes"], ends.tolist())]
                total, per_block = int(lengths.sum()), 4 if chunk["planes"] == "byte" else 32
                blocks = [
                    from_planes([expand(p) for p in packed[k * per_block : (k + 1) * per_block]],
                                min(BLOCK, total - k * BLOCK), chunk["planes"])
                    for k in range(len(packed) // per_block)
                ]
                flat = np.concatenate(blocks).tobytes() if blocks else b""
                stops = np.cumsum(lengths)
                starts = stops - lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array([chunk["part"]] * len(lengths), pa.int32()), pa.array(chunk["doc_ids"], pa.int64()),
                    pa.array(starts + chunk["first_id"]), pa.array(lengths),
                    pa.array([flat[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()),
                ], ["part", "doc_id", "in_part", "n_tokens", "ids"])

    chunks = spark.read.schema(SCHEMA).parquet(path)
    totals = chunks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = totals.select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
    )
    return (
        chunks.mapInArrow(decode, "part int, doc_id long, in_part long, n_tokens long, ids binary")
        .join(F.broadcast(before), "part")
        .select("doc_id", (F.col("before") + F.col("in_part")).alias("start"), "n_tokens", "ids")
    )


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' ids to token files, read them back and describe each document."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_work_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
