"""Packing documents into training sequences of several permitted lengths."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.subwords import library_encoder
from opinio.session import read_table, stage_table

LENGTHS = (512, 1024, 2048, 4096, 8192)
_SHARD = 20_000  # pieces that one task packs together


def sequence_cost(length: int) -> float:
    """Relative training cost of a sequence: linear layers, and attention that grows with the square."""
    return length * (1 + length / 24_576)


def best_fit(sizes: Sequence[int], lengths: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Variable-capacity best fit of `sizes`, each from 1 to max(lengths).

    Pieces are placed largest first, each into the open bin that it leaves
    fullest. Where none has room, the bin length opened is the one that costs
    least for each token when filled with pieces of this size. At the end
    each bin shrinks to the smallest permitted length that holds its content.
    Returns the bin of each piece, its offset there, and each bin's length.
    """
    lengths = sorted(lengths)
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    used: list[int] = []
    capacity: list[int] = []
    open_bins: dict[int, list[int]] = {}  # by room left
    rooms = 0  # bit r is set if an open bin has room r
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room = min(
                (n for n in lengths if n >= size), key=lambda n: sequence_cost(n) / (n // size * size)
            )
            b = len(used)
            used.append(0)
            capacity.append(room)
        bins[i], offsets[i] = b, used[b]
        used[b] += size
        if left := room - size:
            open_bins.setdefault(left, []).append(b)
            rooms |= 1 << left
    return bins, offsets, [next(n for n in lengths if n >= u) for u in used]


def pack_documents(
    sized: DataFrame, id_col: str = "doc_id", size_col: str = "n_tokens", lengths: Sequence[int] = LENGTHS
) -> DataFrame:
    """Place every document's tokens in sequences of the permitted lengths.

    A document longer than the longest sequence is cut into pieces of that
    length and a rest. Pieces are dealt evenly to shards by a hash, so neither
    a large source nor a long document burdens one task, and packed within
    their shard. Returns one row for each piece: id, piece (from 0), start (of
    the piece in its document), n_tokens, sequence_id, position (in the
    sequence) and sequence_length. A document without tokens (or a null or
    negative size) keeps one row of 0 tokens and no sequence. Rows that repeat
    an id are packed separately.
    """
    longest = max(lengths)
    size = F.greatest(F.coalesce(F.col(size_col), F.lit(0)), F.lit(0)).cast("long")
    pieces = stage_table(
        sized.select(F.col(id_col).alias("id"), size.alias("size"))
        .select("id", "size", F.posexplode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(longest).cast("long"))).alias("piece", "start"))
        .select("id", "piece", "start", F.least(F.col("size") - F.col("start"), F.lit(longest)).alias("n_tokens")),
        "pieces",
    )
    shards = max(1, -(-pieces.where("n_tokens > 0").count() // _SHARD))
    placed = "id {}, piece int, start long, n_tokens long, sequence_id long, position long, sequence_length long".format(
        sized.schema[id_col].dataType.simpleString()
    )

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "piece"], ignore_index=True)
        bins, offsets, chosen = best_fit(rows["n_tokens"].tolist(), lengths)
        shard = int(rows["shard"].iloc[0])
        return rows.drop(columns="shard").assign(
            sequence_id=[b * shards + shard for b in bins], position=offsets, sequence_length=[chosen[b] for b in bins]
        )

    full = pieces.where("n_tokens > 0").withColumn("shard", F.pmod(F.xxhash64("id", "piece"), F.lit(shards)))
    empty = pieces.where("n_tokens = 0").selectExpr(
        "*", "cast(null as long) sequence_id", "cast(null as long) position", "cast(null as long) sequence_length"
    )
    return full.groupBy("shard").applyInPandas(pack, placed).unionByName(empty).withColumnRenamed("id", id_col)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens) of every whole text; a null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        for batch in batches:
            sizes = [len(encoder(text.as_py())) // 4 for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], [id_col, "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {kind}, n_tokens long")


def pack_corpus(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Count each document's tokens and pack them with the production lengths."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(count_tokens(docs, tokenizer))


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences for all documents."""
    return pack_corpus(read_table(spark, tables_dir, "documents"))
