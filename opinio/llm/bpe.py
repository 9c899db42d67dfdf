"""Byte-pair encoding and decoding of whole texts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.shingles import small_batches
from opinio.llm.subwords import TextEncoder, Vocabulary, byte_letters
from opinio.session import read_table

_NONE = 1 << 62  # rank of a pair that never merges
_REMEMBERED = 350_000  # words in each store of a worker: 200 MB in all


def rank_array_encoder(vocabulary: Vocabulary) -> Callable[[str], list[int]]:
    """Byte-pair merging of one short piece over a contiguous rank array.

    The piece is a list of parts with, beside it, the merge rank of each
    adjacent pair. The smallest rank is found by scanning, its boundary is
    deleted and only the two neighbouring ranks are looked up again.
    """
    ids = vocabulary.ids
    # Left and right id -> rank and merged id, in one integer each.
    merged = {
        ids[a] << 32 | ids[b]: rank << 32 | ids[a + b] for rank, (a, b) in enumerate(vocabulary.merges)
    }
    rank_of = merged.get
    of_byte = [ids[letter] for letter in byte_letters()]

    def encode(piece: str) -> list[int]:
        parts = [of_byte[b] for b in piece.encode()]
        ranks = [rank_of(a << 32 | b, _NONE) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != _NONE:
            i = ranks.index(least)
            parts[i] = least & 0xFFFFFFFF
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 32 | parts[i], _NONE)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] << 32 | parts[i + 1], _NONE)
        return parts

    return encode


@lru_cache(maxsize=1)  # a worker process keeps its words from task to task
def _coder(path: str) -> tuple[TextEncoder, list[bytes]]:
    vocabulary = Vocabulary(path)
    return TextEncoder(vocabulary, rank_array_encoder(vocabulary), _REMEMBERED), vocabulary.token_bytes()


def _decoded(ids: bytes, table: list[bytes]) -> str:
    numbers = np.frombuffer(ids, "<u4")
    return b"".join(map(table.__getitem__, numbers[numbers < len(table)].tolist())).decode("utf-8", "replace")


def encode_texts(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """Token ids of every whole text.

    `tokenizer`: a byte-level vocabulary file that every executor can open.
    Returns (id column, n_tokens long, ids binary: little-endian unsigned
    32-bit integers), one row per input row. A null or empty text has no
    tokens. Special tokens written out in a text become their ids. With
    `decode`, `decoded` is the text that the ids stand for.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = _coder(tokenizer)
        for batch in small_batches(batches):
            ids = [encoder(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array([_decoded(x, table) for x in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [id_col, "n_tokens", "ids", "decoded"][: len(columns)])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {kind}, n_tokens long, ids binary" + ", decoded string" * decode)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds `decoded`, the text of each row's `ids`.

    Bytes that are no valid UTF-8 become the replacement character; ids that
    the vocabulary lacks stand for nothing. Null ids give a null text.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = _coder(tokenizer)
        for batch in batches:
            texts = [_decoded(value.as_py(), table) if value.is_valid else None for value in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"]
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")


def run_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_texts(read_table(spark, tables_dir, "documents"), tokenizer, decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
