"""SentencePiece encoding and decoding that keeps track of the original text.

A text is first normalised: at every place the longest match in the model's
compiled character map is replaced, spaces become a visible mark, and one mark
is put in front. For each normalised character the place in the original bytes
is recorded, so every piece can be traced back to the bytes that it stands for.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.shingles import small_batches
from opinio.llm.subwords import Memory, pack_ids
from opinio.session import read_table

SPACE = "▁"  # the mark that stands for a space in pieces
_REMEMBERED = 500_000  # words in a store of a worker: 100 MB; the second store holds few
_LONG = 200  # symbols from which merges are taken from a heap
_NEVER = 1 << 30
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


class CharacterMap:
    """A model's compiled character map: replacements by longest prefix.

    The map is a double-array trie over UTF-8 bytes, whose leaves point into a
    list of zero-terminated replacements.
    """

    def __init__(self, data: bytes):
        size = int.from_bytes(data[:4], "little")
        self.units = np.frombuffer(data[4 : 4 + size], "<u4").tolist()
        self.texts = data[4 + size :]

    @staticmethod
    def _jump(unit: int) -> int:
        return unit >> 10 << ((unit & 512) >> 6)

    def longest(self, data: bytes, at: int) -> tuple[str, int] | None:
        """The replacement of the longest key that starts at `at`, and the key's length in bytes."""
        node, found = self._jump(self.units[0]), None
        for end in range(at, len(data)):
            node ^= data[end]
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node ^= self._jump(unit)
            if unit & 256:
                found = self.units[node] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        start, length = found
        return self.texts[start : self.texts.index(b"\0", start)].decode(), length


class PieceModel:
    """A SentencePiece model file of the BPE kind, with bytes for unknown characters."""

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kind, rules = type(model.pieces[0]), model.normalizer_spec
        self.rules = rules
        plain = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == kind.NORMAL}
        other = {p.type for p in model.pieces} - {kind.NORMAL, kind.CONTROL, kind.UNKNOWN, kind.BYTE}
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or other:
            raise ValueError(f"{path} is no BPE model with byte pieces and without pieces of the user's own")
        if model.trainer_spec.treat_whitespace_as_suffix or not rules.escape_whitespaces or model.denormalizer_spec.precompiled_charsmap:
            raise ValueError(f"{path} treats spaces or decoded text in a way that is not supported")
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.ids = {piece: i for piece, (i, _) in plain.items()}
        # Best score first, as small integers.
        levels = {s: r for r, s in enumerate(sorted({s for _, s in plain.values()}, reverse=True))}
        self.rank = {piece: levels[s] for piece, (_, s) in plain.items()}
        self.byte_ids = [0] * 256
        self.begin, self.end = model.trainer_spec.bos_id, model.trainer_spec.eos_id
        self.surface: list[bytes] = []
        self.length = np.zeros(len(model.pieces), np.int64)  # normalised characters
        self.byte_of = np.full(len(model.pieces) + 1, -1, np.int16)
        self.control = np.array([p.type == kind.CONTROL for p in model.pieces])
        for i, p in enumerate(model.pieces):
            if p.type == kind.BYTE:
                self.byte_of[i] = int(p.piece[3:5], 16)
                self.byte_ids[self.byte_of[i]] = i
                self.surface.append(bytes([self.byte_of[i]]))
            elif p.type == kind.NORMAL:
                self.length[i] = len(p.piece)
                self.surface.append(p.piece.replace(SPACE, " ").encode())
            else:
                self.surface.append(model.trainer_spec.unk_surface.encode() if p.type == kind.UNKNOWN else b"")
        # Words can be encoded one by one if no piece reaches from one into the next.
        self.cuts = not any(SPACE in piece.lstrip(SPACE) for piece in plain)
        # Two characters that no piece has side by side are never merged, so a comma can be split off its word.
        self.pairs = {piece[i : i + 2] for piece in plain for i in range(len(piece) - 1)}
        self.words = Memory(lambda word: self._word(word, "", self.words), _REMEMBERED)
        self.later = Memory(lambda word: self._word(word, SPACE, self.later), _REMEMBERED)

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and where in the original bytes each character begins (and the last one ends)."""
        if not text:
            return "", np.zeros(1, np.int64)
        if self.map is None and not self.rules.remove_extra_whitespaces:
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            width = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
            front = int(self.rules.add_dummy_prefix)
            starts = np.zeros(len(points) + 1 + front, np.int64)
            np.cumsum(width, out=starts[1 + front :])
            return SPACE * front + text.replace(" ", SPACE), starts
        data, at, out, starts = text.encode(), 0, [], []
        front = None  # where the text begins after the spaces that are dropped
        while at < len(data):
            found = self.map.longest(data, at) if self.map else None
            if found is None:
                lead = data[at]
                length = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
                found = data[at : at + length].decode(), length
            if front is None and (found[0] != " " or not self.rules.remove_extra_whitespaces):
                front = at
            for letter in found[0]:
                if letter != " " or not self.rules.remove_extra_whitespaces or (out and out[-1] != " "):
                    out.append(letter)
                    starts.append(at)
            at += found[1]
        end = len(data)
        if self.rules.remove_extra_whitespaces:
            while out and out[-1] == " ":
                out.pop()
                end = starts.pop()
        if self.rules.add_dummy_prefix and (out or not self.rules.remove_extra_whitespaces):
            out.insert(0, " ")
            starts.insert(0, front)
        return "".join(out).replace(" ", SPACE), np.array([*starts, end], np.int64)

    def _word(self, word: str, front: str, known: Memory) -> bytes:
        """The ids of `front` and `word`; `known` has those of shorter words with the same front."""
        if 1 < len(word) <= 64 and word[-2:] not in self.pairs:
            return known[word[:-1]] + self.words[word[-1]]
        return pack_ids(self._merge(front + word))

    def _merge(self, word: str) -> list[int]:
        rank = self.rank.get
        parts = list(word)
        if len(parts) > _LONG:
            parts = self._merge_long(parts)
        else:
            ranks = [rank(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            while ranks and (least := min(ranks)) != _NEVER:
                i = ranks.index(least)
                parts[i] += parts[i + 1]
                del parts[i + 1], ranks[i]
                if i:
                    ranks[i - 1] = rank(parts[i - 1] + parts[i], _NEVER)
                if i < len(ranks):
                    ranks[i] = rank(parts[i] + parts[i + 1], _NEVER)
        ids = []
        for part in parts:
            if part in self.ids:
                ids.append(self.ids[part])
            else:
                ids += [self.byte_ids[b] for b in part.encode()]
        return ids

    def _merge_long(self, parts: list[str]) -> list[str]:
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[int, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                both = parts[i] + parts[after[i]]
                if both in self.rank:
                    heapq.heappush(heap, (self.rank[both], i, both))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, both = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != both:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = both, "", after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p]

    def encode(self, normalised: str) -> bytes:
        """The ids of a normalised text, without begin and end."""
        if not self.cuts:
            return pack_ids(self._merge(normalised))
        if SPACE * 2 not in normalised and normalised.startswith(SPACE):
            return b"".join(map(self.later.__getitem__, normalised[1:].split(SPACE)))
        return b"".join(map(self.words.__getitem__, _WORDS.findall(normalised)))

    def spans(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the original bytes each piece of a normalised text begins and ends.

        Of the byte pieces of one character the last has its span; the others are empty.
        """
        value = self.byte_of[ids]
        following = np.append(value[1:], -1)
        ends = np.cumsum(np.where(value < 0, self.length[ids], (following < 0x80) | (following >= 0xC0)))
        return starts[np.concatenate([[0], ends[:-1]]).astype(np.int64)], starts[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The text of these ids; ids that the model lacks stand for nothing."""
        numbers = ids[ids < len(self.surface)]
        parts = list(map(self.surface.__getitem__, numbers.tolist()))
        strip = self.rules.add_dummy_prefix or self.rules.remove_extra_whitespaces
        for i, number in enumerate(numbers if strip else ()):
            if self.control[number]:
                continue
            marked = bool(self.length[number]) and parts[i].startswith(b" ")
            parts[i] = parts[i][marked:]
            if parts[i] or (marked and not self.rules.remove_extra_whitespaces):
                break
        # Bytes on two sides of a control piece make no character together.
        runs = [0, *np.flatnonzero(self.control[numbers]).tolist(), len(parts)]
        return "".join([b"".join(parts[i:j]).decode("utf-8", "each-byte") for i, j in zip(runs, runs[1:])])


@lru_cache(maxsize=1)  # a worker process keeps its words from task to task
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", ends: bool = True, decode: bool = False
) -> DataFrame:
    """The pieces of every whole text, and the bytes that each stands for.

    `model`: a SentencePiece BPE model file that every executor can open.
    Returns, for every input row, the id column, n_tokens, `ids` (little-endian
    unsigned 32-bit integers), and `begins` and `ends` (64-bit integers: where each
    piece's bytes lie in the text's UTF-8). With `ends`, the ids of begin and
    end of text are put around; their spans are empty. A null text counts as
    empty. With `decode`, `decoded` is the text that the ids stand for.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(model)
        first, last = (np.array([i] if ends else [], "<u4") for i in (pieces.begin, pieces.end))
        for batch in small_batches(batches, most=1 << 20):  # spans take more room than the text
            rows = []
            for text in batch.column(1):
                normalised, starts = pieces.normalise(text.as_py() or "")
                ids = np.frombuffer(pieces.encode(normalised), "<u4")
                begin, end = pieces.spans(ids, starts) if len(ids) else (starts[:0], starts[:0])
                final = starts[-1:] if ends else starts[:0]
                ids = np.concatenate([first, ids, last])
                row = [
                    len(ids), ids.tobytes(), np.concatenate([final * 0, begin, final]).tobytes(),
                    np.concatenate([final * 0, end, final]).tobytes(),
                ]
                rows.append([*row, pieces.decode(ids)] if decode else row)
            columns = list(zip(*rows)) or [[]] * (4 + decode)
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                [id_col, "n_tokens", "ids", "begins", "ends", "decoded"][: 5 + decode],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        encode, f"`{id_col}` {kind}, n_tokens long, ids binary, begins binary, ends binary" + ", decoded string" * decode)


def run_piece_round_trip(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, tables_dir, "documents"), model, decode=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2(F.concat("begins", "ends"), 256).alias("spans_sha256"),
    )
