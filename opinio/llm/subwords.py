"""Byte-level subword vocabularies: splitting text and remembering words.

A byte-level vocabulary splits text into pieces (a word with the space before
it, a run of digits, of punctuation, of white space) and merges bytes within
each piece. A single space between two other characters always starts a piece,
so text can be cut there and the ids of each word remembered.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache

import regex

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# A space beside other white space may belong to a longer piece.
_RUN_OF_SPACE = re.compile(r"\s (?:\s|\Z)")
_PLAIN_SPACE = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED = 700_000  # entries a store keeps before starting afresh; bounds memory only


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a vocabulary file."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class Memory(dict):
    """Results of a function by argument, emptied when it is full."""

    def __init__(self, compute: Callable[[str], bytes], most: int = REMEMBERED):
        super().__init__()
        self.compute = compute
        self.most = most

    def __missing__(self, key: str) -> bytes:
        value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


class Vocabulary:
    """A byte-level vocabulary file (the JSON of the `tokenizers` library)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        if content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        self.ids: dict[str, int] = content["model"]["vocab"]
        self.merges = [m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}

    def token_bytes(self) -> list[bytes]:
        """The bytes each id stands for."""
        byte_of = {letter: i for i, letter in enumerate(byte_letters())}
        table = {i: bytes(byte_of[c] for c in token) for token, i in self.ids.items()}
        table |= {i: text.encode() for text, i in self.special.items()}
        return [table.get(i, b"") for i in range(max(table) + 1)]


class TextEncoder:
    """Encodes whole texts with a function that encodes one piece.

    Results are bytes: ids as little-endian unsigned 32-bit integers. Each of
    three stores keeps at most `remembered` results, of some 200 bytes each.
    """

    def __init__(self, vocabulary: Vocabulary, encode_piece: Callable[[str], Iterable[int]], remembered: int = REMEMBERED):
        self.pieces = Memory(lambda piece: pack_ids(encode_piece(piece)), remembered)
        self.first = Memory(self._word, remembered)
        self.later = Memory(lambda word: self._word(" " + word), remembered)
        self.special = {text: pack_ids([i]) for text, i in vocabulary.special.items() if text}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.markers = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

    def _word(self, word: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(word)))

    def _plain(self, text: str) -> bytes:
        words = _PLAIN_SPACE.split(text) if _RUN_OF_SPACE.search(text) else text.split(" ")
        return self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:]))

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.markers is None or not self.markers.search(text):
            return self._plain(text)
        return b"".join(
            self.special[part] if part in self.special else self._plain(part)
            for part in self.markers.split(text) if part
        )


def pack_ids(ids: Iterable[int]) -> bytes:
    ids = list(ids)
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)  # a worker process keeps its words from task to task
def library_encoder(path: str) -> TextEncoder:
    """An encoder whose merges are done by the `tokenizers` library."""
    from tokenizers import Tokenizer

    letters = str.maketrans({chr(i): letter for i, letter in enumerate(byte_letters())})
    model = Tokenizer.from_file(path).model

    def encode_piece(piece: str) -> list[int]:
        return [t.id for t in model.tokenize(piece.encode().decode("latin-1").translate(letters))]

    return TextEncoder(Vocabulary(path), encode_piece)
