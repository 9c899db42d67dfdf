"""Word-shingle fingerprints of whole texts, many texts at a time."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5  # words in a shingle
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ANY_SPACE = re.compile(rb"[\t-\r ]")
_CHUNK = 1 << 19  # bytes hashed together


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of `data`, and where each begins."""
    size = 1 << max(len(data), _CHUNK).bit_length()
    up, down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    edge = np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    # Running polynomial of all bytes; a word's part, divided by the power of its place, is its hash.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * up[: len(data)])])
    return _mix((total[ends] - total[starts]) * down[starts]), starts


def _sequence_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for every `WORDS` words in a row."""
    full = words[: max(0, len(words) - WORDS + 1)].copy()
    for k in range(1, WORDS):
        full = full * np.uint64(_BASE) + words[k : k + len(full)]
    return _mix(full)


def _short_sequence(words: np.ndarray) -> np.ndarray:
    whole = words[:1] + np.uint64(len(words))
    for k in range(1, len(words)):
        whole = whole * np.uint64(_BASE) + words[k : k + 1]
    return _mix(whole)


def _hash_chunk(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The shingles of several texts, hashed together."""
    words, starts = _word_hashes(np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8))
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    full = _sequence_hashes(words)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= WORDS:
            found = np.sort(full[a : b - WORDS + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield _short_sequence(words[a:b])


def _hash_long(text: bytes) -> np.ndarray:
    """The shingles of one long text, hashed piece by piece."""
    found, last, at = [], np.zeros(0, np.uint64), 0
    while at < len(text):
        # A piece ends before white space, so that no word is cut.
        space = _ANY_SPACE.search(text, at + _CHUNK)
        end = space.start() if space else len(text)
        words, _ = _word_hashes(np.frombuffer(text[at:end].lower(), np.uint8))
        words = np.concatenate([last, words])
        found.append(np.unique(_sequence_hashes(words)))
        last, at = words[1 - WORDS :], end
    found = np.unique(np.concatenate(found))
    return found if len(found) else _short_sequence(last)


def shingle_sets(texts: Sequence[str | None]) -> list[np.ndarray]:
    """The distinct 5-word shingles of each text, as ascending 64-bit fingerprints.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer words has its whole sequence as its one shingle; a null text
    or one without words has none.
    """
    sets: list[np.ndarray] = []
    held: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode()
        if held and size + len(data) > _CHUNK:
            sets += _hash_chunk(held)
            held, size = [], 0
        if len(data) > _CHUNK:
            sets.append(_hash_long(data))
        else:
            held.append(data)
            size += len(data) + 1
    return sets + list(_hash_chunk(held))


def small_batches(batches: Iterable[pa.RecordBatch], column: int = 1, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts have about `most` bytes, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, end - at)
            at = end
