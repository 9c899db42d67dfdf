"""Collocations: phrases whose words occur together far more often than apart.

Every task turns its documents into shards of at most `SHARD` words and builds
a bidirectional word index (two Burrows-Wheeler transforms, of the shard and of
its reverse) for each. A phrase is an interval in both. Extending all intervals
of one length by a word, to the right in the one and to the left in the other,
lists the phrases of the next length with their counts. The shards' counts are
then added up in Spark.

A phrase is frequent only if its parts are. Phrases are therefore counted by
length, and a filter of fixed size tells the tasks which shorter phrases are
frequent. It may let others pass, which costs time only: the counts are exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.operators.joins import bounded_broadcast
from opinio.session import read_table, stage_table

_BITS = 20  # of a word's number within a shard
SHARD = (1 << _BITS) - 16
_CHUNK = 1 << 19  # bytes of a text that are split into words at once
_FILTER_BITS = 26  # the filter of frequent phrases takes 8 MB, whatever the input
_CAPITALS, _BREAKS = bytes(range(65, 91)), b".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(_CAPITALS + _BREAKS + b"\t", _CAPITALS.lower() + b"," * len(_BREAKS) + b" ")


def _words(text: str) -> Iterator[list[bytes]]:
    """The words of a text in lists of limited size; a comma stands for a break."""
    data = text.encode().translate(_PLAIN).replace(b",", b" , ")
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _CHUNK)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


class _Numbers(dict):
    """The number of each word of a group, given out as words come."""

    def __init__(self, shard: _Shard, group: str | None):
        super().__init__({b",": 0})
        self.shard, self.group = shard, group

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.shard.words)
        self.shard.words.append(word)
        self.shard.groups.append(self.group)
        return number


class _Shard:
    """Words as numbers; 0 is a break between phrases. Equal words of two groups have two numbers."""

    def __init__(self):
        self.words, self.groups, self.size = [b""], [None], 1
        self.parts = [np.zeros(1, np.int32)]
        self.numbers: dict[str | None, _Numbers] = {}

    def add(self, group: str | None, words: list[bytes]) -> None:
        known = self.numbers.get(group)
        if known is None:
            known = self.numbers[group] = _Numbers(self, group)
        self.parts.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def text(self) -> np.ndarray:
        return np.concatenate([*self.parts, np.zeros(1, np.int32)])

    def close(self) -> None:
        """Free what only adding words needs."""
        self.parts = [self.text()[:-1]]
        self.numbers.clear()


def _shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[_Shard]:
    """All documents' words; a phrase of `length` words lies in exactly one shard."""
    shard = _Shard()
    for batch in batches:
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            last: list[bytes] = []
            for words in _words(text.as_py() or ""):
                if shard.size + len(words) >= SHARD:
                    shard.close()
                    yield shard
                    shard = _Shard()
                    shard.add(group, last)
                shard.add(group, words)
                last = (last + words)[1 - length :] if length > 1 else []
            shard.add(group, [b","])
    shard.close()
    yield shard


def _order(keys: np.ndarray) -> np.ndarray:
    """The stable order of at most `SHARD` keys of up to twice `_BITS` bits: sorting packed integers beats `argsort`."""
    packed = keys.astype(np.int64)
    packed <<= _BITS
    packed |= np.arange(len(keys), dtype=np.int32)
    packed.sort()
    packed &= (1 << _BITS) - 1
    return packed.astype(np.int32)


class _Index:
    """The Burrows-Wheeler transform of a text, sorted by the first `depth` words of each suffix."""

    def __init__(self, text: np.ndarray, depth: int):
        padded = np.concatenate([text, np.zeros(depth, text.dtype)])
        before = np.arange(len(text), dtype=np.int32)
        for i in reversed(range(depth)):
            before = before[_order(padded[before + i])]
        self.symbols = text[before - 1]
        self.places = np.empty(len(text), np.int32)  # where the suffix that starts one word earlier stands
        self.places[_order(self.symbols)] = np.arange(len(text), dtype=np.int32)

    def extend(self, starts: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every extension of every interval by one word.

        `others`: the intervals' starts in the index of the reversed text.
        Returns (interval, word, start, start in the other index, size).
        """
        ends = np.cumsum(sizes)
        rows = np.repeat((starts - ends + sizes).astype(np.int32), sizes)
        rows += np.arange(len(rows), dtype=np.int32)
        key = np.repeat(np.arange(len(sizes)), sizes)
        key <<= _BITS
        key |= self.symbols[rows]
        order = _order(key)
        key.sort()
        first = np.flatnonzero(np.concatenate([np.ones(min(1, len(key)), bool), key[1:] != key[:-1]])).astype(np.int32)
        places, total, key = self.places[rows[order[first]]], len(key), key[first]
        del rows, order
        interval, word = (key >> _BITS).astype(np.int32), (key & (1 << _BITS) - 1).astype(np.int32)
        found = (
            interval, word, places,
            # Smaller words in the interval come first in the other index too.
            (others[interval] + first - (ends - sizes)[interval]).astype(np.int32), np.diff(np.append(first, np.int32(total))),
        )
        return tuple(x[word > 0] for x in found)


def _slots(hashes: list[np.ndarray]) -> np.ndarray:
    """The place in the filter of the phrases whose words have these hashes."""
    mixed = np.zeros(len(hashes[0]), np.uint64)
    for h in hashes:
        mixed = (mixed ^ h) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - _FILTER_BITS)


def _word_hash(group: str | None, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, zlib.crc32((group or "").encode()))


def phrases_of(shard: _Shard, length: int, frequent: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """All phrases of `length` words as columns of word numbers, with their counts.

    With `frequent`, the filter of frequent phrases one word shorter, those
    that hold none but such phrases.
    """
    text = shard.text()
    sizes = np.bincount(text, minlength=len(shard.words))
    starts = np.cumsum(sizes) - sizes
    columns = [(np.flatnonzero(sizes[1:]) + 1).astype(np.int32)]
    sizes, starts = sizes[columns[0]], starts[columns[0]]
    others = starts
    if frequent is not None:
        hashes = np.array([_word_hash(g, w) for g, w in zip(shard.groups, shard.words)], np.uint64)
    left = _Index(text, length) if length > 2 else None
    right = _Index(text[::-1], length) if length > 1 else None
    del text
    for grown in range(1, length + 1):
        if grown > 1 and grown % 2 == 0:
            interval, word, others, starts, sizes = right.extend(others, starts, sizes)
            columns = [*[c[interval] for c in columns], word]
        elif grown > 1:
            interval, word, starts, others, sizes = left.extend(starts, others, sizes)
            columns = [word, *[c[interval] for c in columns]]
        if frequent is not None and grown >= length - 1:
            keep = np.ones(len(sizes), bool)
            for i in range(grown - length + 2):
                slot = _slots([hashes[c] for c in columns[i : i + length - 1]])
                keep &= (frequent[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
            columns, starts, others, sizes = [c[keep] for c in columns], starts[keep], others[keep], sizes[keep]
    return columns, sizes


def count_phrases(docs: DataFrame, length: int, frequent: np.ndarray | None = None) -> DataFrame:
    """(group, phrase, n): how often each phrase of `length` words occurs in a group's texts.

    `docs`: (group string, text string), nulls allowed. A-Z are lower-cased; words part at spaces and
    tabs; phrases do not reach across `.,;:!?` and line breaks. `frequent`:
    see `phrases_of`.
    """
    shared = None if frequent is None else docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, length):
            columns, sizes = phrases_of(shard, length, None if shared is None else shared.value)
            words, groups = pa.array(shard.words, pa.binary()).cast(pa.string()), pa.array(shard.groups, pa.string())
            for i in range(0, len(sizes), 1 << 16):
                part = [pa.array(c[i : i + (1 << 16)]) for c in columns]
                phrase = pc.binary_join_element_wise(*[words.take(p) for p in part], " ")
                n = pa.array(sizes[i : i + (1 << 16)], pa.int64())
                yield pa.RecordBatch.from_arrays([groups.take(part[0]), phrase, n], ["group", "phrase", "n"])
            # Before the next shard is read.
            del shard, columns, sizes, words, groups

    found = docs.select("group", "text").mapInArrow(count, "group string, phrase string, n long")
    return found.groupBy("group", "phrase").agg(F.sum("n").alias("n"))


def _filter_of(phrases: DataFrame) -> np.ndarray:
    """A bit for each of these phrases (group, phrase) in a filter of fixed size."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, texts = batch.column(0).to_pylist(), [p.encode().split(b" ") for p in batch.column(1).to_pylist()]
            if texts:
                hashes = [np.array([_word_hash(g, w) for g, w in zip(groups, column)], np.uint64) for column in zip(*texts)]
                yield pa.RecordBatch.from_arrays([pa.array(_slots(hashes).astype(np.int64))], ["slot"])

    bits = (
        phrases.select("group", "phrase").mapInArrow(slots, "slot long")
        .groupBy(F.shiftright("slot", 6).alias("place")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits"))
    ).toArrow()
    table = np.zeros(1 << _FILTER_BITS - 6, np.uint64)
    table[bits.column("place").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    return table


def find_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, nested_percent: int = 50) -> DataFrame:
    """Phrases of 2 to `max_words` words by how much more often they occur than their parts suggest.

    `docs`: (group string, text string); nothing is compared across groups; a null group is one of its own.
    Returns (group, phrase, a, l, r, n, score): a counts the phrase, l and r the
    two parts of its weakest cut, n all words of the group; score is
    1,000,000 * a * a / (l * r), rounded down. A phrase that occurs fewer than
    `min_count` times is left out, as is one that lies within a longer such phrase in
    `nested_percent` of its occurrences. Texts that are null or hold no words add nothing.
    """
    words = stage_table(count_phrases(docs, 1), "word-counts")
    totals = words.groupBy("group").agg(F.sum("n").alias("total"))
    lengths = [words.where(F.col("n") >= min_count)]
    for length in range(2, max_words + 1):
        counted = count_phrases(docs, length, _filter_of(lengths[-1])).where(F.col("n") >= min_count)
        lengths.append(stage_table(counted, "phrase-counts"))
    counts = lengths[0]
    for longer in lengths[1:]:
        counts = counts.union(longer)
    # Null groups join as well under a name that no group has.
    key = F.coalesce(F.concat(F.lit("="), "group"), F.lit("-")).alias("key")
    counts = counts.select(key, "phrase", F.col("n").alias("a"))
    size = F.size(F.split("phrase", " "))
    candidates = counts.where(size > 1)

    part = lambda start, count: F.array_join(F.slice(F.split("phrase", " "), start, count), " ")
    cut = F.col("cut")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "*", part(F.lit(1), cut).alias("first"), part(cut + 1, size - cut).alias("rest"))
    small = bounded_broadcast(counts)
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    weakest = (
        cuts.join(small.select("key", F.col("phrase").alias("first"), F.col("a").alias("l")), ["key", "first"])
        .join(small.select("key", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["key", "rest"])
        # A part is never rarer than the phrase, so the quotient is a million at most.
        .withColumn("top", F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")).cast("decimal(31,0)"))
        .withColumn("below", exact("l") * exact("r")).withColumn("score", F.expr("top div below"))
        .groupBy("key", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: part(start, n)))))
    holders = candidates.where(size > 2).select("key", F.col("a").alias("held"), inner.alias("phrase")).groupBy("key", "phrase").agg(F.max("held").alias("held"))
    totals = totals.select(key, "group", F.col("total").alias("n"))
    return (
        weakest.join(holders, ["key", "phrase"], "left")
        .where(F.col("held").isNull() | (F.col("held") * 100 < F.col("a") * nested_percent))
        .join(bounded_broadcast(totals), "key").select("group", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def run_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    docs = read_table(spark, tables_dir, "documents").select(F.coalesce("lang", F.lit("und")).alias("group"), "text")
    best = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        find_collocations(docs).withColumn("rank", F.row_number().over(best).cast("long")).where("rank <= 2000")
        .select(F.col("group").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
    )
