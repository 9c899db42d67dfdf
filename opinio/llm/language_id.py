"""Language identification with a small convolutional network over bytes.

Texts are cut into windows of `WINDOW` bytes. Each byte has a learnt vector;
filters of several widths slide over them, the strongest response of each
filter in the window is kept, and a softmax layer names the language. A text's
languages are weighed by the bytes of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.session import read_table, stage_table

WINDOW = 256
TRAINING_ROWS = 6_000  # documents that a network is trained on, at most; one window of each
UNKNOWN = "und"
_WIDTHS, _FILTERS, _SIZE = (2, 3, 4), 12, 8
_LETTER = regex.compile(r"\p{L}")


def windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-padded windows covering all texts, the text and the bytes of each."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    joined = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    length = np.array([len(t) for t in texts], np.int64)
    return (
        np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), owner,
        np.minimum(WINDOW, length[owner] - place * WINDOW),
    )


@dataclass
class ByteNetwork:
    """The network's weights; filters of every width share one matrix with zeros behind short ones."""

    languages: list[str]
    vectors: np.ndarray  # 256 x _SIZE
    filters: np.ndarray  # widest * _SIZE x all filters
    bias: np.ndarray
    output: np.ndarray  # all filters x languages
    offset: np.ndarray

    def _columns(self, rows: np.ndarray) -> np.ndarray:
        """The bytes' vectors under each position of the widest filter."""
        widest = max(_WIDTHS)
        padded = np.pad(self.vectors[rows], ((0, 0), (0, widest - 1), (0, 0)))
        slid = np.lib.stride_tricks.sliding_window_view(padded.reshape(len(rows), -1), widest * _SIZE, axis=1)
        return np.ascontiguousarray(slid[:, ::_SIZE]).reshape(-1, widest * _SIZE)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        response = (self._columns(rows) @ self.filters).reshape(len(rows), WINDOW, -1)
        return response.max(axis=1) + self.bias, response

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        parts = []
        for i in range(0, len(rows), 128):
            score = np.maximum(self.pooled(rows[i : i + 128])[0], 0) @ self.output + self.offset
            odds = np.exp(score - score.max(axis=1, keepdims=True))
            parts.append(odds / odds.sum(axis=1, keepdims=True))
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))


def _mask() -> np.ndarray:
    mask = np.zeros((max(_WIDTHS) * _SIZE, len(_WIDTHS) * _FILTERS), np.float32)
    for i, width in enumerate(_WIDTHS):
        mask[: width * _SIZE, i * _FILTERS : (i + 1) * _FILTERS] = 1
    return mask


def train_network(rows: np.ndarray, names: Sequence[str], epochs: int = 12, seed: int = 11) -> ByteNetwork:
    """Train by stochastic gradients (Adam) on windows and their languages."""
    languages = sorted(set(names))
    target = np.array([languages.index(n) for n in names])
    random, mask = np.random.default_rng(seed), _mask()
    draw = lambda *shape, scale: random.normal(scale=scale, size=shape).astype(np.float32)
    net = ByteNetwork(
        languages, draw(256, _SIZE, scale=0.5), draw(*mask.shape, scale=0.3) * mask,
        np.zeros(mask.shape[1], np.float32), draw(mask.shape[1], len(languages), scale=0.2),
        np.zeros(len(languages), np.float32),
    )
    weights = [net.vectors, net.filters, net.bias, net.output, net.offset]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    epochs, step = max(epochs, 2_000 * epochs // max(len(rows), 1)), 0
    widest = max(_WIDTHS)
    for _ in range(min(epochs, 100)):
        order = random.permutation(len(rows))
        for i in range(0, len(rows), 64):
            pick = order[i : i + 64]
            x, n = rows[pick], len(pick)
            value, response = net.pooled(x)
            active = np.maximum(value, 0)
            score = active @ net.output + net.offset
            odds = np.exp(score - score.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(n), target[pick]] -= 1
            error /= n
            back = (error @ net.output.T) * (value > 0)
            # Only the strongest position of each filter takes part.
            best = response.argmax(axis=1)
            padded = np.pad(x, ((0, 0), (0, widest - 1)))
            under = padded[np.arange(n)[:, None, None], best[:, :, None] + np.arange(widest)]
            inputs = net.vectors[under] * (best[:, :, None] + np.arange(widest) < WINDOW)[..., None]
            to_filters = np.einsum("nf,nfi->if", back, inputs.reshape(n, best.shape[1], -1)) * mask
            to_vectors = np.zeros_like(net.vectors)
            spread = back[:, :, None, None] * net.filters.T.reshape(1, -1, widest, _SIZE)
            np.add.at(to_vectors, under.ravel(), spread.reshape(-1, _SIZE))
            step += 1
            for w, g, m, s in zip(weights, [to_vectors, to_filters, back.sum(0), active.T @ error, error.sum(0)], mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-7)
    return net


def fit_languages(docs: DataFrame, may_learn: Column | None = None, training_rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """Train on documents whose `lang` is known.

    `may_learn` is a condition on doc_id. Of the rows it allows, the
    `training_rows` with the smallest id hashes are used, each with one window
    from a place in its text that the hash decides. None if there are none.
    """
    usable = docs.where("lang is not null and length(text) > 0")
    usable = usable if may_learn is None else usable.where(may_learn)
    data, mark = F.col("text").cast("binary"), F.xxhash64("doc_id")
    rows = (
        usable.select("lang", "doc_id", mark.alias("mark"),
                      F.substring(data, (F.pmod(mark, F.greatest(F.octet_length("text") - WINDOW, F.lit(1))) + 1).cast("int"), F.lit(WINDOW)).alias("part"))
        .orderBy("mark", "doc_id").limit(training_rows).select("part", "lang").collect()
    )
    if not rows:
        return None
    return train_network(windows([bytes(r["part"]) for r in rows])[0], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every whole text.

    score is the share of the text, weighed by certainty, in that language.
    A text that is null or has no letter is `und` with score 0, as is every
    text where there was nothing to learn from.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            data = [t.encode() if network and _LETTER.search(t) else b"" for t in texts]
            names, scores = [UNKNOWN] * len(data), [0.0] * len(data)
            rows, owner, length = windows(data)
            if len(rows):
                shares = np.zeros((len(data), len(network.languages)))
                np.add.at(shares, owner, network.probabilities(rows) * length[:, None])
                for i in np.unique(owner).tolist():
                    best = int(shares[i].argmax())
                    names[i], scores[i] = network.languages[best], min(1.0, float(shares[i, best] / len(data[i])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], [id_col, "lang_pred", "score"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(identify, f"`{id_col}` {kind}, lang_pred string, score double")


def drop_unknown_language(docs: DataFrame, lost: float = 0.005) -> DataFrame:
    """The documents that are in one of the languages learnt from `docs`.

    A tenth of the labelled documents is not learnt from. Texts whose score is
    lower than all but the share `lost` of those recognised among them are
    taken to be in no learnt language.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 3
    found = stage_table(identify_languages(docs, fit_languages(docs, ~held_out)), "languages")
    recognised = docs.where(held_out).select("doc_id", "lang").join(found, "doc_id").where("lang = lang_pred")
    least = recognised.agg(F.percentile_approx("score", lost, 10_000)).first()[0] or 0.0
    unknown = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least))
    return docs.join(unknown.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def run_identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of all documents, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    outside = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, fit_languages(docs, ~outside))
    return found.select("doc_id", outside.alias("held_out"), "lang_pred", "score")
