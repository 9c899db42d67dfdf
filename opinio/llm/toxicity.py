"""Toxic passages by maximum-scoring segments.

Every word is scored by its log-odds between toxic and clean training texts,
with a Dirichlet prior that pulls rare words towards the whole corpus. One
linear scan finds all segments whose score cannot be raised by growing or
shrinking them. How surprising the best segment is for a clean text of this
length follows an extreme-value law; a two-parameter curve turns that into a
probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.session import read_table, stage_table

TRAINING_ROWS = 20_000  # labelled documents that a model is fitted on, at most
_WORD = re.compile(r"[^\W_]+")
_STEM = 4  # letters of the stem that speaks for words not known by themselves
_PRIOR = 0.05  # prior counts as a share of a word's own
_SURE = 2.6  # standard errors by which a word's log-odds must differ from 0
_MARGIN = 1.0  # taken off every word's score, so that plain text scores below 0 and segments end
_CERTAIN = 30.0  # surprise beyond which nothing more is learnt
_MOST_WORDS = 50_000  # size bound of the model that tasks receive
_SPANS = "array<struct<first_word:int,last_word:int,score:double>>"


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def stem(word: str) -> str:
    return word[:_STEM] + "*"


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the extreme-value rate and the final curve."""

    weights: dict[str, float]  # of words and of stems
    neutral: float
    rate: float
    intercept: float
    slope: float

    def segments(self, words: list[str]) -> list[tuple[int, int, float]]:
        """All maximal scoring segments: first word, last word, score."""
        if not words:
            return []
        known, neutral = self.weights.get, self.neutral
        scores = np.array([known(w) or known(w[:_STEM] + "*", neutral) for w in words])
        after = np.cumsum(scores)
        # Candidates in order, each with the running total before and after it.
        found: list[tuple[int, int, float, float]] = []
        for i in np.flatnonzero(scores > 0).tolist():
            first, left, right = i, float(after[i] - scores[i]), float(after[i])
            while True:
                j = len(found) - 1
                while j >= 0 and found[j][2] >= left:
                    j -= 1
                if j < 0 or found[j][3] >= right:
                    break
                first, left = found[j][0], found[j][2]
                del found[j:]
            found.append((first, i, left, right))
        return [(a, b, right - left) for a, b, left, right in found]

    def surprise(self, best: float, words: int) -> float:
        """Negative log of how many segments this good a clean text of that length has."""
        return min(self.rate * best - math.log(words + 1), _CERTAIN)

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.intercept + self.slope * surprise))))


def _rate(weights: dict[str, float], clean: dict[str, float], neutral: float) -> float:
    """The positive root of E[exp(rate * score)] = 1 over words of clean texts, 8 at most."""
    scores = np.array([weights[w] for w in weights])
    shares = np.array([clean.get(w, 0.0) for w in weights])
    rest = max(0.0, 1 - shares.sum())
    low, high = 0.0, 8.0
    for _ in range(60):
        middle = (low + high) / 2
        above = (shares * np.exp(middle * scores)).sum() + rest * math.exp(middle * neutral) > 1
        low, high = (low, middle) if above else (middle, high)
    return max(low, 0.05)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method, lightly held towards 0."""
    features = np.stack([np.ones_like(x), x], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (y - p) - 0.05 * beta
        beta = beta + np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.05 * np.eye(2), gradient)
        beta = np.clip(beta, -50, 50)
    return float(beta[0]), max(float(beta[1]), 0.0)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, training_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Fit on labelled documents.

    `docs`: (doc_id, text); `labels`: (doc_id, toxic 0 or 1). `may_learn`, a
    condition on doc_id, says which rows may be learnt from. Of those, the
    `training_rows` with the smallest id hashes are used. Null labels and
    texts are passed over; without any toxic example every text scores 0.
    """
    usable = labels.where(F.col("toxic").isin(0, 1))
    usable = usable if may_learn is None else usable.where(may_learn)
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    examples = stage_table(
        docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id"), "toxicity-training"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = Counter[str](), Counter[str]()
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                words = set(words_of(text.as_py()))  # once, however often a text repeats them
                totals[toxic].update(words | {stem(w) for w in words})
        words = list(totals[0] | totals[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *[pa.array([t[w] for w in words], pa.int64()) for t in totals]],
            ["word", "clean", "toxic"],
        )

    counts = stage_table(
        examples.select("text", "toxic").mapInArrow(count, "word string, clean long, toxic long")
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxicity-words",
    )
    n0, n1 = (x or 0 for x in counts.agg(F.sum("clean"), F.sum("toxic")).first())
    if not n0 or not n1:
        return ToxicityModel({}, -1.0, 1.0, -500.0 if not n1 else 500.0, 0.0)
    prior, total_prior = _PRIOR * (F.col("clean") + F.col("toxic")), _PRIOR * (n0 + n1)
    odds = lambda name, n: (F.col(name) + prior) / (n + total_prior - F.col(name) - prior)
    weight = F.log(odds("toxic", n1)) - F.log(odds("clean", n0))
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    kept = (
        counts.withColumns({"weight": weight, "sure": F.abs(weight / error)}).where(F.col("sure") >= _SURE)
        .orderBy(F.desc("sure"), "word").limit(_MOST_WORDS).collect()
    )
    weights = {r["word"]: r["weight"] - _MARGIN for r in kept}
    neutral = -_MARGIN
    rate = _rate(weights, {r["word"]: r["clean"] / n0 for r in kept}, neutral)
    draft = ToxicityModel(weights, neutral, rate, 0.0, 1.0)
    seen = score_toxicity(examples, draft).join(examples.select("doc_id", "toxic"), "doc_id").select("surprise", "toxic").toPandas()
    x = seen["surprise"].to_numpy(float)
    centre, spread = x.mean(), x.std() or 1.0
    a, b = _logistic((x - centre) / spread, seen["toxic"].to_numpy(float))
    return ToxicityModel(weights, neutral, rate, a - b * centre / spread, b / spread)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text.

    Returns (id, score from 0 to 1, surprise, passages): passages are the
    maximal segments that a clean text of this length would hold less than
    one of, as word positions. A null text counts as empty.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            surprises, passages = [], []
            for text in batch.column(1):
                words = words_of(text.as_py() or "")
                found = model.segments(words)
                surprises.append(model.surprise(max((s for *_, s in found), default=0.0), len(words)))
                passages.append([
                    {"first_word": a, "last_word": b, "score": s} for a, b, s in found if model.surprise(s, len(words)) > 0
                ])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([model.probability(x) for x in surprises], pa.float64()),
                pa.array(surprises, pa.float64()), pa.array(passages, _PASSAGES),
            ], [id_col, "score", "surprise", "passages"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, score double, surprise double, passages {_SPANS}")


_PASSAGES = pa.list_(pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())]))


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training: crc32 of its id as text, modulo `folds`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model fitted on `labels` does not call toxic."""
    model = fit_toxicity(docs, labels)
    toxic = score_toxicity(docs, model).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    scored = score_toxicity(docs, fit_toxicity(docs, labels, ~held_out(5, 0)))
    return scored.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
