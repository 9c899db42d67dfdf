"""TF-IDF + class-balanced logistic regression sentiment classifier.

Fitting builds the vocabulary, IDF and sparse TF-IDF vectors of the fitting
rows and runs MLlib's L-BFGS logistic regression, whose gradient is summed on
the executors. The model is its term table (term, index, idf, coefficient;
at most `max_terms` rows), the intercept and the stop list. Scoring never
builds vectors: each document's TF-IDF weights are joined to the broadcast
term table and summed per document, so it runs the same in batch and in
streaming micro-batches.

The inverse regularisation strength C maps to MLlib's regParam as 1 / (C * sum of weights),
with standardization off and no elastic net, which gives the minimiser of
C * sum(w * logloss) + |coef|^2 / 2 with an unpenalised intercept.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.operators import text_features as T
from opinio.operators.joins import bounded_broadcast
from opinio.operators.sampling import balanced_class_weights
from opinio.session import numbered_folders

MAX_ITER = 1000
ROWS_PER_FIT_PARTITION = 20_000


def _fit_partitions(spark: SparkSession, n_docs: int) -> int:
    return max(1, min(spark.sparkContext.defaultParallelism, -(-n_docs // ROWS_PER_FIT_PARTITION)))
TOLERANCE = 1e-6


@dataclass
class SentimentModel:
    terms: DataFrame  # term, index, df, idf, coefficient
    intercept: float
    stop_words: list[str] = field(default_factory=lambda: list(T.ENGLISH_STOP_WORDS))
    c: float = 1.0
    n_docs: int = 0

    @property
    def vocabulary_size(self) -> int:
        return self.terms.count()


def featurize(docs: DataFrame, stop_words: list[str]) -> DataFrame:
    """(id, grams) of documents (id, text)."""
    return T.word_ngrams(T.remove_stop_words(T.tokenize(docs.select("id", "text")), stop_words)).select(
        "id", "grams"
    )


def _vector_udf():
    """A small per-document helper: (size, sorted (index, weight) list) to a
    SparseVector. Defined locally so it is shipped to the Python workers by
    value and needs nothing but pyspark there."""
    def to_vector(size, entries):
        return SparseVector(size, [e["index"] for e in entries], [e["weight"] for e in entries])

    return F.udf(to_vector, VectorUDT())


@dataclass
class PreparedFit:
    """Vectorised fitting rows of one fitting set, reused for every C."""
    data: DataFrame  # label, _w, features
    idf: DataFrame  # term, df, idf, rank, index
    n_docs: int
    total_weight: float
    stop_words: list[str]

    def release(self) -> None:
        self.data.unpersist()
        self.idf.unpersist()


def prepare(rows: DataFrame, stop_words: list[str] | None = None,
            min_df: int = T.MIN_DF, max_terms: int = T.MAX_TERMS) -> PreparedFit:
    """Vocabulary, IDF, class weights and TF-IDF vectors of rows (id, text, target)."""
    stop = list(T.ENGLISH_STOP_WORDS if stop_words is None else stop_words)
    rows = rows.select("id", "text", "target")
    grams = featurize(rows, stop).persist()
    n_docs = grams.count()
    vocab = T.vocabulary(grams, min_df, max_terms)
    idf = T.idf_table(vocab, n_docs).withColumn("index", (F.col("rank") - 1).cast("int")).persist()
    size = idf.count()
    weights = T.tfidf(grams, idf).join(bounded_broadcast(idf.select("term", "index"), max_terms), "term")
    per_doc = weights.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("index", "weight"))).alias("_e"))
    class_w = bounded_broadcast(balanced_class_weights(rows).select("target", F.col("weight").alias("_w")))
    data = (
        rows.select("id", "target")
        .join(per_doc, "id", "left")
        .join(class_w, "target", "inner")
        .select(
            F.col("target").cast("double").alias("label"),
            "_w",
            _vector_udf()(F.lit(size), F.coalesce(F.col("_e"), F.array())).alias("features"),
        )
        # Iterative fitting scans these rows once per iteration: few, evenly
        # filled partitions keep each iteration's job small.
        .repartition(_fit_partitions(rows.sparkSession, n_docs))
        .persist()
    )
    total_weight = data.agg(F.sum("_w")).first()[0] or 1.0
    grams.unpersist()
    return PreparedFit(data, idf, n_docs, float(total_weight), stop)


def fit_prepared(prep: PreparedFit, c: float, cache_terms: bool = True) -> SentimentModel:
    """Logistic regression with inverse regularisation strength `c`.

    `cache_terms` keeps the model's term table cached; a model used once
    (a cross-validation fold) does not need it."""
    spark = prep.data.sparkSession
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="_w",
        regParam=1.0 / (c * prep.total_weight), elasticNetParam=0.0, standardization=False,
        fitIntercept=True, maxIter=MAX_ITER, tol=TOLERANCE,
    )
    lr_model = lr.fit(prep.data)
    coef = lr_model.coefficients.toArray().tolist()
    # At most max_terms coefficients come back to the driver.
    coef_df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(coef)], "index int, coefficient double")
    terms = prep.idf.join(coef_df, "index", "inner").select("term", "index", "df", "idf", "coefficient")
    if cache_terms:
        terms = terms.persist()
        terms.count()
    return SentimentModel(terms, float(lr_model.intercept), prep.stop_words, c, prep.n_docs)


def fit(rows: DataFrame, c: float = 1.0, stop_words: list[str] | None = None,
        min_df: int = T.MIN_DF, max_terms: int = T.MAX_TERMS) -> SentimentModel:
    """Fit on labelled rows (id, text, target); everything is fitted on `rows`."""
    prep = prepare(rows, stop_words, min_df, max_terms)
    try:
        return fit_prepared(prep, c)
    finally:
        prep.release()


def contributions(model: SentimentModel, docs: DataFrame) -> DataFrame:
    """(id, term, weight, coefficient, contribution) of each vocabulary term in documents (id, text)."""
    weights = T.tfidf(featurize(docs, model.stop_words), model.terms.select("term", "idf"))
    coef = bounded_broadcast(model.terms.select("term", "coefficient"), T.MAX_TERMS * 10)
    return weights.join(coef, "term").select(
        "id", "term", "weight", "coefficient", (F.col("weight") * F.col("coefficient")).alias("contribution"))


def margins(model: SentimentModel, docs: DataFrame) -> DataFrame:
    """(id, margin, known) for documents (id, text).

    margin = intercept + coefficients . tfidf(text); known: whether the text holds a vocabulary term.
    """
    dots = contributions(model, docs).groupBy("id").agg(F.sum("contribution").alias("_dot"))
    return docs.select("id").join(dots, "id", "left").select(
        "id", (F.lit(model.intercept) + F.coalesce(F.col("_dot"), F.lit(0.0))).alias("margin"),
        F.col("_dot").isNotNull().alias("known"),
    )


def predict(model: SentimentModel, docs: DataFrame) -> DataFrame:
    """(id, prediction, sentiment, confidence, known): class 1 when margin > 0;
    confidence is 100 times the predicted class's probability."""
    m = margins(model, docs)
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin")))
    positive = F.col("margin") > 0
    return m.select(
        "id",
        F.when(positive, 1).otherwise(0).alias("prediction"),
        F.when(positive, "POSITIVE").otherwise("NEGATIVE").alias("sentiment"),
        (F.lit(100.0) * F.when(positive, p1).otherwise(F.lit(1.0) - p1)).alias("confidence"),
        "known",
    )


def save(model: SentimentModel, path: str, store_version: int = 0) -> int:
    """Save the model as the newest one under `path`; returns its number.

    Every model has a folder `v=<n>` of its own, whose description is written last. `load`
    takes the newest folder that has one, so a stop at any point leaves
    the earlier model in use, and the switch to the new one is a single step.
    `store_version` records what the model was trained on.
    """
    spark = model.terms.sparkSession
    number = max(numbered_folders(spark, path, "v=", None), default=0) + 1
    folder = f"{path.rstrip('/')}/v={number:06d}"
    meta = {"intercept": model.intercept, "stop_words": model.stop_words, "c": model.c,
            "n_docs": model.n_docs, "store_version": store_version, "format": 1}
    model.terms.write.parquet(f"{folder}/terms")
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{folder}/meta")
    return number


def saved_models(spark: SparkSession, path: str) -> dict[int, int]:
    """The store version that each model saved under `path` was trained on, by the model's number."""
    numbers = numbered_folders(spark, path, "v=", "meta/_SUCCESS")
    return {n: json.loads(spark.read.text(f"{path.rstrip('/')}/v={n:06d}/meta").first()[0])["store_version"] for n in numbers}


def load(spark: SparkSession, path: str, number: int | None = None) -> SentimentModel:
    """Read the newest model under `path`, or an earlier one by its number.

    A missing or corrupt model raises ValueError.
    """
    try:
        folder = f"{path.rstrip('/')}/v={number or numbered_folders(spark, path, 'v=', 'meta/_SUCCESS')[-1]:06d}"
        meta = json.loads(spark.read.text(f"{folder}/meta").first()[0])
        terms = spark.read.parquet(f"{folder}/terms").select("term", "index", "df", "idf", "coefficient")
        if meta.get("format") != 1 or not math.isfinite(float(meta["intercept"])):
            raise ValueError("unknown model format")
        terms.count()  # reads every term file, so a damaged one fails here
    except Exception as exc:
        raise ValueError(f"no readable sentiment model at {path}: {exc}") from exc
    return SentimentModel(terms, float(meta["intercept"]), list(meta["stop_words"]),
                          float(meta["c"]), int(meta["n_docs"]))
