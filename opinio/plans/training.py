"""Training, tuning, evaluation and use of the sentiment classifier.

`train_classifier` reads the training input (store, or the newest
manifest's processed files when the store is empty), caps it in id order,
keeps the consistent rows, splits 80/20 by class, chooses C by five-fold
cross-validated accuracy on the training split, refits the best C on the
whole training split, evaluates it on the held-out split and saves it.
Vocabulary, IDF and class weights are refitted inside every fold, so no fit
sees its held-out fold and nothing fitted sees the test split.
"""

from __future__ import annotations

import statistics
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.operators import classifier as M
from opinio.operators import sampling
from opinio.operators.metrics import classification_report
from opinio.operators.text_features import remove_stop_words, tokenize
from opinio.plans.features import STOP_WORDS_SQL
from opinio.plans.load import load_landing_folder, training_input
from opinio.plans.store_reports import consistent_rows, ingest_manifest, limit_rows, training_filter_counts
from opinio.session import new_work_path, read_table, stage_table
from opinio.sources.store import ReviewStore

C_GRID = [0.01, 0.1, 0.5, 1.0, 5.0]
TOP_TERMS = 20
TOP_TOKENS = 25


def accuracy(model: M.SentimentModel, rows: DataFrame) -> float:
    """Share of labelled rows (id, text, target) predicted correctly."""
    pred = M.predict(model, rows.select("id", "text"))
    hit = pred.join(rows.select("id", "target"), "id").agg(
        F.avg((F.col("prediction") == F.col("target")).cast("double"))
    ).first()[0]
    return float(hit or 0.0)


def grid_search(train: DataFrame, grid: list[float] = C_GRID, n_folds: int = sampling.N_FOLDS,
                stop_words: list[str] | None = None, parallelism: int = 16) -> list[dict]:
    """Cross-validated accuracy per C; `train` carries id, text, target, fold.

    Each fold's features are built once and reused for every C. All
    (fold, C) fits then run as concurrent Spark jobs: one L-BFGS iteration is
    a small job, so running them side by side keeps the executors busy, while
    each fit's gradient is still summed on the executors.
    """
    train = train.persist()
    with ThreadPoolExecutor(max_workers=n_folds) as pool:
        preps = list(pool.map(
            lambda f: M.prepare(train.where(F.col("fold") != f), stop_words), range(n_folds)))
    held = [train.where(F.col("fold") == f) for f in range(n_folds)]

    def fit_one(task):
        f, i = task
        return f, i, accuracy(M.fit_prepared(preps[f], grid[i], cache_terms=False), held[f])

    tasks = [(f, i) for i in range(len(grid)) for f in range(n_folds)]
    scores: dict[tuple[int, int], float] = {}
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            for f, i, acc in pool.map(fit_one, tasks):
                scores[(f, i)] = acc
    finally:
        for p in preps:
            p.release()
        train.unpersist()
    results = []
    for i, c in enumerate(grid):
        fold_scores = [scores[(f, i)] for f in range(n_folds)]
        results.append({"c": float(c), "mean_accuracy": statistics.fmean(fold_scores),
                        "std_accuracy": statistics.pstdev(fold_scores)})
    best = max(range(len(grid)), key=lambda i: (results[i]["mean_accuracy"], -i))
    for i, r in enumerate(results):
        r["best"] = i == best
    return results


@dataclass
class TrainingRun:
    model: M.SentimentModel
    split: DataFrame  # id, text, target, split
    grid: list[dict]
    best_c: float
    cv_accuracy: float
    test_accuracy: float
    n_train: int
    n_test: int
    path: str
    filter_counts: DataFrame


def split_store_rows(spark: SparkSession, store: DataFrame, ledger: DataFrame,
                     cap: int = 50_000) -> tuple[DataFrame, DataFrame]:
    """Training input (store, or newest manifest when it is empty), capped in id
    order, filtered to consistent rows and split; plus the filter counts."""
    rows = training_input(spark, store, ingest_manifest(ledger))
    if store.isEmpty():
        # Processed files may repeat an id; every row counts, so each gets an id of its own.
        copy = F.row_number().over(Window.partitionBy("id").orderBy("full_review", "rating"))
        rows = rows.withColumn("copy", copy).withColumn(
            "id", F.when(F.col("copy") > 1, F.concat_ws("-", "id", "copy")).otherwise(F.col("id"))).drop("copy")
    loaded = limit_rows(rows, cap)
    # The capped, labelled split is written once (at most `cap` rows): every
    # fold and fit then reads that table instead of re-planning the cap,
    # filter and split, and lost executors re-read it instead of recomputing.
    split = stage_table(sampling.stratified_split(consistent_rows(loaded)), "training-split")
    return split, training_filter_counts(loaded)


def split_training_rows(spark: SparkSession, tables_dir: str, cap: int = 50_000) -> tuple[DataFrame, DataFrame]:
    return split_store_rows(spark, read_table(spark, tables_dir, "review_store"),
                            read_table(spark, tables_dir, "load_ledger"), cap)


def train_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                     grid: list[float] = C_GRID) -> TrainingRun | None:
    """Run the whole training job; None (and no model) without training rows."""
    return train_from_store(spark, read_table(spark, tables_dir, "review_store"),
                            read_table(spark, tables_dir, "load_ledger"), model_path, grid)


def train_from_store(spark: SparkSession, store: DataFrame, ledger: DataFrame, model_path: str | None = None,
                     grid: list[float] = C_GRID, cap: int = 50_000, store_version: int = 0) -> TrainingRun | None:
    """Tune, fit, evaluate and save a classifier on the store's first `cap` rows (0: all)."""
    split, counts = split_store_rows(spark, store, ledger, cap)
    split = split.persist()
    sizes = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        split.unpersist()
        return None
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    results = grid_search(stage_table(sampling.stratified_folds(train), "training-folds"), grid)
    best = next(r for r in results if r["best"])
    model = M.fit(train, best["c"])
    path = model_path or new_work_path(spark, "sentiment-model")
    test_acc = accuracy(model, test) if sizes.get("test") else 0.0
    M.save(model, path, store_version)
    return TrainingRun(model, split, results, best["c"], best["mean_accuracy"], test_acc,
                       sizes.get("train", 0), sizes.get("test", 0), path, counts)


def retrain_if_new(spark: SparkSession, store: ReviewStore, base_ledger: DataFrame, model_path: str) -> TrainingRun | None:
    """Train on all rows of the store if loads have changed it since the newest model under `model_path`.

    The new model then takes over in one step. A store that no load has
    changed trains nothing, and neither does one without training rows. If a
    run stops after its load, the next one makes up for the training.
    """
    version = store.current_version()
    if version <= max(M.saved_models(spark, model_path).values(), default=0):
        return None
    return train_from_store(spark, store.read(version), store.ledger(base_ledger), model_path, cap=0, store_version=version)


CYCLE_SCHEMA = ("files_loaded bigint, records_loaded bigint, store_rows bigint, retrained boolean, "
                "best_c double, test_accuracy double, n_train bigint, n_test bigint")


def run_hourly_cycle(spark: SparkSession, store: ReviewStore, landing: str, archive: str, catalog: DataFrame,
                     base_ledger: DataFrame, country_codes: DataFrame, lexicon: DataFrame, model_path: str) -> DataFrame:
    """The hourly cycle: load what has landed, archive it, and retrain if the store has new reviews.

    Returns one row (see `CYCLE_SCHEMA`); the last four are null when nothing was trained.
    """
    result, _ = load_landing_folder(spark, store, landing, archive, catalog, base_ledger, country_codes, lexicon)
    run = retrain_if_new(spark, store, base_ledger, model_path)
    loaded = (len(result.files), result.committed_rows) if result else (0, 0)
    trained = (run.best_c, run.test_accuracy, run.n_train, run.n_test) if run else (None,) * 4
    return spark.createDataFrame([(*loaded, store.read().count(), run is not None, *trained)], CYCLE_SCHEMA)


_RUNS: dict[tuple[str, str], TrainingRun | None] = {}


def trained(spark: SparkSession, tables_dir: str) -> TrainingRun | None:
    """The training run for these tables, trained once per application."""
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    if key not in _RUNS:
        _RUNS[key] = train_classifier(spark, tables_dir)
    return _RUNS[key]


def require_run(run: TrainingRun | None) -> TrainingRun:
    if run is None:
        raise ValueError("no training rows, so there is no model")
    return run


def run_train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row of the trained, tuned and evaluated classifier."""
    run = trained(spark, tables_dir)
    schema = ("best_c double, cv_accuracy double, test_accuracy double, n_train bigint, "
              "n_test bigint, vocabulary_size int")
    if run is None:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        [(run.best_c, run.cv_accuracy, run.test_accuracy, run.n_train, run.n_test,
          run.model.vocabulary_size)], schema)


def run_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy of each C on the training split."""
    run = require_run(trained(spark, tables_dir))
    return spark.createDataFrame(
        [(r["c"], r["mean_accuracy"], r["std_accuracy"], r["best"]) for r in run.grid],
        "c double, mean_accuracy double, std_accuracy double, best boolean")


def run_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients per vocabulary term (and the intercept) for C = 1 on the training split."""
    split, _ = split_training_rows(spark, tables_dir)
    model = M.fit(split.where(F.col("split") == "train").drop("split"), 1.0)
    intercept = spark.createDataFrame([(None, model.intercept)], "term string, coefficient double")
    return model.terms.select("term", "coefficient").unionByName(intercept)


def holdout_report(model: M.SentimentModel, test: DataFrame) -> DataFrame:
    pred = M.predict(model, test.select("id", "text")).join(test.select("id", "target"), "id")
    return classification_report(pred, "target", "prediction")


def run_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and per-class metrics of the refitted model on the test split."""
    run = require_run(trained(spark, tables_dir))
    test = run.split.where(F.col("split") == "test")
    return holdout_report(run.model, test)


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    req = read_table(spark, tables_dir, "prediction_requests")
    return req.dropDuplicates(["request_id"]).select(
        F.col("request_id").alias("id"), F.coalesce(F.col("text"), F.lit("")).alias("text"), "received_at"
    )


def run_predict_sentiment(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                          number: int | None = None) -> DataFrame:
    """POSITIVE/NEGATIVE and confidence for each distinct prediction request.

    Answers come from the newest model saved under `model_path`, or from an
    earlier one by its number; without a path a model is trained first.
    """
    model = M.load(spark, model_path or require_run(trained(spark, tables_dir)).path, number)
    pred = M.predict(model, _requests(spark, tables_dir).select("id", "text"))
    return pred.select(F.col("id").alias("request_id"), "sentiment", "confidence")


def run_prediction_explanation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary terms of every request and how far each pushes its answer up or down."""
    model = M.load(spark, require_run(trained(spark, tables_dir)).path)
    terms = M.contributions(model, _requests(spark, tables_dir).select("id", "text"))
    return terms.withColumnRenamed("id", "request_id").withColumn("intercept", F.lit(model.intercept))


def compare_models(old: M.SentimentModel, new: M.SentimentModel, docs: DataFrame) -> DataFrame:
    """Both models' answers to documents (id, text), and whether they differ."""
    def answers(model: M.SentimentModel, name: str) -> DataFrame:
        return M.predict(model, docs).select(
            "id", F.col("sentiment").alias(f"{name}_sentiment"), F.col("confidence").alias(f"{name}_confidence"))

    return answers(old, "old").join(answers(new, "new"), "id").withColumn(
        "changed", F.col("old_sentiment") != F.col("new_sentiment"))


def run_compare_saved_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request answered by a model of the previous store snapshot and by one of the present store.

    Both learn from all rows of their snapshot and are saved and loaded again before they answer.
    """
    ledger = read_table(spark, tables_dir, "load_ledger")
    old, new = [
        M.load(spark, require_run(train_from_store(spark, read_table(spark, tables_dir, name), ledger, cap=0)).path)
        for name in ("review_store_previous", "review_store")
    ]
    return compare_models(old, new, _requests(spark, tables_dir).select("id", "text")).withColumnRenamed("id", "request_id")


def run_model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the saved and reloaded model predicts exactly like the fitted one."""
    run = require_run(trained(spark, tables_dir))
    path = new_work_path(spark, "model-copy")
    M.save(run.model, path)
    M.save(run.model, path)  # a second save replaces the first
    loaded = M.load(spark, path)
    docs = _requests(spark, tables_dir).select("id", "text")
    a = M.predict(run.model, docs).select("id", F.col("sentiment").alias("s1"), F.col("confidence").alias("c1"))
    b = M.predict(loaded, docs).select("id", F.col("sentiment").alias("s2"), F.col("confidence").alias("c2"))
    return a.join(b, "id", "full_outer").select(
        F.col("id").alias("request_id"),
        F.coalesce((F.col("s1") == F.col("s2")) & (F.col("c1") == F.col("c2")), F.lit(False)).alias("same"),
    )


def rescore(model: M.SentimentModel, store: DataFrame) -> DataFrame:
    docs = store.select("id", F.coalesce(F.col("full_review"), F.lit("")).alias("text"))
    pred = M.predict(model, docs)
    return pred.join(store.select("id", F.col("sentiment_label").alias("lexicon_label")), "id").select(
        "id", "sentiment", "confidence", "lexicon_label",
        F.coalesce((F.col("sentiment") == "POSITIVE") == (F.col("lexicon_label") == 1), F.lit(False)).alias("agree"),
    )


def run_rescore_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and lexicon sentiment of every stored review, side by side."""
    run = require_run(trained(spark, tables_dir))
    return rescore(run.model, read_table(spark, tables_dir, "review_store"))


def run_model_lexicon_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: agreement of model and lexicon labels and positive shares."""
    run = require_run(trained(spark, tables_dir))
    store = read_table(spark, tables_dir, "review_store")
    scored = rescore(run.model, store).join(store.select("id", "country"), "id")
    n = F.count(F.lit(1))
    return scored.groupBy("country").agg(
        n.alias("reviews"),
        (F.count_if("agree") / n).alias("agree_share"),
        (F.count_if(F.col("sentiment") == "POSITIVE") / n).alias("model_positive_share"),
        (F.count_if(F.col("lexicon_label") == 1) / n).alias("lexicon_positive_share"),
    )


def top_model_terms(model: M.SentimentModel, k: int = TOP_TERMS) -> DataFrame:
    """Strongest positive and negative terms (coefficient ties by term)."""
    t = model.terms.select("term", "coefficient")
    pos = t.where(F.col("coefficient") > 0).orderBy(F.col("coefficient").desc(), "term").limit(k)
    neg = t.where(F.col("coefficient") < 0).orderBy(F.col("coefficient").asc(), "term").limit(k)

    def ranked(df, direction, order):
        return df.select(F.lit(direction).alias("direction"),
                         F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                         "term", "coefficient")

    return ranked(pos, "positive", [F.col("coefficient").desc(), "term"]).unionByName(
        ranked(neg, "negative", [F.col("coefficient").asc(), "term"]))


def run_top_model_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 strongest positive and negative n-grams of the trained model."""
    return top_model_terms(require_run(trained(spark, tables_dir)).model)


def top_terms_by_sentiment(store: DataFrame, stop_words: list[str] | None = None, k: int = TOP_TOKENS) -> DataFrame:
    """Most frequent kept tokens per stored sentiment, with document counts.

    Token counts are aggregated per (sentiment, token) with partial
    aggregation; the ranking window runs over that aggregate.
    """
    docs = store.where(F.col("sentiment_text").isNotNull()).select(
        "id", "sentiment_text", F.col("full_review").alias("text"))
    kept = remove_stop_words(tokenize(docs), stop_words)
    per_doc = kept.select("id", "sentiment_text", F.explode("tokens").alias("token")).groupBy(
        "sentiment_text", "id", "token").agg(F.count(F.lit(1)).alias("n"))
    stats = per_doc.groupBy("sentiment_text", "token").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("docs"))
    w = Window.partitionBy("sentiment_text").orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return stats.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "sentiment_text", "rank", "token", "occurrences", "docs")


def run_top_terms_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 most frequent non-stop-word tokens of positive and negative reviews."""
    return top_terms_by_sentiment(read_table(spark, tables_dir, "review_store"))


TOP_TERMS_BY_SENTIMENT_SQL = f"""
WITH kept AS (
  SELECT id, sentiment_text,
    list_filter(regexp_extract_all(lower(coalesce(full_review, '')), '[\\p{{L}}\\p{{N}}_]{{2,}}'),
                lambda t: NOT list_contains({STOP_WORDS_SQL}, t)) AS tokens
  FROM review_store WHERE sentiment_text IS NOT NULL
), occ AS (
  SELECT sentiment_text, id, unnest(tokens) AS token FROM kept
), stats AS (
  SELECT sentiment_text, token, count(*)::BIGINT AS occurrences, count(DISTINCT id)::BIGINT AS docs
  FROM occ GROUP BY ALL
)
SELECT sentiment_text, rank, token, occurrences, docs FROM (
  SELECT *, row_number() OVER (PARTITION BY sentiment_text ORDER BY occurrences DESC, token)::INTEGER AS rank
  FROM stats) WHERE rank <= 25
"""
