"""Jobs that expose each step of the classifier's training data and features.

The fitting set is the consistent training rows (stars and lexicon agree);
tokens, stop-word removal and n-grams are shown over the whole store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.operators import sampling
from opinio.operators import text_features as T
from opinio.plans.store_reports import CONSISTENT_TRAINING_ROWS_SQL, consistent_rows, limit_rows
from opinio.session import read_table

STOP_WORDS_SQL = _STOP_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in T.ENGLISH_STOP_WORDS) + "]"


def store_documents(store: DataFrame) -> DataFrame:
    return store.select("id", F.col("full_review").alias("text"))


def training_rows(spark: SparkSession, tables_dir: str, cap: int = 50_000) -> DataFrame:
    """Consistent training rows (id, text, target) among the store's first `cap` rows (0: all)."""
    return consistent_rows(limit_rows(read_table(spark, tables_dir, "review_store"), cap))


def grams_of(docs: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    return T.word_ngrams(T.remove_stop_words(T.tokenize(docs), stop_words))


def run_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case word tokens of every stored review."""
    docs = store_documents(read_table(spark, tables_dir, "review_store"))
    return T.tokenize(docs).select("id", "tokens")


_TOKENS_SQL = (
    "SELECT id, regexp_extract_all(lower(coalesce(full_review, '')), "
    "'[\\p{L}\\p{N}_]{2,}') AS tokens FROM review_store"
)
TOKENIZE_SQL = _TOKENS_SQL


def run_remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every stored review without English stop words."""
    docs = store_documents(read_table(spark, tables_dir, "review_store"))
    return T.remove_stop_words(T.tokenize(docs)).select("id", "tokens")


_KEPT_SQL = (
    f"SELECT id, list_filter(tokens, lambda t: NOT list_contains({_STOP_SQL}, t)) AS tokens "
    f"FROM ({_TOKENS_SQL})"
)
REMOVE_STOP_WORDS_SQL = _KEPT_SQL


def run_word_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word 1- to 3-grams of every stored review's kept tokens."""
    docs = store_documents(read_table(spark, tables_dir, "review_store"))
    return grams_of(docs).select("id", "grams")


def _grams_sql(kept_sql: str) -> str:
    return f"""
SELECT id, list_concat(tokens,
  list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]),
  list_transform(range(1, len(tokens) - 1),
                 lambda i: tokens[i] || ' ' || tokens[i + 1] || ' ' || tokens[i + 2])) AS grams
FROM ({kept_sql})
"""


WORD_NGRAMS_SQL = _grams_sql(_KEPT_SQL)

_FIT_KEPT_SQL = (
    f"SELECT id, list_filter(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}'), "
    f"lambda t: NOT list_contains({_STOP_SQL}, t)) AS tokens FROM ({CONSISTENT_TRAINING_ROWS_SQL})"
)
_FIT_GRAMS_SQL = _grams_sql(_FIT_KEPT_SQL)
_TF_SQL = (
    f"SELECT id, term, count(*)::INTEGER AS tf FROM "
    f"(SELECT id, unnest(grams) AS term FROM ({_FIT_GRAMS_SQL})) GROUP BY id, term"
)


def fitting_grams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grams_of(training_rows(spark, tables_dir))


def run_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model vocabulary: n-grams in >= 3 documents, the 10,000 most frequent."""
    return T.vocabulary(fitting_grams(spark, tables_dir))


VOCABULARY_SQL = f"""
SELECT term, df, total, row_number() OVER (ORDER BY total DESC, term)::INTEGER AS rank
FROM (SELECT term, count(*)::BIGINT AS df, sum(tf)::BIGINT AS total FROM ({_TF_SQL})
      GROUP BY term HAVING count(*) >= 3)
ORDER BY total DESC, term LIMIT 10000
"""


def run_idf_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse document frequency of each vocabulary term over the fitting set."""
    grams = fitting_grams(spark, tables_dir)
    return T.idf_table(T.vocabulary(grams), grams.count()).select("term", "df", "idf")


IDF_TABLE_SQL = f"""
SELECT term, df, 1 + ln((1 + (SELECT count(*) FROM ({CONSISTENT_TRAINING_ROWS_SQL})))
                        / (1 + df)) AS idf
FROM ({VOCABULARY_SQL})
"""


def run_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sublinear, L2-normalised TF-IDF weights of the fitting set's reviews."""
    grams = fitting_grams(spark, tables_dir)
    idf = T.idf_table(T.vocabulary(grams), grams.count())
    return T.tfidf(grams, idf)


TFIDF_SQL = f"""
WITH raw AS (
  SELECT t.id, t.term, t.tf, (1 + ln(t.tf)) * i.idf AS raw
  FROM ({_TF_SQL}) t JOIN ({IDF_TABLE_SQL}) i USING (term)
)
SELECT id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight FROM raw
"""


def run_stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the training rows keeping class proportions."""
    return sampling.stratified_split(training_rows(spark, tables_dir)).select("id", "target", "split")


def _split_sql(source_sql: str) -> str:
    return f"""
WITH r AS (
  SELECT id, target,
    row_number() OVER (PARTITION BY target ORDER BY sha256('42:split:' || id), id) AS rk,
    count(*) OVER (PARTITION BY target) AS nc, count(*) OVER () AS n
  FROM ({source_sql})
), q AS (
  SELECT target, nc // 5 AS base, nc % 5 AS rem, (n + 4) // 5 AS total FROM r GROUP BY ALL
), o AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, target DESC) AS pos,
    total - sum(base) OVER () AS extra FROM q
)
SELECT r.id, r.target,
  CASE WHEN r.rk <= o.base + CASE WHEN o.pos <= o.extra THEN 1 ELSE 0 END
       THEN 'test' ELSE 'train' END AS split
FROM r JOIN o USING (target)
"""


STRATIFIED_SPLIT_SQL = _split_sql(CONSISTENT_TRAINING_ROWS_SQL)


def train_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = sampling.stratified_split(training_rows(spark, tables_dir))
    return split.where(F.col("split") == "train").drop("split")


def run_stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five class-balanced folds of the training split."""
    return sampling.stratified_folds(train_rows(spark, tables_dir)).select("id", "target", "fold")


STRATIFIED_FOLDS_SQL = f"""
SELECT id, target,
  ((row_number() OVER (PARTITION BY target ORDER BY sha256('42:fold:' || id), id) - 1) % 5)::INTEGER
    AS fold
FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train'
"""


def run_balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class weights that balance the training split's classes."""
    return sampling.balanced_class_weights(train_rows(spark, tables_dir))


BALANCED_CLASS_WEIGHTS_SQL = f"""
SELECT target, count(*)::BIGINT AS rows,
  sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight
FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train' GROUP BY target
"""
