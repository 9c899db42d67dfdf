"""Reports over the keyed review store and the load ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions.labels import rating_target, sentiment_label, sentiment_text
from opinio.operators.joins import bounded_broadcast
from opinio.operators.metrics import classification_report, classification_report_sql
from opinio.operators.sentiment import score_lexicon_sum
from opinio.session import new_work_path, read_table


def _clean_double(c: str):
    """The double column with NaN read as null."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def _known_rating(c: str = "rating"):
    return F.when(F.col(c).between(1, 5), F.col(c))


def country_sentiment_counts(store: DataFrame) -> DataFrame:
    return store.groupBy("country", "sentiment_text").agg(
        F.count("id").alias("reviews"),
        F.avg(_clean_double("polarity_score")).alias("avg_polarity"),
        F.avg(_known_rating()).alias("avg_rating"),
    )


def run_country_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviews per country and sentiment with mean score and rating."""
    return country_sentiment_counts(read_table(spark, tables_dir, "review_store"))


COUNTRY_SENTIMENT_COUNTS_SQL = """
SELECT country, sentiment_text, count(DISTINCT id)::BIGINT AS reviews,
  avg(polarity_score) FILTER (WHERE NOT isnan(polarity_score)) AS avg_polarity,
  avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating
FROM review_store GROUP BY ALL
"""


def sentiment_by_month(store: DataFrame) -> DataFrame:
    per = (
        store.where(F.col("review_date").isNotNull())
        .groupBy(F.trunc(F.col("review_date").cast("date"), "month").alias("month"), "sentiment_text")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg(_clean_double("polarity_score")).alias("avg_polarity"))
    )
    # The window runs over the aggregate (one row per month and sentiment).
    month_total = F.sum("reviews").over(Window.partitionBy("month"))
    return per.select("month", "sentiment_text", "reviews",
                      (F.col("reviews") / month_total).alias("share"), "avg_polarity")


def run_sentiment_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly counts, share and mean score of stored reviews per sentiment."""
    return sentiment_by_month(read_table(spark, tables_dir, "review_store"))


SENTIMENT_BY_MONTH_SQL = """
SELECT month, sentiment_text, reviews, reviews / sum(reviews) OVER (PARTITION BY month) AS share,
  avg_polarity
FROM (
  SELECT date_trunc('month', review_date)::DATE AS month, sentiment_text,
    count(*)::BIGINT AS reviews,
    avg(polarity_score) FILTER (WHERE NOT isnan(polarity_score)) AS avg_polarity
  FROM review_store WHERE review_date IS NOT NULL GROUP BY ALL
)
"""


def rating_by_country(store: DataFrame) -> DataFrame:
    per = store.groupBy("country", "rating").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("country"))
    return per.select("country", "rating", "reviews", (F.col("reviews") / total).alias("share"))


def run_rating_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star-rating distribution of stored reviews per country."""
    return rating_by_country(read_table(spark, tables_dir, "review_store"))


RATING_BY_COUNTRY_SQL = """
SELECT country, rating, reviews, reviews / sum(reviews) OVER (PARTITION BY country) AS share
FROM (SELECT country, rating, count(*)::BIGINT AS reviews FROM review_store GROUP BY ALL)
"""


def reviewer_activity(store: DataFrame) -> DataFrame:
    """Per reviewer name; partial aggregation keeps a dominant generic name
    (such as 'Verified Customer') from landing on one task unreduced."""
    named = store.where(F.col("reviewer_name").isNotNull() & (F.col("reviewer_name") != ""))
    return named.groupBy("reviewer_name").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(_known_rating()).alias("avg_rating"),
        (F.count_if(F.col("sentiment_label") == 1) / F.count(F.lit(1))).alias("positive_share"),
        F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"),
    )


def run_reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, mean rating and share positive per reviewer name."""
    return reviewer_activity(read_table(spark, tables_dir, "review_store"))


REVIEWER_ACTIVITY_SQL = """
SELECT reviewer_name, count(*)::BIGINT AS reviews,
  avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating,
  count(*) FILTER (WHERE sentiment_label = 1) / count(*) AS positive_share,
  min(review_date) AS first_review, max(review_date) AS last_review
FROM review_store WHERE reviewer_name IS NOT NULL AND reviewer_name <> '' GROUP BY ALL
"""


def label_agreement_report(store: DataFrame) -> DataFrame:
    rows = store.where(F.col("rating").between(1, 5) & F.col("sentiment_label").isin(0, 1))
    rows = rows.select(rating_target("rating").alias("truth"), F.col("sentiment_label").alias("predicted"))
    return classification_report(rows, "truth", "predicted")


def run_label_agreement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the stored lexicon label against the stars."""
    return label_agreement_report(read_table(spark, tables_dir, "review_store"))


LABEL_AGREEMENT_REPORT_SQL = classification_report_sql(
    "SELECT CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS truth, sentiment_label AS predicted "
    "FROM review_store WHERE rating BETWEEN 1 AND 5 AND sentiment_label IN (0, 1)",
    "truth", "predicted",
)


def relabel(store: DataFrame) -> DataFrame:
    label = sentiment_label("polarity_score")
    return store.select(
        "id",
        label.alias("label"),
        sentiment_text(label).alias("label_text"),
        F.coalesce(F.col("sentiment_label") == label, F.lit(False)).alias("matches"),
    )


def run_sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and label text from each stored score, flagging disagreement."""
    return relabel(read_table(spark, tables_dir, "review_store"))


SENTIMENT_LABEL_SQL = """
SELECT id, label, CASE label WHEN 1 THEN 'Positive' WHEN 0 THEN 'Negative' END AS label_text,
  coalesce(sentiment_label = label, false) AS matches
FROM (SELECT *, CASE WHEN polarity_score IS NULL OR isnan(polarity_score) THEN NULL
                     WHEN polarity_score >= 0.05 THEN 1 WHEN polarity_score <= -0.05 THEN 0
                     ELSE -1 END AS label FROM review_store)
"""


def run_lexicon_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context-free lexicon score of every stored review."""
    store = read_table(spark, tables_dir, "review_store").select("id", "full_review")
    lexicon = read_table(spark, tables_dir, "lexicon")
    return score_lexicon_sum(store, lexicon, ["id"], "full_review")


_PUNCT = "!\"#$%&''()*+,\\-./:;<=>?@\\[\\\\\\]^_`{|}~"
# Every token of every stored review, as the lexicon scorers split texts.
LEXICON_TOKENS_SQL = f"""
  SELECT id, unnest(list_filter(
    list_transform(
      list_filter(regexp_split_to_array(coalesce(full_review, ''),
        '[\\t\\n\\x{{0B}}\\f\\r\\x{{1C}}-\\x{{1F}} \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+'),
        lambda t: t <> ''),
      lambda t: CASE WHEN length(regexp_replace(t, '^[{_PUNCT}]+|[{_PUNCT}]+$', '', 'g')) <= 2
                     THEN t ELSE regexp_replace(t, '^[{_PUNCT}]+|[{_PUNCT}]+$', '', 'g') END),
    lambda t: length(t) > 1)) AS w
  FROM review_store
"""
LEXICON_POLARITY_SQL = f"""
WITH tok AS ({LEXICON_TOKENS_SQL}), s AS (
  SELECT id, sum(l.valence) AS s, count(*) AS hits
  FROM tok JOIN lexicon l ON l.token = lower(tok.w) GROUP BY id
)
SELECT r.id, coalesce(s.hits, 0)::INTEGER AS hits,
  CASE WHEN s.hits IS NULL THEN 0.0
       ELSE round(greatest(-1.0, least(1.0, s.s / sqrt(s.s * s.s + 15))), 4) END AS score,
  CASE WHEN score >= 0.05 THEN 1 WHEN score <= -0.05 THEN 0 ELSE -1 END AS label
FROM review_store r LEFT JOIN s USING (id)
"""


# Leading characters of the id that form the buckets of `smallest_by_id`.
ID_BUCKET_CHARS = 4


def smallest_by_id(df: DataFrame, n: int) -> DataFrame:
    """The `n` rows with the smallest id (code-point order), exactly.

    Rows are counted per id prefix (a small aggregate); the cumulative count
    of the earlier prefixes tells which buckets lie wholly inside the first n
    and which one is cut, and only rows there are ranked, within their bucket.
    No task ever merges n rows from every partition.
    """
    keyed = df.withColumn("_b", F.substring("id", 1, ID_BUCKET_CHARS))
    sizes = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_nb"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per prefix: at most 16^ID_BUCKET_CHARS rows for hexadecimal ids.
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_nb").over(before), F.lit(0))).where(F.col("_off") < n)
    inside = keyed.join(bounded_broadcast(offsets.select("_b", "_off", "_nb")), "_b", "inner")
    whole = inside.where(F.col("_off") + F.col("_nb") <= n)
    cut = inside.where(F.col("_off") + F.col("_nb") > n)
    ranked = cut.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy("id"))).where(
        F.col("_off") + F.col("_r") <= n).drop("_r")
    return whole.unionByName(ranked).drop("_b", "_off", "_nb")


def limit_rows(store: DataFrame, n: int = 50_000) -> DataFrame:
    """The `n` rows with the smallest id (all rows when n is 0)."""
    cols = store.select("id", "full_review", "rating", "polarity_score", "sentiment_label")
    return cols if n == 0 else smallest_by_id(cols, n)


def run_limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training input capped at 50,000 stored reviews in id order."""
    return limit_rows(read_table(spark, tables_dir, "review_store"))


LIMIT_ROWS_SQL = """
SELECT id, full_review, rating, polarity_score, sentiment_label FROM review_store
ORDER BY id LIMIT 50000
"""


def consistent_rows(rows: DataFrame) -> DataFrame:
    """Rows whose stars and lexicon score agree, with a binary target.

    Kept when (rating >= 4 and score > 0.1) or (rating <= 2 and score < -0.1);
    a null or NaN score or a null rating fails both.
    """
    s = _clean_double("polarity_score")
    r = F.col("rating")
    keep = ((r >= 4) & (s > 0.1)) | ((r <= 2) & (s < -0.1))
    return rows.where(F.coalesce(keep, F.lit(False))).select(
        "id", F.coalesce(F.col("full_review"), F.lit("")).alias("text"),
        rating_target("rating").alias("target"),
    )


def run_consistent_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reviews whose rating and lexicon score agree, with a target."""
    return consistent_rows(limit_rows(read_table(spark, tables_dir, "review_store")))


CONSISTENT_TRAINING_ROWS_SQL = f"""
SELECT id, coalesce(full_review, '') AS text, CASE WHEN rating >= 4 THEN 1 ELSE 0 END AS target
FROM ({LIMIT_ROWS_SQL})
WHERE NOT isnan(polarity_score)
  AND ((rating >= 4 AND polarity_score > 0.1) OR (rating <= 2 AND polarity_score < -0.1))
"""


def training_filter_counts(loaded: DataFrame) -> DataFrame:
    """One row: rows loaded, kept as consistent, dropped and kept per class."""
    s = _clean_double("polarity_score")
    r = F.col("rating")
    keep = F.coalesce(((r >= 4) & (s > 0.1)) | ((r <= 2) & (s < -0.1)), F.lit(False))
    return loaded.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(keep).alias("kept"),
        F.count_if(~keep).alias("dropped"),
        F.count_if(keep & (r >= 4)).alias("positives"),
        F.count_if(keep & ~(r >= 4)).alias("negatives"),
    )


def run_training_filter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows loaded, kept and dropped, by class."""
    return training_filter_counts(limit_rows(read_table(spark, tables_dir, "review_store")))


TRAINING_FILTER_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM ({LIMIT_ROWS_SQL}))::BIGINT AS loaded,
  count(*)::BIGINT AS kept,
  ((SELECT count(*) FROM ({LIMIT_ROWS_SQL})) - count(*))::BIGINT AS dropped,
  count(*) FILTER (WHERE target = 1)::BIGINT AS positives,
  count(*) FILTER (WHERE target = 0)::BIGINT AS negatives
FROM ({CONSISTENT_TRAINING_ROWS_SQL})
"""


def loaded_record_total(ledger: DataFrame) -> DataFrame:
    """Per batch and overall (batch_id null): files attempted and loaded,
    records loaded and whether every attempted file loaded."""
    led = ledger.dropDuplicates()
    ok = F.col("status") == "loaded"

    def summary(df):
        return df.agg(
            F.countDistinct("raw_file").alias("files_attempted"),
            F.countDistinct(F.when(ok, F.col("raw_file"))).alias("files_loaded"),
            F.coalesce(F.sum(F.when(ok, F.coalesce(F.col("records"), F.lit(0)))), F.lit(0))
            .cast("bigint").alias("records_loaded"),
        )

    per_batch = summary(led.groupBy("batch_id"))
    total = summary(led).select(F.lit(None).cast("bigint").alias("batch_id"), "*")
    return per_batch.unionByName(total).withColumn(
        "all_loaded", F.col("files_loaded") == F.col("files_attempted")
    )


def run_loaded_record_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempted and loaded files and loaded records, per batch and overall."""
    return loaded_record_total(read_table(spark, tables_dir, "load_ledger"))


LOADED_RECORD_TOTAL_SQL = """
WITH l AS (SELECT DISTINCT * FROM load_ledger),
b AS (
  SELECT batch_id, count(DISTINCT raw_file)::BIGINT AS files_attempted,
    count(DISTINCT raw_file) FILTER (WHERE status = 'loaded')::BIGINT AS files_loaded,
    coalesce(sum(coalesce(records, 0)) FILTER (WHERE status = 'loaded'), 0)::BIGINT AS records_loaded
  FROM l GROUP BY batch_id
  UNION ALL
  SELECT NULL, count(DISTINCT raw_file), count(DISTINCT raw_file) FILTER (WHERE status = 'loaded'),
    coalesce(sum(coalesce(records, 0)) FILTER (WHERE status = 'loaded'), 0) FROM l
)
SELECT *, files_loaded = files_attempted AS all_loaded FROM b
"""


def ingest_manifest(ledger: DataFrame) -> DataFrame:
    """One manifest row per batch with committed files: latest commit time,
    total records and the sorted distinct processed files."""
    loaded = ledger.where(F.col("status") == "loaded").dropDuplicates()
    return loaded.groupBy("batch_id").agg(
        F.max("committed_at").alias("processed_at"),
        F.coalesce(F.sum(F.coalesce(F.col("records"), F.lit(0))), F.lit(0)).cast("bigint").alias("total_records"),
        F.array_sort(F.collect_set("processed_file")).alias("files"),
    ).withColumn("file_count", F.size("files").cast("int"))


MANIFEST_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_manifests(manifests: DataFrame, path: str) -> None:
    """One JSON document per batch under `<path>/batch_id=<n>/`."""
    manifests.repartition("batch_id").write.mode("overwrite").partitionBy("batch_id").option(
        "timestampNTZFormat", MANIFEST_TIME_FORMAT).json(path)


def run_ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of each committed load batch: time, records and files,
    written as one JSON document per batch and returned as rows."""
    manifests = ingest_manifest(read_table(spark, tables_dir, "load_ledger"))
    path = new_work_path(spark, "manifests")
    write_manifests(manifests, path)
    schema = "processed_at timestamp_ntz, total_records bigint, files array<string>, file_count int, batch_id bigint"
    return spark.read.schema(schema).option("timestampNTZFormat", MANIFEST_TIME_FORMAT).json(path).select(
        "batch_id", "processed_at", "total_records", "files", "file_count")


INGEST_MANIFEST_SQL = """
SELECT batch_id, max(committed_at) AS processed_at,
  coalesce(sum(coalesce(records, 0)), 0)::BIGINT AS total_records,
  list_sort(list_distinct(list(processed_file))) AS files,
  len(list_distinct(list(processed_file)))::INTEGER AS file_count
FROM (SELECT DISTINCT * FROM load_ledger WHERE status = 'loaded') GROUP BY batch_id
"""
