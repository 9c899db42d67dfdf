"""Work on the sentiment lexicon: why texts score as they do, what it lacks, and scoring the store anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.labels import sentiment_label, sentiment_text
from opinio.operators.joins import bounded_broadcast
from opinio.operators.sentiment import MAX_LEXICON_ROWS, score_polarity, tokenize_for_lexicon, trace_polarity
from opinio.plans.load import open_store
from opinio.plans.store_reports import LEXICON_TOKENS_SQL
from opinio.session import read_table, stage_table
from opinio.sources.store import STORE_COLUMNS, ReviewStore

# A word must occur in this many reviews to be worth adding to the lexicon.
MIN_REVIEWS = 3


def run_polarity_rule_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lexicon word of the stored reviews, with its valence before and after the context rules."""
    return trace_polarity(read_table(spark, tables_dir, "review_store"), read_table(spark, tables_dir, "lexicon"), ["id"])


def lexicon_gaps(store: DataFrame, lexicon: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """(token, reviews, avg_rating, rating_gap, unscored) of words in rated reviews that the lexicon lacks.

    `rating_gap` is the mean rating of a word's reviews less that of all rated
    reviews; `unscored` counts those of its reviews that hold no lexicon word at
    all. Case does not matter, and a review counts once for each word.
    """
    rated = store.where(F.col("rating").between(1, 5))
    mean = rated.agg(F.avg("rating")).first()[0]
    known = bounded_broadcast(lexicon.select("token", F.lit(True).alias("hit")), MAX_LEXICON_ROWS)
    words = rated.select("id", "rating", F.explode(F.array_distinct(F.transform(tokenize_for_lexicon(F.col("full_review")), F.lower))).alias("token"))
    # One row per review crosses the shuffle: its unknown words, and whether it has a known one.
    reviews = words.join(known, "token", "left").groupBy("id", "rating").agg(
        F.collect_list(F.when(F.col("hit").isNull(), F.col("token"))).alias("unknown"), F.count("hit").alias("hits"))
    return (
        reviews.select("rating", "hits", F.explode("unknown").alias("token"))
        .groupBy("token").agg(F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating"), F.count_if(F.col("hits") == 0).alias("unscored"))
        .where(F.col("reviews") >= min_reviews)
        .select("token", "reviews", "avg_rating", (F.col("avg_rating") - F.lit(mean)).alias("rating_gap"), "unscored")
    )


def run_lexicon_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the lexicon lacks, and how the reviews that use them are rated."""
    return lexicon_gaps(read_table(spark, tables_dir, "review_store"), read_table(spark, tables_dir, "lexicon"))


LEXICON_GAPS_SQL = f"""
WITH rated AS (SELECT id, rating FROM review_store WHERE rating BETWEEN 1 AND 5),
tok AS (
  SELECT DISTINCT t.id, lower(t.w) AS token, lower(t.w) IN (SELECT token FROM lexicon) AS hit FROM ({LEXICON_TOKENS_SQL}) t),
blind AS (SELECT id, NOT bool_or(hit) AS unscored FROM tok GROUP BY id)
SELECT token, count(*)::BIGINT AS reviews, avg(rating) AS avg_rating, avg(rating) - (SELECT avg(rating) FROM rated) AS rating_gap,
  count(*) FILTER (unscored)::BIGINT AS unscored
FROM tok JOIN rated USING (id) JOIN blind USING (id) WHERE NOT hit GROUP BY token HAVING count(*) >= {MIN_REVIEWS}
"""


def refresh_scores(store: ReviewStore, lexicon: DataFrame) -> DataFrame:
    """Score and label all stored reviews anew, and take those that are neutral now out of the store.

    The result is published as a new version of the store, unless nothing
    changed. Returns (id, old_score, old_label, new_score, new_label, removed)
    of every review. Removed reviews are kept under `<root>/neutral/v=<version
    that still had them>`, which a repeated attempt writes again.
    """
    version = store.current_version()
    rows = store.read(version, with_origin=True)
    scored = score_polarity(rows.select("id", "full_review", "polarity_score", "sentiment_label", "sentiment_text").withColumnsRenamed(
        {"polarity_score": "old_score", "sentiment_label": "old_label", "sentiment_text": "old_text"}), lexicon, ["id"], out="new_score")
    scored = scored.withColumn("new_label", sentiment_label("new_score")).withColumn("new_text", sentiment_text("new_label"))
    same = F.lit(True)
    for what in ("score", "label", "text"):
        same &= F.col(f"old_{what}").eqNullSafe(F.col(f"new_{what}"))
    # Texts are left out, so that the scores can be joined to the store's rows cheaply.
    scored = stage_table(scored.drop("full_review").withColumn("removed", F.col("new_label") == -1).withColumn("same", same), "new-scores")
    if not scored.where("removed OR NOT same").isEmpty():
        new = {"polarity_score": "new_score", "sentiment_label": "new_label", "sentiment_text": "new_text"}
        joined = rows.join(scored, "id")
        kept = joined.where("NOT removed").select(*[F.col(new.get(c, c)).alias(c) for c in STORE_COLUMNS], "arrived_at", "source_file")
        joined.where("removed").select(*STORE_COLUMNS).write.mode("overwrite").parquet(f"{store.root}/neutral/v={version:06d}")
        store.replace(kept, joined.where("removed OR NOT same"))
    return scored.select("id", "old_score", "old_label", "new_score", "new_label", "removed")


def run_refresh_store_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new score and label of every stored review under the present lexicon."""
    return refresh_scores(open_store(spark, tables_dir), read_table(spark, tables_dir, "lexicon"))
