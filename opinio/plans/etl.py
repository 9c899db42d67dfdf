"""Review ETL: raw rows of loadable landed files to clean, scored, keyed reviews.

The steps run in this order, which is part of the result: rows of
quarantined files are left out; rows missing a title or text are dropped;
the first copy per file of each raw (name, date, text) is kept; country,
counts, dates and text are cleaned; the full review is scored; neutral rows
are dropped; the review id is computed and the first row per file and id is
kept. Neutral rows are dropped before the id step, so a neutral row never
displaces a later polar row with the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions.labels import sentiment_label, sentiment_text
from opinio.functions.text import is_missing, null_if_missing
from opinio.operators import cleaning as C
from opinio.operators.sentiment import score_polarity
from opinio.session import read_table, stage_table

ROW_KEY = ["source_file", "row_seq"]

PROCESSED_COLUMNS = [
    "source_file", "row_seq", "id", "reviewer_name", "country", "review_count", "review_date",
    "rating", "review_title", "review_text", "date_of_experience", "helpful_votes",
    "full_review", "polarity_score", "sentiment_label", "sentiment_text",
]


def scored_reviews(review_rows: DataFrame, landing_files: DataFrame, country_codes: DataFrame,
                   lexicon: DataFrame) -> DataFrame:
    """Distinct reviews of loadable files, cleaned and scored, with flags.

    `polar` marks rows scoring outside (-0.05, 0.05); `final` marks the polar
    row kept for its (file, id). review_etl is the `final` rows.
    """
    rows = C.rows_of_loadable_files(review_rows, landing_files)
    rows = C.dedup_natural_key(C.drop_missing_text(rows))
    for c in ("reviewer_name", "helpful_votes"):
        rows = rows.withColumn(c, null_if_missing(c) if c in rows.columns else F.lit(None).cast("string"))
    rows = C.lookup_country(rows, country_codes)
    rows = C.clean_review_text(C.parse_dates(C.parse_counts(rows)))
    # Scoring reads the cleaned rows twice (tokens, and the rows the scores
    # join back to). Writing them once as a Parquet table in the shared
    # checkpoint folder computes the scan and the dedup shuffle once and cuts
    # the lineage; both branches then read the same files.
    rows = stage_table(rows, "etl-cleaned")
    rows = score_polarity(rows, lexicon, ROW_KEY, "full_review", "polarity_score")
    label = sentiment_label("polarity_score")
    rows = rows.withColumn("sentiment_label", label).withColumn("polar", label.isin(0, 1))
    rows = C.with_review_id(rows)
    first_of_id = Window.partitionBy("source_file", "id", "polar").orderBy("row_seq")
    return rows.withColumn(
        "final", F.col("polar") & (F.row_number().over(first_of_id) == 1)
    ).withColumn("sentiment_text", sentiment_text("sentiment_label"))


def review_etl(review_rows: DataFrame, landing_files: DataFrame, country_codes: DataFrame,
               lexicon: DataFrame) -> DataFrame:
    """Processed reviews, one set per landed file (see module docstring)."""
    scored = scored_reviews(review_rows, landing_files, country_codes, lexicon)
    return scored.where("final").select(*PROCESSED_COLUMNS)


def _inputs(spark: SparkSession, tables_dir: str):
    return [read_table(spark, tables_dir, n)
            for n in ("review_rows", "landing_files", "country_codes", "lexicon")]


def run_review_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, score and key raw rows of loadable files into processed reviews."""
    return review_etl(*_inputs(spark, tables_dir))


def run_dedup_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the first scored non-neutral row of each review id."""
    return review_etl(*_inputs(spark, tables_dir)).select("source_file", "row_seq", "id")


def cleaning_funnel(review_rows: DataFrame, landing_files: DataFrame, country_codes: DataFrame,
                    lexicon: DataFrame) -> DataFrame:
    """Per loadable file: rows parsed, with text, distinct, polar, final, removed."""
    ok_files = C.loadable_files(landing_files).select("source_file")
    rows = C.rows_of_loadable_files(review_rows, landing_files)
    read = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("parsed"),
        F.count_if(~is_missing("review_title") & ~is_missing("review_text")).alias("with_text"),
    )
    scored = scored_reviews(review_rows, landing_files, country_codes, lexicon)
    kept = scored.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("distinct_reviews"),
        F.count_if("polar").alias("polar"),
        F.count_if("final").alias("final"),
    )
    counts = ["parsed", "with_text", "distinct_reviews", "polar", "final"]
    out = ok_files.join(read, "source_file", "left").join(kept, "source_file", "left")
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out.withColumn("removed", F.col("parsed") - F.col("final")).select("source_file", *counts, "removed")


def run_cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, kept by each cleaning step and removed, per loadable file."""
    return cleaning_funnel(*_inputs(spark, tables_dir))


def sentiment_counts(processed: DataFrame) -> DataFrame:
    """Processed reviews per file and sentiment, largest first within a file."""
    return (
        processed.groupBy("source_file", "sentiment_text")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .orderBy("source_file", F.col("reviews").desc(), "sentiment_text")
    )


def run_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed reviews per file and sentiment, as the ingest log reports them."""
    return sentiment_counts(review_etl(*_inputs(spark, tables_dir)))
