"""Jobs over landed files and raw review rows: file checks and cleaning steps.

Each `run_*` reads the tables from `tables_dir` and returns a DataFrame; the
`*_SQL` constants state the same results in SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.operators import cleaning as C
from opinio.operators.joins import bounded_broadcast
from opinio.plans.sql_fragments import (
    DISTINCT_REVIEWS_SQL, LOADABLE_FILES_SQL, WITH_TEXT_SQL, clean, first_int, missing,
    nulled, parse_ts, strip,
)
from opinio.session import read_table


def _tables(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def file_quarantine(review_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    return C.quarantine_status(landing_files, review_rows).select(
        "source_file", "status", "missing", "rows"
    )


def run_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per *.csv landed file: loadable ('ok') or quarantined for missing columns."""
    rows, files = _tables(spark, tables_dir, "review_rows", "landing_files")
    return file_quarantine(rows, files)


FILE_QUARANTINE_SQL = """
SELECT f.source_file,
       CASE WHEN len(m.missing) = 0 THEN 'ok' ELSE 'quarantined' END AS status,
       m.missing,
       coalesce(c.rows, 0)::BIGINT AS rows
FROM landing_files f
CROSS JOIN LATERAL (SELECT list_filter(
    ['Reviewer Name', 'Review Date', 'Review Title', 'Review Text'],
    lambda x: NOT list_contains(f.header, x)) AS missing) m
LEFT JOIN (SELECT source_file, count(*) AS rows FROM review_rows GROUP BY 1) c
  USING (source_file)
WHERE ends_with(f.source_file, '.csv')
"""


def header_variants(landing_files: DataFrame) -> DataFrame:
    h = F.col("header")
    required = F.array(*[F.lit(c) for c in C.REQUIRED_COLUMNS])
    return (
        C.csv_files(landing_files)
        .groupBy("header")
        .agg(F.count(F.lit(1)).alias("files"), F.min("arrived_at").alias("first_arrival"))
        .select(
            "header",
            "files",
            "first_arrival",
            (F.size(F.array_except(required, h)) == 0).alias("has_required"),
            F.when(F.array_contains(h, "Country"), F.lit("Country"))
            .when(F.array_contains(h, "country"), F.lit("country"))
            .alias("country_column"),
        )
    )


def run_header_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed *.csv files grouped by header layout, to expose schema drift."""
    (files,) = _tables(spark, tables_dir, "landing_files")
    return header_variants(files)


HEADER_VARIANTS_SQL = """
SELECT header, count(*)::BIGINT AS files, min(arrived_at) AS first_arrival,
  list_contains(header, 'Reviewer Name') AND list_contains(header, 'Review Date')
  AND list_contains(header, 'Review Title') AND list_contains(header, 'Review Text')
    AS has_required,
  CASE WHEN list_contains(header, 'Country') THEN 'Country'
       WHEN list_contains(header, 'country') THEN 'country' END AS country_column
FROM landing_files WHERE ends_with(source_file, '.csv') GROUP BY header
"""


def pending_files(landing_files: DataFrame, load_ledger: DataFrame) -> DataFrame:
    """*.csv landed files that no ledger row records as 'loaded'."""
    loaded = load_ledger.where(F.col("status") == "loaded").select(
        F.col("raw_file").alias("source_file")
    ).distinct()
    return C.csv_files(landing_files).join(loaded, "source_file", "left_anti").select(
        "source_file", "arrived_at"
    )


def run_skip_processed_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed review files not yet committed by an earlier load."""
    files, ledger = _tables(spark, tables_dir, "landing_files", "load_ledger")
    return pending_files(files, ledger)


SKIP_PROCESSED_INPUT_SQL = """
SELECT source_file, arrived_at FROM landing_files
WHERE ends_with(source_file, '.csv')
  AND source_file NOT IN (SELECT raw_file FROM load_ledger WHERE status = 'loaded')
"""


def rows_with_text(review_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Rows of loadable files that have both a title and a text."""
    return C.drop_missing_text(C.rows_of_loadable_files(review_rows, landing_files))


def distinct_reviews(review_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """`rows_with_text` rows without repeated (name, date, text) within a file."""
    return C.dedup_natural_key(rows_with_text(review_rows, landing_files))


def run_drop_missing_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of loadable files that carry both a title and a text."""
    rows, files = _tables(spark, tables_dir, "review_rows", "landing_files")
    return rows_with_text(rows, files).select("source_file", "row_seq")


DROP_MISSING_TEXT_SQL = f"SELECT source_file, row_seq FROM ({WITH_TEXT_SQL})"


def run_dedup_natural_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First copy per file of each raw (reviewer name, review date, text)."""
    rows, files = _tables(spark, tables_dir, "review_rows", "landing_files")
    return distinct_reviews(rows, files).select("source_file", "row_seq")


DEDUP_NATURAL_KEY_SQL = f"SELECT source_file, row_seq FROM ({DISTINCT_REVIEWS_SQL})"


def _with_header(review_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    headers = bounded_broadcast(landing_files.select("source_file", "header"))
    return review_rows.join(headers, "source_file", "left").withColumn(
        "header", F.coalesce(F.col("header"), F.array().cast("array<string>"))
    )


def run_country_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country name of every raw row; 'Do not mention' for unknown codes."""
    rows, files, codes = _tables(spark, tables_dir, "review_rows", "landing_files", "country_codes")
    return C.lookup_country(_with_header(rows, files), codes).select(
        "source_file", "row_seq", "country"
    )


COUNTRY_LOOKUP_SQL = f"""
SELECT r.source_file, r.row_seq,
  CASE WHEN NOT (coalesce(list_contains(f.header, 'Country'), false)
                 OR coalesce(list_contains(f.header, 'country'), false)) THEN NULL
       WHEN {missing('r.country')} OR lower({strip('r.country')}) IN ('', 'nan', 'none')
         THEN 'Do not mention'
       ELSE coalesce(c.name, 'Do not mention') END AS country
FROM review_rows r
LEFT JOIN landing_files f USING (source_file)
LEFT JOIN country_codes c
  ON c.code = upper({strip(nulled('r.country'))})
"""


def run_clean_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned title and text and the full review string of distinct reviews."""
    rows, files = _tables(spark, tables_dir, "review_rows", "landing_files")
    return C.clean_review_text(distinct_reviews(rows, files)).select(
        "source_file", "row_seq", "review_title", "review_text", "full_review"
    )


CLEAN_REVIEW_TEXT_SQL = f"""
SELECT source_file, row_seq, {clean('review_title')} AS review_title,
  {clean('review_text')} AS review_text,
  {clean('review_title')} || ' ' || {clean('review_text')} AS full_review
FROM ({DISTINCT_REVIEWS_SQL})
"""


def run_parse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer star rating and review count of every raw row."""
    (rows,) = _tables(spark, tables_dir, "review_rows")
    return C.parse_counts(rows).select("source_file", "row_seq", "rating", "review_count")


PARSE_COUNTS_SQL = f"""
SELECT source_file, row_seq, {first_int('rating')} AS rating,
  {first_int('review_count')} AS review_count
FROM review_rows
"""


def run_parse_review_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review and experience dates of every raw row."""
    rows, files = _tables(spark, tables_dir, "review_rows", "landing_files")
    return C.parse_dates(_with_header(rows, files)).select(
        "source_file", "row_seq", "review_date", "date_of_experience"
    )


PARSE_REVIEW_DATES_SQL = f"""
SELECT r.source_file, r.row_seq, {parse_ts('r.review_date')} AS review_date,
  CASE WHEN coalesce(list_contains(f.header, 'Date of Experience'), false) THEN
    {parse_ts(f"coalesce({nulled('r.date_of_experience')}, {nulled('r.review_date')})")}
  END AS date_of_experience
FROM review_rows r LEFT JOIN landing_files f USING (source_file)
"""


def keyed_reviews(review_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Distinct reviews with cleaned text, parsed counts and dates, and `id`."""
    rows = C.clean_review_text(distinct_reviews(review_rows, landing_files))
    return C.with_review_id(C.parse_dates(C.parse_counts(rows)))


def run_review_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 64-hex review key of every distinct review."""
    rows, files = _tables(spark, tables_dir, "review_rows", "landing_files")
    return keyed_reviews(rows, files).select("source_file", "row_seq", "id")


REVIEW_ID_SQL = f"""
SELECT source_file, row_seq,
  sha256(coalesce({nulled('reviewer_name')}, 'nan') || '|' ||
         {first_int('rating')}::VARCHAR || '|' ||
         coalesce(strftime({parse_ts('review_date')}, '%Y-%m-%d'), 'NaT') || '|' ||
         substr({clean('review_title')}, 1, 50)) AS id
FROM ({DISTINCT_REVIEWS_SQL})
"""


# A review dated more than this many days before its file arrived counts as back-filled.
BACKFILL_DAYS = 90


def review_date_lag(review_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per loadable file: how far review dates lag the file's arrival.

    Over rows with a parseable review date: lag = whole days from the review
    day to the arrival day; the minimum, an approximate median (bounded
    memory per file), the maximum, and the share of rows lagging more than
    BACKFILL_DAYS. Files with no dated row give nulls and a share of 0.
    """
    files = C.loadable_files(landing_files).join(landing_files.select("source_file", "arrived_at"), "source_file")
    rows = C.parse_dates(C.rows_of_loadable_files(review_rows, landing_files)).where(
        F.col("review_date").isNotNull())
    arrived = bounded_broadcast(files.select("source_file", "arrived_at"))
    lag = rows.join(arrived, "source_file").select(
        "source_file",
        F.datediff(F.col("arrived_at").cast("date"), F.col("review_date").cast("date")).alias("lag"),
    )
    stats = lag.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("dated_rows"),
        F.min("lag").alias("min_lag_days"),
        F.percentile_approx("lag", 0.5, 10_000).alias("median_lag_days"),
        F.max("lag").alias("max_lag_days"),
        (F.count_if(F.col("lag") > BACKFILL_DAYS) / F.count(F.lit(1))).alias("share_over_90_days"),
    )
    return files.select("source_file", "arrived_at").join(stats, "source_file", "left").select(
        "source_file", "arrived_at",
        F.coalesce(F.col("dated_rows"), F.lit(0)).cast("bigint").alias("dated_rows"),
        "min_lag_days", "median_lag_days", "max_lag_days",
        F.coalesce(F.col("share_over_90_days"), F.lit(0.0)).alias("share_over_90_days"),
    )


def run_review_date_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of review dates behind file arrival, per loadable landed file."""
    rows, files = _tables(spark, tables_dir, "review_rows", "landing_files")
    return review_date_lag(rows, files)
