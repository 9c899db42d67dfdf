"""File checks and row-level cleaning of raw review rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.functions.keys import review_id
from opinio.functions.parse import first_integer, parse_review_timestamp
from opinio.functions.text import clean_text, is_missing, null_if_missing, strip_whitespace
from opinio.operators.joins import bounded_broadcast

# Header names a file must carry to be loaded, in reporting order.
REQUIRED_COLUMNS = ["Reviewer Name", "Review Date", "Review Title", "Review Text"]

# Raw cell columns of review_rows and the header name each comes from.
RAW_COLUMNS = {
    "reviewer_name": "Reviewer Name",
    "profile_link": "Profile Link",
    "country": "Country",
    "review_count": "Review Count",
    "review_date": "Review Date",
    "rating": "Rating",
    "review_title": "Review Title",
    "review_text": "Review Text",
    "date_of_experience": "Date of Experience",
    "helpful_votes": "Helpful Votes",
}

DEFAULT_COUNTRY = "Do not mention"
CSV_SUFFIX = ".csv"


def csv_files(landing_files: DataFrame, suffix: str = CSV_SUFFIX) -> DataFrame:
    """Landed files whose name ends in `suffix` (case-sensitive)."""
    return landing_files.where(F.col("source_file").endswith(suffix))


def quarantine_status(landing_files: DataFrame, review_rows: DataFrame | None = None) -> DataFrame:
    """Per *.csv file: status 'ok' or 'quarantined', the missing required
    columns in required order, and the number of data rows.

    Optional and extra columns never quarantine a file; order does not matter.
    """
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    files = csv_files(landing_files).select(
        "source_file",
        "header",
        F.filter(required, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing"),
    )
    files = files.withColumn(
        "status",
        F.when(F.size("missing") == 0, F.lit("ok")).otherwise(F.lit("quarantined")),
    )
    if review_rows is None:
        return files
    counts = review_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(counts, "source_file", "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    )


def loadable_files(landing_files: DataFrame) -> DataFrame:
    """(source_file, header) of *.csv files that carry every required column."""
    q = quarantine_status(landing_files)
    return q.where(F.col("status") == "ok").select("source_file", "header")


def rows_of_loadable_files(review_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Raw rows of loadable files, with the file's header attached.

    The file list is small (one row per file), so it is broadcast behind a
    size check and the rows are never shuffled for this step.
    """
    files = bounded_broadcast(loadable_files(landing_files))
    return review_rows.join(files, "source_file", "inner")


def with_missing_nulled(rows: DataFrame) -> DataFrame:
    """Replace null words by real nulls in every raw cell column present."""
    out = rows
    for c in RAW_COLUMNS:
        if c in rows.columns:
            out = out.withColumn(c, null_if_missing(c))
    return out


def drop_missing_text(rows: DataFrame) -> DataFrame:
    """Keep rows whose title and text are both present (blank strings stay)."""
    return rows.where(~is_missing("review_title") & ~is_missing("review_text"))


def keep_first(rows: DataFrame, keys: list[str], order: str = "row_seq") -> DataFrame:
    """The row with the smallest `order` per (source_file, *keys).

    Nulls in keys compare equal. Catalyst turns `row_number() == 1` into a
    partial group limit before the shuffle, so a group of copies that holds a
    large share of the rows sends one row per map task, not all of them.
    """
    w = Window.partitionBy("source_file", *keys).orderBy(F.col(order).asc())
    return (
        rows.withColumn("_first", F.row_number().over(w))
        .where(F.col("_first") == 1)
        .drop("_first")
    )


def dedup_natural_key(rows: DataFrame) -> DataFrame:
    """Within each file keep the first copy by raw name, review date and text.

    Compared after null words become null and otherwise exactly, so texts
    that differ only in white space both survive.
    """
    keyed = rows.withColumn("_k_name", null_if_missing("reviewer_name")).withColumn(
        "_k_date", null_if_missing("review_date")
    ).withColumn("_k_text", null_if_missing("review_text"))
    return keep_first(keyed, ["_k_name", "_k_date", "_k_text"]).drop(
        "_k_name", "_k_date", "_k_text"
    )


def header_has(name: str):
    return F.array_contains(F.col("header"), name)


def lookup_country(rows: DataFrame, country_codes: DataFrame, out: str = "country") -> DataFrame:
    """Map the raw country cell to an English name.

    Null when the file's header has neither 'Country' nor 'country';
    'Do not mention' for a missing, blank, 'nan', 'none' or unknown code.
    Codes are stripped of surrounding white space and upper-cased before an
    exact lookup, so a full name is never mapped again.
    """
    codes = bounded_broadcast(
        country_codes.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    )
    raw = null_if_missing("country")
    stripped = strip_whitespace(raw)
    keyed = rows.withColumn(
        "_code_key",
        F.when(
            raw.isNull() | F.lower(stripped).isin("", "nan", "none"), F.lit(None)
        ).otherwise(F.upper(stripped)),
    )
    has_column = header_has("Country") | header_has("country")
    joined = keyed.join(codes, F.col("_code_key") == F.col("_code"), "left")
    return joined.withColumn(
        out,
        F.when(~has_column, F.lit(None).cast("string")).otherwise(
            F.coalesce(F.col("_name"), F.lit(DEFAULT_COUNTRY))
        ),
    ).drop("_code_key", "_code", "_name")


def clean_review_text(rows: DataFrame) -> DataFrame:
    """Cleaned title and text and `full_review` = title + ' ' + text."""
    return (
        rows.withColumn("review_title", clean_text("review_title"))
        .withColumn("review_text", clean_text("review_text"))
        .withColumn("full_review", F.concat(F.col("review_title"), F.lit(" "), F.col("review_text")))
    )


def parse_counts(rows: DataFrame) -> DataFrame:
    """Integer rating and review count from their raw texts."""
    return rows.withColumn("rating", first_integer("rating")).withColumn(
        "review_count", first_integer("review_count")
    )


def parse_dates(rows: DataFrame) -> DataFrame:
    """Typed review and experience dates.

    A missing experience date is filled from the raw review date before
    parsing, so an unparseable present value stays null; a file without a
    'Date of Experience' column gets null and is never filled.
    """
    exp_raw = F.when(
        header_has("Date of Experience"),
        F.coalesce(null_if_missing("date_of_experience"), null_if_missing("review_date")),
    )
    return rows.withColumn("date_of_experience", parse_review_timestamp(exp_raw)).withColumn(
        "review_date", parse_review_timestamp("review_date")
    )


def with_review_id(rows: DataFrame, raw_name: str = "reviewer_name") -> DataFrame:
    """Attach `id` from the raw name, parsed rating and date, cleaned title."""
    return rows.withColumn(
        "id", review_id(raw_name, "rating", "review_date", "review_title")
    )
