"""Checks of the store: broken load rules, changes between snapshots, and reviews lost to shared ids.

No job here shuffles review texts. They are compared by SHA-256 digests, which
are made where the rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.text import null_if_missing
from opinio.operators import cleaning as C
from opinio.operators.joins import bounded_broadcast
from opinio.plans.raw_rows import REVIEW_ID_SQL, rows_with_text
from opinio.plans.sql_fragments import DISTINCT_REVIEWS_SQL, clean
from opinio.session import new_work_path, read_table
from opinio.sources.store import STORE_COLUMNS

# Snapshots are compared in this many parts first; only parts that differ are joined.
SNAPSHOT_PARTS = 1 << 16


def _part() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(SNAPSHOT_PARTS)).alias("part")


def _part_digests(snapshot: DataFrame) -> DataFrame:
    """(part, rows, one, two): the number of rows of each part and two sums over their hashes."""
    # Hash functions skip nulls, so which cells are null is hashed as well. Adding 0.0 turns -0.0 into 0.0.
    types = dict(snapshot.dtypes)
    cells = [F.col(c) + F.lit(0.0) if types[c] == "double" else F.col(c) for c in STORE_COLUMNS]
    cells += [F.col(c).isNull() for c in STORE_COLUMNS]
    return (
        snapshot.select(_part(), F.xxhash64(*cells).alias("one"), F.xxhash64(F.lit(1), *cells).alias("two"))
        .groupBy("part").agg(F.count("*").alias("rows"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    )


def _compact(snapshot: DataFrame, side: str) -> DataFrame:
    """The snapshot's rows with long texts as digests; shorter texts cannot equal one."""
    types = dict(snapshot.dtypes)

    def cell(c: str) -> Column:
        if c == "id" or types[c] != "string":
            return F.col(c)
        return F.when(F.octet_length(c) < 64, F.col(c)).otherwise(F.sha2(c, 256))

    return snapshot.select(_part(), "id", F.struct(*[cell(c).alias(c) for c in STORE_COLUMNS]).alias(side))


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """(id, change, changed_columns) of every id that differs between two store snapshots.

    `change` is 'inserted', 'deleted' or 'overwritten'; `changed_columns`
    names the columns that an overwrite changed and is empty otherwise. Two
    nulls are equal, as are two NaNs and both zeros; a null differs from ''.
    Both snapshots must be unique on id. Rows of parts with equal digests are
    left out before anything is shuffled, so comparing equal snapshots only
    costs the two scans.
    """
    old, new = _part_digests(before).alias("old"), _part_digests(after).alias("new")
    same = F.col("old.rows").eqNullSafe(F.col("new.rows"))
    for digest in ("one", "two"):
        same &= F.col(f"old.{digest}").eqNullSafe(F.col(f"new.{digest}"))
    differing = F.broadcast(  # at most SNAPSHOT_PARTS numbers
        old.join(new, F.col("old.part") == F.col("new.part"), "full").where(~same)
        .select(F.coalesce("old.part", "new.part").alias("part"))
    )
    joined = _compact(before, "b").join(differing, "part", "left_semi").drop("part").join(
        _compact(after, "a").join(differing, "part", "left_semi").drop("part"), "id", "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")), F.lit(c)) for c in STORE_COLUMNS if c != "id"]))
    one_sided = F.col("a").isNull() | F.col("b").isNull()
    return joined.select(
        "id",
        F.when(F.col("b").isNull(), "inserted").when(F.col("a").isNull(), "deleted").otherwise("overwritten").alias("change"),
        F.when(one_sided, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    ).where((F.col("change") != "overwritten") | (F.size("changed_columns") > 0))


def run_store_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews inserted, overwritten and deleted since the previous store snapshot."""
    return snapshot_diff(read_table(spark, tables_dir, "review_store_previous"), read_table(spark, tables_dir, "review_store"))


_CHANGED_SQL = ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in STORE_COLUMNS if c != "id")
STORE_SNAPSHOT_DIFF_SQL = f"""
SELECT * FROM (
  SELECT coalesce(a.id, b.id) AS id,
    CASE WHEN b.id IS NULL THEN 'inserted' WHEN a.id IS NULL THEN 'deleted' ELSE 'overwritten' END AS change,
    CASE WHEN a.id IS NULL OR b.id IS NULL THEN []::VARCHAR[]
         ELSE list_filter([{_CHANGED_SQL}], lambda c: c IS NOT NULL) END AS changed_columns
  FROM review_store_previous b FULL JOIN review_store a ON a.id = b.id)
WHERE change <> 'overwritten' OR len(changed_columns) > 0
"""


def shared_review_ids(review_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """(id, reviews, texts, files) of every review id that stands for different texts.

    The store keeps one review per id, so all but one of these are lost.
    Copies within a file count once; texts compare after cleaning.
    """
    rows = rows_with_text(review_rows, landing_files).select(
        "*", null_if_missing("reviewer_name").alias("_name"), null_if_missing("review_date").alias("_date"),
        F.sha2(null_if_missing("review_text"), 256).alias("_text"))
    keyed = C.with_review_id(C.parse_dates(C.parse_counts(C.clean_review_text(rows)))).select(
        "source_file", "row_seq", "id", "_name", "_date", "_text", F.sha2("review_text", 256).alias("text"))
    # Counting per text and file first keeps an id that very many reviews share small.
    counts = C.keep_first(keyed, ["_name", "_date", "_text"]).groupBy("id", "text", "source_file").agg(F.count("*").alias("n"))
    return counts.groupBy("id").agg(
        F.sum("n").alias("reviews"), F.count_distinct("text").alias("texts"), F.count_distinct("source_file").alias("files"),
    ).where("texts > 1")


def run_shared_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids that different reviews share, with how many reviews, texts and files."""
    return shared_review_ids(read_table(spark, tables_dir, "review_rows"), read_table(spark, tables_dir, "landing_files"))


SHARED_REVIEW_IDS_SQL = f"""
SELECT k.id, count(*)::BIGINT AS reviews, count(DISTINCT t.text)::BIGINT AS texts, count(DISTINCT k.source_file)::BIGINT AS files
FROM ({REVIEW_ID_SQL}) k
JOIN (SELECT source_file, row_seq, {clean('review_text')} AS text FROM ({DISTINCT_REVIEWS_SQL})) t USING (source_file, row_seq)
GROUP BY k.id HAVING count(DISTINCT t.text) > 1
"""


def broken_rules() -> dict[str, Column]:
    """For each load rule, whether a stored row breaks it; `known_country` is its country if that is a known name."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    name = F.when(text("reviewer_name") == "", "nan").otherwise(F.col("reviewer_name"))
    day = F.coalesce(F.col("review_date").cast("date").cast("string"), F.lit("NaT"))
    key = F.sha2(F.concat_ws("|", name, F.coalesce(F.col("rating").cast("string"), F.lit("")), day, F.substring(text("review_title"), 1, 50)), 256)
    score, label = F.when(~F.isnan("polarity_score"), F.col("polarity_score")), F.col("sentiment_label")
    return {
        "id": F.col("id") != key,
        "country": (F.col("country") != C.DEFAULT_COUNTRY) & F.col("known_country").isNull(),
        "rating": ~F.coalesce(F.col("rating").between(0, 5), F.lit(False)),
        "full_review": text("full_review") != F.concat(text("review_title"), F.lit(" "), text("review_text")),
        "score": score.isNull() | ~score.between(-1, 1) | ((score > -0.05) & (score < 0.05)),
        "label": ((score >= 0.05) & ~label.eqNullSafe(F.lit(1))) | ((score <= -0.05) & ~label.eqNullSafe(F.lit(0))),
        "label_text": ~F.col("sentiment_text").eqNullSafe(F.when(label == 1, "Positive").when(label == 0, "Negative"))
        | label.isNull() | ~label.isin(0, 1),
    }


def audit_store(store: DataFrame, country_codes: DataFrame, aside: str) -> DataFrame:
    """(rule, violations) of every load rule, over all stored reviews.

    The offending ids are written to the folder `aside` as (id, rule), one row
    for each rule that a review breaks; the store stays as it is.
    """
    names = bounded_broadcast(country_codes.select(F.col("name").alias("known_country")).distinct())
    rules = broken_rules()
    broken = F.array_compact(F.array(*[F.when(breaks, F.lit(rule)) for rule, breaks in rules.items()]))
    store.join(names, F.col("country") == F.col("known_country"), "left").select("id", F.explode(broken).alias("rule")).write.parquet(aside)
    spark = store.sparkSession
    found = spark.read.schema("id string, rule string").parquet(aside).groupBy("rule").agg(F.count("*").alias("n"))
    every = spark.createDataFrame([(rule,) for rule in rules], "rule string")
    return every.join(found, "rule", "left").select("rule", F.coalesce("n", F.lit(0)).cast("bigint").alias("violations"))


def run_store_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored reviews break each load rule."""
    return audit_store(read_table(spark, tables_dir, "review_store"), read_table(spark, tables_dir, "country_codes"),
                       new_work_path(spark, "store-audit"))


STORE_AUDIT_SQL = """
WITH s AS (
  SELECT *, coalesce(review_title, '') AS title, CASE WHEN isnan(polarity_score) THEN NULL ELSE polarity_score END AS score
  FROM review_store)
SELECT 'id' AS rule, count(*) FILTER (id <> sha256(coalesce(nullif(reviewer_name, ''), 'nan') || '|' || coalesce(rating::VARCHAR, '')
  || '|' || coalesce(strftime(review_date, '%Y-%m-%d'), 'NaT') || '|' || substr(title, 1, 50)))::BIGINT AS violations FROM s
UNION ALL SELECT 'country', count(*) FILTER (country <> 'Do not mention' AND country NOT IN (SELECT name FROM country_codes)) FROM s
UNION ALL SELECT 'rating', count(*) FILTER (rating IS NULL OR rating < 0 OR rating > 5) FROM s
UNION ALL SELECT 'full_review', count(*) FILTER (coalesce(full_review, '') <> title || ' ' || coalesce(review_text, '')) FROM s
UNION ALL SELECT 'score', count(*) FILTER (score IS NULL OR abs(score) > 1 OR abs(score) < 0.05) FROM s
UNION ALL SELECT 'label', count(*) FILTER (score >= 0.05 AND sentiment_label IS DISTINCT FROM 1
  OR score <= -0.05 AND sentiment_label IS DISTINCT FROM 0) FROM s
UNION ALL SELECT 'label_text', count(*) FILTER (NOT coalesce(sentiment_label = 1 AND sentiment_text = 'Positive'
  OR sentiment_label = 0 AND sentiment_text = 'Negative', false)) FROM s
"""
