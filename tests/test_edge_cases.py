"""Edge cases of the cleaning, parsing, keying and labelling rules, on rows
built here (including odd ones: nulls, null words, padding, bad dates)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from opinio.functions.keys import review_id
from opinio.functions.labels import sentiment_label
from opinio.functions.parse import first_integer, parse_review_timestamp
from opinio.functions.text import clean_text
from opinio.operators import cleaning as C
from opinio.operators import sampling
from opinio.plans.store_reports import consistent_rows


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_text(spark):
    got = one_col(spark, [" a\r\n\tb c ", None, "N/A", "x  y", "\x85z　", "a  b"], clean_text)
    assert got == ["a b c", "", "", "x y", "z", "a b"]
    again = one_col(spark, got, clean_text)
    assert again == got


def test_first_integer(spark):
    vals = ["Rated 4 out of 5 stars", "1,234 reviews", "-3", None, "4.5", "unrated", "-1.#IND", "NaN"]
    assert one_col(spark, vals, first_integer) == [4, 1, 3, 0, 4, 0, 0, 0]


def test_parse_timestamp(spark):
    vals = ["2024-09-16T13:44:26.000Z", "2024-09-16T13:44:26+02:00", "2024-09-16 13:44:26",
            "2024-09-16", "September 6, 2024", "February 30, 2024", "junk", "16/09/2024", "2024",
            "Sep 6, 2024", " 2024-09-16 ", "2024-09-16T13:44:26.987", "2024-09-16 13:44:26Z", None]
    want = [dt.datetime(2024, 9, 16, 13, 44, 26), dt.datetime(2024, 9, 16, 13, 44, 26),
            dt.datetime(2024, 9, 16, 13, 44, 26), dt.datetime(2024, 9, 16), dt.datetime(2024, 9, 6),
            None, None, None, None, None, dt.datetime(2024, 9, 16), dt.datetime(2024, 9, 16, 13, 44, 26),
            None, None]
    assert one_col(spark, vals, parse_review_timestamp) == want


def test_review_id_examples(spark):
    df = spark.createDataFrame(
        [("Ann Lee", 5, dt.datetime(2024, 9, 16, 8, 0), "Great kettle"), (None, 0, None, "Late")],
        "name string, rating int, day timestamp_ntz, title string")
    got = [r[0] for r in df.select(review_id("name", "rating", "day", "title")).collect()]
    assert got == ["f9f9218f9d8697650fa28c9ef39ef2730f36126f00f72fb8e4551546779f2149",
                   "a8670b21845d5051885b3d92e899e3407418558f1da4c099b66c3dfa75f4e1c8"]


def test_sentiment_label_bounds(spark):
    got = one_col(spark, [0.05, 0.0499, -0.0499, -0.05, None, float("nan")], sentiment_label, "double")
    assert got == [1, -1, -1, 0, None, None]


def test_country_lookup(spark):
    rows = spark.createDataFrame(
        [(1, " gb ", ["Country"]), (2, "ZZ", ["Country"]), (3, None, ["Country"]),
         (4, "United States", ["Country"]), (5, "\tus\n", ["country"]), (6, "N/A", ["Country"]),
         (7, "GB", ["Review Text"]), (8, "none", ["Country"])],
        "row_seq int, country string, header array<string>")
    codes = spark.createDataFrame([("GB", "United Kingdom"), ("US", "United States")], "code string, name string")
    got = {r["row_seq"]: r["country"] for r in C.lookup_country(rows, codes).collect()}
    assert got == {1: "United Kingdom", 2: "Do not mention", 3: "Do not mention", 4: "Do not mention",
                   5: "United States", 6: "Do not mention", 7: None, 8: "Do not mention"}


def test_consistent_rows_examples(spark):
    rows = spark.createDataFrame(
        [("a", 4, 0.1), ("b", 4, 0.11), ("c", 3, 0.9), ("d", 2, -0.11), ("e", 0, -0.5),
         ("f", 5, float("nan")), ("g", None, 0.9), ("h", 5, None)],
        "id string, rating int, polarity_score double").withColumn("full_review", F.lit(None).cast("string"))
    got = {r["id"]: (r["target"], r["text"]) for r in consistent_rows(rows).collect()}
    assert got == {"b": (1, ""), "d": (0, ""), "e": (0, "")}


def test_dedup_keeps_first_and_spacing_variants(spark):
    rows = spark.createDataFrame(
        [("f", 0, "Ann", "2024", "good"), ("f", 1, "Ann", "2024", "good"), ("f", 2, "Ann", "2024", "good "),
         ("f", 3, None, "2024", "good"), ("f", 4, "N/A", "2024", "good"), ("g", 0, "Ann", "2024", "good")],
        "source_file string, row_seq int, reviewer_name string, review_date string, review_text string")
    kept = sorted((r[0], r[1]) for r in C.dedup_natural_key(rows).select("source_file", "row_seq").collect())
    assert kept == [("f", 0), ("f", 2), ("f", 3), ("g", 0)]
    twice = C.dedup_natural_key(C.dedup_natural_key(rows)).count()
    assert twice == len(kept)


def test_quotas():
    assert sampling.holdout_quotas({1: 3, 0: 1}) == {1: 1, 0: 0}
    assert sampling.holdout_quotas({1: 7, 0: 3}) == {1: 1, 0: 1}
    q = sampling.holdout_quotas({1: 12, 0: 8})
    assert q == {1: 2, 0: 2} and sum(q.values()) == 4
    assert sampling.holdout_quotas({1: 6, 0: 4}) == {1: 1, 0: 1}


def test_split_and_folds_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 997).select(F.col("id").cast("string").alias("id"),
                                      (F.col("id") % 3 == 0).cast("int").alias("target"))
    a = sampling.stratified_split(rows.repartition(7))
    b = sampling.stratified_split(rows.coalesce(1))
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {(r["target"], r["split"]): r["count"] for r in a.groupBy("target", "split").count().collect()}
    n1, n0 = 333, 664
    assert counts[(1, "test")] + counts[(0, "test")] == -(-997 // 5)
    assert counts[(1, "test")] in (n1 // 5, n1 // 5 + 1) and counts[(0, "test")] in (n0 // 5, n0 // 5 + 1)
    folds = sampling.stratified_folds(a.where("split = 'train'"))
    sizes = {}
    for r in folds.groupBy("target", "fold").count().collect():
        sizes.setdefault(r["target"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in sizes.values())
    assert folds.count() == a.where("split = 'train'").count()


def test_class_weights(spark):
    rows = spark.createDataFrame([(1,), (1,), (1,), (0,)], "target int")
    got = {r["target"]: r["weight"] for r in sampling.balanced_class_weights(rows).collect()}
    assert got[1] == pytest.approx(2 / 3) and got[0] == pytest.approx(2.0)


def test_smallest_by_id_is_exact(spark):
    from opinio.plans.store_reports import smallest_by_id
    ids = [f"{i:05x}" for i in range(0, 3000, 7)] + ["a", "ab", "", "zz", "0"]
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(5)
    for n in (1, 10, 100, 400, 431, 5000):
        got = sorted(r["id"] for r in smallest_by_id(df, n).collect())
        assert got == sorted(ids)[:n]
