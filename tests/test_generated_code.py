"""The JVM compiles no method of more than 8,000 bytes of bytecode, and runs larger ones many times slower."""

import contextlib
import datetime as dt
import io
import re

from opinio.functions.labels import sentiment_label
from opinio.functions.parse import parse_review_timestamp
from opinio.operators.sentiment import score_polarity

COMPILED_BYTES = 8000


def largest_method(df) -> int:
    """Bytes of the longest method generated for the query, planned as a whole before it runs."""
    plan, conf = io.StringIO(), df.sparkSession.conf
    before = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with contextlib.redirect_stdout(plan):
            df.select("*").explain("codegen")
    finally:
        conf.set("spark.sql.adaptive.enabled", before)
    return max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue()))


def test_filter_on_the_polarity_score_is_compiled(spark, tmp_path):
    spark.createDataFrame([(1, "A good shop!!"), (2, "Not good?? BAD")], "id int, text string").write.parquet(f"{tmp_path}/docs")
    lexicon = spark.createDataFrame([("good", 1.9), ("bad", -2.5)], "token string, valence double")
    scored = score_polarity(spark.read.parquet(f"{tmp_path}/docs"), lexicon, ["id"], "text", "score")
    assert largest_method(scored.where(sentiment_label("score").isin(0, 1))) <= COMPILED_BYTES


def test_two_parsed_dates_are_compiled(spark, tmp_path):
    spark.createDataFrame([("2024-02-29", "May 1, 2024")], "a string, b string").write.parquet(f"{tmp_path}/dates")
    dates = spark.read.parquet(f"{tmp_path}/dates")
    assert largest_method(dates.select(parse_review_timestamp("a"), parse_review_timestamp("b"))) <= COMPILED_BYTES


def test_every_form_of_a_date(spark):
    day, time = dt.datetime(2024, 2, 29), dt.datetime(2024, 2, 29, 23, 5, 9)
    expected = {
        "2024-02-29": day, " \t2024-02-29 \n": day, "February 29, 2024": day, "February 09, 2024 ": dt.datetime(2024, 2, 9),
        "2024-02-29T23:05:09": time, "2024-02-29 23:05:09": time, "2024-02-29T23:05:09.987Z": time, "2024-02-29T23:05:09+05:30": time,
        "2024-02-29T23:05:09.1-01:00": time,
        "2023-02-29": None, "February 30, 2024": None, "2024-02-29T24:00:00": None, "2024-02-29T23:05:60": None, "2024-02-29T23:60:00": None,
        "2024-02-29T": None, "2024-02-29Z": None, "2024-02-29 23:05:09Z": None, "2024-02-29 23:05:09.5": None, "2024-02-29T23:05": None,
        "2024-2-9": None, "february 9, 2024": None, "Feb 9, 2024": None, "February 9 2024": None, "nan": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(k,) for k in expected], "raw string").select("raw", parse_review_timestamp("raw").alias("parsed"))
    assert {r["raw"]: r["parsed"] for r in rows.collect()} == expected
