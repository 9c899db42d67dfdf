import pytest
from pyspark.sql import functions as F

from opinio.operators.sentiment import ALPHA, score_polarity, trace_polarity
from opinio.plans.load import open_store
from opinio.session import read_table


def test_trace_of_small_texts(spark):
    """Made-up texts whose valences after the rules are worked out by hand."""
    lexicon = spark.createDataFrame([("good", 2.0), ("bad", -2.5)], "token string, valence double")
    docs = spark.createDataFrame(
        [("plain", "Good kettle, bad lid."), ("not", "not good"), ("very", "very good"), ("but", "good but bad"), ("none", "kettle"), ("null", None)],
        "id string, full_review string")
    got = {(r["id"], r["position"]): (r["token"], r["valence"], round(r["rule_valence"], 4)) for r in trace_polarity(docs, lexicon, ["id"]).collect()}
    assert got == {
        ("plain", 0): ("Good", 2.0, 2.0), ("plain", 2): ("bad", -2.5, -2.5),
        ("not", 1): ("good", 2.0, -1.48), ("very", 1): ("good", 2.0, 2.293),
        ("but", 0): ("good", 2.0, 1.0), ("but", 2): ("bad", -2.5, -3.75),
    }


def test_trace_adds_up_to_the_score(spark, tables_dir):
    store, lexicon = read_table(spark, tables_dir, "review_store"), read_table(spark, tables_dir, "lexicon")
    calm = store.where("NOT contains(full_review, '!') AND NOT contains(full_review, '?')").select("id", "full_review")
    sums = trace_polarity(calm, lexicon, ["id"]).groupBy("id").agg(F.sum("rule_valence").alias("s"))
    rows = score_polarity(calm, lexicon, ["id"]).join(sums, "id").collect()
    assert len(rows) > 50
    assert all(r["polarity_score"] == pytest.approx(r["s"] / (r["s"] ** 2 + ALPHA) ** 0.5, abs=6e-5) for r in rows)
