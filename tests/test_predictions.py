"""Explaining, comparing and counting the classifier's answers, with a model of a few made-up reviews."""

import math

import pytest
from pyspark.sql import functions as F

from opinio.operators import classifier as M
from opinio.plans.training import compare_models
from tests.test_model import DOCS


@pytest.fixture(scope="module")
def model(spark):
    return M.fit(spark.createDataFrame(DOCS, "id string, text string, target int"), 1.0, stop_words=[], min_df=1)


def test_contributions_add_up_to_the_answer(spark, model):
    docs = spark.createDataFrame([("p", "GREAT kettle great"), ("q", "terrible broke xyz"), ("r", ""), ("s", "zzz")],
                                 "id string, text string")
    answers = {r["id"]: r for r in M.predict(model, docs).collect()}
    terms = {}
    for r in M.contributions(model, docs).collect():
        terms.setdefault(r["id"], []).append(r)
    assert set(terms) == {"p", "q"} == {k for k, r in answers.items() if r["known"]}
    assert {"great", "kettle", "great kettle"} <= {r["term"] for r in terms["p"]}
    for key, rows in terms.items():
        assert sum(r["weight"] ** 2 for r in rows) == pytest.approx(1.0)
        z = model.intercept + sum(r["contribution"] for r in rows)
        assert answers[key]["sentiment"] == ("POSITIVE" if z > 0 else "NEGATIVE")
        assert answers[key]["confidence"] == pytest.approx(100 / (1 + math.exp(-abs(z))))


def test_compare_models(spark, model):
    opposite = M.SentimentModel(model.terms.withColumn("coefficient", -F.col("coefficient")), -model.intercept, [])
    docs = spark.createDataFrame([("p", "great kettle"), ("q", "terrible broke")], "id string, text string")
    same, turned = (compare_models(model, other, docs).collect() for other in (model, opposite))
    assert len(same) == 2 and not any(r["changed"] for r in same)
    assert all(r["old_confidence"] == r["new_confidence"] for r in same)
    assert {(r["id"], r["old_sentiment"], r["new_sentiment"], r["changed"]) for r in turned} == {
        ("p", "POSITIVE", "NEGATIVE", True), ("q", "NEGATIVE", "POSITIVE", True)}
