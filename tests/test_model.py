"""The classifier against a NumPy solve of the same objective, and its model folder."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from opinio.operators import classifier as M
from opinio.operators import text_features as T
from opinio.operators.sampling import balanced_class_weights

# Short made-up reviews for the test; several repeat words so min_df holds.
DOCS = [
    ("a", "great kettle works great", 1), ("b", "great value would buy", 1),
    ("c", "lovely kettle great value", 1), ("d", "works well great buy", 1),
    ("e", "terrible kettle broke fast", 0), ("f", "broke after a week terrible", 0),
    ("g", "waste of money broke", 0), ("h", "great kettle but broke", 1),
    ("i", "terrible value waste", 0), ("j", "lovely works well", 1),
]


def _numpy_solve(x, y, w, c):
    """Newton's method on C * sum(w * logloss) + |coef|^2 / 2 (intercept free)."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    ys = 2 * y - 1
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(100):
        m = xb @ theta
        p = 1 / (1 + np.exp(ys * m))
        grad = -c * xb.T @ (w * ys * p) + reg @ theta
        hess = c * (xb.T * (w * p * (1 - p))) @ xb + reg
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return theta


@pytest.mark.parametrize("c", [0.5, 5.0])
def test_fit_matches_numpy(spark, c):
    rows = spark.createDataFrame(DOCS, "id string, text string, target int")
    model = M.fit(rows, c, stop_words=[], min_df=1)
    terms = model.terms.orderBy("index").collect()
    grams = M.featurize(rows, [])
    weights = T.tfidf(grams, model.terms.select("term", "idf")).collect()
    ids = [d[0] for d in DOCS]
    x = np.zeros((len(ids), len(terms)))
    index = {t["term"]: t["index"] for t in terms}
    for r in weights:
        x[ids.index(r["id"]), index[r["term"]]] = r["weight"]
    y = np.array([d[2] for d in DOCS], dtype=float)
    cw = {r["target"]: r["weight"] for r in balanced_class_weights(rows).collect()}
    w = np.array([cw[d[2]] for d in DOCS])
    theta = _numpy_solve(x, y, w, c)
    got = np.array([t["coefficient"] for t in terms])
    assert np.allclose(got, theta[:-1], atol=2e-3)
    assert model.intercept == pytest.approx(theta[-1], abs=2e-3)


def test_predict_save_load(spark, tmp_path):
    rows = spark.createDataFrame(DOCS, "id string, text string, target int")
    model = M.fit(rows, 1.0, stop_words=[], min_df=1)
    docs = spark.createDataFrame([("p", "great kettle"), ("q", "terrible broke"), ("r", ""), ("s", "zzz qqq")],
                                 "id string, text string")
    pred = {r["id"]: r for r in M.predict(model, docs).collect()}
    assert pred["p"]["sentiment"] == "POSITIVE" and pred["q"]["sentiment"] == "NEGATIVE"
    for r in pred.values():
        assert 50.0 <= r["confidence"] <= 100.0
    # Empty and unknown text: the intercept alone decides.
    assert pred["r"]["confidence"] == pytest.approx(pred["s"]["confidence"])
    path = str(tmp_path / "model")
    M.save(model, path)
    M.save(model, path)
    loaded = M.load(spark, path)
    again = {r["id"]: r for r in M.predict(loaded, docs).collect()}
    assert all(again[k]["sentiment"] == pred[k]["sentiment"] and again[k]["confidence"] == pred[k]["confidence"]
               for k in pred)
    with pytest.raises(ValueError):
        M.load(spark, str(tmp_path / "missing"))
    broken = tmp_path / "broken" / "v=000001" / "meta"
    broken.mkdir(parents=True)
    (broken / "_SUCCESS").touch()
    (broken / "part.txt").write_text("not a model")
    with pytest.raises(ValueError):
        M.load(spark, str(tmp_path / "broken"))


def test_a_stop_while_saving_leaves_the_earlier_model(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame(DOCS, "id string, text string, target int")
    first, second = (M.fit(rows, c, stop_words=[], min_df=1) for c in (1.0, 5.0))
    path = str(tmp_path / "model")
    M.save(first, path, store_version=3)
    with monkeypatch.context() as patch:
        patch.setattr(M.json, "dumps", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            M.save(second, path, store_version=4)
    assert M.load(spark, path).c == 1.0 and M.saved_models(spark, path) == {1: 3}
    assert M.save(second, path, store_version=4) == 3
    assert M.load(spark, path).c == 5.0 and M.load(spark, path, 1).c == 1.0
    assert M.saved_models(spark, path) == {1: 3, 3: 4}


def test_vocabulary_min_df_and_ties(spark):
    grams = spark.createDataFrame([("1", ["x", "y", "z"]), ("2", ["x", "y", "z"]), ("3", ["y", "z", "w"])],
                                  "id string, grams array<string>")
    vocab = {r["term"]: (r["df"], r["total"], r["rank"]) for r in T.vocabulary(grams, min_df=3).collect()}
    assert vocab == {"y": (3, 3, 1), "z": (3, 3, 2)}
    capped = T.vocabulary(grams, min_df=1, max_terms=2).collect()
    assert [r["term"] for r in sorted(capped, key=lambda r: r["rank"])] == ["y", "z"]


def test_tfidf_norm(spark):
    grams = spark.createDataFrame([("1", ["x", "x", "y"]), ("2", ["y"]), ("3", ["q"])], "id string, grams array<string>")
    idf = T.idf_table(T.vocabulary(grams, min_df=1), 3)
    out = T.tfidf(grams, idf)
    sums = {r["id"]: r["s"] for r in out.groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()}
    assert all(v == pytest.approx(1.0) for v in sums.values())
    tf = {(r["id"], r["term"]): r["tf"] for r in out.collect()}
    assert tf[("1", "x")] == 2
