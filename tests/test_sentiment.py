"""The Spark lexicon scorer against the loop-based version of the same rules."""

import pytest

from opinio.operators import sentiment
from opinio.operators.sentiment import score_lexicon_sum, score_polarity
from opinio.session import read_table
from tests import vader_brute

SENTENCES = [
    "The kettle is great",
    "The kettle is not great",
    "The kettle is GREAT and the box is fine",
    "The kettle is really great",
    "The kettle is REALLY great but the lid is bad",
    "It is kind of good",
    "It is sort of good",
    "never so good",
    "never this bad honestly",
    "at least good",
    "the least good one",
    "least good",
    "Great!!!",
    "Is it good?? Really??",
    "Good???? Bad????",
    "I don't like it",
    "It isn't bad, it's very nice :)",
    "",
    "   ",
    "ok. :D <3 a I",
    "Terrible, awful, worst. BUT I love the colour!",
    "bad bad bad bad good good",
    "THE BEST",
    "the best",
    "Hardly good, barely acceptable, slightly broken",
    "Not sure yet, will update?",
    "Cut the mustard is good yeah right",
]


def _lexicon(spark, tables_dir):
    lex = read_table(spark, tables_dir, "lexicon")
    return lex, {r["token"]: float(r["valence"]) for r in lex.collect()}


def test_rules_match_loop_version(spark, tables_dir):
    lex, lookup = _lexicon(spark, tables_dir)
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(SENTENCES)] + [(len(SENTENCES), None)],
                                 "id int, full_review string")
    got = {r["id"]: r["polarity_score"] for r in score_polarity(docs, lex, ["id"]).collect()}
    for i, s in enumerate(SENTENCES):
        assert got[i] == pytest.approx(vader_brute.score(s, lookup), abs=1e-4), s
    assert got[len(SENTENCES)] == 0.0


def test_store_texts_match_loop_version(spark, tables_dir):
    lex, lookup = _lexicon(spark, tables_dir)
    store = read_table(spark, tables_dir, "review_store").select("id", "full_review")
    got = score_polarity(store, lex, ["id"]).collect()
    assert len(got) == store.count()
    bad = [r["id"] for r in got
           if abs(r["polarity_score"] - vader_brute.score(r["full_review"], lookup)) > 1e-4]
    assert not bad


def test_lexicon_sum_ignores_order_and_case(spark, tables_dir):
    lex, _ = _lexicon(spark, tables_dir)
    docs = spark.createDataFrame([(1, "GREAT bad kettle"), (2, "kettle Bad great"), (3, None), (4, "")],
                                 "id int, full_review string")
    rows = {r["id"]: r for r in score_lexicon_sum(docs, lex, ["id"]).collect()}
    assert rows[1]["score"] == rows[2]["score"] and rows[1]["hits"] == 2
    assert rows[3]["hits"] == 0 and rows[3]["score"] == 0.0 and rows[3]["label"] == -1
    assert rows[4]["label"] == -1


def test_context_rules_run_on_lexicon_tokens_only(spark):
    lex = spark.createDataFrame([("great", 3.1), ("bad", -2.5)], "token string, valence double")
    docs = spark.createDataFrame([(1, "The kettle is not great, the lid is BAD"), (2, "A kettle")], "id int, full_review string")
    found = sentiment._token_valences(docs, lex, ["id"], "full_review").collect()
    assert sorted((r["id"], r["_pos"], r["_w"]) for r in found) == [(1, 4, "great"), (1, 8, "BAD")]
