"""Subwords, token files, packing, toxicity and language against exact or held-out truth."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from opinio.llm import bpe, language_id, packing, token_files, toxicity
from opinio.session import new_work_path, read_table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with every kind of white space, unusual letters and a special token written out.
ODD = [
    None, "", " ", "  ", "a", "a ", " a", "a  b   c", "x \n y\n\n  z \t", "it's we'll  end  ", "naïve Straße — 3.14!!  ok\u00a0\u00a0x",
    "日本語 text 😀😀", "one<|endoftext|>two <|endoftext|>", "word " * 3000 + "\n", "a\n \nb \r\n c", "\x00\x1f end\x1c \x1d x",
]
TEXTS = "doc_id long, text string, text_size int, ids string, score double"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, 1, "clash", 0.5) for i, t in enumerate(ODD)], TEXTS)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(TOKENIZER)


def test_encoding_equals_the_library(odd, library):
    rows = bpe.decode_ids(bpe.encode_texts(odd, TOKENIZER), TOKENIZER).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        ids = library.encode(ODD[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_token_files_round_trip(spark, odd, library, planes):
    path = new_work_path(spark, "token-file-test")
    token_files.write_token_files(odd.repartition(3), path, TOKENIZER, planes=planes)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_empty_tables(spark, odd):
    none = odd.limit(0)
    assert bpe.encode_texts(none, TOKENIZER).count() == 0
    assert packing.pack_documents(packing.count_tokens(none, TOKENIZER)).count() == 0
    assert language_id.identify_languages(none, language_id.fit_languages(none.withColumn("lang", F.lit("en")))).count() == 0


def test_packing_places_every_token_once(spark):
    sizes = [None, 0, 1, 511, 512, 513, 8192, 8193, 40_000, *[300] * 50, *range(1, 200, 7)]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long")).collect()
    total, used = {}, {}
    for r in rows:
        assert r["start"] == total.get(r["doc_id"], 0) if r["piece"] == 0 else True
        total[r["doc_id"]] = total.get(r["doc_id"], 0) + r["n_tokens"]
        if r["sequence_id"] is not None:
            used.setdefault((r["sequence_id"], r["sequence_length"]), []).append((r["position"], r["n_tokens"]))
    assert total == {i: n or 0 for i, n in enumerate(sizes)}
    for (_, length), pieces in used.items():
        end = 0
        for position, n in sorted(pieces):
            assert position == end
            end += n
        assert end <= length and length == min(x for x in packing.LENGTHS if x >= end)


def _insults(spark, n):
    """Made-up texts; every fifth holds one of two invented insults."""
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(n):
        text = random.choice(words, 60).tolist()
        if i % 5 == 0:
            text[int(random.integers(60))] = ["grobnik", "snarfel"][i % 2]
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    return spark.createDataFrame([*rows, (n, None, 0), (n + 1, "", 0)], "doc_id long, text string, toxic int")


def test_toxic_passages_are_found_in_held_out_texts(spark):
    rows = _insults(spark, 800)
    model = toxicity.fit_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), ~toxicity.held_out(5, 0))
    scored = toxicity.score_toxicity(rows, model).join(rows.select("doc_id", "toxic", "text"), "doc_id").collect()
    held = [r for r in scored if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in held]) > 0.97
    hit = next(r for r in held if r["toxic"])
    assert any(w in ("grobnik", "snarfel") for p in hit["passages"] for w in hit["text"].split()[p["first_word"] : p["last_word"] + 1])


def test_segments_equal_a_search_of_all_ranges():
    random = np.random.default_rng(2)
    for _ in range(100):
        values = random.choice([-2.0, -1.0, 0.5, 1.0, 3.0], 12).tolist()
        model = toxicity.ToxicityModel({str(i): v for i, v in enumerate(values)}, -1.0, 1.0, 0.0, 1.0)
        found = model.segments([str(i) for i in range(12)])
        best = max(sum(values[a:b]) for a in range(12) for b in range(a + 1, 13))
        assert max((s for *_, s in found), default=0) == pytest.approx(max(best, 0))
        assert all(s == pytest.approx(sum(values[a : b + 1])) and s > 0 for a, b, s in found)
        assert all(x[1] < y[0] for x, y in zip(found, found[1:]))


def test_languages_of_held_out_texts(spark):
    """Two invented languages with letters of their own."""
    random = np.random.default_rng(3)
    letters = {"aa": list("abcdefgh"), "bb": list("stuvwxyzé")}
    rows = [
        (i, " ".join("".join(random.choice(letters[lang], 5)) for _ in range(int(random.integers(3, 200)))), lang)
        for i in range(300) for lang in [("aa", "bb")[i % 2]]
    ]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 - 34 ² ½ Ⅷ ①", "bb"), (902, rows[0][1], None)], "doc_id long, text string, lang string")
    network = language_id.fit_languages(docs, F.col("doc_id") % 3 != 0)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(docs, network).collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows if i % 3 == 0]) > 0.97
    assert (found[900], found[901], found[902]) == ("und", "und", "aa")


def test_texts_in_an_unlearnt_language_go(spark, tables_dir):
    """Without its labels, German is a language that nothing was learnt of."""
    docs = read_table(spark, tables_dir, "documents").where("length(text) >= 100").withColumn("truth", F.col("lang"))
    docs = docs.withColumn("lang", F.when(F.col("lang") != "de", F.col("lang")))
    kept = language_id.drop_unknown_language(docs)
    assert kept.columns == docs.columns
    share = {
        german: kept.where((F.col("truth") == "de") == german).count() / docs.where((F.col("truth") == "de") == german).count()
        for german in (True, False)
    }
    assert share[True] < 0.3 and share[False] > 0.97
