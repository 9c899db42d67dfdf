"""Piece coding against the sentencepiece library, with and without a character map."""

import os

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from opinio.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up parts of texts: spaces of all kinds, marks, letters that are composed or stand for others, markup.
PARTS = [
    "a", "b", "the ", " ", "  ", "\n", "\t", "▁", "é", "é", "ß", "日本", "😀", "<s>", "</s>", "<0x41>", "12", "...", "\x00", "\x07",
    "ｱ", "ﾊﾟ", "①", "　", "ﷺ", "½", "ﬁ", "​", "Hello", "world ",
]


def _texts(n):
    random = np.random.default_rng(6)
    some = ["".join(random.choice(PARTS, int(random.integers(0, 12)))) for _ in range(n)]
    return ["", *some, "x" * 3000, " " * 700, "".join(random.choice(list("abcd日"), 4000)), "word and " * 3000]


@pytest.fixture(scope="module", params=["plain", "mapped", "mapped, extra spaces dropped"])
def model(request, tmp_path_factory):
    if request.param == "plain":
        return MODEL
    content, rules = (sentencepiece_model_pb2.ModelProto() for _ in range(2))
    with open(MODEL, "rb") as file:
        content.ParseFromString(file.read())
    rules.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto())
    content.normalizer_spec.CopyFrom(rules.normalizer_spec)
    content.normalizer_spec.remove_extra_whitespaces = request.param != "mapped"
    path = tmp_path_factory.mktemp("pieces") / "mapped.model"
    path.write_bytes(content.SerializeToString())
    return str(path)


def test_pieces_and_spans_equal_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [*_texts(600), None]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = pieces.encode_pieces(docs, model, decode=True).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        begins, ends = (np.frombuffer(row[c], "<i8").tolist() for c in ("begins", "ends"))
        assert ids == library.encode(text, add_bos=True, add_eos=True) and row["n_tokens"] == len(ids)
        assert row["decoded"] == library.decode(ids)
        assert list(zip(begins, ends))[1:-1] == [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]


def test_any_ids_decode_as_in_the_library():
    own, library = pieces.PieceModel(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    random = np.random.default_rng(7)
    for _ in range(3000):
        # Many byte pieces, so that most rows hold broken characters.
        kinds = [random.integers(32_000), random.integers(3, 259), random.integers(3), own.ids["▁"]]
        ids = random.choice(kinds, int(random.integers(0, 9))).astype("<u4")
        assert own.decode(ids) == library.decode(ids.tolist())


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode_pieces(none, MODEL, decode=True).count() == 0
