"""Collocations against counting every phrase directly."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from opinio.llm import collocations

ODD = [
    ("en", None), ("en", ""), ("en", " \t "), ("en", ".,;"), (None, "Hot tea. hot TEA"), ("de", "x\ty  z\x0bx y z É é"), ("en", "a" * 300),
]


def _texts(n):
    """Made-up texts of a few words, with some pairs and triples that stay together."""
    random = np.random.default_rng(4)
    parts = ["new york", "New York city", "hot", "tea", "very hot tea", "the", "the", "cat", "sat.", "on,", "mat\n"]
    return [(["en", "de", None][i % 3], " ".join(random.choice(parts, 30))) for i in range(n)]


def _counted(rows, longest):
    counts, totals = {}, Counter()
    for group, text in rows:
        plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", plain):
            words = re.findall("[^ \t]+", piece)
            totals[group] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(group, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts, totals


def _expected(rows, longest, least, percent):
    counts, totals = _counted(rows, longest)
    found = set()
    for group, c in counts.items():
        candidates = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            inside = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= percent * a for b in inside):
                score, _, left, right = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                found.add((group, " ".join(p), a, left, right, totals[group], score))
    return found


@pytest.mark.parametrize("longest", [3, 4])
def test_collocations_equal_a_direct_count(spark, longest):
    rows = _texts(120) + ODD * 4
    docs = spark.createDataFrame([(g, t, 1) for g, t in rows], "group string, text string, phrase int").repartition(5)
    found = collocations.find_collocations(docs, longest, 8, 60).collect()
    assert {tuple(r) for r in found} == _expected(rows, longest, 8, 60)
    assert len(found) == len({(r["group"], r["phrase"]) for r in found})


def test_phrases_that_cross_shards_count_once(monkeypatch):
    monkeypatch.setattr(collocations, "SHARD", 40)
    monkeypatch.setattr(collocations, "_CHUNK", 25)
    rows = _texts(30) + ODD
    batch = pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], ["group", "text"])
    counts, _ = _counted(rows, 5)
    for length in range(1, 6):
        found = Counter()
        for shard in collocations._shards(iter([batch]), length):
            columns, sizes = collocations.phrases_of(shard, length)
            for *words, n in zip(*columns, sizes):
                found[shard.groups[words[0]], tuple(shard.words[w].decode() for w in words)] += int(n)
        assert found == {(g, p): n for g, c in counts.items() for p, n in c.items() if len(p) == length}


def test_no_documents(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "group string, text string")).count() == 0


def test_memory_for_each_word_of_a_shard_is_bounded():
    """Workers hold a whole shard, so its size times this is what each of them needs."""
    text = " ".join(map(str, np.random.default_rng(3).integers(0, 30_000, 200_000)))
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], ["group", "text"])
    shard = next(collocations._shards(iter([batch]), 3))
    tracemalloc.start()
    collocations.phrases_of(shard, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 128 * shard.size
