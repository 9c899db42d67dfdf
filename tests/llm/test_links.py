"""Near duplicates, neighbours, lines and address rules against brute force."""

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from opinio.llm import components, neighbours, ngram_join, url_filter, vector_dedup


def _roots(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def test_components_equal_union_find(spark):
    random = np.random.default_rng(0)
    links = [tuple(map(int, random.integers(0, 300, 2))) for _ in range(200)] + [(i, i + 1) for i in range(300, 340)] + [(5, None)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    roots = _roots(341, links[:-1])
    assert all(found.get(i, i) == roots[i] for i in range(341))


def test_documents_link_as_all_pairs_do(spark):
    """Made-up texts: copies, near copies on both sides of the threshold, a shared passage."""
    random = np.random.default_rng(4)
    word = lambda n: [f"w{i}" for i in random.integers(0, 5000, n)]
    passage, texts = word(60), [None, "", " \n", "one two", "One  two", "one two three"]
    for _ in range(25):
        base = word(int(random.integers(20, 120)))
        texts.append(" ".join(base))
        for changes in (0, 1, 2, 3, 5):
            copy = list(base)
            for at in random.integers(0, len(copy), changes):
                copy[at] = "new"
            texts.append(" ".join(copy).upper())
        texts.append(" ".join(word(30) + passage))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [
        (a, b) for b in range(len(sets)) for a in range(b)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[b]
    ]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, size int, tokens string")
    found = {r["doc_id"]: r for r in ngram_join.link_documents(docs.repartition(5)).collect()}
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i]["component_id"] for i in range(len(texts))] == _roots(len(texts), links)
    assert ngram_join.keep_one_of_each(docs).columns == docs.columns


def test_crowded_group_around_the_threshold_links_as_all_pairs_do(spark):
    """Made-up texts: cut and edited copies of copies, so that many pairs lie just above or below the threshold."""
    random = np.random.default_rng(11)
    texts = [[f"w{i}" for i in random.integers(0, 5000, 90)]]
    for _ in range(250):
        words = list(texts[random.integers(0, len(texts)) if random.random() < 0.3 else 0])
        for at in random.integers(0, len(words), random.integers(0, 5)):
            words[at] = f"edit{at % 7}"
        texts.append(words[: len(words) - random.integers(0, 15)] if random.random() < 0.4 else words)
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in texts]
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    roots = _roots(len(texts), links)
    assert len(set(roots)) > 5
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.link_documents(docs).collect()}
    assert [found[i] for i in range(len(texts))] == roots


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(6)
    rows = random.normal(size=(300, 16))
    rows[100:160] = rows[0] + random.normal(scale=0.08, size=(60, 16))
    rows[200:210] = rows[1]
    rows = rows.astype(np.float32)
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    data = [*[(i, r.tolist(), 1) for i, r in enumerate(rows)], *[(1000 + i, v, 2) for i, v in enumerate(odd)]]
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    cosine = units @ units.T
    np.fill_diagonal(cosine, -2)
    return spark.createDataFrame(data, "vec_id long, embedding array<float>, links int"), cosine


def test_vectors_link_as_all_pairs_do(vectors):
    table, cosine = vectors
    near = cosine >= 0.95
    found = {r["vec_id"]: r for r in vector_dedup.link_vectors(table).collect()}
    assert len(found) == table.count()
    assert [found[i]["n_links"] for i in range(300)] == near.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(300)] == _roots(300, zip(*np.nonzero(near)))
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in found if i >= 1000)


def test_neighbours_equal_a_full_search(vectors):
    table, cosine = vectors
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 300, 10))
    right = 0
    for q, got in found.items():
        want = np.lexsort((np.arange(300), -cosine[q].round(12)))[:5].tolist()
        right += len({i for i, _ in got} & set(want))
        assert [s for _, s in got] == pytest.approx([cosine[q][i] for i, _ in got])
    assert right / (5 * len(found)) >= 0.9


def test_hilbert_steps_are_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = neighbours.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_address_rules_equal_the_sql(spark):
    urls = [
        None, "", "no scheme", "http://", "https://NET/", "http://a.net/en/x?y=/z", "http://a.net", "http://example.net/en/1",
        "http://m.Example.net/en/1#t", "http://myexample.net/en/", "http://example.com/de/", "http://x.org/fr/a", "http://org/fr/",
        "ftp://a.b.example.com/de/x://y", "http://a-b.net/x", "http://net.com/", "http://example.net?/en/", *["http://hot.net/p"] * 40,
    ]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, spark.sql(url_filter.CORPUS_RULES)).orderBy("page_id").collect()
    base = duckdb.connect()
    base.register("pages", pages.toPandas())
    assert [tuple(r) for r in found] == base.execute(url_filter.JUDGE_URLS_SQL + " ORDER BY 1").fetchall()


def _text(random, length):
    """Made-up words, `length` characters in all."""
    return " ".join("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 5)) for _ in range(length // 6 + 1))[:length]


def test_long_texts_are_hashed_as_short_ones(monkeypatch):
    from opinio.llm import shingles

    texts = ["one two  three\nfour five six seven eight", "a b", "word", " ", "x" * 90 + " b c d e f g", "r s t u v " * 20]
    whole = shingles.shingle_sets(texts)
    monkeypatch.setattr(shingles, "_CHUNK", 8)
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(whole, shingles.shingle_sets(texts), strict=True))
