"""Reading a tab-separated lexicon file (a few made-up entries)."""

from opinio.sources.lexicon import read_lexicon_file


def test_read_lexicon_file(spark, tmp_path):
    path = tmp_path / "lexicon.txt"
    path.write_text(
        "good\t1.9\t0.9434\t[2, 1, 2, 3, 2, 2, 1, 3, 2, 1]\n"
        ":)\t2.0\t1.18322\t[2, 2, 1, 1, 1, 1, 4, 3, 4, 1]\n"
        "broken line without valence\n"
        "meh\t-0.3\t0.5\n",
        encoding="utf-8",
    )
    rows = {r["token"]: r for r in read_lexicon_file(spark, str(path)).collect()}
    assert set(rows) == {"good", ":)", "meh"}
    assert rows["good"]["valence"] == 1.9 and rows["good"]["ratings"][:3] == [2, 1, 2]
    assert rows[":)"]["spread"] == 1.18322
    assert rows["meh"]["ratings"] == []
