"""The lenient landing-folder scan on small files written here (made-up reviews)."""

from opinio.sources.csv_files import scan_landed_csv

HEADER_A = ["Reviewer Name", "Country", "Review Date", "Review Title", "Review Text"]
HEADER_B = ["Review Title", "Review Text", "Reviewer Name", "country", "Review Date", "Helpful Votes"]


def _write(path, header, lines):
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write(",".join(f'"{h}"' for h in header) + "\n")
        for line in lines:
            f.write(line + "\n")


def test_scan_edge_cases(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    _write(folder / "a.csv", HEADER_A, [
        '"Ann Lee","GB","2024-09-16","Great","Line one\nline two"',   # quoted line break
        '"Bob","US","2024-09-17","Short"',                              # short: padded
        '"Cy","DE","2024-09-18","Long","text","extra field"',          # over-long: skipped
        '"N/A","NULL","2024-09-19"," N/A ","café"',                     # null words, Latin-1
    ])
    _write(folder / "b.csv", HEADER_B, ['"Title","Text","Dee","fr","2024-01-01","3"'])
    _write(folder / "c.CSV", HEADER_A, ['"X","GB","2024-01-01","T","t"'])
    _write(folder / "d.csv.part", HEADER_A, ['"Y","GB","2024-01-01","T","t"'])
    files = spark.createDataFrame(
        [("a.csv", HEADER_A), ("b.csv", HEADER_B), ("c.CSV", HEADER_A), ("d.csv.part", HEADER_A)],
        "source_file string, header array<string>")
    rows = {(r["source_file"], r["row_seq"]): r.asDict() for r in scan_landed_csv(spark, str(folder), files).collect()}
    # Positions are line positions in the file; the skipped line keeps its own.
    assert set(rows) == {("a.csv", 0), ("a.csv", 1), ("a.csv", 3), ("b.csv", 0)}
    assert rows[("a.csv", 0)]["review_text"] == "Line one\nline two"
    assert rows[("a.csv", 1)]["review_title"] == "Short" and rows[("a.csv", 1)]["review_text"] is None
    third = rows[("a.csv", 3)]
    assert third["reviewer_name"] is None and third["country"] is None
    assert third["review_title"] == " N/A " and third["review_text"] == "café"
    b = rows[("b.csv", 0)]
    assert (b["reviewer_name"], b["country"], b["helpful_votes"], b["profile_link"]) == ("Dee", "fr", "3", None)


def test_skipped_first_line_keeps_its_position(spark, tmp_path):
    _write(tmp_path / "b c+d.csv", HEADER_A, [
        '"Too","GB","2024-09-16","many","fields","",""',                # extra fields, the first ones empty
        '"Ann","GB","2024-09-16","Title","text"',
        '"Bob","GB","2024-09-16","Bad "quote","text","x"',
        '"Cy","GB","2024-09-16","Title","a, b, c, ""d"", e, f"',
        '"Long","GB","2024-09-16","Title","' + 'many ""words"", ' * 20_000 + '"',
    ])
    files = spark.createDataFrame([("b c+d.csv", HEADER_A)], "source_file string, header array<string>")
    rows = scan_landed_csv(spark, str(tmp_path), files).collect()
    assert sorted((r["source_file"], r["row_seq"], r["reviewer_name"]) for r in rows) == [("b c+d.csv", 1, "Ann"), ("b c+d.csv", 3, "Cy"), ("b c+d.csv", 4, "Long")]
