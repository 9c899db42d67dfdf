"""Loads and streams stopped at any step end as if never stopped (made-up reviews)."""

import os
import time

import pytest
from pyspark.sql import functions as F

from opinio.plans import load as L
from opinio.plans.features import training_rows
from opinio.session import new_work_path, read_table
from opinio.sources import csv_files
from opinio.sources.store import ReviewStore

HEADER = ["Reviewer Name", "Country", "Review Date", "Rating", "Review Title", "Review Text"]


def _landing(folder, names):
    folder.mkdir(exist_ok=True)
    for i, name in enumerate(names):
        lines = [f'"Ann {i} {k}","GB","2024-09-1{k}","Rated 5 out of 5 stars","Great {name}","good great love {k}"' for k in range(3)]
        (folder / name).write_text(",".join(f'"{h}"' for h in HEADER) + "\n" + "\n".join(lines) + "\n", encoding="latin-1")


def _catalog(spark, names):
    return spark.createDataFrame([(n, HEADER, 10) for n in names], "source_file string, header array<string>, byte_size long").withColumn(
        "arrived_at", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))


@pytest.fixture
def tables(spark, small_tables_dir):
    codes, lexicon = (read_table(spark, small_tables_dir, t) for t in ("country_codes", "lexicon"))
    return read_table(spark, small_tables_dir, "load_ledger").limit(0), codes, lexicon


def test_an_unreadable_file_fails_alone_and_is_tried_again(spark, tmp_path, tables, monkeypatch):
    names = ["good.csv", "bad.csv"]
    _landing(tmp_path / "landing", names)
    store, scan = ReviewStore(spark, new_work_path(spark, "store")), csv_files.scan_landed_csv

    def broken(spark, folder, files, **options):
        if files.where("source_file = 'bad.csv'").count():
            raise OSError("unreadable")
        return scan(spark, folder, files, **options)

    def run():
        rows = L.ingest_landing_folder(spark, store, str(tmp_path / "landing"), str(tmp_path / "archive"), _catalog(spark, names), *tables)
        return {r["source_file"] for r in rows.collect()}

    with monkeypatch.context() as patch:
        patch.setattr(csv_files, "scan_landed_csv", broken)
        assert run() == {"good.csv"}
    assert {r["raw_file"]: r["status"] for r in store.ledger().collect()} == {"good.csv": "loaded", "bad.csv": "failed"}
    assert [p.name for p in (tmp_path / "landing").glob("*.csv")] == ["bad.csv"]
    assert run() == {"bad.csv"}
    assert store.read().count() == 6 and not list((tmp_path / "landing").glob("*.csv"))


def test_unreadable_files_are_found_together(spark, tmp_path, monkeypatch):
    """Every other file is damaged on purpose: its checksum does not fit."""
    names = [f"f {i}+.csv" for i in range(8)]
    folder = tmp_path / "landing"
    _landing(folder, names)
    (folder / names[0]).write_bytes(b"\xef\xbb\xbf" + (folder / names[0]).read_bytes().rstrip())  # a byte order mark, no last line end
    for name in names[1::2]:
        (folder / f".{name}.crc").write_bytes(b"crc\0" + (512).to_bytes(4, "big") + b"\xff\0\xff\0")
    scan, scans = csv_files.scan_landed_csv, []
    monkeypatch.setattr(csv_files, "scan_landed_csv", lambda *a, **k: scans.append(1) or scan(*a, **k))
    rows, failed = csv_files.scan_readable_csv(spark, str(folder), _catalog(spark, names))
    assert failed == names[1::2]
    assert {r["source_file"]: r["count"] for r in rows.groupBy("source_file").count().collect()} == dict.fromkeys(names[::2], 3)
    assert len(scans) == 2


def test_null_marker_as_text_and_lacking_columns(spark):
    rows = [("a", "\\N"), ("b", None), ("c", ""), ("d", "\\\\x"), ("e", "\\"), ("f", 'q"\\')]
    path = new_work_path(spark, "markers")
    csv_files.write_quoted_csv(spark.createDataFrame(rows, "id string, full_review string"), path)
    back = csv_files.read_quoted_csv(spark, path, "id string, full_review string")
    assert sorted((r["id"], r["full_review"]) for r in back.collect()) == rows
    manifests = spark.createDataFrame([(1, 1, [path, path])], "batch_id int, processed_at int, files array<string>")
    got = L.training_input(spark, spark.createDataFrame([], "id string"), manifests).collect()
    assert len(got) == 12 and all(r["rating"] is None for r in got)


def test_training_cap(spark, small_tables_dir):
    everything = training_rows(spark, small_tables_dir, 0).count()
    assert 0 < training_rows(spark, small_tables_dir, 10).count() <= 10 < everything
