"""The store as snapshots and change sets, against a dictionary of made-up reviews."""

import random

import pytest
from pyspark.sql import functions as F

from opinio.session import new_work_path, numbered_folders
from opinio.sources import store as S


def _rows(spark, values):
    """Incoming rows from {id: (text, day, file)}."""
    rows = spark.createDataFrame([(i, t, f"2025-01-{d:02d}", f) for i, (t, d, f) in values.items()], "id string, review_text string, day string, source_file string")
    lacking = [F.lit(None).cast(f.dataType).alias(f.name) for f in S.STORE_SCHEMA if f.name not in ("id", "review_text")]
    return rows.select("*", *lacking, F.col("day").cast("timestamp_ntz").alias("arrived_at"))


def _texts(df):
    rows = df.select("id", "review_text").collect()
    assert len(rows) == len({r["id"] for r in rows})
    return {r["id"]: r["review_text"] for r in rows}


def test_the_latest_file_counts_in_any_order_of_loads(spark, monkeypatch):
    monkeypatch.setattr(S, "MAX_CHANGE_SETS", 3)
    base = new_work_path(spark, "base")
    _rows(spark, {str(i): ("base", 1, None) for i in range(8)}).select(*S.STORE_COLUMNS).write.parquet(base)
    store = S.ReviewStore(spark, new_work_path(spark, "store"), base)
    chance, expected, versions = random.Random(1), {str(i): ("base", 0, "") for i in range(8)}, []
    days = chance.sample(range(1, 29), 7)
    for day in days:
        batch = {str(i): (f"text {day}", day, f"{day}.csv") for i in chance.sample(range(12), 4)}
        assert store.apply(_rows(spark, batch)) == len(versions) + 1
        for i, row in batch.items():
            expected[i] = max(expected.get(i, ("", -1, "")), row, key=lambda r: r[1])
        versions.append({i: t for i, (t, *_) in expected.items()})
        assert _texts(store.read()) == versions[-1]
    assert numbered_folders(spark, store.snapshots, "v=") == [3, 6]
    for number, texts in enumerate(versions, 1):
        assert _texts(store.read(number)) == texts
    assert {r["v"] for r in store.changed_since(4).select("v").distinct().collect()} == {5, 6, 7}


def test_a_load_writes_its_own_rows_only(spark):
    base = new_work_path(spark, "base")
    _rows(spark, {str(i): ("base", 1, None) for i in range(500)}).select(*S.STORE_COLUMNS).write.parquet(base)
    store = S.ReviewStore(spark, new_work_path(spark, "store"), base)
    version = store.apply(_rows(spark, {"1": ("new", 2, "a.csv"), "x": ("new", 2, "a.csv")}))
    assert spark.read.parquet(f"{store.changes}/v={version:06d}").count() == 2
    assert numbered_folders(spark, store.snapshots, "v=") == []
    assert store.read().count() == 501


def test_an_unfinished_version_is_never_read(spark, monkeypatch):
    store = S.ReviewStore(spark, new_work_path(spark, "store"))
    broken = _rows(spark, {"a": ("x", 1, "a.csv")}).withColumn("rating", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        store.apply(broken)
    assert (store.current_version(), store.read().count()) == (0, 0)
    assert store.apply(_rows(spark, {"a": ("y", 1, "a.csv")})) >= 1
    assert _texts(store.read()) == {"a": "y"}
