"""Laws of the load into the keyed store, the CSV round trip and the fallback scan."""

from pyspark.sql import functions as F
from opinio.plans import load as L
from opinio.plans.etl import review_etl
from opinio.plans.store_reports import ingest_manifest
from opinio.session import new_work_path, read_table
from opinio.sources.store import STORE_COLUMNS, ReviewStore


def _inputs(spark, d):
    return [read_table(spark, d, n) for n in ("review_rows", "landing_files", "country_codes", "lexicon")]


def test_latest_file_wins(spark):
    store = spark.createDataFrame([], ", ".join(f"{c} string" for c in ["source_file", "arrived_at", "id", "v"]))
    rows = spark.createDataFrame(
        [("a.csv", "2025-01-01", "k", "old"), ("b.csv", "2025-02-01", "k", "new"), ("c.csv", "2025-02-01", "j", "x"),
         ("d.csv", "2025-02-01", "j", "y")], "source_file string, arrived_at string, id string, v string")
    got = {r["id"]: r["v"] for r in L.latest_per_id(rows, ["arrived_at", "source_file"]).collect()}
    assert got == {"k": "new", "j": "y"}
    assert store.count() == 0


def test_processed_csv_round_trip(spark, tables_dir):
    back = L.run_processed_csv_round_trip(spark, tables_dir)
    store = read_table(spark, tables_dir, "review_store").select(*STORE_COLUMNS)
    assert back.count() == store.count()
    assert back.exceptAll(store).count() == 0 and store.exceptAll(back).count() == 0


def test_fallback_reads_newest_manifest(spark, small_tables_dir):
    d = small_tables_dir
    rows, files, codes, lexicon = _inputs(spark, d)
    store = ReviewStore(spark, new_work_path(spark, "empty-store"))
    names = [r[0] for r in files.select("source_file").collect()]
    result = L.load_batch(spark, store, review_etl(rows, files, codes, lexicon), files, names, 7)
    manifests = ingest_manifest(store.ledger())
    empty = spark.createDataFrame([], read_table(spark, d, "review_store").schema)
    got = L.training_input(spark, empty, manifests)
    assert got.count() == result.committed_rows
    none = L.training_input(spark, empty, manifests.limit(0))
    assert none.count() == 0
    broken = manifests.withColumn("files", F.array(F.lit("/no/such/file.csv")))
    assert L.training_input(spark, empty, broken).count() == 0


def test_round_trip_and_scan_match_sql(spark, tables_dir):
    from tests.conftest import assert_same_rows, duck_views
    con = duck_views(tables_dir)
    assert_same_rows(L.run_processed_csv_round_trip(spark, tables_dir), con, L.PROCESSED_CSV_ROUND_TRIP_SQL)
    assert_same_rows(L.run_scan_with_fallback(spark, tables_dir), con, L.SCAN_WITH_FALLBACK_SQL)


def _na(v):
    import pandas as pd
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False
