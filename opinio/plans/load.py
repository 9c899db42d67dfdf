"""Loading processed reviews into the keyed store, and the hourly ingest job.

A load stages the processed reviews once (which cuts the lineage, so the ETL
runs once), writes each file's as quoted CSV for other tools, adds the latest
file's row for each id to the store as a change set, then records one ledger
row per file and a manifest that lists only committed files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.operators import cleaning as C
from opinio.operators.joins import bounded_broadcast
from opinio.operators.upsert import change_summary, conform_store_rows, latest_per_id
from opinio.plans.etl import PROCESSED_COLUMNS, review_etl
from opinio.plans.raw_rows import pending_files
from opinio.plans.store_reports import ingest_manifest
from opinio.session import new_work_path, path_exists, read_table, stage_table, staged
from opinio.sources.csv_files import (
    decoded_name,
    read_quoted_csv,
    read_quoted_text,
    scan_readable_csv,
    write_quoted_csv,
)
from opinio.sources.landing import archive_files, archived_name, catalog_for, list_folder
from opinio.sources.store import ARCHIVE_SCHEMA, MAX_BROADCAST_IDS, ORIGIN, STORE_COLUMNS, ReviewStore, now_wall_clock

LINES_PER_PART = 200_000  # of one file, for each part of its processed CSV

PROCESSED_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("review_date", T.TimestampNTZType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_title", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("date_of_experience", T.TimestampNTZType()),
    T.StructField("helpful_votes", T.StringType()),
    T.StructField("full_review", T.StringType()),
    T.StructField("polarity_score", T.DoubleType()),
    T.StructField("sentiment_label", T.IntegerType()),
    T.StructField("sentiment_text", T.StringType()),
    T.StructField("source_file", T.StringType()),
])


@dataclass
class LoadResult:
    batch_id: int
    version: int
    committed_rows: int
    files: list[str]
    processed_root: str = ""

    @property
    def retrain(self) -> bool:
        """Retraining is signalled only when rows were committed."""
        return self.committed_rows > 0


def processed_path(root: str, source_file: str) -> str:
    return f"{root.rstrip('/')}/source_file={source_file}"


def write_processed(processed: DataFrame, root: str) -> None:
    """Write processed reviews, one quoted-CSV folder per input file, with one part for every stretch of its lines."""
    stretch = F.floor(F.col("row_seq") / LINES_PER_PART)
    write_quoted_csv(processed.select(*PROCESSED_COLUMNS).repartition("source_file", stretch), root, partition_by=["source_file"])


def read_processed(spark: SparkSession, paths) -> DataFrame:
    """Processed reviews from a processed root or from single per-file folders;
    the input file name comes from the folder name."""
    fields = T.StructType([f for f in PROCESSED_SCHEMA.fields if f.name != "source_file"])
    df = read_quoted_csv(spark, paths, fields)
    name = F.regexp_extract(F.col("_metadata.file_path"), "source_file=([^/]+)/[^/]+$", 1)
    # The folder name is escaped once as a partition value and once as part of a path.
    return df.withColumn("source_file", decoded_name(decoded_name(name))).select(*PROCESSED_COLUMNS)


def incoming_rows(processed: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Conformed store rows with their file and its arrival, one per id: the
    row of the latest-arrived file, ties by the greater file name."""
    arrived = bounded_broadcast(landing_files.select("source_file", "arrived_at"))
    ordered = processed.join(arrived, "source_file", "left")
    return conform_store_rows(latest_per_id(ordered, ORIGIN), keep=ORIGIN)


# Batches of streams have ids from here on, so that they never meet those of batch jobs.
STREAM_BATCH_BASE = 1 << 60


def next_batch_id(ledger: DataFrame) -> int:
    top = ledger.where(F.col("batch_id") < STREAM_BATCH_BASE).agg(F.max("batch_id")).first()[0]
    return int(top or 0) + 1


def load_batch(spark: SparkSession, store: ReviewStore, processed: DataFrame,
               landing_files: DataFrame, files: list[str], batch_id: int, failed: Sequence[str] = (),
               before_commit: Callable[[LoadResult], None] | None = None) -> LoadResult:
    """Load one batch of processed reviews of `files` into `store`.

    Without any reviews the store keeps its version.

    The ledger rows are written last: a batch stopped at any earlier step is
    done again from the start, into folders of its own, and merges the same
    rows. `failed` files get a row of that status and stay pending.
    `before_commit` runs once the store has the rows; it must bear repeating.
    """
    root = f"{store.root}/processed/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"
    with staged(processed.select(*PROCESSED_COLUMNS), "processed") as rows:
        per_file = {r["source_file"]: r["n"] for r in rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
        if per_file:
            write_processed(rows, root)
            version = store.apply(incoming_rows(rows, landing_files))
        else:
            version = store.current_version()
    committed_at = now_wall_clock()
    ledger_rows = [(f, processed_path(root, f), int(per_file.get(f, 0)), committed_at, "loaded")
                   for f in sorted(files)] + [(f, "", 0, committed_at, "failed") for f in sorted(failed)]
    ledger_df = spark.createDataFrame(
        ledger_rows, "raw_file string, processed_file string, records bigint, "
                     "committed_at timestamp_ntz, status string")
    result = LoadResult(batch_id, version, sum(per_file.values()), sorted(files), root)
    if before_commit is not None:
        before_commit(result)
    store.write_manifest(ingest_manifest(ledger_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))))
    store.record_batch(batch_id, ledger_df)
    return result


def _inputs(spark, tables_dir):
    return [read_table(spark, tables_dir, n)
            for n in ("review_rows", "landing_files", "country_codes", "lexicon")]


def run_conform_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed reviews shaped into the store's thirteen columns."""
    return conform_store_rows(review_etl(*_inputs(spark, tables_dir)))


def open_store(spark: SparkSession, tables_dir: str) -> ReviewStore:
    """A fresh snapshot root that starts from the given review_store table."""
    return ReviewStore(spark, new_work_path(spark, "store"),
                       base=f"{tables_dir.rstrip('/')}/review_store.parquet")


def run_load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all loadable files' processed reviews into the store."""
    rows, files, codes, lexicon = _inputs(spark, tables_dir)
    store = open_store(spark, tables_dir)
    loadable = [r["source_file"] for r in C.loadable_files(files).select("source_file").collect()]
    batch = next_batch_id(read_table(spark, tables_dir, "load_ledger"))
    result = load_batch(spark, store, review_etl(rows, files, codes, lexicon), files, loadable, batch)
    return store.read(result.version)


def run_load_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids a load would insert, overwrite and leave untouched."""
    rows, files, codes, lexicon = _inputs(spark, tables_dir)
    processed = review_etl(rows, files, codes, lexicon)
    return change_summary(read_table(spark, tables_dir, "review_store"), processed.select("id"))


def ingest_new_files(spark: SparkSession, store: ReviewStore, review_rows: DataFrame,
                     landing_files: DataFrame, ledger: DataFrame, country_codes: DataFrame,
                     lexicon: DataFrame) -> LoadResult | None:
    """Load the landed files that no earlier load committed.

    Quarantined files are left out (and reported by `file_quarantine`).
    Returns None, writing nothing, when no file is pending.
    """
    pending = pending_files(landing_files, ledger).join(
        C.loadable_files(landing_files).select("source_file"), "source_file", "inner")
    names = sorted(r["source_file"] for r in pending.collect())
    if not names:
        return None
    chosen = spark.createDataFrame([(n,) for n in names], "source_file string")
    rows = review_rows.join(bounded_broadcast(chosen), "source_file", "left_semi")
    processed = review_etl(rows, landing_files, country_codes, lexicon)
    return load_batch(spark, store, processed, landing_files, names, next_batch_id(ledger))


def run_ingest_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly batch: load pending landed files and return the resulting store."""
    rows, files, codes, lexicon = _inputs(spark, tables_dir)
    store = open_store(spark, tables_dir)
    ledger = store.ledger(read_table(spark, tables_dir, "load_ledger"))
    result = ingest_new_files(spark, store, rows, files, ledger, codes, lexicon)
    return store.read(None if result is None else result.version)


def training_input(spark: SparkSession, store: DataFrame, manifests: DataFrame) -> DataFrame:
    """Training columns from the store, or from the newest manifest's
    processed files when the store is empty.

    Missing or unreadable listed files are skipped; no manifest, an empty
    list or no readable file gives no rows. Columns are found by their header
    names: those a file lacks are null, as is text where a number belongs.
    """
    cols = {"id": "string", "full_review": "string", "rating": "int", "polarity_score": "double", "sentiment_label": "int"}
    if not store.isEmpty():
        return store.select(*cols)
    empty = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in cols.items()))
    newest = manifests.orderBy(F.col("processed_at").desc(), F.col("batch_id").desc()).limit(1).collect()
    if not newest:
        return empty
    frames = []
    for path in newest[0]["files"] or []:
        if not path_exists(spark, path):
            continue
        try:
            df = read_quoted_text(spark, path)
        except Exception:
            continue
        frames.append(df.select(*[
            (F.col(c) if c in df.columns else F.lit(None)).try_cast(t).alias(c) for c, t in cols.items()
        ]))
    out = empty
    for f in frames:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def run_scan_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training input from the store, falling back to the newest manifest."""
    store = read_table(spark, tables_dir, "review_store")
    manifests = ingest_manifest(read_table(spark, tables_dir, "load_ledger"))
    return training_input(spark, store, manifests)


def run_processed_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store as quoted UTF-8 CSV (one folder per sentiment) and read
    it back typed; every value survives."""
    store = read_table(spark, tables_dir, "review_store").select(*STORE_COLUMNS)
    path = new_work_path(spark, "store-csv")
    write_quoted_csv(store, path, partition_by=["sentiment_text"])
    schema = ", ".join(f"`{f}` {t}" for f, t in zip(STORE_COLUMNS, [
        "string", "string", "string", "int", "timestamp_ntz", "int", "string", "string",
        "timestamp_ntz", "string", "double", "int", "string"]))
    return read_quoted_csv(spark, path, schema).select(*STORE_COLUMNS)


def load_landing_folder(spark: SparkSession, store: ReviewStore, landing: str, archive: str,
                        catalog: DataFrame, base_ledger: DataFrame, country_codes: DataFrame,
                        lexicon: DataFrame) -> tuple[LoadResult | None, DataFrame]:
    """Hourly job over a real landing folder, then archiving of consumed files.

    Pending loadable files are scanned leniently, cleaned, scored and merged;
    loaded and quarantined files are then moved to `archive` under
    'yyyyMMdd_HHmmss_' names, which the ledger's archive log has beforehand. A
    file that cannot be read is recorded as failed, stays in the
    landing folder and is tried again next time. Files that an earlier run
    loaded into `store` but did not get to archive are archived as well.
    Returns the load, None if no file was pending, and the files archived by
    this run: (source_file, archived_name, quarantined).
    """
    present = [n for n in list_folder(spark, landing) if n.endswith(".csv")]
    files = catalog_for(catalog, present)
    ledger = store.ledger(base_ledger)
    pending = pending_files(files, ledger)
    status = C.quarantine_status(files).join(pending.select("source_file"), "source_file", "left_semi")
    rows = {r["source_file"]: r["status"] for r in status.select("source_file", "status").collect()}
    loadable = sorted(n for n, s in rows.items() if s == "ok")
    quarantined = sorted(n for n, s in rows.items() if s != "ok")
    done = {r["raw_file"] for r in store.ledger().where("status = 'loaded'").select("raw_file").distinct()
            .collect()} & set(present)
    result = None
    if loadable:
        raw, failed = scan_readable_csv(spark, landing, catalog_for(files, loadable), store.rejected_lines)
        loadable = [n for n in loadable if n not in failed]
        result = load_batch(spark, store, review_etl(raw, files, country_codes, lexicon), files, loadable, next_batch_id(ledger), failed)
    at = now_wall_clock()
    consumed = sorted({*loadable, *quarantined, *done})
    log = spark.createDataFrame([(n, archived_name(n, at), at, n in quarantined) for n in consumed], ARCHIVE_SCHEMA)
    if consumed:
        store.log_archiving(log)
    archive_files(spark, landing, archive, consumed, at)
    return result, log.select("source_file", "archived_name", "quarantined")


def load_attempts(ledger: DataFrame) -> DataFrame:
    """Per raw file, the statuses of its loads in order, and the records of those that succeeded.

    Repeated ledger rows count once.
    """
    tries = ledger.groupBy("raw_file", "batch_id").agg(F.max("status").alias("status"), F.max("records").alias("records"))
    return tries.groupBy(F.col("raw_file").alias("source_file")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("batch_id", "status"))), lambda t: t["status"]).alias("attempts"),
        F.sum(F.when(F.col("status") == "loaded", F.col("records")).otherwise(0)).cast("bigint").alias("records"))


def ingest_landing_folder(spark: SparkSession, store: ReviewStore, landing: str, archive: str,
                          catalog: DataFrame, base_ledger: DataFrame, country_codes: DataFrame,
                          lexicon: DataFrame) -> DataFrame:
    """The files that one `load_landing_folder` run archived."""
    return load_landing_folder(spark, store, landing, archive, catalog, base_ledger, country_codes, lexicon)[1]


# The round trip loses nothing: its rows are the store's rows.
PROCESSED_CSV_ROUND_TRIP_SQL = (
    "SELECT id, reviewer_name, country, review_count, review_date, rating, review_title, "
    "review_text, date_of_experience, full_review, polarity_score, sentiment_label, "
    "sentiment_text FROM review_store"
)

# With rows in the store, the training input is the store's training columns.
SCAN_WITH_FALLBACK_SQL = (
    "SELECT id, full_review, rating, polarity_score, sentiment_label FROM review_store"
)


def rescraped_reviews(processed: DataFrame, store: DataFrame) -> DataFrame:
    """Per file: processed reviews, those whose id is already stored, how many
    of those would change a stored value, and new ids.

    The stored rows are narrowed to the batch's ids with a bounded broadcast
    semi-join before the comparison join, so the store is scanned, not shuffled.
    The batch is written once, as its ids and its rows are read apart.
    """
    incoming = stage_table(conform_store_rows(processed, keep=["source_file"]), "incoming-reviews")
    ids = bounded_broadcast(incoming.select("id").distinct(), MAX_BROADCAST_IDS)
    stored = store.select(*STORE_COLUMNS).join(ids, "id", "left_semi")
    stored = stored.select(F.col("id"), F.lit(True).alias("_stored"),
                           *[F.col(c).alias(f"_s_{c}") for c in STORE_COLUMNS if c != "id"])
    joined = incoming.join(stored, "id", "left")
    differs = None
    for c in STORE_COLUMNS:
        if c == "id":
            continue
        d = ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        differs = d if differs is None else differs | d
    present = F.col("_stored").isNotNull()
    return joined.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(present).alias("already_stored"),
        F.count_if(present & differs).alias("changed"),
        F.count_if(~present).alias("new_ids"),
    )


def run_rescraped_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loadable file: reviews already in the store and how many would change it."""
    rows, files, codes, lexicon = _inputs(spark, tables_dir)
    return rescraped_reviews(review_etl(rows, files, codes, lexicon), read_table(spark, tables_dir, "review_store"))
