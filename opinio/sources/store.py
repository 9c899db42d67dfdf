"""The keyed review store as Parquet snapshots and change sets, plus its ledger.

A load writes only its own rows, as the change set `<root>/changes/v=<n>`;
reading the store puts the change sets since the last snapshot over it. When
they have grown, they are merged into a new snapshot `<root>/snapshots/v=<n>`.
Both are published when Spark's job commit writes the `_SUCCESS` marker, so a
failed write is never read, and a folder is never overwritten. The first
snapshot is the base table that the store was started from.

Rows carry the file that they came from and its arrival time. Of several rows
with one id the one of the latest file counts, in whatever order files were
loaded; base rows have no file and give way to any other.

The ledger (`<root>/ledger`) gets one Parquet row per file per load batch,
written once per batch id, and each committed batch gets a JSON manifest
(`<root>/manifests/batch_id=<n>`) listing only its committed files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.operators.joins import bounded_broadcast
from opinio.session import hadoop_fs, numbered_folders, path_exists

STORE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("review_date", T.TimestampNTZType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_title", T.StringType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("date_of_experience", T.TimestampNTZType()),
    T.StructField("full_review", T.StringType()),
    T.StructField("polarity_score", T.DoubleType()),
    T.StructField("sentiment_label", T.IntegerType()),
    T.StructField("sentiment_text", T.StringType()),
])
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]

ORIGIN = ["arrived_at", "source_file"]
_STORED = T.StructType([*STORE_SCHEMA.fields, T.StructField("arrived_at", T.TimestampNTZType()), T.StructField("source_file", T.StringType())])
# Change sets are merged into a snapshot when there are `MAX_CHANGE_SETS`, or a few that reach this share of its bytes.
MAX_CHANGE_SETS = 24
FEW_CHANGE_SETS = 4
MAX_CHANGE_SHARE = 0.5
# Most changed ids that are shipped to every task of a snapshot's scan.
MAX_BROADCAST_IDS = 2_000_000

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("raw_file", T.StringType()),
    T.StructField("processed_file", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])


class ReviewStore:
    """Versions of the review store under `root`, starting from the table `base`."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def rejected_lines(self) -> str:
        return f"{self.root}/rejected_lines"

    def current_version(self) -> int:
        return max(numbered_folders(self.spark, self.changes, "v="), default=0)

    def _snapshot(self, version: int) -> tuple[int, str | None]:
        """The number and path of the last snapshot up to `version`."""
        made = [v for v in numbered_folders(self.spark, self.snapshots, "v=") if v <= version]
        return (made[-1], f"{self.snapshots}/v={made[-1]:06d}") if made else (0, self.base)

    def changed_since(self, version: int, upto: int | None = None) -> DataFrame:
        """The rows that later loads wrote, with their `v`; an id may occur once in each."""
        upto = self.current_version() if upto is None else upto
        paths = [f"{self.changes}/v={v:06d}" for v in numbered_folders(self.spark, self.changes, "v=") if version < v <= upto]
        schema = T.StructType([*_STORED.fields, T.StructField("v", T.IntegerType())])
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.changes).parquet(*paths)

    def _with_origin(self, version: int) -> DataFrame:
        number, path = self._snapshot(version)
        if path is None:
            rows = self.spark.createDataFrame([], _STORED)
        elif number:
            rows = self.spark.read.schema(_STORED).parquet(path)
        else:
            none = [F.lit(None).cast(_STORED[c].dataType).alias(c) for c in ORIGIN]
            rows = self.spark.read.parquet(path).select(*STORE_COLUMNS, *none)
        if number == version:
            return rows
        changed = self.changed_since(number, version)
        ids = bounded_broadcast(changed.select("id").distinct(), MAX_BROADCAST_IDS)
        newest = Window.partitionBy("id").orderBy(F.desc("arrived_at"), F.desc("source_file"), F.desc("v"))
        touched = rows.join(ids, "id", "left_semi").withColumn("v", F.lit(0)).unionByName(changed)
        # Rows of other ids are read, but not shuffled.
        return rows.join(ids, "id", "left_anti").unionByName(
            touched.withColumn("place", F.row_number().over(newest)).where("place = 1").drop("place", "v"))

    def read(self, version: int | None = None, with_origin: bool = False) -> DataFrame:
        rows = self._with_origin(self.current_version() if version is None else version)
        return rows if with_origin else rows.select(*STORE_COLUMNS)

    def _next_version(self) -> int:
        """A number that no change set or snapshot has, not even one that a stop left unfinished."""
        return 1 + max(n for folder in (self.changes, self.snapshots) for n in [0, *numbered_folders(self.spark, folder, "v=", None)])

    def replace(self, rows: DataFrame, touched: DataFrame) -> int:
        """Publish `rows`, read `with_origin`, as the whole store; returns the new version.

        `touched`: the earlier rows that were changed or removed. They become the
        version's change set, which tells running counts what to count again,
        and which makes the snapshot valid, as it is written last.
        """
        version = self._next_version()
        rows.select(*STORE_COLUMNS, *ORIGIN).write.mode("errorifexists").parquet(f"{self.snapshots}/v={version:06d}")
        touched.select(*STORE_COLUMNS, *ORIGIN).write.mode("errorifexists").parquet(f"{self.changes}/v={version:06d}")
        return version

    def apply(self, rows: DataFrame) -> int:
        """Write incoming rows, one for each id, as the next version; returns its number.

        `rows` has the store's columns, `arrived_at` and `source_file`.
        """
        version = self._next_version()
        rows.select(*STORE_COLUMNS, *ORIGIN).write.mode("errorifexists").parquet(f"{self.changes}/v={version:06d}")
        if self._grown(version):
            self.compact(version)
        return version

    def _grown(self, version: int) -> bool:
        number, path = self._snapshot(version)
        newer = [v for v in numbered_folders(self.spark, self.changes, "v=") if v > number]

        def size(folder: str) -> int:
            fs, jpath = hadoop_fs(self.spark, folder)
            return fs.getContentSummary(jpath).getLength()

        changed = sum(size(f"{self.changes}/v={v:06d}") for v in newer)
        large = path is None or changed > MAX_CHANGE_SHARE * size(path)
        return len(newer) >= MAX_CHANGE_SETS or (len(newer) >= FEW_CHANGE_SETS and large)

    def compact(self, version: int) -> None:
        """Write a version as a snapshot. Reading it gives the same rows before, during and after."""
        path = f"{self.snapshots}/v={version:06d}"
        if not path_exists(self.spark, path):
            self._with_origin(version).write.mode("errorifexists").parquet(path)

    # Ledger and manifests ---------------------------------------------------------

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    def ledger(self, base_ledger: DataFrame | None = None) -> DataFrame:
        own = (self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
               if path_exists(self.spark, self.ledger_path)
               else self.spark.createDataFrame([], LEDGER_SCHEMA))
        own = own.select(*LEDGER_SCHEMA.names)
        return own if base_ledger is None else base_ledger.select(*LEDGER_SCHEMA.names).unionByName(own)

    def batch_recorded(self, batch_id: int) -> bool:
        return path_exists(self.spark, f"{self.ledger_path}/batch_id={batch_id}/_SUCCESS")

    def record_batch(self, batch_id: int, rows: DataFrame) -> None:
        """Write the ledger rows of one batch once; a replay leaves them as they are."""
        if self.batch_recorded(batch_id):
            return
        rows.select(*[c for c in LEDGER_SCHEMA.names if c != "batch_id"]).write.mode(
            "overwrite"
        ).parquet(f"{self.ledger_path}/batch_id={batch_id}")

    def failed_files(self) -> DataFrame:
        """(source_file): files whose every load has failed so far."""
        tries = self.ledger().groupBy(F.col("raw_file").alias("source_file")).agg(F.bool_or(F.col("status") == "loaded").alias("loaded"))
        return tries.where("NOT loaded").select("source_file")

    def log_archiving(self, files: DataFrame) -> None:
        """Add the archive names and times of files (see `ARCHIVE_SCHEMA`) to the ledger's archive log."""
        files.coalesce(1).write.mode("append").parquet(f"{self.root}/archive_log")

    def archive_log(self) -> DataFrame:
        """When and under what name each file was archived; of a repeated attempt the last one counts."""
        path = f"{self.root}/archive_log"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA)
        last = F.max_by(F.struct("archived_name", "archived_at", "quarantined"), "archived_at").alias("last")
        return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(path).groupBy("source_file").agg(last).select("source_file", "last.*")

    def write_manifest(self, manifest: DataFrame) -> None:
        """One JSON document per committed batch (see `ingest_manifest`); a replay leaves it as it is."""
        for (batch_id,) in manifest.select("batch_id").distinct().collect():
            path = f"{self.root}/manifests/batch_id={batch_id}"
            if not path_exists(self.spark, f"{path}/_SUCCESS"):
                manifest.where(F.col("batch_id") == batch_id).drop("batch_id").coalesce(1).write.mode("append").option(
                    "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)


ARCHIVE_SCHEMA = "source_file string, archived_name string, archived_at timestamp_ntz, quarantined boolean"


def now_wall_clock() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)
