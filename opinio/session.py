"""Session-level helpers: table loading and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "review_rows",
    "landing_files",
    "load_ledger",
    "review_store",
    "review_store_previous",
    "lexicon",
    "country_codes",
    "prediction_requests",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    All snapshots, models, stream checkpoints and exported files live under
    it, so every executor and a restarted driver can see them. When the
    setting is absent and Spark runs in local mode, a fresh folder under the
    system temp directory is set as the session's checkpoint directory; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="opinio-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A path under the checkpoint root that no earlier run has used."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem that serves `path` (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def numbered_folders(spark: SparkSession, parent: str, prefix: str, marker: str | None = "_SUCCESS") -> list[int]:
    """The numbers n of the folders `<parent>/<prefix>n` that hold the file `marker` (None: of all)."""
    if not path_exists(spark, parent):
        return []
    fs, jpath = hadoop_fs(spark, parent)
    return sorted(
        int(s.getPath().getName()[len(prefix):]) for s in fs.listStatus(jpath)
        if s.getPath().getName().startswith(prefix) and (marker is None or fs.exists(s.getPath().suffix(f"/{marker}")))
    )


_STAGED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet under the checkpoint root and read it back.

    Cuts the lineage at a reliable, shared copy: a lost executor re-reads the
    files instead of recomputing the plan, and a DataFrame used by several
    branches is computed once.
    """
    path = new_work_path(df.sparkSession, purpose)
    df.write.parquet(path)
    table = df.sparkSession.read.parquet(path)
    _STAGED[table] = path
    return table


def drop_staged(*tables: DataFrame) -> None:
    """Delete the files of tables that `stage_table` returned, once nothing reads them any more."""
    for table in tables:
        fs, jpath = hadoop_fs(table.sparkSession, _STAGED.pop(table))
        fs.delete(jpath, True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files when it ends, not when the driver next collects garbage.

    For jobs that write every intermediate table and run no DataFrame twice.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def staged(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """`stage_table` for the length of a `with` block; the files go at its end."""
    path = new_work_path(df.sparkSession, purpose)
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.parquet(path)
    finally:
        fs, jpath = hadoop_fs(df.sparkSession, path)
        fs.delete(jpath, True)
