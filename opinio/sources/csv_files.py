"""Lenient scan of landed review CSV files and the quoted CSV sink.

Landed files may differ in header (column order, optional and extra
columns). Files are grouped by header and each group is read with a string
schema bound by position, plus one overflow column: a line with more fields
than its header sets it and is skipped, a line with fewer fields is padded
with nulls. Quoted fields may span lines, so each file is read by one task;
the line position within a file is the order in which that task reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.functions.text import null_if_missing
from opinio.operators.cleaning import RAW_COLUMNS
from opinio.operators.joins import bounded_broadcast
from opinio.session import hadoop_fs, path_exists, stage_table, staged

# Header name -> raw column; 'country' is accepted where 'Country' is absent.
HEADER_TO_COLUMN = {v: k for k, v in RAW_COLUMNS.items()}
RAW_OUTPUT = ["source_file", "row_seq", *RAW_COLUMNS]
OVERFLOW = "_overflow"
TOO_LONG, BAD_QUOTING = "too many fields", "bad quoting"
REJECTED_SCHEMA = "source_file string, row_seq bigint, reason string, record string"
RAW_LINE = "_corrupt_record"  # Spark fills it where a line has another number of fields than the schema
LATIN1 = "ISO-8859-1"
# How a null field is written to processed CSV, so that null and '' differ.
NULL_MARKER = "\\N"


def header_schema(header: list[str], spare: int = 1) -> T.StructType:
    """Positional string schema for a header, with unique field names and `spare` fields for what is too much."""
    names = [*[f"_c{i}" for i in range(len(header))], *[f"{OVERFLOW}{i}" for i in range(spare)], RAW_LINE]
    return T.StructType([T.StructField(name, T.StringType()) for name in names])


def decoded_name(name: Column) -> Column:
    """A file name as it was given, from its form in a path."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def _fault(fields: int) -> Column:
    """Why a line is skipped, or null: more fields than the header, or quotes that do not enclose whole fields.

    A line as wide as the schema has no raw text, and is too long; a short
    line has raw text with few separators.
    """
    # A doubled quote ends one quoted stretch and starts the next, so pairs can be taken off as they come.
    bare = F.regexp_replace(RAW_LINE, '"[^"]*"', "")
    long = F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) >= fields
    # With one quote for each stretch, text beside a quote stands outside of it.
    beside = F.regexp_replace(RAW_LINE, '"[^"]*"', '"').rlike(r'[^,"]"|"[^,"\r\n]')
    return F.when(F.col(RAW_LINE).isNull() | long, TOO_LONG).when(bare.contains('"') | beside, BAD_QUOTING)


def _to_raw_columns(df: DataFrame, header: list[str]) -> DataFrame:
    chosen = {}
    for i, name in enumerate(header):
        col = HEADER_TO_COLUMN.get(name)
        if name == "country" and "Country" not in header:
            col = "country"
        if col and col not in chosen:
            chosen[col] = F.col(f"_c{i}")
    return df.select(
        "source_file", "_mono", "_fault", F.when(F.col("_fault").isNotNull(), F.col(RAW_LINE)).alias("_record"),
        *[(chosen[c] if c in chosen else F.lit(None).cast("string")).alias(c) for c in RAW_COLUMNS],
    )


def _numbered_lines(spark: SparkSession, folder: str, files: DataFrame, encoding: str, suffix: str, spare: int) -> DataFrame | None:
    """Every data line with its position: cells as in the file, and a fault and the raw record where it has one."""
    wanted = files.where(F.col("source_file").endswith(suffix)).select("source_file", "header")
    # One row per distinct header layout reaches the driver.
    layouts = wanted.groupBy("header").agg(F.collect_list("source_file").alias("names")).collect()
    parts = []
    for layout in layouts:
        header = list(layout["header"])
        paths = [f"{folder.rstrip('/')}/{n}" for n in sorted(layout["names"])]
        raw = (
            spark.read.schema(header_schema(header, spare))
            .options(header=True, multiLine=True, quote='"', escape='"', encoding=encoding,
                     mode="PERMISSIVE", enforceSchema=True)
            .csv(paths)
            .withColumn("source_file", decoded_name(F.col("_metadata.file_name")))
            .withColumn("_mono", F.monotonically_increasing_id())
            .withColumn("_fault", _fault(len(header)))
        )
        parts.append(_to_raw_columns(raw, header))
    if not parts:
        return None
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # A multi-line CSV file is read whole by one task, so the ids a task
    # assigns are consecutive within each file. The parsed rows are written
    # once; each file's first id comes from a small aggregate and is joined
    # back by broadcast, so no row is shuffled and no file lands on a single
    # reducer.
    lines = stage_table(rows, "landed-rows")
    starts = lines.groupBy("source_file").agg(F.min("_mono").alias("_start"))
    return lines.join(bounded_broadcast(starts), "source_file", "inner").withColumn(
        "row_seq", (F.col("_mono") - F.col("_start")).cast("bigint"))


def scan_landed_csv(spark: SparkSession, folder: str, files: DataFrame,
                    encoding: str = LATIN1, suffix: str = ".csv", rejects: str | None = None) -> DataFrame:
    """Read landed CSV files leniently as text rows with file and line position.

    `files` lists (source_file, header) of the files to read; only names
    ending in `suffix` (case-sensitive) are read. Cells that are empty or a
    null word become null; all other text is kept exactly. Lines that are
    skipped keep their position; with `rejects`, they are added to the table at that path
    (see `read_rejected`), so that kept and rejected lines are all lines.
    """
    lines = _numbered_lines(spark, folder, files, encoding, suffix, 1)
    if lines is None:
        schema = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
        return spark.createDataFrame([], f"source_file string, row_seq bigint, {schema}")
    if rejects is not None:
        found = lines.where(F.col("_fault").isNotNull()).select("source_file", "row_seq", F.col("_fault").alias("reason"), F.col("_record").alias("record"))
        # Lines with exactly one field too many have no raw text. Their files are read again with more room.
        lacking = found.where(F.col("record").isNull()).select("source_file", "row_seq")
        again = files.join(bounded_broadcast(lacking.select("source_file").distinct()), "source_file", "left_semi")
        wider = _numbered_lines(spark, folder, again, encoding, suffix, 2)
        if wider is not None:
            raw = wider.join(lacking, ["source_file", "row_seq"], "left_semi").select("source_file", "row_seq", F.col("_record").alias("_again"))
            found = found.join(raw, ["source_file", "row_seq"], "left").withColumn("record", F.coalesce("record", "_again")).drop("_again")
        found.write.mode("append").parquet(rejects)
    return lines.where(F.col("_fault").isNull()).select("source_file", "row_seq", *[null_if_missing(c).alias(c) for c in RAW_COLUMNS])


def read_rejected(spark: SparkSession, rejects: str) -> DataFrame:
    """The lines that scans skipped: (source_file, row_seq, reason, record), once each however often a file was read."""
    if not path_exists(spark, rejects):
        return spark.createDataFrame([], REJECTED_SCHEMA)
    return spark.read.schema(REJECTED_SCHEMA).parquet(rejects).dropDuplicates(["source_file", "row_seq"])


def unreadable_files(spark: SparkSession, folder: str, names: list[str]) -> list[str]:
    """Those of the named files that cannot be read to their end, found by one job over all of them."""
    fs, jpath = hadoop_fs(spark, folder)
    size = {n: fs.getFileStatus(jpath.suffix(f"/{n}")).getLen() for n in names}
    # Reading stops at a fault, so such a file gives fewer bytes than it has.
    lines = spark.read.options(ignoreCorruptFiles=True, lineSep="\n").text([f"{folder.rstrip('/')}/{n}" for n in names])
    read = lines.select(decoded_name(F.col("_metadata.file_name")).alias("name"), (F.octet_length("value") + 1).alias("bytes"))
    found = {r["name"]: r["bytes"] for r in read.groupBy("name").agg(F.sum("bytes").alias("bytes")).collect()}
    # A byte order mark of three bytes is not part of the lines.
    return [n for n in names if found.get(n, 0) < size[n] - 3]


def scan_readable_csv(spark: SparkSession, folder: str, files: DataFrame, rejects: str | None = None) -> tuple[DataFrame, list[str]]:
    """`scan_landed_csv` of the files that can be read, and the names of the others.

    If the scan fails, one job finds all files that cannot be read, and the
    others are scanned again. Should that fail too, a group of files is halved
    until the bad ones stand alone. If the shared work folder cannot be used either,
    the fault is not the files', and the error is raised.
    """
    names = sorted(r["source_file"] for r in files.select("source_file").collect())
    parts: list[DataFrame] = []
    failed: list[str] = []
    groups = [names]
    searched = False
    while groups:
        group = groups.pop()
        try:
            parts.append(scan_landed_csv(spark, folder, files.where(F.col("source_file").isin(group)), rejects=rejects))
        except Exception:
            with staged(spark.range(1), "probe") as probe:
                probe.count()
            if len(group) == 1:
                failed += group
                continue
            bad: list[str] = []
            if not searched:
                searched = True
                try:
                    bad = unreadable_files(spark, folder, group)
                except Exception:
                    bad = []  # a file is missing or closed to us, which only its own scan tells
            if bad:
                failed += bad
                rest = sorted({*group} - {*bad})
                groups += [rest] if rest else []
            else:
                middle = len(group) // 2
                groups += [group[middle:], group[:middle]]
    if not parts:
        parts.append(scan_landed_csv(spark, folder, files.limit(0)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows, sorted(failed)


def write_quoted_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV with a header and every field quoted.

    Values round-trip exactly: quotes are doubled, backslashes are plain
    characters except at the start of a text, where one more is put before
    it, leading and trailing spaces are kept, '' is written as "" and null as
    the marker \\N.
    """
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType) and f.name not in (partition_by or [])]
    df = df.withColumns({c: F.when(F.startswith(c, F.lit("\\")), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in texts})
    writer = df.write.mode(mode).options(
        header=True, quoteAll=True, quote='"', escape='"', escapeQuotes=True,
        encoding="UTF-8", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        nullValue=NULL_MARKER, emptyValue='""', timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss",
        charToEscapeQuoteEscaping="\u0000",
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


_READ = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": NULL_MARKER, "emptyValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def _plain_text(df: DataFrame) -> DataFrame:
    """Take the extra backslash off texts that start with one."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    return df.select("*", "_metadata").withColumns(
        {c: F.when(F.startswith(c, F.lit("\\")), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)) for c in texts}
    )


def read_quoted_csv(spark: SparkSession, path, schema: T.StructType | str) -> DataFrame:
    """Read CSV written by `write_quoted_csv` back with a typed schema."""
    return _plain_text(spark.read.schema(schema).options(**_READ, mode="FAILFAST", enforceSchema=False).csv(path))


def read_quoted_text(spark: SparkSession, path: str) -> DataFrame:
    """Read such a CSV with the columns its own header names, all as text."""
    return _plain_text(spark.read.options(**_READ).csv(path))
