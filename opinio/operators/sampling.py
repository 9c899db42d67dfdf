"""Seeded, exactly stratified train/test splits, folds and class weights.

The order within a class is a seeded hash of the id, so membership depends
only on id and seed, never on partitioning or row order. Ranks are computed
within (class, hash bucket) groups and shifted by the cumulative size of the
earlier buckets, so no task ever holds a whole class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.operators.joins import bounded_broadcast

SEED = 42
TEST_FRACTION_DENOMINATOR = 5  # test share 1/5
N_FOLDS = 5
# Hash buckets per class used to spread the ranking (4 hex digits).
BUCKET_HEX_DIGITS = 4


def seeded_hash(id_col: str, seed: int, purpose: str):
    return F.sha2(F.concat(F.lit(f"{seed}:{purpose}:"), F.col(id_col).cast("string")), 256)


def rank_within_class(df: DataFrame, class_col: str, seed: int, purpose: str,
                      id_col: str = "id", out: str = "_rank") -> DataFrame:
    """Attach the 1-based rank of each row within its class by seeded hash."""
    keyed = df.withColumn("_h", seeded_hash(id_col, seed, purpose)).withColumn(
        "_b", F.substring("_h", 1, BUCKET_HEX_DIGITS)
    )
    w = Window.partitionBy(class_col, "_b").orderBy("_h", id_col)
    ranked = keyed.withColumn("_rb", F.row_number().over(w))
    sizes = keyed.groupBy(class_col, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    # At most (classes x 16^digits) rows: the cumulative offset of each bucket.
    before = Window.partitionBy(class_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_nb").over(before), F.lit(0))).drop("_nb")
    return (
        ranked.join(bounded_broadcast(offsets), [class_col, "_b"], "inner")
        .withColumn(out, F.col("_off") + F.col("_rb"))
        .drop("_h", "_b", "_rb", "_off")
    )


def holdout_quotas(class_counts: dict[int, int]) -> dict[int, int]:
    """Test rows per class: ceil(n/5) in total; each class gets floor(n_c/5)
    and the remainder goes one each to the largest fractional parts, class 1
    first on ties."""
    d = TEST_FRACTION_DENOMINATOR
    n = sum(class_counts.values())
    total = -(-n // d)
    quotas = {c: k // d for c, k in class_counts.items()}
    rest = total - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-(class_counts[c] % d), -c))
    for c in order[:rest]:
        quotas[c] += 1
    return quotas


def stratified_split(rows: DataFrame, class_col: str = "target", seed: int = SEED) -> DataFrame:
    """Add `split` = 'train' or 'test' with exact per-class test quotas."""
    # One row per class value reaches the driver.
    counts = {r[class_col]: r["n"] for r in rows.groupBy(class_col).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = holdout_quotas(counts)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(class_col) == c, F.lit(q)).otherwise(quota)
    ranked = rank_within_class(rows, class_col, seed, "split")
    return ranked.withColumn(
        "split", F.when(F.col("_rank") <= quota, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_rank")


def stratified_folds(rows: DataFrame, class_col: str = "target", seed: int = SEED,
                     n_folds: int = N_FOLDS) -> DataFrame:
    """Add `fold` in 0..n_folds-1; fold sizes within a class differ by <= 1."""
    ranked = rank_within_class(rows, class_col, seed, "fold")
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % n_folds).cast("int")).drop("_rank")


def balanced_class_weights(rows: DataFrame, class_col: str = "target") -> DataFrame:
    """(target, rows, weight) with weight = n / (k * rows_c)."""
    per = rows.groupBy(class_col).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return per.select(
        F.col(class_col).alias("target"), "rows",
        (F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"),
    )
