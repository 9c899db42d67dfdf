"""Classification metrics computed as one Spark aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    """a / b as double, 0 when b is 0 (0/0 counts as 0)."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _div(2 * p * r, p + r)


def classification_report(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """Precision, recall, F1 and support for classes '0' and '1', plus rows
    'accuracy', 'macro avg' and 'weighted avg'.

    The confusion counts are one global aggregate (partial sums per task), so
    the input is never shuffled; the five output rows are built from it.
    """
    t, p = F.col(truth), F.col(predicted)
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((t == 1) & (p == 1)).alias("tp1"),
        F.count_if((t == 0) & (p == 1)).alias("fp1"),
        F.count_if((t == 1) & (p != 1)).alias("fn1"),
        F.count_if((t == 0) & (p == 0)).alias("tp0"),
        F.count_if((t == 1) & (p == 0)).alias("fp0"),
        F.count_if((t == 0) & (p != 0)).alias("fn0"),
        F.count_if(t == p).alias("correct"),
    )
    n = F.col("n")
    cls = {}
    for k in ("0", "1"):
        tp, fp, fn = F.col(f"tp{k}"), F.col(f"fp{k}"), F.col(f"fn{k}")
        prec, rec = _div(tp, tp + fp), _div(tp, tp + fn)
        cls[k] = (prec, rec, _f1(prec, rec), tp + fn)
    acc = _div(F.col("correct"), n)

    def row(name, prec, rec, f1, support):
        return F.struct(
            F.lit(name).alias("class"),
            prec.alias("precision"),
            rec.alias("recall"),
            f1.alias("f1"),
            support.cast("bigint").alias("support"),
        )

    s0, s1 = cls["0"][3], cls["1"][3]
    macro = [(cls["0"][i] + cls["1"][i]) / 2 for i in range(3)]
    weighted = [_div(cls["0"][i] * s0 + cls["1"][i] * s1, n) for i in range(3)]
    rows = F.array(
        row("0", *cls["0"]),
        row("1", *cls["1"]),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", *macro, n),
        row("weighted avg", *weighted, n),
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def classification_report_sql(source_sql: str, truth: str, predicted: str) -> str:
    """The same report in SQL over a query with columns `truth`, `predicted`."""
    return f"""
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE {truth} = 1 AND {predicted} = 1) AS tp1,
    count(*) FILTER (WHERE {truth} = 0 AND {predicted} = 1) AS fp1,
    count(*) FILTER (WHERE {truth} = 1 AND {predicted} <> 1) AS fn1,
    count(*) FILTER (WHERE {truth} = 0 AND {predicted} = 0) AS tp0,
    count(*) FILTER (WHERE {truth} = 1 AND {predicted} = 0) AS fp0,
    count(*) FILTER (WHERE {truth} = 0 AND {predicted} <> 0) AS fn0,
    count(*) FILTER (WHERE {truth} = {predicted}) AS correct
  FROM ({source_sql})
), m AS (
  SELECT n,
    coalesce(tp0 / nullif(tp0 + fp0, 0), 0) AS p0, coalesce(tp0 / nullif(tp0 + fn0, 0), 0) AS r0,
    coalesce(tp1 / nullif(tp1 + fp1, 0), 0) AS p1, coalesce(tp1 / nullif(tp1 + fn1, 0), 0) AS r1,
    tp0 + fn0 AS s0, tp1 + fn1 AS s1, coalesce(correct / nullif(n, 0), 0) AS acc
  FROM c
), f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
            coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m
)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
  coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
  coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n::BIGINT FROM f
"""
