"""Sentiment labels from polarity scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opinio.functions.text import as_column

POSITIVE_THRESHOLD = 0.05
NEGATIVE_THRESHOLD = -0.05


def sentiment_label(score) -> Column:
    """1 when score >= 0.05, 0 when score <= -0.05, -1 between, null for null/NaN."""
    s = as_column(score)
    return (
        F.when(s.isNull() | F.isnan(s), F.lit(None).cast("int"))
        .when(s >= POSITIVE_THRESHOLD, F.lit(1))
        .when(s <= NEGATIVE_THRESHOLD, F.lit(0))
        .otherwise(F.lit(-1))
    )


def sentiment_text(label) -> Column:
    """'Positive' for 1, 'Negative' for 0, null otherwise."""
    lab = as_column(label)
    return F.when(lab == 1, F.lit("Positive")).when(lab == 0, F.lit("Negative"))


def rating_target(rating) -> Column:
    """Binary training target from stars: 1 when rating >= 4, else 0."""
    return F.when(as_column(rating) >= 4, F.lit(1)).otherwise(F.lit(0))
