"""Reading a sentiment lexicon into the `lexicon` table shape.

The published lexicon file is tab-separated: token, mean valence, standard
deviation and the list of individual ratings, e.g. `good\t1.9\t0.9434\t[2, 1, 2, ...]`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEXICON_FILE_SCHEMA = "token string, valence double, spread double, ratings_text string"


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """(token, valence, spread, ratings) from a tab-separated lexicon file.

    Lines that do not have a token and a numeric valence are skipped; the
    ratings list is parsed into integers (empty when absent).
    """
    raw = spark.read.schema(LEXICON_FILE_SCHEMA).options(sep="\t", quote="", mode="PERMISSIVE").csv(path)
    ratings = F.transform(
        F.filter(F.split(F.regexp_replace(F.coalesce(F.col("ratings_text"), F.lit("")), r"[\[\]\s]", ""), ","),
                 lambda x: x != ""),
        lambda x: x.try_cast("int"),
    )
    return raw.where(F.col("token").isNotNull() & F.col("valence").isNotNull()).select(
        "token", "valence", "spread", ratings.alias("ratings"))
