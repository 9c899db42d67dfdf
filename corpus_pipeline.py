"""Prepares `documents` for language-model training, stage by stage.

Each stage is a name and a function of (spark, docs, tables_dir). All but the
last return documents with their columns; every stage's result is written to
the shared checkpoint folder and read again as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinio.llm import language_id, line_dedup, ngram_join, packing, toxicity
from opinio.session import read_table, stage_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without toxic passages, as the labelled ones teach."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the collection's languages."""
    return language_id.drop_unknown_language(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier line resembles."""
    return line_dedup.dedup_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("lines", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over `documents`: packed training sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
