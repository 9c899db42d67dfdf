"""Text features: tokens, stop words, word n-grams, vocabulary, IDF, TF-IDF.

Documents are rows `(id, text)`. Term statistics are aggregated with partial
(map-side) aggregation, so a very common term never gathers its occurrences
on one task. The vocabulary is capped (`max_terms`), which bounds the IDF
table that is broadcast to the transform tasks.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.operators.joins import bounded_broadcast

# Spark ML's default English stop list (181 words), the default stop list S.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before",
    "after", "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where", "why",
    "how", "all", "any", "both", "each", "few", "more", "most", "other", "some", "such", "no",
    "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can",
    "will", "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll",
    "they'll", "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's",
    "she's", "it's", "we're", "they're", "i've", "we've", "you've", "they've", "isn't",
    "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't",
    "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's",
    "when's", "where's", "who's", "why's", "would",
]

# A word: a maximal run of two or more Unicode letters, numbers or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"

MIN_DF = 3
MAX_TERMS = 10_000
NGRAM_MAX = 3


def tokenize(docs: DataFrame, text_col: str = "text", out: str = "tokens") -> DataFrame:
    """Lower-cased word tokens in order; null text gives an empty list."""
    text = F.lower(F.coalesce(F.col(text_col), F.lit("")))
    return docs.withColumn(out, F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))


def remove_stop_words(
    docs: DataFrame, stop_words: list[str] | None = None, col: str = "tokens", out: str | None = None
) -> DataFrame:
    """Drop tokens in the stop list (exact comparison), keeping order and repeats."""
    out = out or col
    words = ENGLISH_STOP_WORDS if stop_words is None else list(stop_words)
    tmp = "_kept_tokens"
    remover = StopWordsRemover(inputCol=col, outputCol=tmp, stopWords=words, caseSensitive=True)
    res = remover.transform(docs)
    if out == col:
        res = res.drop(col)
    return res.withColumnRenamed(tmp, out)


def word_ngrams(docs: DataFrame, col: str = "tokens", out: str = "grams", n_max: int = NGRAM_MAX) -> DataFrame:
    """All 1-grams in order, then all 2-grams, ..., up to `n_max`-grams."""
    parts = [F.col(col)]
    tmp_cols = []
    df = docs
    for n in range(2, n_max + 1):
        tmp = f"_grams{n}"
        df = NGram(n=n, inputCol=col, outputCol=tmp).transform(df)
        parts.append(F.col(tmp))
        tmp_cols.append(tmp)
    return df.withColumn(out, F.concat(*parts)).drop(*tmp_cols)


def term_frequencies(grams: DataFrame, col: str = "grams") -> DataFrame:
    """(id, term, tf): occurrences of each term in each document."""
    return (
        grams.select("id", F.explode(col).alias("term"))
        .groupBy("id", "term")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"))
    )


def vocabulary(
    grams: DataFrame, min_df: int = MIN_DF, max_terms: int = MAX_TERMS, col: str = "grams"
) -> DataFrame:
    """(term, df, total, rank): terms in at least `min_df` documents, then the
    `max_terms` with the largest total count, ties by term (code point order)."""
    stats = (
        term_frequencies(grams, col)
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"), F.sum("tf").cast("bigint").alias("total"))
        .where(F.col("df") >= min_df)
    )
    order = [F.col("total").desc(), F.col("term").asc()]
    top = stats.orderBy(*order).limit(max_terms)
    # At most max_terms rows reach this single-partition ranking window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def idf_table(vocab: DataFrame, n_docs: int) -> DataFrame:
    """(term, df, idf[, rank]) with idf = 1 + ln((1 + n) / (1 + df)), n documents."""
    n = F.lit(int(n_docs))
    return vocab.select(
        "term", "df", (F.lit(1.0) + F.log((n + 1) / (F.col("df") + 1))).alias("idf"),
        *[c for c in ("rank",) if c in vocab.columns],
    )


def tfidf(grams: DataFrame, idf: DataFrame, col: str = "grams") -> DataFrame:
    """(id, term, tf, weight): sublinear TF-IDF, L2-normalised per document.

    raw = (1 + ln tf) * idf over vocabulary terms; weight = raw / sqrt(sum raw^2).
    Terms outside the vocabulary go before anything is shuffled. What is left is
    hash-partitioned by id once, which serves the term counts and the
    per-document norm alike.
    """
    terms = bounded_broadcast(idf.select("term", "idf"), MAX_TERMS * 10)
    known = grams.select("id", F.explode(col).alias("term")).join(terms, "term").repartition("id")
    tf = known.groupBy("id", "term", "idf").agg(F.count(F.lit(1)).cast("int").alias("tf"))
    raw = tf.withColumn("_raw", (F.lit(1.0) + F.log(F.col("tf").cast("double"))) * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy("id")))
    return raw.select("id", "term", "tf", (F.col("_raw") / norm).alias("weight"))
