"""opinio: review analytics on Spark.

Landed review CSV files are scanned leniently, cleaned, de-duplicated,
scored against a sentiment lexicon, keyed and merged into a review store.
A TF-IDF + logistic-regression classifier is trained, tuned and evaluated
from the store and applied to prediction requests, in batch or as a stream.

Subpackages:
    functions  Column builders (cleaning, parsing, keys, labels).
    operators  DataFrame -> DataFrame steps (dedup, lookup, scoring, features,
               sampling, model fitting, metrics, upsert).
    sources    Tables, CSV scan and sink, store snapshots, ledger and manifest.
    plans      End-to-end jobs and reports, each a function of
               (spark, tables_dir).
    streaming  Structured Streaming ingest, prediction and running counts.
"""

__version__ = "0.1.0"
