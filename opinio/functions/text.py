"""Null words, white space and text cleaning as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values a lenient CSV reader turns into null (matched exactly, no trim):
# the empty string and the 18 common missing-value markers.
NULL_WORDS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# White space for cleaning: tab, LF, VT, FF, CR, the file/group/record/unit
# separators U+001C-U+001F, space, NEL U+0085, and the Unicode space, line and
# paragraph separators.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c) -> Column:
    """Null for null or an exact null word; the value unchanged otherwise."""
    c = as_column(c)
    return F.when(c.isNull() | c.isin(NULL_WORDS), F.lit(None)).otherwise(c)


def is_missing(c) -> Column:
    c = as_column(c)
    return c.isNull() | c.isin(NULL_WORDS)


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space (all of WHITESPACE_CLASS)."""
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    return F.regexp_replace(as_column(c), pattern, "")


def clean_text(c) -> Column:
    """Collapse every white-space run to one space and trim both ends.

    A missing value (null or a null word) gives ''. The result is
    idempotent and never holds two spaces in a row.
    """
    c = as_column(c)
    collapsed = F.regexp_replace(c, f"{WHITESPACE_CLASS}+", " ")
    return F.when(is_missing(c), F.lit("")).otherwise(F.trim(collapsed))
