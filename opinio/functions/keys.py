"""The review key: SHA-256 of name, rating, review day and title prefix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opinio.functions.text import as_column, null_if_missing


def review_id(raw_name, rating, review_date, clean_title) -> Column:
    """Lower-case hex SHA-256 of 'name|rating|yyyy-MM-dd|title[:50]'.

    name is the raw reviewer name ('nan' when missing), rating the parsed
    integer, the day comes from the parsed review timestamp ('NaT' when
    null) and the title is the cleaned title's first 50 characters. The text,
    country and time of day do not enter, so different reviews can share a key.
    """
    name = F.coalesce(null_if_missing(as_column(raw_name)), F.lit("nan"))
    day = F.coalesce(as_column(review_date).cast("date").cast("string"), F.lit("NaT"))
    title = F.coalesce(F.substring(as_column(clean_title), 1, 50), F.lit(""))
    rating_text = F.coalesce(as_column(rating).cast("string"), F.lit(""))
    return F.sha2(F.concat_ws("|", name, rating_text, day, title), 256)
