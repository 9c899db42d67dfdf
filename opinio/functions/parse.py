"""Parsing of raw counts and dates into typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opinio.functions.text import WHITESPACE_CLASS, as_column, null_if_missing

# English month names in calendar order, for 'MMMM d, yyyy' dates.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June", "July",
    "August", "September", "October", "November", "December",
]

# White space around the date is part of the patterns, so that each text is matched once.
_ISO_PATTERN = (
    rf"^{WHITESPACE_CLASS}*(\d{{4}}-\d{{2}}-\d{{2}}(?:[T ]\d{{2}}:\d{{2}}:[0-5]\d)?)"
    rf"(?:(?<=T\d{{2}}:\d{{2}}:\d{{2}})(?:\.\d+)?(?:Z|[+-]\d{{2}}:\d{{2}})?)?{WHITESPACE_CLASS}*$"
)
_LONG_PATTERN = rf"^{WHITESPACE_CLASS}*(" + "|".join(MONTH_NAMES) + rf") (\d{{1,2}}), (\d{{4}}){WHITESPACE_CLASS}*$"


def first_integer(c) -> Column:
    """First run of ASCII digits as an int; 0 when missing or digit-free.

    'Rated 4 out of 5 stars' -> 4, '4.5' -> 4, '-3' -> 3, '1,234' -> 1.
    """
    c = null_if_missing(as_column(c))
    digits = F.regexp_extract(c, "([0-9]+)", 1)
    return F.coalesce(
        F.when(digits != "", digits).try_cast("int"), F.lit(0)
    ).cast("int")


def parse_review_timestamp(c) -> Column:
    """Parse a raw date text into timestamp_ntz, null when it does not parse.

    Accepted, after trimming: yyyy-MM-dd'T'HH:mm:ss with optional fraction
    and optional 'Z' or +hh:mm/-hh:mm offset; yyyy-MM-dd HH:mm:ss;
    yyyy-MM-dd; 'MMMM d, yyyy' with a full English month name. The offset is
    dropped and the wall-clock time kept, fractions are cut to whole seconds
    and a date alone means midnight. Impossible calendar dates give null.
    """
    t = as_column(c)
    iso = F.regexp_extract(t, _ISO_PATTERN, 1).try_cast("timestamp_ntz")
    month, day, year = (F.regexp_extract(t, _LONG_PATTERN, i) for i in (1, 2, 3))
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month).cast("int")
    midnight = F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)")
    return F.coalesce(iso, F.try_make_timestamp_ntz(year.try_cast("int"), month_no, day.try_cast("int"), *midnight))
