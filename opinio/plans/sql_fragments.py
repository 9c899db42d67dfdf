"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect).

The reference SQL states what a job returns over the same Parquet tables,
registered as views under their table names; the tests compare each Spark
job with its SQL.
"""

from opinio.functions.text import NULL_WORDS

NULL_WORDS_SQL = "(" + ", ".join("'" + w.replace("'", "''") + "'" for w in NULL_WORDS) + ")"

WS_SQL = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN {NULL_WORDS_SQL})"


def nulled(x: str) -> str:
    return f"(CASE WHEN {x} IN {NULL_WORDS_SQL} THEN NULL ELSE {x} END)"


def clean(x: str) -> str:
    return (
        f"(CASE WHEN {missing(x)} THEN '' ELSE "
        f"trim(regexp_replace({x}, '{WS_SQL}+', ' ', 'g'), ' ') END)"
    )


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_SQL}+|{WS_SQL}+$', '', 'g')"


def first_int(x: str) -> str:
    n = nulled(x)
    return (
        f"coalesce(try_cast(nullif(regexp_extract({n}, '([0-9]+)', 1), '') AS INTEGER), 0)"
    )


def parse_ts(x: str) -> str:
    t = strip(nulled(x))
    iso_t = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
    iso_s = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
    day = r"^\d{4}-\d{2}-\d{2}$"
    long = (
        r"^(January|February|March|April|May|June|July|August|September|October"
        r"|November|December) \d{1,2}, \d{4}$"
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, '{iso_t[1:-1]}') "
        f"THEN try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S') "
        f"WHEN regexp_full_match({t}, '{iso_s[1:-1]}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '{day[1:-1]}') THEN try_strptime({t}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({t}, '{long[1:-1]}') THEN try_strptime({t}, '%B %d, %Y') "
        f"END)"
    )


LOADABLE_FILES_SQL = """
SELECT source_file, header FROM landing_files
WHERE ends_with(source_file, '.csv')
  AND list_contains(header, 'Reviewer Name') AND list_contains(header, 'Review Date')
  AND list_contains(header, 'Review Title') AND list_contains(header, 'Review Text')
"""

# Rows of loadable files with both title and text present.
WITH_TEXT_SQL = f"""
SELECT r.*, f.header FROM review_rows r JOIN ({LOADABLE_FILES_SQL}) f USING (source_file)
WHERE NOT {missing('r.review_title')} AND NOT {missing('r.review_text')}
"""

# First row per file and raw (name, date, text), null words as null.
DISTINCT_REVIEWS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY source_file, {nulled('reviewer_name')}, {nulled('review_date')},
                 {nulled('review_text')}
    ORDER BY row_seq) AS _rn
  FROM ({WITH_TEXT_SQL})
) WHERE _rn = 1
"""
