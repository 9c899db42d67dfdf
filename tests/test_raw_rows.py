import pytest

from opinio.plans import raw_rows as R
from tests.conftest import assert_same_rows, duck_views, sql_table_dirs

CASES = [
    (R.run_file_quarantine, R.FILE_QUARANTINE_SQL),
    (R.run_header_variants, R.HEADER_VARIANTS_SQL),
    (R.run_skip_processed_input, R.SKIP_PROCESSED_INPUT_SQL),
    (R.run_drop_missing_text, R.DROP_MISSING_TEXT_SQL),
    (R.run_dedup_natural_key, R.DEDUP_NATURAL_KEY_SQL),
    (R.run_country_lookup, R.COUNTRY_LOOKUP_SQL),
    (R.run_clean_review_text, R.CLEAN_REVIEW_TEXT_SQL),
    (R.run_parse_counts, R.PARSE_COUNTS_SQL),
    (R.run_parse_review_dates, R.PARSE_REVIEW_DATES_SQL),
    (R.run_review_id, R.REVIEW_ID_SQL),
]


@pytest.mark.parametrize("folder", sql_table_dirs(), ids=lambda d: d.rsplit("/", 1)[-1])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck_views(folder), sql)
