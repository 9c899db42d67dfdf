import pytest

from opinio.plans import store_reports as S
from opinio.plans import training as TR
from tests.conftest import assert_same_rows, duck_views, sql_table_dirs

CASES = [
    (S.run_country_sentiment_counts, S.COUNTRY_SENTIMENT_COUNTS_SQL),
    (S.run_sentiment_by_month, S.SENTIMENT_BY_MONTH_SQL),
    (S.run_rating_by_country, S.RATING_BY_COUNTRY_SQL),
    (S.run_reviewer_activity, S.REVIEWER_ACTIVITY_SQL),
    (S.run_label_agreement_report, S.LABEL_AGREEMENT_REPORT_SQL),
    (S.run_sentiment_label, S.SENTIMENT_LABEL_SQL),
    (S.run_lexicon_polarity, S.LEXICON_POLARITY_SQL),
    (S.run_limit_rows, S.LIMIT_ROWS_SQL),
    (S.run_consistent_training_rows, S.CONSISTENT_TRAINING_ROWS_SQL),
    (S.run_training_filter_counts, S.TRAINING_FILTER_COUNTS_SQL),
    (S.run_loaded_record_total, S.LOADED_RECORD_TOTAL_SQL),
    (S.run_ingest_manifest, S.INGEST_MANIFEST_SQL),
    (TR.run_top_terms_by_sentiment, TR.TOP_TERMS_BY_SENTIMENT_SQL),
]


@pytest.mark.parametrize("folder", sql_table_dirs(), ids=lambda d: d.rsplit("/", 1)[-1])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck_views(folder), sql)
