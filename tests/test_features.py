import pytest

from opinio.plans import features as FT
from tests.conftest import assert_same_rows, duck_views, sql_table_dirs

CASES = [
    (FT.run_tokenize, FT.TOKENIZE_SQL),
    (FT.run_remove_stop_words, FT.REMOVE_STOP_WORDS_SQL),
    (FT.run_word_ngrams, FT.WORD_NGRAMS_SQL),
    (FT.run_vocabulary, FT.VOCABULARY_SQL),
    (FT.run_idf_table, FT.IDF_TABLE_SQL),
    (FT.run_tfidf, FT.TFIDF_SQL),
    (FT.run_stratified_split, FT.STRATIFIED_SPLIT_SQL),
    (FT.run_stratified_folds, FT.STRATIFIED_FOLDS_SQL),
    (FT.run_balanced_class_weights, FT.BALANCED_CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("folder", sql_table_dirs(), ids=lambda d: d.rsplit("/", 1)[-1])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck_views(folder), sql)
