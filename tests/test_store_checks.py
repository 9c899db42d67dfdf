import pytest
from opinio.plans import lexicon_jobs as L
from opinio.plans import store_checks as S
from opinio.session import read_table
from tests.conftest import assert_same_rows, duck_views, sql_table_dirs

CASES = [
    (S.run_store_snapshot_diff, S.STORE_SNAPSHOT_DIFF_SQL),
    (S.run_shared_review_ids, S.SHARED_REVIEW_IDS_SQL),
    (S.run_store_audit, S.STORE_AUDIT_SQL),
    (L.run_lexicon_gaps, L.LEXICON_GAPS_SQL),
]


@pytest.mark.parametrize("folder", sql_table_dirs(), ids=lambda d: d.rsplit("/", 1)[-1])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), duck_views(folder), sql)


def test_snapshot_laws(spark, tables_dir):
    before, after = (read_table(spark, tables_dir, n) for n in ("review_store_previous", "review_store"))
    assert S.snapshot_diff(after, after).count() == 0
    there = {r["id"]: (r["change"], r["changed_columns"]) for r in S.snapshot_diff(before, after).collect()}
    back = {r["id"]: (r["change"], r["changed_columns"]) for r in S.snapshot_diff(after, before).collect()}
    swapped = {"inserted": "deleted", "deleted": "inserted", "overwritten": "overwritten"}
    assert there and back == {k: (swapped[c], columns) for k, (c, columns) in there.items()}
    kinds = [c for c, _ in there.values()]
    assert before.count() + kinds.count("inserted") - kinds.count("deleted") == after.count()
