"""review_date_lag against a direct pandas computation over the same rows."""

import pandas as pd

from opinio.plans.raw_rows import run_parse_review_dates, run_review_date_lag
from opinio.session import read_table


def test_lag_matches_pandas(spark, tables_dir):
    got = run_review_date_lag(spark, tables_dir).toPandas().set_index("source_file")
    files = read_table(spark, tables_dir, "landing_files").toPandas()
    dates = run_parse_review_dates(spark, tables_dir).toPandas()
    required = {"Reviewer Name", "Review Date", "Review Title", "Review Text"}
    ok = files[files.source_file.str.endswith(".csv") & files.header.apply(lambda h: required <= set(h))]
    assert set(got.index) == set(ok.source_file)
    for _, f in ok.iterrows():
        d = dates[(dates.source_file == f.source_file) & dates.review_date.notna()]
        lag = (pd.to_datetime(f.arrived_at).normalize() - pd.to_datetime(d.review_date).dt.normalize()).dt.days
        row = got.loc[f.source_file]
        assert row.dated_rows == len(lag)
        if len(lag):
            assert row.min_lag_days == lag.min() and row.max_lag_days == lag.max()
            assert abs(row.share_over_90_days - (lag > 90).mean()) < 1e-12
            assert lag.quantile(0.25) <= row.median_lag_days <= lag.quantile(0.75)
        else:
            assert row.share_over_90_days == 0.0
