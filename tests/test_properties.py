"""Properties of the store merge on generated stores and batches."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from opinio.sources.store import STORE_COLUMNS

ids = st.sampled_from([f"{i:064x}" for i in range(12)])
values = st.sampled_from(["Positive", "Negative", None])


def _frame(spark, rows):
    data = [(i, None, None, None, None, None, None, None, None, None, None, None, v) for i, v in rows]
    schema = ("id string, reviewer_name string, country string, review_count int, review_date timestamp_ntz, "
              "rating int, review_title string, review_text string, date_of_experience timestamp_ntz, "
              "full_review string, polarity_score double, sentiment_label int, sentiment_text string")
    return spark.createDataFrame(data, schema)


text = st.text(alphabet=st.sampled_from(list("ab é\t\n\r\x0b\x0c\x1c\x85\xa0  　N/A")), max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(text, min_size=1, max_size=20))
def test_clean_text_properties(spark, values):
    from opinio.functions.text import clean_text

    df = spark.createDataFrame([(v,) for v in values], "x string")
    once = [r[0] for r in df.select(clean_text("x").alias("x")).collect()]
    twice = [r[0] for r in spark.createDataFrame([(v,) for v in once], "x string")
             .select(clean_text("x")).collect()]
    assert once == twice
    assert all("  " not in v and v == v.strip(" ") for v in once)
