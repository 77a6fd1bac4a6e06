"""The dedup order helpers against Python's own sorting."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from backstop.functions.ordering import descending_text_key, first_per_key

texts = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",), max_codepoint=0xFFFF), max_size=6),
    st.sampled_from(["2025-01-01", "2025-01-0", "2025-01-01 ", "2025-1-01", ""]),
)


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_descending_key_orders_like_reverse_sort(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", "v", descending_text_key("v").alias("k")).orderBy("k", "i").collect()
    got = [r.v for r in rows]
    present = sorted((v for v in values if v is not None), reverse=True)
    assert got == present + [None] * values.count(None)


def test_first_per_key_takes_newest_then_smallest(spark):
    df = spark.createDataFrame(
        [("a", "2025-01-02", "y"), ("a", "2025-01-02", "x"), ("a", "2025-01-01", "a"), ("b", "2024", None),
         ("b", "2024", "z")],
        "k string, pd string, v string",
    )
    out = first_per_key(df, ["k"], [descending_text_key("pd"), F.col("v").isNull(), F.col("v")])
    assert {(r.k, r.pd, r.v) for r in out.collect()} == {("a", "2025-01-02", "x"), ("b", "2024", "z")}
