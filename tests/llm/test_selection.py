import pytest
from pyspark.sql.functions import col

from offerloom.functions import joins
from offerloom.llm import selection
from offerloom.llm.selection import semi_join, anti_join, left_join_lookup
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("broadcast_bytes", "sieve_words"), [(1 << 20, 64), (-1, 64), (-1, 1)]
)
def test_broadcast_bloom_filter_and_shuffle_joins_return_same_rows(
    spark, monkeypatch, broadcast_bytes, sieve_words
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(selection, "SIEVE_WORDS", sieve_words)
    df = spark.range(1001).selectExpr("nullif(id, 1000) AS key", "'' AS word")
    join_key = col("key")
    lookup_df = spark.range(0, 2000, 10).selectExpr("int(id)", "-id AS verdict")
    expected = [(n, "", None if n % 10 else -n) for n in range(1000)] + [
        (None, "", None)
    ]
    assert collect_sorted_rows(left_join_lookup(df, join_key, lookup_df)) == expected
    assert collect_sorted_rows(semi_join(df, join_key, lookup_df.select("id"))) == [
        row[:2] for row in expected if row[2] is not None
    ]
    assert collect_sorted_rows(anti_join(df, join_key, lookup_df.select("id"))) == [
        row[:2] for row in expected if row[2] is None
    ]


def test_bloom_filter_excludes_most_unmatched_rows(spark):
    candidates_df, _ = selection._split_by_bloom_filter(
        spark.range(20_000), col("id"), spark.range(2000), n_words=500
    )
    assert 2000 <= candidates_df.count() < 2400
