"""Tests for filtering a bucketed table by a batch of keys without shuffling the table."""

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillsight.sources import buckets, key_filter
from tillsight.sources.key_filter import KeyBloomFilter
from tillsight.sources.literals import create_literal_df


def test_bloom_filter_drops_most_unmatched_rows_before_join(spark_without_broadcasts):
    df = spark_without_broadcasts.range(50_000)
    bloom_filter = KeyBloomFilter(
        df.filter("id % 100 = 0").select(F.col("id").cast("int")), "id"
    )
    assert bloom_filter.candidates(df).count() < 2500
    assert sorted(row.id for row in bloom_filter.matching(df).collect()) == list(
        range(0, 50_000, 100)
    )


@pytest.mark.parametrize("keys", [[], [None], [3, 3, None, 99], list(range(2, 500))])
def test_bloom_filter_matches_semi_join_even_when_saturated(spark, monkeypatch, keys):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    df, keys_df = (
        create_literal_df(spark, [[key] for key in ids], "id long")
        for ids in ([1, 3, 3, None, 7], keys)
    )
    assert collect_sorted_rows(
        KeyBloomFilter(keys_df, "id").matching(df)
    ) == collect_sorted_rows(df.join(keys_df, "id", "left_semi"))


@pytest.mark.parametrize(("count", "files_per_bucket"), [(4, 2), (40, 1)])
def test_bucketed_write_shuffles_only_for_large_bucket_counts(
    spark, tmp_path, count, files_per_bucket
):
    folder = buckets.BucketedFolder.write(
        spark.range(0, 2000, 1, 2), str(tmp_path / "table"), "id", count
    )
    assert folder.read().count() == 2000
    assert len(list(tmp_path.glob("table/*/part-*"))) == count * files_per_bucket
