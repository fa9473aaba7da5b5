from __future__ import annotations

import pytest
from pyspark.sql.functions import pmod, xxhash64

from barsmith.llm.sampling import prefilter_by_rank, take_by_rank


@pytest.mark.parametrize(("size", "count"), [(0, 5), (3, 5), (5000, 0), (5000, 200)])
def test_take_by_rank_matches_full_sort(spark, size, count):
    df = spark.range(size)
    tied_rank = pmod(xxhash64("id"), 700)
    expected = df.orderBy(tied_rank, "id").take(count)
    assert take_by_rank(df, count, tied_rank, "id") == expected


def test_prefilter_stays_near_sample_size_with_many_partitions(spark):
    df = spark.range(200_000, numPartitions=50)
    rank = pmod(xxhash64("id"), 1 << 62)
    assert 1000 <= prefilter_by_rank(df, 1000, rank).count() < 1200
