"""Percentiles by slices equal those that see all values at once."""

import pytest

from feedspark.operators.explore import numeric_describe


def test_rows_are_described_from_one_pass(spark, scratch_dir):
    spark.range(100).write.parquet(f"{scratch_dir}/numbers")
    described = numeric_describe({"numbers": spark.read.parquet(f"{scratch_dir}/numbers")})
    # What follows the first count needs the rows no more.
    assert "Relation" not in described._jdf.queryExecution().optimizedPlan().toString()
    assert tuple(described.first()) == ("numbers", "id", 100, 49.5, pytest.approx(29.011491975882016), 0.0, 24.75, 49.5, 74.25, 99.0)
