"""Small aggregates are stored once, and settings follow the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendmill.operators.sizing import small_lookup


def test_small_lookup_is_computed_once_and_joined_by_its_size(spark):
    facts = spark.range(1000).select((F.col("id") % 5).alias("k"), F.col("id").alias("v"))
    totals = facts.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    joined = facts.join(small_lookup(totals), "k")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "HashAggregate" not in plan
    assert sorted(joined.collect()) == sorted(facts.join(totals, "k").collect())


def test_scale_settings_follow_the_input():
    from trendmill.session import scale_settings
    small, mid, huge = (scale_settings(b) for b in (10**6, 10**12, 100 * 2**40))
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert mid["spark.sql.shuffle.partitions"] == str(-(-10**12 // (256 << 20)))
    assert huge["spark.sql.shuffle.partitions"] == str(100 * 2**40 // (256 << 20))
    for s in (small, mid, huge):
        assert s["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] == \
            s["spark.sql.shuffle.partitions"]
        assert int(s["spark.sql.files.maxPartitionBytes"]) == 256 << 20
