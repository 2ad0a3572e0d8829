"""Approximate reports: distinct publishers, vocabulary sizes, heavy hitters, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.operators import sketches as ops
from trendmill.operators.items import dedupe_items
from trendmill.sources import Tables


def approx_sources_per_term(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct publishers covering each noun term."""
    return ops.approx_sources_per_term(Tables(spark, root).prior_trends, "noun")


def approx_distinct_terms_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated noun vocabulary per language and day."""
    return ops.approx_distinct_terms_per_day(Tables(spark, root).prior_trends, "noun")


def heavy_hitter_terms(spark: SparkSession, root: str, phi: float = 0.005,
                       epsilon: float = 0.001) -> DataFrame:
    """Noun terms in at least ``phi`` of their language's items."""
    return ops.heavy_hitter_terms(Tables(spark, root).prior_trends, "noun", phi, epsilon)


def approx_feed_volume_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of distinct items per feed."""
    items = dedupe_items(Tables(spark, root).feed_items.select("id", "feed_id"))
    volumes = items.groupBy("feed_id").agg(F.count(F.lit(1)).alias("v"))
    return ops.volume_quantiles(volumes, "v")
