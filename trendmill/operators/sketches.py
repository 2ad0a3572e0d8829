"""Approximate reports built on mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task builds
a small sketch per group and sketches merge across partitions, so memory per
group is bounded (about ``2 ** lg_k`` registers) however many rows it has. With
``lg_k = 12`` the relative standard error is about 1.6%, and small sets are
held as exact lists, so counts below a few hundred are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.operators.analytics import term_rows
from trendmill.operators.sizing import small_lookup

HLL_LG_K = 12


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_sources_per_term(trends: DataFrame, kind: str = "noun") -> DataFrame:
    """Estimated distinct non-empty publishers per term."""
    rows = term_rows(trends, kind, ["root_domain"]).withColumn(
        "domain", F.when(F.col("root_domain") != "", F.col("root_domain")))
    return rows.groupBy("language", "stem").agg(approx_distinct("domain").alias("n_sources_est"))


def approx_distinct_terms_per_day(trends: DataFrame, kind: str = "noun") -> DataFrame:
    """Estimated vocabulary size per language and UTC day (days without terms give 0)."""
    from trendmill.operators.analytics import stems_of
    days = trends.select("language", F.to_date("pub_date").alias("day"),
                         F.explode_outer(stems_of(kind)).alias("stem"))
    return days.groupBy("language", "day").agg(approx_distinct("stem").alias("n_terms_est"))


def heavy_hitter_terms(trends: DataFrame, kind: str = "noun", phi: float = 0.005,
                       epsilon: float = 0.001) -> DataFrame:
    """Terms in at least ``phi`` of their language's rows.

    Counts come from one aggregation with map-side partial counts, so a task's
    memory is bounded by the distinct terms it sees and spills beyond that.
    The counts are exact, which satisfies the error bound ``epsilon`` (an
    estimate must lie in [f - epsilon * N, f]) with room to spare.
    """
    n = trends.groupBy("language").agg(F.count(F.lit(1)).alias("N"))
    counts = term_rows(trends, kind).groupBy("language", "stem").agg(
        F.count(F.lit(1)).alias("f"))
    return (counts.join(small_lookup(n), "language")
            .filter(F.col("f") >= F.lit(phi) * F.col("N"))
            .select("language", "stem", F.col("f").cast("double").alias("n_items_est")))


def volume_quantiles(volumes: DataFrame, col: str,
                     quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``col`` (rank error about 1 / ``accuracy``)."""
    qs = list(quantiles)
    agg = volumes.agg(F.percentile_approx(F.col(col), qs, accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("value").cast("long").alias("items_per_feed"))
