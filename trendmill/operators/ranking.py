"""Exact top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float],
                    width: float) -> DataFrame:
    """Per group its number of rows ``n_items`` and, by name, quantiles that occur in it.

    The q-quantile is the smallest value that at least a share q of the rows does not
    exceed. Values are first counted in steps of ``width``, which shows the step a
    quantile falls in and its place there; only within a step are they sorted, so a
    group with a large share of all rows is spread over many tasks.
    """
    stepped = df.select(group, value, F.floor(F.col(value) / width).alias("_step"))
    counts = stepped.groupBy(group, "_step").agg(F.count("*").alias("_n"))
    in_order = Window.partitionBy(group).orderBy("_step")
    placed = (counts.withColumn("_upto", F.sum("_n").over(in_order))
              .withColumn("n_items", F.sum("_n").over(Window.partitionBy(group)))
              .select(group, "_step", "_n", "_upto", "n_items", F.explode(F.create_map(
                  *[F.lit(x) for pair in quantiles.items() for x in pair])).alias("_name", "_q"))
              .withColumn("_place", F.ceil(F.col("_q") * F.col("n_items")) - (F.col("_upto") - F.col("_n")))
              .where("_place between 1 and _n"))
    ranked = stepped.withColumn("_rank", F.row_number().over(Window.partitionBy(group, "_step").orderBy(value)))
    found = ranked.join(placed, [group, "_step"]).where("_rank = _place")
    return found.groupBy(group, "n_items").agg(
        *[F.max(F.when(F.col("_name") == name, F.col(value))).alias(name) for name in quantiles])


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank", shards: int = 64,
                    shard_cols: Sequence[str] | None = None) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order).

    Phase one ranks inside (group, shard), where the shard is a hash of the
    row's own key, and keeps the local top k; phase two ranks the survivors of
    each group, at most ``k * shards`` rows. A group as large as a third of the
    data is thus split over ``shards`` tasks before anything is sorted.
    """
    keys = list(shard_cols) if shard_cols else [c for c in df.columns if c not in group_cols]
    sharded = df.withColumn("_shard", F.pmod(F.xxhash64(*keys), F.lit(shards)))
    local = Window.partitionBy(*group_cols, "_shard").orderBy(*order)
    survivors = (sharded.withColumn("_local", F.row_number().over(local))
                 .filter(F.col("_local") <= k).drop("_local", "_shard"))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(final))
            .filter(F.col(rank_col) <= k))
