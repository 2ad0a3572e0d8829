"""Live counts kept by stateful streaming aggregations.

There is no watermark, so late rows always count; de-duplication by id keeps
every id seen in the state store (RocksDB by the session settings), which is
what makes a replayed or repeated row count once. The aggregate is written in
complete mode through ``foreachBatch``, which replaces the result table each
micro-batch; the table is small (one row per key of the report).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.operators.ranking import top_k_per_group


def _run_complete(agg: DataFrame, finish, target: str, checkpoint: str) -> None:
    def write(df: DataFrame, _batch_id: int) -> None:
        finish(df).write.mode("overwrite").parquet(target)

    query = (agg.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def hourly_feed_counts(items_stream: DataFrame, target: str, checkpoint: str) -> None:
    """Distinct items per feed and publication hour into ``target``."""
    agg = (items_stream.dropDuplicates(["id"])
           .groupBy("feed_id", F.date_trunc("hour", "pub_date").alias("hour"))
           .agg(F.count(F.lit(1)).alias("n_items")))
    _run_complete(agg, lambda df: df, target, checkpoint)


def top_terms_live(trends_stream: DataFrame, target: str, checkpoint: str,
                   k: int = 10) -> None:
    """Per language the k nouns in most items, with distinct non-empty sources."""
    agg = (trends_stream.dropDuplicates(["item_id"])
           .select("language", "root_domain",
                   F.explode(F.array_distinct("noun_stems")).alias("stem"))
           .groupBy("language", "stem")
           .agg(F.count(F.lit(1)).alias("n_items"),
                F.collect_set(F.when(F.col("root_domain") != "", F.col("root_domain")))
                .alias("domains")))

    def finish(df: DataFrame) -> DataFrame:
        counted = df.select("language", "stem", "n_items",
                            F.size("domains").cast("long").alias("n_sources"))
        return top_k_per_group(counted, ["language"],
                               [F.col("n_items").desc(), F.col("stem").asc()], k,
                               shard_cols=["stem"]).select(
            "language", "rank", "stem", "n_items", "n_sources")

    _run_complete(agg, finish, target, checkpoint)
