"""Streaming jobs over the tables of a folder; each returns its final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators.trend_table import read_trends
from trendmill.plans.sql_text import NOUN_ROWS
from trendmill.session import new_work_path
from trendmill.sources import Tables, read_table_stream
from trendmill.streaming import counts
from trendmill.streaming.mining import (hourly_noun_counts, read_hourly_counts,
                                        run_item_stream)


def mine_item_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Mine every arriving item of an active feed once; returns the rows the stream wrote."""
    t = Tables(spark, root)
    store = store or new_work_path(spark, "item-stream")
    run_item_stream(read_table_stream(spark, root, "feed_items"), t, store)
    return read_trends(spark, f"{store}/trends")


def stream_mine_and_count(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Mine arriving items and keep hourly noun counts per language current."""
    t = Tables(spark, root)
    store = store or new_work_path(spark, "mine-and-count")
    counts_path = f"{store}/hourly_noun_counts"

    def write_counts(mined: DataFrame, batch_id: int) -> None:
        (hourly_noun_counts(mined).write.mode("overwrite")
         .parquet(f"{counts_path}/batch_id={batch_id}"))

    run_item_stream(read_table_stream(spark, root, "feed_items"), t, store, write_counts)
    return read_hourly_counts(spark, counts_path)


def stream_hourly_feed_counts(spark: SparkSession, root: str,
                              store: str | None = None) -> DataFrame:
    """Items per feed and publication hour, maintained as items arrive."""
    store = store or new_work_path(spark, "hourly-feed-counts")
    counts.hourly_feed_counts(read_table_stream(spark, root, "feed_items"),
                              f"{store}/result", f"{store}/_checkpoint")
    return spark.read.parquet(f"{store}/result")


def stream_top_terms(spark: SparkSession, root: str, store: str | None = None,
                     k: int = 10) -> DataFrame:
    """Talking points kept current while trend rows stream in."""
    store = store or new_work_path(spark, "top-terms")
    counts.top_terms_live(read_table_stream(spark, root, "prior_trends"),
                          f"{store}/result", f"{store}/_checkpoint", k)
    return spark.read.parquet(f"{store}/result")


# Once the input is consumed, the live reports equal these batch aggregates.
STREAM_HOURLY_FEED_COUNTS_SQL = """
SELECT feed_id, date_trunc('hour', pub_date) AS hour, count(DISTINCT id) AS n_items
FROM feed_items GROUP BY ALL
"""

STREAM_TOP_TERMS_SQL = f"""
SELECT * FROM (
  SELECT language,
    CAST(row_number() OVER (PARTITION BY language ORDER BY n_items DESC, stem) AS INTEGER) AS rank,
    stem, n_items, n_sources
  FROM (SELECT language, stem, count(DISTINCT item_id) AS n_items,
          count(DISTINCT CASE WHEN root_domain <> '' THEN root_domain END) AS n_sources
        FROM ({NOUN_ROWS}) GROUP BY language, stem))
WHERE rank <= 10
"""
