"""Feed items: de-duplication, conforming, attribution to feeds, pending work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.functions.language import normalize_language
from trendmill.operators.feeds import compact_labels

ITEM_COLUMNS = ["id", "feed_id", "categories", "language", "pub_date", "content"]


def dedupe_items(items: DataFrame) -> DataFrame:
    """One row per item id; repeated deliveries of an item are identical copies.

    ``dropDuplicates`` aggregates partially before the shuffle, so a heavily
    repeated id collapses map-side instead of landing whole in one task.
    """
    return items.dropDuplicates(["id"])


def count_copies(items: DataFrame) -> DataFrame:
    """One row per item id with its stored columns and the number of deliveries."""
    cols = [c for c in ITEM_COLUMNS if c != "id"]
    return items.groupBy("id").agg(*[F.first(c).alias(c) for c in cols],
                                   F.count(F.lit(1)).alias("copies"))


def conform_items(items: DataFrame) -> DataFrame:
    """Compact category lists and normalized language tags."""
    return items.select(
        "id", "feed_id", compact_labels(F.col("categories")).alias("categories"),
        normalize_language(F.col("language")).alias("language"), "pub_date", "content")


def attributed_items(items: DataFrame, feeds: DataFrame) -> DataFrame:
    """Items whose feed exists (a semi join against the small feed table)."""
    ids = feeds.select(F.col("id").alias("feed_id")).distinct()
    return items.join(ids, "feed_id", "left_semi")


def orphan_items(items: DataFrame, feeds: DataFrame) -> DataFrame:
    """Items naming a feed that does not exist."""
    ids = feeds.select(F.col("id").alias("feed_id")).distinct()
    return items.join(ids, "feed_id", "left_anti")


def pending_items(items: DataFrame, trends: DataFrame, feed_ids: DataFrame) -> DataFrame:
    """Items of the given feeds that have no trend row.

    Only the item id decides: an item edited after mining is not mined again,
    and publication dates play no part, so late items are pending too. The
    trend side contributes only its ``item_id`` column to the anti join.
    """
    feeds_small = feed_ids.select(F.col("id").alias("feed_id")).distinct()
    of_feeds = items.join(feeds_small, "feed_id", "left_semi")
    return of_feeds.join(trends.select(F.col("item_id").alias("id")), "id", "left_anti")
