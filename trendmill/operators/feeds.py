"""Feeds and their schedules: conforming, activity, due feeds, schedule updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.config import POLLING_INTERVAL_SECONDS
from trendmill.functions.language import normalize_language


def compact_labels(col: Column) -> Column:
    """A label list without NULL elements; a NULL list becomes []."""
    return F.coalesce(F.filter(col, lambda x: x.isNotNull()), F.array().cast("array<string>"))


def conform_feeds(feeds: DataFrame) -> DataFrame:
    """Feed rows with compact category lists and normalized language tags."""
    return feeds.select(
        "id", "url", compact_labels(F.col("categories")).alias("categories"),
        normalize_language(F.col("language")).alias("language"),
        "root_domain", "enabled", "mining", "deleted_at")


def is_active(enabled: Column, mining: Column, deleted_at: Column) -> Column:
    """Switched on for mining and not soft-deleted; a NULL flag means inactive."""
    return (F.coalesce(enabled, F.lit(False)) & F.coalesce(mining, F.lit(False))
            & deleted_at.isNull())


def active_feeds(feeds: DataFrame) -> DataFrame:
    return feeds.filter(is_active(F.col("enabled"), F.col("mining"), F.col("deleted_at")))


def _instant(as_of: datetime) -> Column:
    return F.lit(as_of).cast("timestamp")


def is_due(next_mining_at: Column, locked_until: Column, as_of: datetime) -> Column:
    """Due time reached (inclusive) and lease absent or expired (strict)."""
    t = _instant(as_of)
    return (next_mining_at.isNotNull() & (next_mining_at <= t)
            & (locked_until.isNull() | (locked_until < t)))


def due_feeds(feeds: DataFrame, schedules: DataFrame, as_of: datetime) -> DataFrame:
    """Active feeds whose schedule row is due at ``as_of``: id, url, next_mining_at."""
    due = schedules.filter(is_due(F.col("next_mining_at"), F.col("mining_locked_until"), as_of))
    return (due.select("id", "next_mining_at")
            .join(active_feeds(feeds).select("id", "url"), "id", "inner")
            .select("id", "url", "next_mining_at"))


def most_overdue_feeds(due: DataFrame, k: int = 1) -> DataFrame:
    """The k due feeds waiting longest (ties by id), ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so only
    k rows ever meet in one task.
    """
    top = due.orderBy("next_mining_at", "id").limit(k)
    w = Window.orderBy("next_mining_at", "id")
    return top.select(F.row_number().over(w).alias("rank"), "id", "next_mining_at")


def advance_schedule(schedules: DataFrame, feeds: DataFrame, mined_feed_ids: DataFrame,
                     as_of: datetime,
                     interval_seconds: int = POLLING_INTERVAL_SECONDS) -> DataFrame:
    """The schedule table after a run.

    Mined feeds are due again ``interval_seconds`` after ``as_of`` while their feed
    row is enabled and mining (soft deletion is not consulted), else never; their
    lease is cleared and ``updated_at`` set to ``as_of``. Other rows are unchanged.
    """
    seconds = max(int(interval_seconds), 0)
    t = _instant(as_of)
    mined = mined_feed_ids.select(F.col("id").alias("_mined_id")).distinct()
    flags = feeds.select(F.col("id").alias("_feed_id"),
                         (F.coalesce(F.col("enabled"), F.lit(False))
                          & F.coalesce(F.col("mining"), F.lit(False))).alias("_on"))
    joined = (schedules
              .join(mined, schedules["id"] == mined["_mined_id"], "left")
              .join(flags, schedules["id"] == flags["_feed_id"], "left"))
    was_mined = F.col("_mined_id").isNotNull()
    next_time = F.when(F.coalesce(F.col("_on"), F.lit(False)),
                       t + F.make_dt_interval(secs=F.lit(seconds)))
    return joined.select(
        "id",
        F.when(was_mined, next_time).otherwise(F.col("next_mining_at")).alias("next_mining_at"),
        F.when(was_mined, F.lit(None).cast("timestamp"))
         .otherwise(F.col("mining_locked_until")).alias("mining_locked_until"),
        F.when(was_mined, t).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def schedule_states(schedules: DataFrame, feeds: DataFrame, as_of: datetime) -> DataFrame:
    """Classify each schedule row: no_feed, inactive, never, waiting, leased or due."""
    t = _instant(as_of)
    f = feeds.select(F.col("id").alias("_fid"), "enabled", "mining", "deleted_at")
    j = schedules.join(f, schedules["id"] == f["_fid"], "left")
    state = (F.when(F.col("_fid").isNull(), "no_feed")
             .when(~is_active(F.col("enabled"), F.col("mining"), F.col("deleted_at")), "inactive")
             .when(F.col("next_mining_at").isNull(), "never")
             .when(F.col("next_mining_at") > t, "waiting")
             .when(F.col("mining_locked_until") >= t, "leased")
             .otherwise("due"))
    overdue = F.floor((F.unix_micros(t) - F.unix_micros(F.col("next_mining_at"))) / 1_000_000)
    return (j.select("id", state.alias("state"), "next_mining_at")
            .select("id", "state",
                    F.when(F.col("state").isin("due", "leased"), overdue.cast("long"))
                    .alias("overdue_seconds")))


def silent_feeds(feeds: DataFrame, items: DataFrame, arrivals: DataFrame, as_of: datetime) -> DataFrame:
    """For every active feed, how long nothing has come and whether that is a record.

    Every distinct instant at which one of its items arrived up to ``as_of`` is a delivery.
    A feed is silent if it never delivered, or if the present silence is longer than any
    between two deliveries. Gaps are first measured within each hour and then between the
    hours, so that a feed with a large share of all deliveries is sorted in many tasks.
    """
    active = active_feeds(feeds).select(F.col("id").alias("feed_id")).distinct()
    of_feeds = items.select(F.col("id").alias("item_id"), "feed_id").join(active, "feed_id", "left_semi").distinct()
    deliveries = (arrivals.filter(F.col("arrived_at") <= _instant(as_of)).join(of_feeds, "item_id")
                  .select("feed_id", F.unix_micros("arrived_at").alias("at")).distinct()
                  .withColumn("hour", F.floor(F.col("at") / 3_600_000_000)))
    in_hour = Window.partitionBy("feed_id", "hour").orderBy("at")
    hours = (deliveries.withColumn("gap", F.col("at") - F.lag("at").over(in_hour))
             .groupBy("feed_id", "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap")))
    before = F.lag("last").over(Window.partitionBy("feed_id").orderBy("hour"))
    history = (hours.withColumn("gap", F.greatest("gap", F.col("first") - before))
               .groupBy("feed_id").agg(F.max("last").alias("last"), F.max("gap").alias("longest")))
    silence = F.unix_micros(_instant(as_of)) - F.col("last")
    return active.join(history, "feed_id", "left").select(
        "feed_id", F.timestamp_micros("last").alias("last_arrived_at"), (silence / 1_000_000).alias("silence_s"),
        (F.col("longest") / 1_000_000).alias("longest_gap_s"),
        F.coalesce(F.col("last").isNull() | (silence > F.col("longest")), F.lit(False)).alias("silent"))
