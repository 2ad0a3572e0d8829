"""Jobs over feeds and schedules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import DEFAULT_AS_OF, POLLING_INTERVAL_SECONDS
from trendmill.operators import feeds as ops
from trendmill.operators.items import dedupe_items
from trendmill.operators.ranking import exact_quantiles
from trendmill.plans.sql_text import AS_OF, DISTINCT_ITEMS, DUE_IDS, active, norm_language
from trendmill.session import new_work_path
from trendmill.sources import Tables


def read_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The feed table with compact category lists and normalized language tags."""
    return ops.conform_feeds(Tables(spark, root).feeds)


def active_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Feeds switched on for mining and not soft-deleted: id, url."""
    return ops.active_feeds(Tables(spark, root).feeds).select("id", "url")


def due_feeds(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active feeds whose schedule is due and whose lease is absent or expired."""
    t = Tables(spark, root)
    return ops.due_feeds(t.feeds, t.feed_schedules, as_of)


def most_overdue_feeds(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                       k: int = 5) -> DataFrame:
    """The k due feeds that have waited longest: rank, id, next_mining_at."""
    t = Tables(spark, root)
    return ops.most_overdue_feeds(ops.due_feeds(t.feeds, t.feed_schedules, as_of), k)


def advance_schedule(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                     interval_seconds: int = POLLING_INTERVAL_SECONDS) -> DataFrame:
    """Write the schedule table as it is after mining every due feed that has an address."""
    t = Tables(spark, root)
    due = ops.due_feeds(t.feeds, t.feed_schedules, as_of)
    mined = due.filter(F.col("url").isNotNull()).select("id")
    advanced = ops.advance_schedule(t.feed_schedules, t.feeds, mined, as_of, interval_seconds)
    path = new_work_path(spark, "feed-schedules")
    advanced.write.parquet(path)
    return spark.read.schema(advanced.schema).parquet(path)


def feed_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, median and 90th percentile of the seconds between publication and arrival.

    An item arrives when it is first logged; items never logged are left out.
    """
    t = Tables(spark, root)
    arrived = t.read("item_arrivals").groupBy(F.col("item_id").alias("id")).agg(F.min("arrived_at").alias("arrived_at"))
    delay = (F.unix_micros("arrived_at") - F.unix_micros("pub_date")) / 1_000_000
    items = dedupe_items(t.feed_items.select("id", "feed_id", "pub_date")).join(arrived.where("arrived_at is not null"), "id")
    known = items.join(t.feeds.select(F.col("id").alias("feed_id")), "feed_id", "left_semi")
    return exact_quantiles(known.select("feed_id", delay.alias("delay")), "feed_id", "delay",
                           {"median_delay_s": 0.5, "p90_delay_s": 0.9}, width=600)


FEED_LATENCY_SQL = """
WITH i AS (SELECT id, any_value(feed_id) AS feed_id, any_value(pub_date) AS pub_date FROM feed_items GROUP BY id),
a AS (SELECT item_id AS id, min(arrived_at) AS arrived_at FROM item_arrivals GROUP BY 1 HAVING min(arrived_at) IS NOT NULL),
d AS (SELECT feed_id, (epoch_us(arrived_at) - epoch_us(pub_date)) / 1000000 AS delay FROM i JOIN a USING (id)
      WHERE feed_id IN (SELECT id FROM feeds))
SELECT feed_id, count(*) AS n_items, quantile_disc(delay, 0.5) AS median_delay_s, quantile_disc(delay, 0.9) AS p90_delay_s
FROM d GROUP BY feed_id
"""


def silent_feeds(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active feeds with their present and their longest silence, to spot dead ones."""
    t = Tables(spark, root)
    return ops.silent_feeds(t.feeds, t.feed_items, t.read("item_arrivals"), as_of)


SILENT_FEEDS_SQL = f"""
WITH d AS (SELECT DISTINCT i.feed_id, a.arrived_at FROM item_arrivals a JOIN feed_items i ON i.id = a.item_id
           WHERE a.arrived_at <= {AS_OF}),
g AS (SELECT *, epoch_us(arrived_at) - epoch_us(lag(arrived_at) OVER (PARTITION BY feed_id ORDER BY arrived_at)) AS gap FROM d),
h AS (SELECT feed_id, max(arrived_at) AS last_arrived_at, max(gap) / 1000000 AS longest_gap_s FROM g GROUP BY 1),
s AS (SELECT *, (epoch_us({AS_OF}) - epoch_us(last_arrived_at)) / 1000000 AS silence_s FROM h)
SELECT f.id AS feed_id, last_arrived_at, silence_s, longest_gap_s,
  last_arrived_at IS NULL OR coalesce(silence_s > longest_gap_s, false) AS silent
FROM (SELECT DISTINCT id FROM feeds f WHERE {active('f')}) f LEFT JOIN s ON s.feed_id = f.id
"""


def schedule_state_report(spark: SparkSession, root: str,
                          as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each schedule row classified at ``as_of`` with its overdue seconds."""
    t = Tables(spark, root)
    return ops.schedule_states(t.feed_schedules, t.feeds, as_of)


def feed_health_report(spark: SparkSession, root: str,
                       as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per feed: active, due, item counts (mined and pending) and publication range."""
    t = Tables(spark, root)
    due_ids = ops.due_feeds(t.feeds, t.feed_schedules, as_of).select(
        F.col("id").alias("feed_id"), F.lit(True).alias("due"))
    mined_ids = t.prior_trends.select(F.col("item_id").alias("id"), F.lit(1).alias("_mined"))
    items = (dedupe_items(t.feed_items.select("id", "feed_id", "pub_date"))
             .join(mined_ids, "id", "left"))
    per_feed = items.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count("_mined").alias("n_mined"),
        F.min("pub_date").alias("first_pub_date"),
        F.max("pub_date").alias("last_pub_date"))
    feeds = t.feeds.select(F.col("id").alias("feed_id"),
                           ops.is_active(F.col("enabled"), F.col("mining"),
                                         F.col("deleted_at")).alias("active"))
    j = feeds.join(due_ids, "feed_id", "left").join(per_feed, "feed_id", "left")
    n_items = F.coalesce(F.col("n_items"), F.lit(0)).cast("long")
    n_mined = F.coalesce(F.col("n_mined"), F.lit(0)).cast("long")
    return j.select("feed_id", "active", F.coalesce("due", F.lit(False)).alias("due"),
                    n_items.alias("n_items"), n_mined.alias("n_mined"),
                    (n_items - n_mined).alias("n_pending"),
                    "first_pub_date", "last_pub_date")


ACTIVE_FEEDS_SQL = f"SELECT id, url FROM feeds f WHERE {active('f')}"

DUE_FEEDS_SQL = DUE_IDS

MOST_OVERDUE_FEEDS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY next_mining_at, id) AS INTEGER) AS rank, id, next_mining_at
  FROM ({DUE_IDS})) WHERE rank <= 5
"""

ADVANCE_SCHEDULE_SQL = f"""
WITH mined AS (SELECT id FROM ({DUE_IDS}) WHERE url IS NOT NULL)
SELECT s.id,
  CASE WHEN m.id IS NOT NULL THEN
    CASE WHEN f.enabled AND f.mining THEN {AS_OF} + INTERVAL 600 SECOND END
  ELSE s.next_mining_at END AS next_mining_at,
  CASE WHEN m.id IS NOT NULL THEN NULL ELSE s.mining_locked_until END AS mining_locked_until,
  CASE WHEN m.id IS NOT NULL THEN {AS_OF} ELSE s.updated_at END AS updated_at
FROM feed_schedules s LEFT JOIN mined m ON m.id = s.id LEFT JOIN feeds f ON f.id = s.id
"""

SCHEDULE_STATE_REPORT_SQL = f"""
SELECT id, state,
  CASE WHEN state IN ('due', 'leased')
       THEN CAST(floor((epoch_us({AS_OF}) - epoch_us(next_mining_at)) / 1000000) AS BIGINT) END
       AS overdue_seconds
FROM (
  SELECT s.id, s.next_mining_at,
    CASE WHEN f.id IS NULL THEN 'no_feed'
         WHEN NOT coalesce({active('f')}, false) THEN 'inactive'
         WHEN s.next_mining_at IS NULL THEN 'never'
         WHEN s.next_mining_at > {AS_OF} THEN 'waiting'
         WHEN s.mining_locked_until >= {AS_OF} THEN 'leased'
         ELSE 'due' END AS state
  FROM feed_schedules s LEFT JOIN feeds f ON f.id = s.id)
"""

FEED_HEALTH_REPORT_SQL = f"""
WITH items AS ({DISTINCT_ITEMS}),
per AS (
  SELECT i.feed_id, count(*) AS n_items, count(t.item_id) AS n_mined,
         min(i.pub_date) AS first_pub_date, max(i.pub_date) AS last_pub_date
  FROM items i LEFT JOIN prior_trends t ON t.item_id = i.id GROUP BY i.feed_id)
SELECT f.id AS feed_id, coalesce({active('f')}, false) AS active,
  (d.id IS NOT NULL) AS due,
  coalesce(p.n_items, 0) AS n_items, coalesce(p.n_mined, 0) AS n_mined,
  coalesce(p.n_items, 0) - coalesce(p.n_mined, 0) AS n_pending,
  p.first_pub_date, p.last_pub_date
FROM feeds f LEFT JOIN ({DUE_IDS}) d ON d.id = f.id LEFT JOIN per p ON p.feed_id = f.id
"""


READ_FEEDS_SQL = f"""
SELECT id, url, coalesce(list_filter(categories, lambda x: x IS NOT NULL), []::VARCHAR[]) AS categories,
  {norm_language('language')} AS language, root_domain, enabled, mining, deleted_at
FROM feeds
"""
