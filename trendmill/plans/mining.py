"""Incremental mining runs and the reports built on their pending set.

A run evaluates every due feed at once: pending items (no trend row yet) are
paired with their feed, rejected with a reason where they cannot be mined, and
the rest reduced to one trend row each. The pending set is checkpointed before
anything is written, so the rejects, the appended trend rows and the counts all
describe the same items even though the trend table is both read and written.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendmill.config import DEFAULT_AS_OF, POLLING_INTERVAL_SECONDS
from trendmill.operators import feeds as feed_ops
from trendmill.operators.analytics import blind_spots, top_terms
from trendmill.operators.annotate import Annotator
from trendmill.operators.items import dedupe_items, pending_items as pending_op
from trendmill.operators.mining import mine_tasks as mine_op
from trendmill.operators.sizing import small_lookup
from trendmill.operators.tasks import build_tasks as build_op
from trendmill.operators.tasks import (DECIDED_COLUMNS, reject_rows, with_reject_reason,
                                       with_text)
from trendmill.operators.trend_table import (read_trends, upsert_trends, write_trends)
from trendmill.plans.sql_text import DISTINCT_ITEMS, DUE_IDS
from trendmill.schemas import REJECTS, TRENDS_COLUMNS
from trendmill.session import checkpoint_dir, new_work_path
from trendmill.sources import Tables
from trendmill.sources.tables import read_or_empty

TASK_COLUMNS = ["item_id", "feed_id", "language", "language_defaulted", "categories",
                "pub_date", "feed_url", "title", "description", "root_domain"]


def _pending(t: Tables, trends: DataFrame, as_of: datetime,
             schedule: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Due feeds, and the pending items' keys (id, feed_id, pub_date), one row per id.

    Only key columns are read and shuffled here; the content comes later.
    """
    due = feed_ops.due_feeds(t.feeds, t.feed_schedules if schedule is None else schedule, as_of)
    keys = dedupe_items(t.feed_items.select("id", "feed_id", "pub_date"))
    return due, pending_op(keys, trends, due)


def _pending_rows(t: Tables, pending: DataFrame) -> DataFrame:
    """Raw rows of the pending items, repeated deliveries included.

    The pending ids are stored first, so the semi join that fetches the content is
    planned from their size: while they are few, the content is not shuffled.
    Callers drop repeated deliveries after text extraction, on narrow columns.
    """
    return t.feed_items.join(small_lookup(pending.select("id")), "id", "left_semi")


def pending_items(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Items of due feeds with no trend row yet: id, feed_id, pub_date."""
    t = Tables(spark, root)
    _, pending = _pending(t, t.prior_trends, as_of)
    return pending.select("id", "feed_id", "pub_date")


def _tasks(t: Tables, trends: DataFrame, as_of: datetime, schedule: DataFrame | None = None):
    """Due feeds and the pending items' tasks; repeated deliveries are still present."""
    due, pending = _pending(t, trends, as_of, schedule)
    tasks = with_text(build_op(_pending_rows(t, pending), t.feeds, t.suffix_rules), "content")
    return due, tasks


def build_tasks(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pending items paired with their feed, ready for mining."""
    t = Tables(spark, root)
    _, tasks = _tasks(t, t.prior_trends, as_of)
    return tasks.select(*TASK_COLUMNS).dropDuplicates(["item_id"])


def mine_rejects(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Why due feeds or pending items cannot be mined, one reason each."""
    t = Tables(spark, root)
    due, tasks = _tasks(t, t.prior_trends, as_of)
    decided = (with_reject_reason(tasks).select("feed_id", "item_id", "reject_reason")
               .dropDuplicates(["item_id"]))
    return reject_rows(due, decided)


def language_run_summary(spark: SparkSession, root: str,
                         as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per resolved language: pending, defaulted, rejected and mined item counts."""
    t = Tables(spark, root)
    _, tasks = _tasks(t, t.prior_trends, as_of)
    reasons = (with_reject_reason(tasks)
               .select("item_id", "language", "language_defaulted", "reject_reason")
               .dropDuplicates(["item_id"]))
    item_level = F.col("reject_reason").isin("invalid_url", "unsupported_language")
    return (reasons.groupBy("language")
            .agg(F.count(F.lit(1)).alias("n_pending"),
                 F.count(F.when(F.col("language_defaulted"), 1)).alias("n_defaulted"),
                 F.count(F.when(item_level, 1)).alias("n_rejected"),
                 F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("n_mined")))


def mine_tasks(spark: SparkSession, root: str, annotator: Annotator | None = None) -> DataFrame:
    """Every minable item of an existing feed turned into exactly one trend row.

    An ``annotator`` replaces the folder's lexicon, for instance
    ``lambda words: extend_lexicon(lexicon, words)``, which guesses what the lexicon lacks.

    Text is extracted where the rows are read; repeated deliveries (identical
    copies) are dropped afterwards on the narrow decided columns, so the raw
    content is never shuffled, and the per-item aggregation reuses the
    partitioning of that de-duplication.
    """
    t = Tables(spark, root)
    paired = build_op(t.feed_items, t.feeds, t.suffix_rules)
    decided = (with_reject_reason(with_text(paired, "content"))
               .filter(F.col("reject_reason").isNull())
               .select(*DECIDED_COLUMNS).dropDuplicates(["item_id"]))
    return mine_op(decided, t.lexicon, t.stopwords, label_source=paired, annotator=annotator)


@dataclass
class MiningRun:
    """What one batch run read and wrote; all frames are stored."""

    due: DataFrame
    pending: DataFrame
    trends: DataFrame
    rejects: DataFrame
    schedule: DataFrame


def run_schema(schema: StructType) -> StructType:
    """A table that keeps one folder per run."""
    return StructType([*schema.fields, StructField("run_at", StringType())])


def trend_table(spark: SparkSession, t: Tables, store: str) -> DataFrame:
    """The trend rows mined before plus what runs have appended to ``store``."""
    return t.prior_trends.select(*TRENDS_COLUMNS).unionByName(read_trends(spark, f"{store}/trends"))


def schedule_before(spark: SparkSession, t: Tables, store: str, run_at: str) -> DataFrame:
    """The schedule that the last run before ``run_at`` left in ``store``; without one, the given."""
    left = read_or_empty(spark, run_schema(t.feed_schedules.schema), f"{store}/feed_schedules")
    latest = left.where(F.col("run_at") < run_at).agg(F.max("run_at")).first()[0]
    return t.feed_schedules if latest is None else left.where(F.col("run_at") == latest).drop("run_at")


def run_mining_batch(spark: SparkSession, t: Tables, store: str,
                     as_of: datetime = DEFAULT_AS_OF,
                     interval_seconds: int = POLLING_INTERVAL_SECONDS) -> MiningRun:
    """One incremental run over all due feeds, from where the run before it on ``store`` ended.

    New trend rows are appended to ``store/trends``; nothing written before is copied.
    The run's rejects and the advanced schedule go to folders named for its instant.
    Running it again at the same ``as_of`` adds no rows and replaces its own rejects:
    mined items have trend rows by then, and rejected items are rejected again.
    """
    run_at = as_of.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S")
    checkpoint_dir(spark)
    schedule = schedule_before(spark, t, store, run_at)
    due, tasks = _tasks(t, trend_table(spark, t, store), as_of, schedule)
    decided = (with_reject_reason(tasks).select(*DECIDED_COLUMNS)
               .dropDuplicates(["item_id"]).checkpoint())
    mined = mine_op(decided.filter(F.col("reject_reason").isNull()), t.lexicon,
                    t.stopwords).checkpoint()
    write_trends(mined, f"{store}/trends", mode="append")
    reject_rows(due, decided).write.mode("overwrite").parquet(f"{store}/rejects/run_at={run_at}")
    mined_feeds = due.filter(F.col("url").isNotNull()).select("id")
    (feed_ops.advance_schedule(schedule, t.feeds, mined_feeds, as_of, interval_seconds)
     .write.mode("overwrite").parquet(f"{store}/feed_schedules/run_at={run_at}"))

    def of_this_run(name: str, schema: StructType) -> DataFrame:
        return spark.read.schema(run_schema(schema)).parquet(f"{store}/{name}").where(F.col("run_at") == run_at)

    return MiningRun(due, decided, mined, of_this_run("rejects", REJECTS),
                     of_this_run("feed_schedules", schedule.schema).drop("run_at"))


def mine_pending_batch(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                       store: str | None = None) -> DataFrame:
    """Run one mining pass; returns the new trend rows.

    ``store`` is the folder where runs leave their trend rows, rejects and schedule for
    the next one; without it the run starts from the given tables alone.
    """
    return run_mining_batch(spark, Tables(spark, root), store or new_work_path(spark, "mining"), as_of).trends


def successive_mining_runs(spark: SparkSession, root: str, first: datetime = DEFAULT_AS_OF, runs: int = 3,
                           every: timedelta = timedelta(hours=1), store: str | None = None) -> DataFrame:
    """Several runs in a row, each from where the one before ended, with one row per due feed.

    run_at, feed_id, the feed's pending items as the run starts, the trend rows it adds
    and when the feed is due next.
    """
    t, store, reports = Tables(spark, root), store or new_work_path(spark, "mining"), []
    for n in range(runs):
        as_of = first + n * every
        run = run_mining_batch(spark, t, store, as_of)
        pending = run.pending.groupBy("feed_id").agg(F.count("*").alias("n_pending"))
        written = run.trends.groupBy("feed_id").agg(F.count("*").alias("n_written"))
        reports.append(
            run.due.select(F.lit(as_of).alias("run_at"), F.col("id").alias("feed_id"))
            .join(pending, "feed_id", "left").join(written, "feed_id", "left")
            .join(run.schedule.select(F.col("id").alias("feed_id"), "next_mining_at"), "feed_id", "left")
            .select("run_at", "feed_id", F.coalesce("n_pending", F.lit(0)).alias("n_pending"),
                    F.coalesce("n_written", F.lit(0)).alias("n_written"), "next_mining_at"))
    return reduce(DataFrame.unionByName, reports)


def rejects_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run and reason, how many items were rejected and the feeds they came from.

    A reject without an item stands for its whole feed and counts as no item.
    """
    rejects = Tables(spark, root).read("prior_rejects")
    return rejects.groupBy("run_at", "reason").agg(
        F.countDistinct("item_id").alias("n_items"), F.array_sort(F.collect_set("feed_id")).alias("feed_ids"))


REJECTS_REPORT_SQL = """
SELECT run_at, reason, count(DISTINCT item_id) AS n_items, list_sort(list(DISTINCT feed_id)) AS feed_ids
FROM prior_rejects GROUP BY ALL
"""


def remine_all_items(spark: SparkSession, root: str) -> DataFrame:
    """Re-mine every item of active feeds and merge into the trend table (new location)."""
    t = Tables(spark, root)
    checkpoint_dir(spark)
    active = feed_ops.active_feeds(t.feeds)
    items = t.feed_items.join(active.select(F.col("id").alias("feed_id")), "feed_id", "left_semi")
    tasks = with_reject_reason(with_text(build_op(items, t.feeds, t.suffix_rules), "content"))
    decided = tasks.select(*DECIDED_COLUMNS).dropDuplicates(["item_id"]).checkpoint()
    store = new_work_path(spark, "remine")
    reject_rows(active.select("id", "url"), decided).write.parquet(f"{store}/rejects")
    fresh = mine_op(decided.filter(F.col("reject_reason").isNull()), t.lexicon, t.stopwords).checkpoint()
    write_trends(upsert_trends(t.prior_trends, fresh), f"{store}/trends", mode="overwrite")
    return read_trends(spark, f"{store}/trends")


def mine_then_top_terms(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                        k: int = 10) -> DataFrame:
    """Mine pending items, then report the talking points of the refreshed trend table."""
    t, store = Tables(spark, root), new_work_path(spark, "mining")
    run_mining_batch(spark, t, store, as_of)
    return top_terms(trend_table(spark, t, store), "noun", k=k)


def mine_then_blind_spots(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                          min_sources: int = 3) -> DataFrame:
    """Mine pending items, then report a reader's blind spots on the refreshed trend table."""
    t, store = Tables(spark, root), new_work_path(spark, "mining")
    run_mining_batch(spark, t, store, as_of)
    return blind_spots(trend_table(spark, t, store), "noun", None, min_sources)


def write_trends_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the trend table partitioned by publication day and read it back."""
    t = Tables(spark, root)
    path = f"{new_work_path(spark, 'trends')}/trends"
    if not write_trends(t.prior_trends, path, mode="error"):
        return spark.createDataFrame([], t.prior_trends.schema)
    return read_trends(spark, path)


PENDING_ITEMS_SQL = f"""
SELECT i.id, i.feed_id, i.pub_date
FROM ({DISTINCT_ITEMS}) i
WHERE i.feed_id IN (SELECT id FROM ({DUE_IDS}))
  AND NOT EXISTS (SELECT 1 FROM prior_trends p WHERE p.item_id = i.id)
"""


# Written and read back, the trend batch is unchanged.
WRITE_TRENDS_SQL = f"""
SELECT {", ".join(TRENDS_COLUMNS)} FROM prior_trends
"""
