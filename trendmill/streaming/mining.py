"""Mining feed items as they arrive, once each, across restarts.

The stream keeps one state entry per item id and lets only the first delivery of an id
through. Its first micro-batch adds the ids of the trend table and is compared with the table
itself; a later one costs what it brings in, however long the history has grown. There is no watermark: late items are mined
like any other. The schedule plays no part; items of a feed switched off while they arrived
need a batch run once it is on.

Spark may run the micro-batch during which a job failed once more. Every batch leaves a note
before it writes; a batch that finds its own note compares its items with what is already in
the tables, so nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.operators.feeds import active_feeds
from trendmill.operators.mining import mine_tasks
from trendmill.operators.sizing import small_lookup
from trendmill.operators.tasks import (DECIDED_COLUMNS, build_tasks, with_reject_reason,
                                       with_text)
from trendmill.operators.trend_table import read_trends, write_trends
from trendmill.schemas import REJECTS
from trendmill.session import checkpoint_dir
from trendmill.sources import Tables
from trendmill.sources.tables import read_or_empty, read_table_stream


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def first_deliveries(items_stream: DataFrame, mined_ids: DataFrame) -> DataFrame:
    """The stream without items delivered before and, after its first micro-batch, without mined ones.

    ``mined_ids`` (column id) is a stream too. The first micro-batch brings all of it into the
    state; an item that comes in the same micro-batch as its own id here may get through.
    """
    known = mined_ids.select("id", F.lit(True).alias("mined"))
    return (items_stream.withColumn("mined", F.lit(False)).unionByName(known, allowMissingColumns=True)
            .dropDuplicates(["id"]).where("not mined").select(items_stream.columns))


@contextmanager
def keyed_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB: it holds every id seen."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def not_written(items: DataFrame, t: Tables, store: str) -> DataFrame:
    """Items without a trend row or reject in the tables."""
    spark = items.sparkSession
    batch_ids = small_lookup(items.select("id").distinct())
    done = (t.prior_trends.select("item_id")
            .unionByName(read_trends(spark, f"{store}/trends").select("item_id"))
            .unionByName(read_or_empty(spark, REJECTS, f"{store}/rejects").select("item_id")))
    seen = small_lookup(done.withColumnRenamed("item_id", "id").join(batch_ids, "id", "left_semi"))
    return items.join(small_lookup(batch_ids.join(seen, "id", "left_anti")), "id", "left_semi")


def mine_micro_batch(batch: DataFrame, t: Tables, store: str,
                     on_mined: Callable[[DataFrame, int], None] | None = None,
                     batch_id: int = 0, only_new: bool = False) -> None:
    """Mine one micro-batch of raw items into ``store/trends`` and ``store/rejects``.

    With ``only_new`` the items are known to be new, and the tables are read only if this
    batch was begun before. ``on_mined(rows, batch_id)`` runs before the trend rows are
    appended and must overwrite whatever it wrote for the same ``batch_id`` earlier. A batch
    replayed after a failure then either mines the same rows again (the append had not
    happened) and rewrites the same output, or finds them already in the trend table and
    mines nothing, leaving the earlier output in place.
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    feed_ids = active_feeds(t.feeds).select(F.col("id").alias("feed_id"))
    items = batch.join(feed_ids, "feed_id", "left_semi")
    note = f"{store}/_begun/batch_{batch_id}"
    begun = only_new and not read_or_empty(spark, "id long", note).isEmpty()
    fresh = items if only_new and not begun else not_written(items, t, store)
    if only_new and not begun:
        spark.range(1).write.parquet(note)
    decided = (with_reject_reason(with_text(build_tasks(fresh, t.feeds, t.suffix_rules), "content"))
               .select(*DECIDED_COLUMNS).dropDuplicates(["item_id"]).checkpoint())
    rejects = (decided.filter(F.col("reject_reason").isNotNull())
               .select("feed_id", "item_id", F.col("reject_reason").alias("reason")))
    if not rejects.isEmpty():
        rejects.write.mode("append").parquet(f"{store}/rejects")
    mined = mine_tasks(decided.filter(F.col("reject_reason").isNull()), t.lexicon,
                       t.stopwords).checkpoint(eager=True)
    if mined.isEmpty():
        return
    if on_mined is not None:
        on_mined(mined, batch_id)
    write_trends(mined, f"{store}/trends", mode="append")


def run_item_stream(items_stream: DataFrame, t: Tables, store: str,
                    on_mined: Callable[[DataFrame, int], None] | None = None,
                    available_now: bool = True, processing_time: str | None = None):
    """Start (and, with ``available_now``, finish) the mining stream into ``store``.

    The checkpoint lives in ``store/_checkpoint``; restarting with the same
    store resumes after the last committed micro-batch.
    """
    spark = items_stream.sparkSession
    feed_ids = active_feeds(t.feeds).select(F.col("id").alias("feed_id"))
    # Items of other feeds leave no state, so that they can be mined if they come again later.
    arriving = first_deliveries(items_stream.join(feed_ids, "feed_id", "left_semi").select(items_stream.columns),
                                read_table_stream(spark, t.root, "prior_trends").select(F.col("item_id").alias("id")))

    def mine(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # else each action would run the state again
        mined = t.prior_trends.select(F.col("item_id").alias("id"))
        new = batch.join(mined, "id", "left_anti") if batch_id == 0 else batch
        try:
            mine_micro_batch(new, t, store, on_mined, batch_id, only_new=True)
        finally:
            batch.unpersist()

    writer = (arriving.writeStream.foreachBatch(mine)
              .option("checkpointLocation", f"{store}/_checkpoint"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    with keyed_state(spark):
        query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


HOURLY_COUNTS_SCHEMA = "language string, hour timestamp, stem string, n_items long"


def hourly_noun_counts(mined: DataFrame) -> DataFrame:
    """Per language, publication hour and noun: items among ``mined`` rows."""
    return (mined.select("language", F.date_trunc("hour", "pub_date").alias("hour"),
                         F.explode(F.array_distinct("noun_stems")).alias("stem"))
            .groupBy("language", "hour", "stem").agg(F.count(F.lit(1)).alias("n_items")))


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Current hourly counts: the sum of the partial counts written by each batch.

    Partials sit in one ``batch_id=N`` folder per micro-batch. Every item is
    mined by exactly one batch, so partials never overlap and summing them is
    exact. Compacting the partials is a rewrite of
    this same aggregate.
    """
    partials = read_or_empty(spark, HOURLY_COUNTS_SCHEMA, path)
    return (partials.groupBy("language", "hour", "stem")
            .agg(F.sum("n_items").cast("long").alias("n_items")))
