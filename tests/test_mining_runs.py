"""Trend table writes, batch mining runs and the mining stream."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from trendmill.config import DEFAULT_AS_OF
from trendmill.operators.trend_table import compact_trends, read_trends, upsert_trends, write_trends
from trendmill.plans import mining
from trendmill.schemas import TRENDS, TRENDS_COLUMNS
from trendmill.sources import Tables
from trendmill.streaming.jobs import mine_item_stream

TS = datetime(2026, 6, 1, 12, 0)


def trend(item, dom="example.com", nouns=("a",)):
    return (item, "f1", "en", TS, [], list(nouns), [], [], dom)


def test_upsert_replaces_arrays_and_is_idempotent(spark):
    existing = spark.createDataFrame([trend("i1", nouns=("x", "y")), trend("i2")], TRENDS)
    batch = spark.createDataFrame([trend("i1", "new.example", ()), trend("i3")], TRENDS)
    once = upsert_trends(existing, batch)
    twice = upsert_trends(once, batch)
    rows = {r.item_id: r for r in once.collect()}
    assert set(rows) == {"i1", "i2", "i3"}
    assert rows["i1"].noun_stems == [] and rows["i1"].root_domain == "new.example"
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_upsert_rejects_conflicting_rows_but_collapses_identical_ones(spark):
    existing = spark.createDataFrame([trend("i1")], TRENDS)
    same = spark.createDataFrame([trend("i2"), trend("i2")], TRENDS)
    assert upsert_trends(existing, same).count() == 2
    conflict = spark.createDataFrame([trend("i2"), trend("i2", "other.example")], TRENDS)
    with pytest.raises(Exception, match="conflicting trend rows"):
        upsert_trends(existing, conflict).collect()


def test_upsert_leaves_the_rows_of_a_batch_without_repeats_where_they_are(spark):
    existing = spark.createDataFrame([trend("i1"), trend("i2"), trend(None)], TRENDS)
    batch = spark.createDataFrame([trend("i1", "new.example"), trend(None, "new.example")], TRENDS)
    merged = upsert_trends(existing, batch)
    assert sorted((str(r.item_id), r.root_domain) for r in merged.collect()) == [
        ("None", "example.com"), ("None", "new.example"), ("i1", "new.example"), ("i2", "example.com")]
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" not in plan and "Window" not in plan
    unnamed = spark.createDataFrame([trend(None), trend(None)], TRENDS)
    assert upsert_trends(existing, unnamed).count() == 4


def test_write_trends_round_trip_and_empty_batch(spark):
    path = tempfile.mkdtemp(prefix="trends-") + "/t"
    empty = spark.createDataFrame([], TRENDS)
    assert write_trends(empty, path) is False
    assert not os.path.exists(path)
    rows = [trend("i1", nouns=("b", "a")), trend("i2")]
    assert write_trends(spark.createDataFrame(rows, TRENDS), path)
    assert os.path.isdir(f"{path}/pub_day=2026-06-01")
    back = sorted(tuple(r) for r in read_trends(spark, path).collect())
    assert back == sorted(rows)


def test_batch_run_accounts_for_every_pending_item(spark, sf0001):
    t = Tables(spark, sf0001)
    store = tempfile.mkdtemp(prefix="store-")
    pending = mining.pending_items(spark, sf0001).select("id", "feed_id")
    run = mining.run_mining_batch(spark, t, store, DEFAULT_AS_OF)
    mined = run.trends.select("item_id").collect()
    rejected = run.rejects.filter(F.col("item_id").isNotNull()).select("item_id").collect()
    missing_url_feeds = {r.feed_id for r in run.rejects.filter("reason = 'missing_url'").collect()}
    mined_ids = {r.item_id for r in mined}
    rejected_ids = {r.item_id for r in rejected}
    pending_rows = pending.collect()
    assert len(mined_ids) == len(mined)
    assert not mined_ids & rejected_ids
    for r in pending_rows:
        in_sets = (r.id in mined_ids) + (r.id in rejected_ids) + (r.feed_id in missing_url_feeds)
        assert in_sets == 1, r
    rejects = sorted(map(str, run.rejects.collect()))
    # A second run at the same instant adds no trend rows and rejects the same items.
    before = read_trends(spark, f"{store}/trends").count()
    again = mining.run_mining_batch(spark, t, store, DEFAULT_AS_OF)
    assert again.trends.count() == 0
    assert read_trends(spark, f"{store}/trends").count() == before
    assert sorted(map(str, again.rejects.collect())) == rejects


def test_runs_start_from_what_the_run_before_left(spark, sf0001):
    t = Tables(spark, sf0001)
    # No item has been mined yet, as on the first day of a deployment.
    t.prior_trends = t.prior_trends.limit(0)
    store = tempfile.mkdtemp(prefix="store-")
    first = mining.run_mining_batch(spark, t, store, DEFAULT_AS_OF)
    assert first.trends.count() > 0
    soon = mining.run_mining_batch(spark, t, store, DEFAULT_AS_OF + timedelta(seconds=599))
    later = mining.run_mining_batch(spark, t, store, DEFAULT_AS_OF + timedelta(seconds=600))
    mined_feeds = {r.id for r in first.due.filter("url is not null").collect()}
    assert not mined_feeds & {r.id for r in soon.due.collect()}
    assert mined_feeds <= {r.id for r in later.due.collect()}
    first_ids, later_ids = ({r.item_id for r in run.trends.collect()} for run in (first, later))
    assert not first_ids & later_ids
    assert {r.run_at for r in later.rejects.collect()} <= {"20260629T001000"}


def test_successive_runs_report_every_due_feed(spark, sf0001):
    rows = mining.successive_mining_runs(spark, sf0001).collect()
    due = {r.id for r in mining.feed_ops.due_feeds(Tables(spark, sf0001).feeds, Tables(spark, sf0001).feed_schedules, DEFAULT_AS_OF).collect()}
    runs = sorted({r.run_at for r in rows})
    assert len(runs) == 3 and {r.feed_id for r in rows if r.run_at == runs[0]} == due
    assert len({(r.run_at, r.feed_id) for r in rows}) == len(rows)
    written = {r.feed_id for r in rows if r.run_at == runs[0] and r.n_written}
    # A mined feed is due again in the next run, where only its rejected items are left.
    assert written and all(r.n_written == 0 for r in rows if r.run_at == runs[1] and r.feed_id in written)


def test_stream_equals_batch_across_restart_and_replay(spark, sf0001):
    src = tempfile.mkdtemp(prefix="tables-")
    for name in ["feeds", "feed_schedules", "prior_trends", "lexicon", "stopwords",
                 "suffix_rules"]:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{src}/{name}.parquet")
    items = spark.read.parquet(f"{sf0001}/feed_items.parquet")
    parts = items.randomSplit([1.0, 1.0, 1.0], seed=3)
    parts[0].write.parquet(f"{src}/feed_items.parquet", mode="append")
    parts[1].write.parquet(f"{src}/feed_items.parquet", mode="append")
    store = tempfile.mkdtemp(prefix="stream-")
    first = mine_item_stream(spark, src, store).count()
    # Restart: new items arrive, and the first part arrives again.
    parts[2].write.parquet(f"{src}/feed_items.parquet", mode="append")
    parts[0].write.parquet(f"{src}/feed_items.parquet", mode="append")
    streamed = mine_item_stream(spark, src, store)
    got = sorted(tuple(r) for r in streamed.select(*TRENDS_COLUMNS).collect())
    assert first <= len(got)
    assert len({g[0] for g in got}) == len(got)
    batch = mining.mine_tasks(spark, sf0001)
    t = Tables(spark, sf0001)
    active = t.feeds.filter("enabled AND mining AND deleted_at IS NULL").select(
        F.col("id").alias("feed_id"))
    expected = (batch.join(active, "feed_id", "left_semi")
                .join(t.prior_trends.select("item_id"), "item_id", "left_anti"))
    want = sorted(tuple(r) for r in expected.select(*TRENDS_COLUMNS).collect())
    assert got == want


def test_replayed_micro_batch_keeps_counts_exact(spark, sf0001):
    from trendmill.streaming.mining import (hourly_noun_counts, mine_micro_batch,
                                            read_hourly_counts)
    t = Tables(spark, sf0001)
    store = tempfile.mkdtemp(prefix="replay-")
    counts_path = f"{store}/counts"

    def write_counts(mined, batch_id):
        hourly_noun_counts(mined).write.mode("overwrite").parquet(
            f"{counts_path}/batch_id={batch_id}")

    batch = t.feed_items
    mine_micro_batch(batch, t, store, write_counts, batch_id=0)
    # The same batch delivered again after a failure (its trend rows are
    # already written) must neither mine twice nor drop its counts.
    mine_micro_batch(batch, t, store, write_counts, batch_id=0)
    mined = read_trends(spark, f"{store}/trends")
    assert mined.count() == mined.select("item_id").distinct().count()
    got = sorted(tuple(r) for r in read_hourly_counts(spark, counts_path).collect())
    want = sorted(tuple(r) for r in hourly_noun_counts(mined).collect())
    assert got and got == want


def test_batch_of_new_items_is_written_once_when_it_runs_again(spark, sf0001):
    from trendmill.streaming.mining import mine_micro_batch
    t = Tables(spark, sf0001)
    store = tempfile.mkdtemp(prefix="replay-")
    new = t.feed_items.join(t.prior_trends.select(F.col("item_id").alias("id")), "id", "left_anti").dropDuplicates(["id"])
    for _ in range(2):
        mine_micro_batch(new, t, store, batch_id=3, only_new=True)
    mined = read_trends(spark, f"{store}/trends")
    rejects = spark.read.parquet(f"{store}/rejects")
    assert mined.count() == mined.select("item_id").distinct().count() > 0
    assert rejects.count() == rejects.select("item_id").distinct().count()


def test_compaction_keeps_rows_and_bounds_files(spark, sf0001):
    trends = spark.read.parquet(f"{sf0001}/prior_trends.parquet")
    path = tempfile.mkdtemp(prefix="compact-")
    for part in range(3):
        write_trends(trends.where(F.pmod(F.xxhash64("item_id"), F.lit(3)) == part), f"{path}/scattered")

    def rows(df):
        return sorted(tuple(r) for r in df.select(*TRENDS_COLUMNS).collect())

    def files(df):
        return df.select("pub_date", F.input_file_name().alias("file")).distinct().groupBy(F.to_date("pub_date")).agg(F.countDistinct("file").alias("n"))

    packed = compact_trends(spark, f"{path}/scattered", f"{path}/packed")
    again = compact_trends(spark, f"{path}/packed", f"{path}/again", file_bytes=20_000)
    assert rows(packed) == rows(again) == rows(trends) == rows(read_trends(spark, f"{path}/scattered"))
    assert files(packed).agg(F.max("n")).first()[0] == 1 < files(read_trends(spark, f"{path}/scattered")).agg(F.max("n")).first()[0]
    empty = compact_trends(spark, f"{path}/none", f"{path}/still-none")
    assert empty.count() == 0 and not os.path.exists(f"{path}/still-none")


def test_mined_ids_keep_their_items_out_of_later_micro_batches(spark, tmp_path):
    from trendmill.streaming.mining import first_deliveries

    def add(table: str, name: str, ids: list[str]) -> None:
        spark.createDataFrame([(i,) for i in ids], "id string").write.parquet(f"{tmp_path}/{table}/{name}")

    def run() -> list[str]:
        def read(table):
            return spark.readStream.schema("id string").parquet(f"{tmp_path}/{table}/*")
        rows, seen = first_deliveries(read("items"), read("mined")), []

        def collect(batch, _batch_id):
            seen.extend(r.id for r in batch.collect())

        (rows.writeStream.foreachBatch(collect).option("checkpointLocation", f"{tmp_path}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
        return sorted(seen)

    add("items", "one", ["a", "b", "b"])
    add("mined", "one", ["m", "n"])
    assert run() == ["a", "b"]
    add("items", "two", ["a", "c", "m"])
    assert run() == ["c"]
