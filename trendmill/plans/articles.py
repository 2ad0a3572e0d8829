"""Jobs that lead from the trend table back to the articles: headlines, reading lists, lexicon changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.functions.text import is_blank, unicode_trim
from trendmill.operators import analytics as ops
from trendmill.operators.ranking import top_k_per_group
from trendmill.plans import text
from trendmill.plans.analytics import WINDOW_END, WINDOW_START
from trendmill.plans.common import item_tasks
from trendmill.sources import Tables


def _titles(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed title of every item that has one."""
    return (text.strip_html(spark, root).filter(~is_blank(F.col("title_text")))
            .select("item_id", unicode_trim(F.col("title_text")).alias("title")))


def headlines_by_source(spark: SparkSession, root: str, start=WINDOW_START, end=WINDOW_END, k: int = 10) -> DataFrame:
    """For each current talking point, the latest headline of every publisher that covers it."""
    trends = Tables(spark, root).prior_trends
    points = ops.top_terms(trends, "noun", start, end, k).select("language", "rank", "stem")
    covering = (ops.term_rows(ops.in_range(trends, start, end).filter(F.col("root_domain") != ""), "noun", ["root_domain", "pub_date"])
                .join(F.broadcast(points), ["language", "stem"]))
    latest = F.min(F.struct((-F.unix_micros("pub_date")).alias("age"), "item_id", "pub_date", "title")).alias("latest")
    return (covering.join(_titles(spark, root), "item_id").groupBy("language", "rank", "stem", "root_domain").agg(latest)
            .select("language", "rank", "stem", "root_domain", "latest.item_id", "latest.pub_date", "latest.title"))


def articles_outside_bubble(spark: SparkSession, root: str, my_domains=None, min_sources: int = 3, k: int = 20) -> DataFrame:
    """Per language, other publishers' articles on the most subjects that the reader's sources miss.

    Without ``my_domains`` the reader is taken to follow the three busiest publishers.
    """
    trends = Tables(spark, root).prior_trends
    mine = [d.lower() for d in (my_domains if my_domains is not None else ops.busiest_domains(trends))]
    missed = ops.blind_spots(trends, "noun", mine, min_sources).select("language", "stem")
    others = trends.filter((F.col("root_domain") != "") & ~F.lower("root_domain").isin(mine))
    articles = (ops.term_rows(others, "noun", ["root_domain", "pub_date"]).join(missed, ["language", "stem"])
                .groupBy("language", "item_id", "root_domain", "pub_date")
                .agg(F.array_sort(F.collect_set("stem")).alias("blind_spots"))
                .join(_titles(spark, root), "item_id"))
    order = [F.size("blind_spots").desc(), F.col("pub_date").desc(), F.col("item_id").asc()]
    return top_k_per_group(articles, ["language"], order, k, shard_cols=["item_id"]).select(
        "language", "rank", "item_id", "root_domain", "pub_date", "title", "blind_spots")


def annotator_change_report(spark: SparkSession, root: str) -> DataFrame:
    """Per noun term, its items in the stored trend table and when mined with the current lexicon.

    Covers the items that have both a stored row and fresh stems. An item whose language
    changed has none of its terms in both.
    """
    t = Tables(spark, root)

    def terms(language: str, stems: str) -> Column:
        return F.transform(F.array_distinct(stems), lambda s: F.struct(F.col(language).alias("language"), s.alias("stem")))

    stored = t.prior_trends.select("item_id", F.col("language").alias("old_language"), F.col("noun_stems").alias("old_stems"))
    fresh = text.collect_stems(spark, root).select("item_id", "noun_stems").join(
        item_tasks(t).select("item_id", F.col("language").alias("new_language")), "item_id")
    both = stored.join(fresh, "item_id").select(terms("old_language", "old_stems").alias("old"), terms("new_language", "noun_stems").alias("new"))
    changes = both.select("old", "new", F.explode(F.array_union("old", "new")).alias("term"))
    in_old, in_new = F.array_contains("old", F.col("term")), F.array_contains("new", F.col("term"))
    return changes.groupBy("term.language", "term.stem").agg(
        F.count_if(in_old).alias("n_stored"), F.count_if(in_new).alias("n_fresh"), F.count_if(in_old & in_new).alias("n_both"))
