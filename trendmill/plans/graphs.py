"""Jobs that relate items or terms to each other: duplicates, stories, central terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmill.operators import graphs as ops
from trendmill.session import checkpoint_dir
from trendmill.sources import Tables


def near_duplicate_items(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Item pairs of one language whose noun sets have Jaccard >= ``threshold``."""
    return ops.near_duplicate_pairs(Tables(spark, root).prior_trends, threshold)


def story_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected stories: items sharing >= 4 nouns within 48 hours, transitively."""
    checkpoint_dir(spark)
    return ops.story_clusters(Tables(spark, root).prior_trends)


def story_summary(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per story: size, time span, feeds, publishers, languages and heaviest nouns."""
    checkpoint_dir(spark)
    trends = Tables(spark, root).prior_trends
    return ops.story_summary(trends, ops.story_clusters(trends), k)


def term_graph_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of noun terms on the co-occurrence graph of each language."""
    checkpoint_dir(spark)
    edges = ops.cooccurrence_edges(Tables(spark, root).prior_trends, 2)
    return ops.page_rank(edges, damping)
