"""Shared preparation steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendmill.operators.items import attributed_items, dedupe_items
from trendmill.operators.tasks import build_tasks
from trendmill.sources import Tables


def distinct_items(t: Tables) -> DataFrame:
    """One row per item id, raw columns."""
    return dedupe_items(t.feed_items)


def known_items(t: Tables) -> DataFrame:
    """Distinct items whose feed exists."""
    return attributed_items(distinct_items(t), t.feeds)


def item_tasks(t: Tables, items: DataFrame | None = None) -> DataFrame:
    """Tasks for the given raw items (default: every known item)."""
    return build_tasks(known_items(t) if items is None else items, t.feeds, t.suffix_rules)
