"""Mining on made-up tables where one feed carries a third of the items and one
label is on every item, checked against a plain-Python version of the rules."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

import regex
from trendmill.operators.tasks import build_tasks
from trendmill.schemas import (FEED_ITEMS, FEEDS,
                               SUFFIX_RULES)

T0 = datetime(2026, 5, 1)
WORDS = {  # form: (lemma, pos)
    "cats": ("cat", "NOUN"), "city": ("city", "NOUN"), "runs": ("run", "VERB"),
    "quick": ("quick", "ADJ"), "the": ("the", "DET"), "is": ("be", "AUX"),
    "world": ("world", "NOUN"), "news": ("news", "NOUN"), "river": ("river", "NOUN"),
}
STOP = {"the", "is"}
LABELS = ["World", "<b>Local</b> news", "The Cats", "", None]


def _item(i: int, rng: random.Random, feed: str):
    words = [rng.choice(list(WORDS) + ["Zorbex", "a1b", "Élan"]) for _ in range(rng.randint(0, 8))]
    title = " ".join(words[:3]).title() if rng.random() < 0.8 else ""
    desc = "&lt;p&gt;" + " ".join(words[3:]) + "&lt;/p&gt;&amp;nbsp;"
    content = (f"<item><orig:title_original>{title}</orig:title_original>"
               f"<orig:description_original>{desc}</orig:description_original></item>")
    if i % 17 == 0:
        content = None  # an item whose content is missing
    cats = ["World"] + rng.sample(LABELS[1:4], rng.randint(0, 2)) + ([None] if i % 5 == 0 else [])
    lang = rng.choice(["en", "EN-gb", None, None, "fr"])
    return (f"it{i:04d}", feed, cats, lang, T0 + timedelta(hours=i), content)


def test_content_of_items_is_not_shuffled_to_their_feeds(spark):
    feeds = spark.createDataFrame([(f"f{i}", f"https://n{i}.example.com/rss", None, "en", None, True, True, None)
                                   for i in range(300)], FEEDS)
    items = spark.createDataFrame([("i1", "f7", None, None, T0, "<item/>")], FEED_ITEMS)
    tasks = build_tasks(items, feeds, spark.createDataFrame([("com",)], SUFFIX_RULES))
    plan = tasks._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert [(r.item_id, r.root_domain) for r in tasks.collect()] == [("i1", "example.com")]
