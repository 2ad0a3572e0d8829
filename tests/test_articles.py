"""Jobs that join trend rows with item text, against plain Python over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timezone

import pytest

from trendmill.plans import analytics, articles, text
from trendmill.plans.common import item_tasks
from trendmill.sources import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def titles(spark, folder):
    found = {r.item_id: (r.title_text or "").strip() for r in text.strip_html(spark, folder).collect()}
    return {item: title for item, title in found.items() if title}


def micros(moment):
    return moment.replace(tzinfo=moment.tzinfo or timezone.utc).timestamp()


def test_headlines_are_the_latest_of_each_publisher(spark, folder):
    known = titles(spark, folder)
    points = {(r.language, r.stem): r["rank"] for r in analytics.top_terms(spark, folder).collect()}
    trends = Tables(spark, folder).prior_trends.where("pub_date >= '2026-03-02' and pub_date < '2026-06-29'").collect()
    latest = {}
    for row in trends:
        for stem in set(row.noun_stems):
            if row.root_domain and row.item_id in known and (row.language, stem) in points:
                key = (row.language, points[row.language, stem], stem, row.root_domain)
                latest[key] = min(latest.get(key, (1,)), (-micros(row.pub_date), row.item_id, row.pub_date, known[row.item_id]))
    found = articles.headlines_by_source(spark, folder)
    assert found.columns == ["language", "rank", "stem", "root_domain", "item_id", "pub_date", "title"]
    assert {tuple(r) for r in found.collect()} == {key + row[1:] for key, row in latest.items()}


def test_reading_list_holds_what_the_readers_sources_miss(spark, folder):
    known = titles(spark, folder)
    trends = Tables(spark, folder).prior_trends.collect()
    busiest = Counter(r.root_domain.lower() for r in trends if r.root_domain)
    mine = sorted(busiest, key=lambda d: (-busiest[d], d))[:3]
    missed = {(r.language, r.stem) for r in analytics.blind_spots(spark, folder, my_domains=mine).collect()}
    candidates = defaultdict(list)
    for row in trends:
        spots = sorted({s for s in row.noun_stems if (row.language, s) in missed})
        if spots and row.root_domain and row.root_domain.lower() not in mine and row.item_id in known:
            candidates[row.language].append((-len(spots), -micros(row.pub_date), row.item_id, row.root_domain, known[row.item_id], spots))
    expected = {(language, n, r[2], r[3], r[4], tuple(r[5])) for language, rows in candidates.items()
                for n, r in enumerate(sorted(rows)[:20], 1)}
    found = articles.articles_outside_bubble(spark, folder).collect()
    assert {(r.language, r["rank"], r.item_id, r.root_domain, r.title, tuple(r.blind_spots)) for r in found} == expected


def test_lexicon_changes_count_items_before_and_after(spark, folder):
    languages = {r.item_id: r.language for r in item_tasks(Tables(spark, folder)).select("item_id", "language").collect()}
    fresh = {r.item_id: {(languages[r.item_id], s) for s in r.noun_stems} for r in text.collect_stems(spark, folder).collect()}
    old, new, both = Counter(), Counter(), Counter()
    for row in Tables(spark, folder).prior_trends.collect():
        if row.item_id in fresh:
            stored = {(row.language, s) for s in row.noun_stems}
            old.update(stored)
            new.update(fresh[row.item_id])
            both.update(stored & fresh[row.item_id])
    found = {tuple(r) for r in articles.annotator_change_report(spark, folder).collect()}
    assert found == {(*term, old[term], new[term], both[term]) for term in old | new}
