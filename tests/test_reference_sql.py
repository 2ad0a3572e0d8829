"""Jobs with a fully determined result, checked against DuckDB reference SQL."""

from __future__ import annotations

import duckdb
import pytest

from tests.conftest import normalized_rows
from trendmill.plans import analytics, feeds, items, mining, text
from trendmill.streaming import jobs as streams

TABLES = ["feeds", "feed_schedules", "feed_items", "prior_trends", "lexicon", "stopwords",
          "suffix_rules", "item_arrivals", "prior_rejects"]

CASES = [
    (feeds, "active_feeds"), (feeds, "due_feeds"), (feeds, "most_overdue_feeds"),
    (feeds, "advance_schedule"), (feeds, "schedule_state_report"), (feeds, "feed_health_report"),
    (items, "orphan_items"), (items, "orphan_trends"), (items, "dedupe_items"),
    (items, "daily_item_counts"), (items, "normalize_language"), (items, "resolve_language"),
    (items, "merge_categories"), (items, "language_mix"), (items, "feed_language_consistency"),
    (analytics, "top_terms"), (analytics, "term_timeline"), (analytics, "rising_terms"),
    (analytics, "compare_coverage"), (analytics, "blind_spots"),
    (analytics, "weekly_talking_points"), (analytics, "top_terms_by_domain"),
    (analytics, "term_cooccurrence"), (analytics, "noun_adjective_pairs"),
    (analytics, "noun_verb_pairs"), (analytics, "category_term_profile"),
    (analytics, "domain_coverage"), (analytics, "distinctive_terms_by_domain"),
    (analytics, "first_reporters"), (analytics, "emerging_terms"),
    (analytics, "term_burst_scores"), (analytics, "source_similarity"),
    (mining, "pending_items"), (feeds, "read_feeds"), (text, "route_language"),
    (items, "root_domains"), (items, "read_feed_items"), (mining, "write_trends_table"),
    (analytics, "country_coverage"), (analytics, "publisher_blind_spots"), (feeds, "feed_latency"), (feeds, "silent_feeds"),
    (analytics, "sources_to_add"), (mining, "rejects_report"),
    (streams, "stream_hourly_feed_counts"), (streams, "stream_top_terms"),
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, module, name):
    folder = f"{data_dir}/{scale}"
    import os
    if scale == "odd" and not os.path.isdir(folder):
        pytest.skip("no odd-row tables next to the scale folders")
    df = getattr(module, name)(spark, folder)
    got = normalized_rows(df.collect())
    con = duck(folder)
    rel = con.execute(getattr(module, name.removesuffix("_table").upper() + "_SQL"))
    cols = [d[0] for d in rel.description]
    want = normalized_rows(rel.fetchall())
    assert df.columns == cols
    assert len(got) == len(want)
    assert got == want
