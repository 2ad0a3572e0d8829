"""Building blocks for the DuckDB reference SQL that states what jobs return.

Each job whose result is fully determined keeps its reference SQL as a
constant beside its code; tests run that SQL in DuckDB over the same Parquet
tables (registered as views under their names) and compare the results.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2026-06-29 00:00:00+00'"
WINDOW_START = "TIMESTAMPTZ '2026-03-02 00:00:00+00'"
WINDOW_END = "TIMESTAMPTZ '2026-06-29 00:00:00+00'"

# White space as Python's str.strip() sees it.
_WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def norm_language(x: str) -> str:
    t = f"lower({trim_ws(x)})"
    letters = f"regexp_replace({t}, '[^\\p{{L}}]', '', 'g')"
    return (f"(CASE WHEN length({letters}) >= 2 THEN substr({letters}, 1, 2) "
            f"WHEN length({t}) >= 2 THEN substr({t}, 1, 2) END)")


def active(alias: str) -> str:
    return f"({alias}.enabled AND {alias}.mining AND {alias}.deleted_at IS NULL)"


DUE_IDS = f"""
SELECT s.id, f.url, s.next_mining_at
FROM feed_schedules s JOIN feeds f ON f.id = s.id
WHERE {active('f')} AND s.next_mining_at <= {AS_OF}
  AND (s.mining_locked_until IS NULL OR s.mining_locked_until < {AS_OF})
"""

DISTINCT_ITEMS = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS _r FROM feed_items) WHERE _r = 1"

NOUN_ROWS = """
SELECT item_id, language, root_domain, feed_id, pub_date, unnest(list_distinct(noun_stems)) AS stem
FROM prior_trends
"""
