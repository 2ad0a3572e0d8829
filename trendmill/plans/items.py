"""Jobs over feed items: reading, de-duplication, attribution and inventories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import SUPPORTED_LANGUAGES
from trendmill.functions.language import is_supported, language_defaulted
from trendmill.functions.language import normalize_language as normalize_language_col
from trendmill.functions.language import resolved_language
from trendmill.functions.markup import strip_html
from trendmill.functions.text import collapse_whitespace
from trendmill.operators import items as ops
from trendmill.operators.domains import root_domains as root_domain_op
from trendmill.operators.feeds import compact_labels
from trendmill.operators.sizing import small_lookup
from trendmill.operators.tasks import merge_categories_col
from trendmill.plans.common import known_items
from trendmill.plans.sql_text import DISTINCT_ITEMS, norm_language
from trendmill.session import new_work_path
from trendmill.sources import Tables


def read_feed_items(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Distinct items of existing feeds with compact categories and normalized tags.

    Items naming no feed are set aside: their ids, feed ids and publication
    dates are written to ``quarantine`` (default: a new folder under the
    checkpoint folder) for follow-up.
    """
    t = Tables(spark, root)
    target = quarantine or f"{new_work_path(spark, 'quarantine')}/feed_items"
    items = ops.dedupe_items(t.feed_items)
    (ops.orphan_items(items.select("id", "feed_id", "pub_date"), t.feeds)
     .write.mode("append").parquet(target))
    return ops.conform_items(ops.attributed_items(items, t.feeds))


def dedupe_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per item id with its stored columns and how many copies arrived."""
    return ops.count_copies(Tables(spark, root).feed_items)


def orphan_items(spark: SparkSession, root: str) -> DataFrame:
    """Items whose feed does not exist: item_id, feed_id, pub_date."""
    t = Tables(spark, root)
    items = ops.dedupe_items(t.feed_items.select("id", "feed_id", "pub_date"))
    return ops.orphan_items(items, t.feeds).select(F.col("id").alias("item_id"), "feed_id",
                                                   "pub_date")


def orphan_trends(spark: SparkSession, root: str) -> DataFrame:
    """Trend rows whose item no longer exists."""
    t = Tables(spark, root)
    ids = t.feed_items.select(F.col("id").alias("item_id"))
    return (t.prior_trends.select("item_id", "feed_id", "pub_date")
            .join(ids, "item_id", "left_anti"))


def daily_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct items per feed and UTC publication day, late items included."""
    t = Tables(spark, root)
    items = ops.dedupe_items(t.feed_items.select("id", "feed_id", "pub_date"))
    return (items.groupBy("feed_id", F.to_date("pub_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_items")))


def normalize_language(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw language tag of items and feeds with its normalized form."""
    t = Tables(spark, root)
    raw = (t.feed_items.select(F.col("language").alias("raw"))
           .unionByName(t.feeds.select(F.col("language").alias("raw"))).distinct())
    return raw.select("raw", normalize_language_col(F.col("raw")).alias("normalized"))


def _items_with_feed(t: Tables, feed_cols: list[str]) -> DataFrame:
    feeds = t.feeds.select(F.col("id").alias("feed_id"),
                                              *[F.col(c).alias(f"feed_{c}") for c in feed_cols])
    return known_items(t).join(feeds, "feed_id", "inner")


def resolve_language(spark: SparkSession, root: str) -> DataFrame:
    """The language each item is mined in and whether English was the fallback."""
    j = _items_with_feed(Tables(spark, root), ["language"])
    return j.select(F.col("id").alias("item_id"), "feed_id",
                    resolved_language(F.col("language"), F.col("feed_language")).alias("language"),
                    language_defaulted(F.col("language"), F.col("feed_language")).alias("defaulted"))


def merge_categories(spark: SparkSession, root: str) -> DataFrame:
    """Sorted, case-sensitive union of feed and item labels per item."""
    j = _items_with_feed(Tables(spark, root), ["categories"])
    return j.select(F.col("id").alias("item_id"),
                    merge_categories_col(F.col("feed_categories"), F.col("categories"))
                    .alias("categories"))


def root_domains(spark: SparkSession, root: str) -> DataFrame:
    """Per feed the publisher domain and whether its address could be read."""
    t = Tables(spark, root)
    return root_domain_op(t.feeds, t.suffix_rules)


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Items per resolved language, English fallbacks, feeds, and annotator support."""
    j = _items_with_feed(Tables(spark, root), ["language"])
    lang = resolved_language(F.col("language"), F.col("feed_language"))
    return (j.select(lang.alias("language"), "feed_id",
                     language_defaulted(F.col("language"), F.col("feed_language")).alias("d"))
            .groupBy("language")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.count(F.when(F.col("d"), 1)).alias("n_defaulted"),
                 F.countDistinct("feed_id").alias("n_feeds"))
            .withColumn("supported", is_supported(F.col("language"), SUPPORTED_LANGUAGES)))


def feed_language_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Per feed with items: how often items declare another language than the feed."""
    t = Tables(spark, root)
    items = ops.dedupe_items(t.feed_items.select("id", "feed_id", "language"))
    feeds = t.feeds.select(F.col("id").alias("feed_id"),
                                              normalize_language_col(F.col("language"))
                                              .alias("feed_language"))
    j = items.join(feeds, "feed_id", "inner").withColumn(
        "item_language", normalize_language_col(F.col("language")))
    tagged = F.col("item_language").isNotNull()
    disagree = tagged & F.col("feed_language").isNotNull() & (F.col("item_language") != F.col("feed_language"))
    agg = j.groupBy("feed_id", "feed_language").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count(F.when(tagged, 1)).alias("n_tagged"),
        F.count(F.when(disagree, 1)).alias("n_disagree"))
    return agg.withColumn("disagree_share", F.when(F.col("n_tagged") > 0,
                                                   F.col("n_disagree") / F.col("n_tagged")))


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned category labels of items and their feeds, with item, feed and raw-form counts.

    Labels are cleaned once per distinct raw string, then joined back.
    """
    t = Tables(spark, root)
    j = _items_with_feed(t, ["categories"])
    pairs = (j.select("id", "feed_id",
                      F.explode(F.concat(compact_labels(F.col("categories")),
                                         compact_labels(F.col("feed_categories")))).alias("raw"))
             .distinct())
    raw = pairs.select("raw").distinct()
    cleaned = (raw.withColumn("label", F.lower(collapse_whitespace(strip_html(F.col("raw")))))
               .filter(F.col("label").isNotNull() & (F.col("label") != "")))
    labelled = pairs.join(small_lookup(cleaned), "raw", "inner")
    return labelled.groupBy("label").agg(F.countDistinct("id").alias("n_items"),
                                         F.countDistinct("feed_id").alias("n_feeds"),
                                         F.countDistinct("raw").alias("n_raw_forms"))


ORPHAN_ITEMS_SQL = f"""
SELECT id AS item_id, feed_id, pub_date FROM ({DISTINCT_ITEMS})
WHERE feed_id NOT IN (SELECT id FROM feeds)
"""

ORPHAN_TRENDS_SQL = """
SELECT item_id, feed_id, pub_date FROM prior_trends
WHERE item_id NOT IN (SELECT id FROM feed_items)
"""

DEDUPE_ITEMS_SQL = """
SELECT id, any_value(feed_id) AS feed_id, any_value(categories) AS categories,
       any_value(language) AS language, any_value(pub_date) AS pub_date,
       any_value(content) AS content, count(*) AS copies
FROM feed_items GROUP BY id
"""

DAILY_ITEM_COUNTS_SQL = """
SELECT feed_id, CAST(pub_date AS DATE) AS day, count(DISTINCT id) AS n_items
FROM feed_items GROUP BY ALL
"""

NORMALIZE_LANGUAGE_SQL = f"""
SELECT raw, {norm_language('raw')} AS normalized FROM (
  SELECT language AS raw FROM feed_items UNION SELECT language AS raw FROM feeds)
"""

_KNOWN = f"""
SELECT i.id, i.feed_id, i.language AS item_language, f.language AS feed_language,
       i.categories AS item_categories, f.categories AS feed_categories
FROM ({DISTINCT_ITEMS}) i JOIN feeds f ON f.id = i.feed_id
"""

RESOLVE_LANGUAGE_SQL = f"""
SELECT id AS item_id, feed_id,
  coalesce({norm_language('item_language')}, {norm_language('feed_language')}, 'en') AS language,
  ({norm_language('item_language')} IS NULL AND {norm_language('feed_language')} IS NULL) AS defaulted
FROM ({_KNOWN})
"""

MERGE_CATEGORIES_SQL = f"""
SELECT id AS item_id,
  list_sort(list_distinct(list_concat(coalesce(feed_categories, []), coalesce(item_categories, []))))
    AS categories
FROM ({_KNOWN})
"""

LANGUAGE_MIX_SQL = f"""
SELECT language, count(*) AS n_items, count(*) FILTER (WHERE defaulted) AS n_defaulted,
  count(DISTINCT feed_id) AS n_feeds,
  language IN ('en', 'de', 'es', 'fr', 'it', 'pt', 'nl', 'pl', 'ru') AS supported
FROM ({RESOLVE_LANGUAGE_SQL}) GROUP BY language
"""

FEED_LANGUAGE_CONSISTENCY_SQL = f"""
SELECT feed_id, fl AS feed_language, count(*) AS n_items,
  count(il) AS n_tagged,
  count(*) FILTER (WHERE il IS NOT NULL AND fl IS NOT NULL AND il <> fl) AS n_disagree,
  CASE WHEN count(il) > 0 THEN
    (count(*) FILTER (WHERE il IS NOT NULL AND fl IS NOT NULL AND il <> fl)) / count(il) END
    AS disagree_share
FROM (SELECT feed_id, {norm_language('item_language')} AS il, {norm_language('feed_language')} AS fl
      FROM ({_KNOWN}))
GROUP BY feed_id, fl
"""


# Public-suffix reading of feed addresses: host as urllib.parse finds it, then
# the longest matching rule, an exception rule winning, the last label by default.
ROOT_DOMAINS_SQL = r"""
WITH rules AS (
  SELECT DISTINCT
    CASE WHEN r LIKE '!%' THEN 'exception' WHEN r LIKE '*.%' THEN 'wildcard' ELSE 'plain' END
      AS kind,
    regexp_replace(r, '^!', '') AS text
  FROM (SELECT lower(trim(rule)) AS r FROM suffix_rules) WHERE r <> ''),
loc AS (
  SELECT id AS feed_id, url, root_domain,
    regexp_extract(CASE WHEN position('://' IN url) > 0 THEN url ELSE '//' || url END,
                   '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS netloc
  FROM feeds),
hosts AS (
  SELECT *,
    coalesce(regexp_matches(netloc, '\[[^\]]*$'), false) AS invalid,
    CASE WHEN url IS NULL THEN NULL
         WHEN position('[' IN regexp_extract(netloc, '([^@]*)$', 1)) > 0
           THEN lower(regexp_extract(regexp_extract(netloc, '([^@]*)$', 1), '\[([^\]]*)\]', 1))
         ELSE lower(regexp_extract(regexp_extract(netloc, '([^@]*)$', 1), '^([^:]*)', 1)) END
      AS host
  FROM loc),
flagged AS (
  SELECT *,
    regexp_matches(host, '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$')
      OR regexp_matches(host, '^[0-9a-f]*:[0-9a-f:.]*(%.*)?$') AS is_ip,
    root_domain IS NOT NULL AND root_domain <> '' AS pinned
  FROM hosts),
labelled AS (
  SELECT DISTINCT host, string_split(host, '.') AS l FROM flagged
  WHERE NOT pinned AND url IS NOT NULL AND NOT invalid AND host <> '' AND host <> 'localhost'
    AND NOT is_ip),
cand AS (
  SELECT host, n, array_to_string(l[len(l) - n + 1:], '.') AS suffix,
    CASE WHEN n >= 2 THEN '*.' || array_to_string(l[len(l) - n + 2:], '.') END AS wild
  FROM labelled, generate_series(1, len(l)) AS g(n)),
matched AS (
  SELECT host, max(CASE WHEN kind = 'exception' THEN n - 1 END) AS exc_len,
    max(CASE WHEN kind <> 'exception' THEN n END) AS rule_len
  FROM (SELECT c.host, c.n, r.kind FROM cand c JOIN rules r
          ON r.kind <> 'wildcard' AND c.suffix = r.text
        UNION ALL
        SELECT c.host, c.n, r.kind FROM cand c JOIN rules r
          ON r.kind = 'wildcard' AND c.wild = r.text)
  GROUP BY host),
domains AS (
  SELECT host, CASE WHEN len(l) > ps THEN array_to_string(l[len(l) - ps:], '.') ELSE host END
    AS domain
  FROM (SELECT lb.host, lb.l, coalesce(m.exc_len, m.rule_len, 1) AS ps
        FROM labelled lb LEFT JOIN matched m USING (host)))
SELECT f.feed_id,
  CASE WHEN f.pinned THEN f.root_domain
       WHEN f.url IS NULL OR f.invalid THEN NULL
       WHEN f.host = '' THEN ''
       WHEN f.host = 'localhost' OR f.is_ip THEN f.host
       ELSE d.domain END AS root_domain,
  f.pinned OR (f.url IS NOT NULL AND NOT f.invalid) AS valid
FROM flagged f LEFT JOIN domains d USING (host)
"""


READ_FEED_ITEMS_SQL = f"""
SELECT i.id, i.feed_id, coalesce(list_filter(i.categories, lambda x: x IS NOT NULL), []::VARCHAR[])
    AS categories,
  {norm_language('i.language')} AS language, i.pub_date, i.content
FROM ({DISTINCT_ITEMS}) i
WHERE i.feed_id IN (SELECT id FROM feeds)
"""
