"""Report jobs over the trend table of a folder (``prior_trends.parquet``)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.operators import analytics as ops
from trendmill.plans.sql_text import NOUN_ROWS, WINDOW_END as WINDOW_END_SQL
from trendmill.plans.sql_text import WINDOW_START as WINDOW_START_SQL
from trendmill.sources import Tables

WINDOW_START = date(2026, 3, 2)
WINDOW_END = date(2026, 6, 29)


def _trends(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).prior_trends


def top_terms(spark: SparkSession, root: str, kind: str = "noun", start=WINDOW_START,
              end=WINDOW_END, k: int = 10) -> DataFrame:
    """Current talking points per language."""
    return ops.top_terms(_trends(spark, root), kind, start, end, k)


def term_timeline(spark: SparkSession, root: str, kind: str = "noun") -> DataFrame:
    """Weekly item counts and shares per term."""
    return ops.term_timeline(_trends(spark, root), kind)


def rising_terms(spark: SparkSession, root: str, kind: str = "noun", min_items: int = 3,
                 k: int = 10) -> DataFrame:
    """Terms that grew most over the previous week."""
    return ops.rising_terms(_trends(spark, root), kind, min_items, k)


def compare_coverage(spark: SparkSession, root: str, kind: str = "noun") -> DataFrame:
    """Per term and publisher: share of its items and lift over the language."""
    return ops.compare_coverage(_trends(spark, root), kind, "root_domain")


def country_coverage(spark: SparkSession, root: str, kind: str = "noun") -> DataFrame:
    """Per term and country: share of the country's items and lift over the language.

    A publisher's country is its two-letter top-level domain; publishers without one
    form a group named ''.
    """
    country = F.regexp_extract(F.lower(F.coalesce("root_domain", F.lit(""))), r"(?:^|\.)([a-z]{2})$", 1)
    return ops.compare_coverage(_trends(spark, root).withColumn("country", country), kind, "country")


def blind_spots(spark: SparkSession, root: str, kind: str = "noun", my_domains=None,
                min_sources: int = 3) -> DataFrame:
    """Terms many other publishers cover and the reader's domains do not."""
    return ops.blind_spots(_trends(spark, root), kind, my_domains, min_sources)


def publisher_blind_spots(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """What every publisher misses: the most covered terms of its languages that it lacks."""
    return ops.publisher_blind_spots(_trends(spark, root), "noun", k)


def sources_to_add(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The few publishers that would close most of the reader's blind spots, per language."""
    return ops.sources_to_add(_trends(spark, root), "noun", k=k)


def weekly_talking_points(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The top noun terms of each language and week."""
    return ops.weekly_talking_points(_trends(spark, root), "noun", k)


def top_terms_by_domain(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The top noun terms of each publisher and language."""
    return ops.top_terms_by_domain(_trends(spark, root), "noun", k)


def term_cooccurrence(spark: SparkSession, root: str, min_items: int = 5) -> DataFrame:
    """Noun pairs mentioned together in at least ``min_items`` items."""
    return ops.term_cooccurrence(_trends(spark, root), "noun", min_items)


def noun_adjective_pairs(spark: SparkSession, root: str, min_items: int = 3,
                         k: int = 5) -> DataFrame:
    """For each noun, the adjectives most used in the same items."""
    return ops.cross_kind_pairs(_trends(spark, root), "noun", "adjective", "noun", "adjective",
                                min_items, k)


def noun_verb_pairs(spark: SparkSession, root: str, min_items: int = 3,
                    k: int = 5) -> DataFrame:
    """For each noun, the verbs most used in the same items."""
    return ops.cross_kind_pairs(_trends(spark, root), "noun", "verb", "noun", "verb",
                                min_items, k)


def category_term_profile(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each category phrase, its most frequent nouns."""
    return ops.category_term_profile(_trends(spark, root), k)


def domain_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher: feeds, items, languages, vocabulary and date range."""
    return ops.domain_coverage(_trends(spark, root))


def distinctive_terms_by_domain(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Terms that set a publisher apart, by tf-idf."""
    return ops.distinctive_terms_by_domain(_trends(spark, root), "noun", k)


def first_reporters(spark: SparkSession, root: str, min_items: int = 3) -> DataFrame:
    """Who covered each widely reported term first."""
    return ops.first_reporters(_trends(spark, root), "noun", min_items)


def emerging_terms(spark: SparkSession, root: str, min_items: int = 3) -> DataFrame:
    """Terms new in a week that already reach several items."""
    return ops.emerging_terms(_trends(spark, root), "noun", WINDOW_START, WINDOW_END, min_items)


def term_burst_scores(spark: SparkSession, root: str, min_items: int = 3) -> DataFrame:
    """Daily burst scores against each term's previous four weeks."""
    return ops.term_burst_scores(_trends(spark, root), "noun", WINDOW_START, WINDOW_END,
                                 date(2026, 3, 30), min_items)


def source_similarity(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each publisher, the publishers with the most similar noun coverage."""
    return ops.source_similarity(_trends(spark, root), "noun", k)


_WEEK = "CAST(date_trunc('week', pub_date) AS DATE)"

TOP_TERMS_SQL = f"""
SELECT * FROM (
  SELECT language, CAST(row_number() OVER (PARTITION BY language ORDER BY n_items DESC, stem) AS INTEGER) AS rank,
         stem, n_items, n_sources
  FROM (SELECT language, stem, count(*) AS n_items,
               count(DISTINCT CASE WHEN root_domain <> '' THEN root_domain END) AS n_sources
        FROM ({NOUN_ROWS}) WHERE pub_date >= {WINDOW_START_SQL} AND pub_date < {WINDOW_END_SQL}
        GROUP BY language, stem))
WHERE rank <= 10
"""

TERM_TIMELINE_SQL = f"""
WITH t AS (SELECT language, stem, {_WEEK} AS bucket, count(*) AS n_items
           FROM ({NOUN_ROWS}) GROUP BY ALL),
tot AS (SELECT language, {_WEEK} AS bucket, count(*) AS total FROM prior_trends GROUP BY ALL)
SELECT t.language, t.stem, t.bucket, t.n_items, t.n_items / tot.total AS share
FROM t JOIN tot USING (language, bucket)
"""

_WEEKLY = f"SELECT language, stem, {_WEEK} AS bucket, count(*) AS n_items FROM ({NOUN_ROWS}) GROUP BY ALL"

RISING_TERMS_SQL = f"""
WITH w AS ({_WEEKLY}),
first AS (SELECT language, min({_WEEK}) AS fb FROM prior_trends GROUP BY language),
s AS (SELECT w.language, w.bucket, w.stem, w.n_items, coalesce(p.n_items, 0) AS prev_items,
             (w.n_items + 1) / (coalesce(p.n_items, 0) + 1) AS growth
      FROM w LEFT JOIN w p ON p.language = w.language AND p.stem = w.stem
                          AND p.bucket = w.bucket - INTERVAL 7 DAY
      JOIN first f ON f.language = w.language
      WHERE w.bucket > f.fb AND w.n_items >= 3 AND w.n_items > coalesce(p.n_items, 0))
SELECT * FROM (
  SELECT language, bucket,
    CAST(row_number() OVER (PARTITION BY language, bucket ORDER BY growth DESC, n_items DESC, stem) AS INTEGER) AS rank,
    stem, n_items, prev_items, growth FROM s)
WHERE rank <= 10
"""

COMPARE_COVERAGE_SQL = f"""
WITH r AS ({NOUN_ROWS}),
per AS (SELECT language, root_domain, stem, count(*) AS n_items FROM r GROUP BY ALL),
g AS (SELECT language, root_domain, count(*) AS g_items FROM prior_trends GROUP BY ALL),
l AS (SELECT language, count(*) AS l_items FROM prior_trends GROUP BY ALL),
t AS (SELECT language, stem, count(*) AS t_items FROM r GROUP BY ALL)
SELECT per.language, per.root_domain, per.stem, per.n_items,
       per.n_items / g.g_items AS share,
       (per.n_items / g.g_items) / (t.t_items / l.l_items) AS lift
FROM per JOIN g USING (language, root_domain) JOIN t USING (language, stem) JOIN l USING (language)
"""

COUNTRY_COVERAGE_SQL = f"""
WITH p AS (SELECT *, regexp_extract(lower(root_domain), '(^|\\.)([a-z][a-z])$', 2) AS country FROM prior_trends),
r AS (SELECT language, stem, item_id, country FROM ({NOUN_ROWS}) JOIN p USING (item_id, language)),
per AS (SELECT language, country, stem, count(*) AS n_items FROM r GROUP BY ALL),
g AS (SELECT language, country, count(*) AS g_items FROM p GROUP BY ALL),
l AS (SELECT language, count(*) AS l_items FROM p GROUP BY ALL),
t AS (SELECT language, stem, count(*) AS t_items FROM r GROUP BY ALL)
SELECT per.language, per.country, per.stem, per.n_items, per.n_items / g.g_items AS share,
       (per.n_items / g.g_items) / (t.t_items / l.l_items) AS lift
FROM per JOIN g USING (language, country) JOIN t USING (language, stem) JOIN l USING (language)
"""

BLIND_SPOTS_SQL = f"""
WITH mine AS (SELECT d FROM (SELECT lower(root_domain) AS d, count(*) AS n FROM prior_trends
                             WHERE root_domain <> '' GROUP BY 1 ORDER BY n DESC, d LIMIT 3)),
r AS (SELECT language, stem, item_id, lower(root_domain) AS d FROM ({NOUN_ROWS}))
SELECT language, stem,
  count(DISTINCT CASE WHEN d NOT IN (SELECT d FROM mine) AND d <> '' THEN d END) AS n_sources,
  count(*) FILTER (WHERE d NOT IN (SELECT d FROM mine) AND d <> '') AS n_items
FROM r GROUP BY language, stem
HAVING n_sources >= 3 AND count(*) FILTER (WHERE d IN (SELECT d FROM mine)) = 0
"""

# Each pick is the best of what the picks before it left.
_PICKS = ",".join(f"""
p{n} AS (SELECT language, root_domain, count(*) AS n_new FROM left{n - 1} GROUP BY language, root_domain
         QUALIFY row_number() OVER (PARTITION BY language ORDER BY n_new DESC, root_domain) = 1),
left{n} AS (SELECT * FROM left{n - 1} ANTI JOIN (SELECT language, stem FROM left{n - 1} SEMI JOIN p{n} USING (language, root_domain))
            USING (language, stem))""" for n in range(1, 6))

SOURCES_TO_ADD_SQL = f"""
WITH missing AS (SELECT language, stem FROM ({BLIND_SPOTS_SQL})),
left0 AS (SELECT DISTINCT language, stem, lower(root_domain) AS root_domain FROM ({NOUN_ROWS}) SEMI JOIN missing USING (language, stem)
          WHERE root_domain <> ''),{_PICKS}
{" UNION ALL ".join(f"""
SELECT language, {n} AS rank, root_domain, n_new,
  (SELECT count(DISTINCT stem) FROM left{n} l WHERE l.language = p{n}.language) AS n_left FROM p{n}""" for n in range(1, 6))}
"""

PUBLISHER_BLIND_SPOTS_SQL = f"""
WITH r AS (SELECT DISTINCT lower(root_domain) AS root_domain, language, stem FROM ({NOUN_ROWS}) WHERE root_domain <> ''),
terms AS (SELECT language, stem, count(*) AS n_sources FROM r GROUP BY ALL HAVING n_sources >= 3),
readers AS (SELECT DISTINCT lower(root_domain) AS root_domain, language FROM prior_trends WHERE root_domain <> '')
SELECT root_domain, language,
  CAST(row_number() OVER (PARTITION BY root_domain, language ORDER BY n_sources DESC, stem) AS INTEGER) AS rank,
  stem, n_sources
FROM readers JOIN terms USING (language) ANTI JOIN r USING (root_domain, language, stem)
QUALIFY rank <= 10
"""

WEEKLY_TALKING_POINTS_SQL = f"""
SELECT * FROM (
  SELECT language, bucket,
    CAST(row_number() OVER (PARTITION BY language, bucket ORDER BY n_items DESC, stem) AS INTEGER) AS rank,
    stem, n_items FROM ({_WEEKLY}))
WHERE rank <= 5
"""

TOP_TERMS_BY_DOMAIN_SQL = f"""
SELECT * FROM (
  SELECT root_domain, language,
    CAST(row_number() OVER (PARTITION BY root_domain, language ORDER BY n_items DESC, stem) AS INTEGER) AS rank,
    stem, n_items
  FROM (SELECT root_domain, language, stem, count(*) AS n_items FROM ({NOUN_ROWS})
        WHERE root_domain <> '' GROUP BY ALL))
WHERE rank <= 5
"""

TERM_COOCCURRENCE_SQL = f"""
WITH r AS ({NOUN_ROWS}),
n AS (SELECT language, stem, count(*) AS n FROM r GROUP BY ALL),
p AS (SELECT a.language, a.stem AS stem_a, b.stem AS stem_b, count(*) AS n_ab
      FROM r a JOIN r b ON a.item_id = b.item_id AND a.stem < b.stem
      GROUP BY ALL HAVING count(*) >= 5)
SELECT p.language, stem_a, stem_b, n_ab, n_ab / (na.n + nb.n - n_ab) AS jaccard
FROM p JOIN n na ON na.language = p.language AND na.stem = p.stem_a
       JOIN n nb ON nb.language = p.language AND nb.stem = p.stem_b
"""


def _pairs_sql(right: str, name: str) -> str:
    return f"""
WITH a AS (SELECT item_id, language, unnest(list_distinct(noun_stems)) AS noun FROM prior_trends),
b AS (SELECT item_id, unnest(list_distinct({right})) AS {name} FROM prior_trends),
c AS (SELECT language, noun, {name}, count(*) AS n_items FROM a JOIN b USING (item_id)
      GROUP BY ALL HAVING count(*) >= 3)
SELECT * FROM (
  SELECT language, noun,
    CAST(row_number() OVER (PARTITION BY language, noun ORDER BY n_items DESC, {name}) AS INTEGER) AS rank,
    {name}, n_items FROM c)
WHERE rank <= 5
"""


NOUN_ADJECTIVE_PAIRS_SQL = _pairs_sql("adjective_stems", "adjective")
NOUN_VERB_PAIRS_SQL = _pairs_sql("verb_stems", "verb")

CATEGORY_TERM_PROFILE_SQL = """
WITH a AS (SELECT item_id, language, unnest(list_distinct(category_stems)) AS category FROM prior_trends),
b AS (SELECT item_id, unnest(list_distinct(noun_stems)) AS noun FROM prior_trends),
c AS (SELECT language, category, noun, count(*) AS n_items FROM a JOIN b USING (item_id) GROUP BY ALL)
SELECT * FROM (
  SELECT language, category,
    CAST(row_number() OVER (PARTITION BY language, category ORDER BY n_items DESC, noun) AS INTEGER) AS rank,
    noun, n_items FROM c)
WHERE rank <= 5
"""

DOMAIN_COVERAGE_SQL = f"""
WITH b AS (SELECT root_domain, count(DISTINCT feed_id) AS n_feeds, count(*) AS n_items,
                  count(DISTINCT language) AS n_languages,
                  min(pub_date) AS first_pub_date, max(pub_date) AS last_pub_date
           FROM prior_trends GROUP BY root_domain),
n AS (SELECT root_domain, count(DISTINCT (language, stem)) AS n_nouns FROM ({NOUN_ROWS}) GROUP BY ALL)
SELECT b.root_domain, n_feeds, n_items, n_languages, coalesce(n.n_nouns, 0) AS n_nouns,
       first_pub_date, last_pub_date
FROM b LEFT JOIN n USING (root_domain)
"""

DISTINCTIVE_TERMS_BY_DOMAIN_SQL = f"""
WITH t AS (SELECT * FROM prior_trends WHERE root_domain <> ''),
items AS (SELECT language, root_domain, count(*) AS items FROM t GROUP BY ALL),
dd AS (SELECT language, count(DISTINCT root_domain) AS d FROM t GROUP BY ALL),
per AS (SELECT language, root_domain, stem, count(*) AS n FROM ({NOUN_ROWS}) WHERE root_domain <> ''
        GROUP BY ALL),
df AS (SELECT language, stem, count(*) AS df FROM per GROUP BY ALL),
s AS (SELECT per.root_domain, per.language, per.stem,
             (per.n / items.items) * ln(dd.d / df.df) AS score
      FROM per JOIN items USING (language, root_domain) JOIN df USING (language, stem)
               JOIN dd USING (language))
SELECT * FROM (
  SELECT root_domain, language,
    CAST(row_number() OVER (PARTITION BY root_domain, language ORDER BY round(score, 12) DESC, stem) AS INTEGER) AS rank,
    stem, score FROM s)
WHERE rank <= 5
"""

FIRST_REPORTERS_SQL = f"""
WITH r AS ({NOUN_ROWS}),
a AS (SELECT language, stem, min(pub_date) AS first_pub_date, count(DISTINCT root_domain) AS n_domains,
             count(*) AS n_items FROM r GROUP BY ALL HAVING count(*) >= 3)
SELECT a.language, a.stem, a.first_pub_date,
  (SELECT min(r.root_domain) FROM r WHERE r.language = a.language AND r.stem = a.stem
     AND r.pub_date = a.first_pub_date) AS first_domain,
  a.n_domains, a.n_items
FROM a
"""

EMERGING_TERMS_SQL = f"""
WITH w AS (SELECT language, stem, {_WEEK} AS bucket, count(*) AS n_items FROM ({NOUN_ROWS})
           WHERE pub_date >= {WINDOW_START_SQL} AND pub_date < {WINDOW_END_SQL} GROUP BY ALL),
f AS (SELECT language, stem, min(bucket) AS first_week FROM w GROUP BY ALL)
SELECT f.language, f.stem, f.first_week, w.n_items AS n_first
FROM f JOIN w ON w.language = f.language AND w.stem = f.stem AND w.bucket = f.first_week
WHERE f.first_week > DATE '2026-03-02' AND w.n_items >= 3
"""

TERM_BURST_SCORES_SQL = f"""
WITH c AS (SELECT language, stem, CAST(pub_date AS DATE) AS day, count(*) AS n FROM ({NOUN_ROWS})
           WHERE pub_date >= {WINDOW_START_SQL} AND pub_date < {WINDOW_END_SQL} GROUP BY ALL),
h AS (SELECT x.language, x.stem, x.day, x.n,
             coalesce(sum(y.n), 0) AS s, coalesce(sum(y.n * y.n), 0) AS sq
      FROM c x LEFT JOIN c y ON y.language = x.language AND y.stem = x.stem
                             AND y.day >= x.day - 28 AND y.day < x.day
      WHERE x.day >= DATE '2026-03-30' AND x.n >= 3
      GROUP BY ALL)
SELECT language, stem, day, n AS n_items, s / 28.0 AS mean_prev,
  CASE WHEN (sq * 28 - s * s) > 0 THEN (n - s / 28.0) / sqrt((sq * 28 - s * s) / 784.0) END AS z
FROM h
"""

SOURCE_SIMILARITY_SQL = f"""
WITH t AS (SELECT DISTINCT root_domain, language, stem FROM ({NOUN_ROWS}) WHERE root_domain <> ''),
sz AS (SELECT root_domain, count(*) AS size FROM t GROUP BY ALL),
sh AS (SELECT a.root_domain, b.root_domain AS other_domain, count(*) AS n_shared
       FROM t a JOIN t b ON a.language = b.language AND a.stem = b.stem AND a.root_domain <> b.root_domain
       GROUP BY ALL),
s AS (SELECT sh.root_domain, sh.other_domain, n_shared,
             n_shared / (x.size + y.size - n_shared) AS jaccard
      FROM sh JOIN sz x ON x.root_domain = sh.root_domain JOIN sz y ON y.root_domain = sh.other_domain)
SELECT * FROM (
  SELECT root_domain,
    CAST(row_number() OVER (PARTITION BY root_domain ORDER BY jaccard DESC, other_domain) AS INTEGER) AS rank,
    other_domain, n_shared, jaccard FROM s)
WHERE rank <= 5
"""
