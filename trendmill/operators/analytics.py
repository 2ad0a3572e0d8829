"""Reports on the trend table: talking points, timelines, coverage, blind spots.

A term is ``(language, stem)``; lemmas are not translated between languages.
Counts are numbers of items: the trend table is keyed by ``item_id`` and each
stem array is a set per item (category stems are made distinct per row first),
so exploding one array yields each (item, term) once and counting rows counts
distinct items. ``kind`` chooses the array: noun, verb, adjective or category.
Weeks start on Monday (UTC) and are returned as dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.operators.overlap import closest_sets
from trendmill.operators.ranking import top_k_per_group
from trendmill.operators.sizing import small_lookup

KINDS = {"noun": "noun_stems", "verb": "verb_stems", "adjective": "adjective_stems",
         "category": "category_stems"}


def stems_of(kind: str) -> Column:
    """The stem array of a kind, distinct within the row."""
    return F.array_distinct(F.col(KINDS[kind]))


def term_rows(trends: DataFrame, kind: str = "noun", extra: Sequence[str] = ()) -> DataFrame:
    """One row per (item, term): item_id, language, stem and ``extra`` columns."""
    return trends.select("item_id", "language", *extra,
                         F.explode(stems_of(kind)).alias("stem"))


def week_of(ts: Column) -> Column:
    return F.to_date(F.date_trunc("week", ts))


def _ts(value: date | datetime) -> Column:
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


def in_range(trends: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= pub_date < end`` (either bound may be None)."""
    out = trends
    if start is not None:
        out = out.filter(F.col("pub_date") >= _ts(start))
    if end is not None:
        out = out.filter(F.col("pub_date") < _ts(end))
    return out


def _non_empty(col: str) -> Column:
    return F.when(F.col(col) != "", F.col(col))


def top_terms(trends: DataFrame, kind: str = "noun", start=None, end=None,
              k: int = 10) -> DataFrame:
    """Per language the k terms in most items, with distinct non-empty sources."""
    rows = term_rows(in_range(trends, start, end), kind, ["root_domain"])
    counts = rows.groupBy("language", "stem").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct(_non_empty("root_domain")).alias("n_sources"))
    ranked = top_k_per_group(counts, ["language"],
                             [F.col("n_items").desc(), F.col("stem").asc()], k,
                             shard_cols=["stem"])
    return ranked.select("language", "rank", "stem", "n_items", "n_sources")


def _language_totals(trends: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    return trends.groupBy(*by).agg(F.count(F.lit(1)).alias("total"))


def term_timeline(trends: DataFrame, kind: str = "noun") -> DataFrame:
    """Per term and week: items mentioning it and their share of the language's items."""
    bucketed = trends.withColumn("bucket", week_of(F.col("pub_date")))
    counts = (term_rows(bucketed, kind, ["bucket"])
              .groupBy("language", "stem", "bucket").agg(F.count(F.lit(1)).alias("n_items")))
    totals = small_lookup(_language_totals(bucketed, ["language", "bucket"]))
    return (counts.join(totals, ["language", "bucket"])
            .select("language", "stem", "bucket", "n_items",
                    (F.col("n_items") / F.col("total")).alias("share")))


def weekly_counts(trends: DataFrame, kind: str = "noun") -> DataFrame:
    bucketed = trends.withColumn("bucket", week_of(F.col("pub_date")))
    return (term_rows(bucketed, kind, ["bucket"])
            .groupBy("language", "stem", "bucket").agg(F.count(F.lit(1)).alias("n_items")))


def rising_terms(trends: DataFrame, kind: str = "noun", min_items: int = 3,
                 k: int = 10) -> DataFrame:
    """Per language and week, the terms that grew most over the week before.

    ``prev`` is the count in the immediately preceding week (0 after a gap),
    found by joining each count to the one seven days earlier.
    """
    counts = weekly_counts(trends, kind)
    previous = counts.select("language", "stem",
                             F.date_add("bucket", 7).alias("bucket"),
                             F.col("n_items").alias("prev_items"))
    first = small_lookup(trends.groupBy("language").agg(
        F.min(week_of(F.col("pub_date"))).alias("first_bucket")))
    scored = (counts.join(previous, ["language", "stem", "bucket"], "left")
              .withColumn("prev_items", F.coalesce("prev_items", F.lit(0)).cast("long"))
              .join(first, "language")
              .filter((F.col("bucket") > F.col("first_bucket"))
                      & (F.col("n_items") >= min_items)
                      & (F.col("n_items") > F.col("prev_items")))
              .withColumn("growth", (F.col("n_items") + 1) / (F.col("prev_items") + 1)))
    ranked = top_k_per_group(scored, ["language", "bucket"],
                             [F.col("growth").desc(), F.col("n_items").desc(),
                              F.col("stem").asc()], k, shard_cols=["stem"])
    return ranked.select("language", "bucket", "rank", "stem", "n_items", "prev_items", "growth")


def compare_coverage(trends: DataFrame, kind: str = "noun",
                     by: str = "root_domain") -> DataFrame:
    """Per term and group: share of the group's items, and lift over the language share."""
    rows = term_rows(trends, kind, [by])
    per_group = rows.groupBy("language", by, "stem").agg(F.count(F.lit(1)).alias("n_items"))
    group_items = _language_totals(trends, ["language", by]).withColumnRenamed("total", "g_items")
    lang_items = small_lookup(_language_totals(trends, ["language"])
                                    .withColumnRenamed("total", "l_items"))
    term_items = (rows.groupBy("language", "stem").agg(F.count(F.lit(1)).alias("t_items")))
    share = F.col("n_items") / F.col("g_items")
    language_share = F.col("t_items") / F.col("l_items")
    return (per_group.join(small_lookup(group_items), ["language", by])
            .join(term_items, ["language", "stem"])
            .join(lang_items, "language")
            .select("language", by, "stem", "n_items", share.alias("share"),
                    (share / language_share).alias("lift")))


def busiest_domains(trends: DataFrame, n: int = 3) -> list[str]:
    """The n non-empty (lower-cased) domains with the most rows, ties by name."""
    d = F.lower(F.col("root_domain"))
    top = (trends.filter(F.col("root_domain") != "").groupBy(d.alias("d"))
           .agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), F.col("d")).limit(n))
    return [r["d"] for r in top.collect()]


def blind_spots(trends: DataFrame, kind: str = "noun", my_domains: Sequence[str] | None = None,
                min_sources: int = 3) -> DataFrame:
    """Terms covered by at least ``min_sources`` other domains and by none of ``my_domains``.

    Without ``my_domains`` the reader is taken to follow the three busiest domains.
    """
    mine = [d.lower() for d in (my_domains if my_domains is not None else busiest_domains(trends))]
    rows = term_rows(trends.withColumn("d", F.lower(F.col("root_domain"))), kind, ["d"])
    is_mine = F.col("d").isin(mine) if mine else F.lit(False)
    other = (~is_mine) & (F.col("d") != "")
    agg = rows.groupBy("language", "stem").agg(
        F.countDistinct(F.when(other, F.col("d"))).alias("n_sources"),
        F.count(F.when(other, 1)).alias("n_items"),
        F.count(F.when(is_mine, 1)).alias("n_mine"))
    return (agg.filter((F.col("n_sources") >= min_sources) & (F.col("n_mine") == 0))
            .select("language", "stem", "n_sources", "n_items"))


def publisher_blind_spots(trends: DataFrame, kind: str = "noun", k: int = 10, min_sources: int = 3) -> DataFrame:
    """For every publisher and language of its rows, the ``k`` most covered terms that it lacks.

    The terms of a language that ``min_sources`` publishers cover stand in one list, most
    covered first. A publisher's own terms cut this list into gaps, and the first ``k`` places
    in its gaps are its blind spots. So each publisher costs as many rows as it has terms,
    never as many as there are in the language.
    """
    trends = trends.withColumn("root_domain", F.lower("root_domain")).filter(F.col("root_domain") != "")
    own = small_lookup(term_rows(trends, kind, ["root_domain"]).select("root_domain", "language", "stem").distinct())
    covered = (own.groupBy("language", "stem").agg(F.count(F.lit(1)).alias("n_sources"))
               .filter(F.col("n_sources") >= min_sources))
    # Places are counted per number of sources, so that no language is sorted in one task.
    level = covered.groupBy("language", "n_sources").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.partitionBy("language").orderBy(F.col("n_sources").desc())) - F.col("n")
    within = F.row_number().over(Window.partitionBy("language", "n_sources").orderBy("stem"))
    listed = small_lookup(covered.join(level.withColumn("above", above).drop("n"), ["language", "n_sources"])
                          .select("language", "stem", "n_sources", (F.col("above") + within).alias("place")))
    ends = listed.groupBy("language").agg(F.max("place").alias("last"))
    # Place 0 stands for the start of the list.
    starts = trends.select("root_domain", "language").distinct().withColumn("place", F.lit(0).cast("long"))
    places = starts.unionByName(own.join(listed, ["language", "stem"]).select("root_domain", "language", "place"))
    walk = Window.partitionBy("root_domain", "language").orderBy("place")
    gaps = (places.withColumns({"lacking": F.col("place") - F.row_number().over(walk) + 1, "next": F.lead("place").over(walk)})
            .filter(F.col("lacking") < k).join(ends, "language")
            .withColumn("until", F.least(F.coalesce(F.col("next") - 1, F.col("last")), F.col("place") + k - F.col("lacking")))
            .filter(F.col("until") > F.col("place")))
    return (gaps.select("root_domain", "language", (F.col("lacking") - F.col("place")).alias("shift"),
                        F.explode(F.sequence(F.col("place") + 1, F.col("until"))).alias("place"))
            .join(listed, ["language", "place"])
            .select("root_domain", "language", (F.col("place") + F.col("shift")).cast("int").alias("rank"), "stem", "n_sources"))


def sources_to_add(trends: DataFrame, kind: str = "noun", my_domains: Sequence[str] | None = None,
                   min_sources: int = 3, k: int = 5) -> DataFrame:
    """Per language, up to ``k`` publishers that together close most of a reader's blind spots.

    Publishers are picked one after another, always the one that covers most of the terms
    still missing (ties: the first by name). All languages pick at once, and every pick
    leaves a smaller table of missing terms and their publishers to choose from.
    """
    missing = blind_spots(trends, kind, my_domains, min_sources).select("language", "stem")
    named = trends.withColumn("root_domain", F.lower("root_domain")).filter(F.col("root_domain") != "")
    left = small_lookup(term_rows(named, kind, ["root_domain"]).select("language", "stem", "root_domain").distinct()
                        .join(missing, ["language", "stem"]))
    totals = small_lookup(left.groupBy("language").agg(F.countDistinct("stem").alias("n_missing")))
    picks = []
    for rank in range(1, k + 1):
        covered = left.groupBy("language", "root_domain").agg(F.count(F.lit(1)).alias("n_new"))
        best = F.min(F.struct((-F.col("n_new")).alias("order"), "root_domain", "n_new")).alias("best")
        pick = small_lookup(covered.groupBy("language").agg(best)
                            .select("language", F.lit(rank).alias("rank"), "best.root_domain", "best.n_new"))
        picks.append(pick)
        if rank < k:
            closed = left.join(pick, ["language", "root_domain"], "left_semi").select("language", "stem")
            left = small_lookup(left.join(closed, ["language", "stem"], "left_anti"))
    so_far = F.sum("n_new").over(Window.partitionBy("language").orderBy("rank"))
    return (reduce(DataFrame.unionByName, picks).join(totals, "language")
            .select("language", "rank", "root_domain", "n_new", (F.col("n_missing") - so_far).alias("n_left")))


def weekly_talking_points(trends: DataFrame, kind: str = "noun", k: int = 5) -> DataFrame:
    """Per language and week, the k terms in most items."""
    ranked = top_k_per_group(weekly_counts(trends, kind), ["language", "bucket"],
                             [F.col("n_items").desc(), F.col("stem").asc()], k,
                             shard_cols=["stem"])
    return ranked.select("language", "bucket", "rank", "stem", "n_items")


def top_terms_by_domain(trends: DataFrame, kind: str = "noun", k: int = 5) -> DataFrame:
    """Per (non-empty domain, language) its k terms in most items."""
    rows = term_rows(trends.filter(F.col("root_domain") != ""), kind, ["root_domain"])
    counts = rows.groupBy("root_domain", "language", "stem").agg(
        F.count(F.lit(1)).alias("n_items"))
    ranked = top_k_per_group(counts, ["root_domain", "language"],
                             [F.col("n_items").desc(), F.col("stem").asc()], k,
                             shard_cols=["stem"])
    return ranked.select("root_domain", "language", "rank", "stem", "n_items")


def _frequent_terms(trends: DataFrame, kind: str, min_items: int) -> DataFrame:
    return (term_rows(trends, kind).groupBy("language", "stem")
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_items))


def item_frequent_terms(trends: DataFrame, kind: str, min_items: int,
                        alias: str = "stem") -> DataFrame:
    """Per item, its terms that occur in at least ``min_items`` items of its language.

    A pair of terms can only reach ``min_items`` joint items if both terms
    do, so pair counting starts from these pruned per-item sets.
    """
    freq = small_lookup(_frequent_terms(trends, kind, min_items).select("language", "stem"))
    return (term_rows(trends, kind).join(freq, ["language", "stem"], "left_semi")
            .withColumnRenamed("stem", alias))


def term_cooccurrence(trends: DataFrame, kind: str = "noun", min_items: int = 5) -> DataFrame:
    """Pairs of distinct terms a < b mentioned in at least ``min_items`` common items."""
    freq = small_lookup(_frequent_terms(trends, kind, min_items))
    per_item = (term_rows(trends, kind).join(freq.select("language", "stem"),
                                             ["language", "stem"], "left_semi")
                .groupBy("item_id", "language").agg(F.array_sort(F.collect_list("stem")).alias("s")))
    pairs = (per_item.select("item_id", "language", F.posexplode("s").alias("i", "stem_a"), "s")
             .select("item_id", "language", "stem_a",
                     F.explode(F.slice("s", F.col("i") + 2, F.size("s"))).alias("stem_b")))
    counts = (pairs.groupBy("language", "stem_a", "stem_b").agg(F.count(F.lit(1)).alias("n_ab"))
              .filter(F.col("n_ab") >= min_items))
    fa = freq.select("language", F.col("stem").alias("stem_a"), F.col("n").alias("n_a"))
    fb = freq.select("language", F.col("stem").alias("stem_b"), F.col("n").alias("n_b"))
    return (counts.join(fa, ["language", "stem_a"]).join(fb, ["language", "stem_b"])
            .select("language", "stem_a", "stem_b", "n_ab",
                    (F.col("n_ab") / (F.col("n_a") + F.col("n_b") - F.col("n_ab"))).alias("jaccard")))


def cross_kind_pairs(trends: DataFrame, left_kind: str, right_kind: str, left_name: str,
                     right_name: str, min_items: int = 3, k: int = 5) -> DataFrame:
    """For each left term, the k right terms most often in the same items (>= min_items)."""
    left = item_frequent_terms(trends, left_kind, min_items, left_name)
    right = item_frequent_terms(trends, right_kind, min_items, right_name)
    counts = (left.join(right, ["item_id", "language"])
              .groupBy("language", left_name, right_name).agg(F.count(F.lit(1)).alias("n_items"))
              .filter(F.col("n_items") >= min_items))
    ranked = top_k_per_group(counts, ["language", left_name],
                             [F.col("n_items").desc(), F.col(right_name).asc()], k,
                             shard_cols=[right_name])
    return ranked.select("language", left_name, "rank", right_name, "n_items")


def category_term_profile(trends: DataFrame, k: int = 5) -> DataFrame:
    """For each category phrase, the k nouns most often found in its items.

    The (category, noun) pairs of an item are formed inside its row, so no
    exploded frames are joined or shuffled before the count.
    """
    pairs = F.flatten(F.transform(stems_of("category"), lambda c: F.transform(
        stems_of("noun"), lambda n: F.struct(c.alias("category"), n.alias("noun")))))
    counts = (trends.select("language", F.explode(pairs).alias("p"))
              .groupBy("language", F.col("p.category").alias("category"),
                       F.col("p.noun").alias("noun"))
              .agg(F.count(F.lit(1)).alias("n_items")))
    ranked = top_k_per_group(counts, ["language", "category"],
                             [F.col("n_items").desc(), F.col("noun").asc()], k,
                             shard_cols=["noun"])
    return ranked.select("language", "category", "rank", "noun", "n_items")


def domain_coverage(trends: DataFrame) -> DataFrame:
    """Per stored root_domain: feeds, items, languages, noun vocabulary, date range."""
    base = trends.groupBy("root_domain").agg(
        F.countDistinct("feed_id").alias("n_feeds"),
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct("language").alias("n_languages"),
        F.min("pub_date").alias("first_pub_date"),
        F.max("pub_date").alias("last_pub_date"))
    nouns = (term_rows(trends, "noun", ["root_domain"]).select("root_domain", "language", "stem")
             .distinct().groupBy("root_domain").agg(F.count(F.lit(1)).alias("n_nouns")))
    return (base.join(nouns, "root_domain", "left")
            .select("root_domain", "n_feeds", "n_items", "n_languages",
                    F.coalesce("n_nouns", F.lit(0)).cast("long").alias("n_nouns"),
                    "first_pub_date", "last_pub_date"))


def distinctive_terms_by_domain(trends: DataFrame, kind: str = "noun", k: int = 5) -> DataFrame:
    """Per (domain, language) the k terms with the highest tf * ln(D / df)."""
    t = trends.filter(F.col("root_domain") != "")
    items = _language_totals(t, ["language", "root_domain"]).withColumnRenamed("total", "items")
    n_domains = small_lookup(t.groupBy("language").agg(
        F.countDistinct("root_domain").alias("D")))
    per = (term_rows(t, kind, ["root_domain"])
           .groupBy("language", "root_domain", "stem").agg(F.count(F.lit(1)).alias("n")))
    df_ = per.groupBy("language", "stem").agg(F.count(F.lit(1)).alias("df"))
    scored = (per.join(items, ["language", "root_domain"]).join(df_, ["language", "stem"])
              .join(n_domains, "language")
              .withColumn("score", (F.col("n") / F.col("items"))
                          * F.log(F.col("D") / F.col("df"))))
    # Scores equal in exact arithmetic can differ in the last bit (for example
    # ln(D) and 2 * ln(D / 2) when D = 4), so ties are judged at 12 decimals.
    ranked = top_k_per_group(scored, ["root_domain", "language"],
                             [F.round("score", 12).desc(), F.col("stem").asc()], k,
                             shard_cols=["stem"])
    return ranked.select("root_domain", "language", "rank", "stem", "score")


def first_reporters(trends: DataFrame, kind: str = "noun", min_items: int = 3) -> DataFrame:
    """Per term in at least ``min_items`` items: earliest date and the domain first there."""
    rows = term_rows(trends, kind, ["pub_date", "root_domain"])
    agg = rows.groupBy("language", "stem").agg(
        F.min(F.struct("pub_date", "root_domain")).alias("first"),
        F.countDistinct("root_domain").alias("n_domains"),
        F.count(F.lit(1)).alias("n_items"))
    return (agg.filter(F.col("n_items") >= min_items)
            .select("language", "stem", F.col("first.pub_date").alias("first_pub_date"),
                    F.col("first.root_domain").alias("first_domain"), "n_domains", "n_items"))


def emerging_terms(trends: DataFrame, kind: str = "noun", start=date(2026, 3, 2),
                   end=date(2026, 6, 29), min_items: int = 3) -> DataFrame:
    """Terms first seen in a week after ``start`` that already reach ``min_items`` items."""
    counts = weekly_counts(in_range(trends, start, end), kind)
    first = counts.groupBy("language", "stem").agg(
        F.min(F.struct("bucket", "n_items")).alias("f"))
    return (first.select("language", "stem", F.col("f.bucket").alias("first_week"),
                         F.col("f.n_items").alias("n_first"))
            .filter((F.col("first_week") > F.lit(start)) & (F.col("n_first") >= min_items)))


def term_burst_scores(trends: DataFrame, kind: str = "noun", start=date(2026, 3, 2),
                      end=date(2026, 6, 29), first_day=date(2026, 3, 30),
                      min_items: int = 3, history_days: int = 28) -> DataFrame:
    """Daily z-score of each term's item count against its previous ``history_days`` days.

    Days without the term count as zero, so window sums over existing day rows
    are exact; the variance uses integer sums, so a flat history gives exactly 0
    (and a NULL score).
    """
    counts = (term_rows(in_range(trends, start, end), kind, ["pub_date"])
              .groupBy("language", "stem", F.to_date("pub_date").alias("day"))
              .agg(F.count(F.lit(1)).alias("n_items")))
    day_no = F.datediff(F.col("day"), F.lit(date(1970, 1, 1)))
    w = (Window.partitionBy("language", "stem").orderBy(day_no)
         .rangeBetween(-history_days, -1))
    s = F.coalesce(F.sum("n_items").over(w), F.lit(0))
    sq = F.coalesce(F.sum(F.col("n_items") * F.col("n_items")).over(w), F.lit(0))
    scored = counts.withColumn("_s", s).withColumn("_sq", sq)
    n = float(history_days)
    mean = F.col("_s") / n
    var = (F.col("_sq") * history_days - F.col("_s") * F.col("_s")) / (n * n)
    std = F.sqrt(var)
    return (scored.filter((F.col("day") >= F.lit(first_day)) & (F.col("n_items") >= min_items))
            .select("language", "stem", "day", "n_items", mean.alias("mean_prev"),
                    F.when(var > 0, (F.col("n_items") - mean) / std).alias("z")))


def source_similarity(trends: DataFrame, kind: str = "noun", k: int = 5) -> DataFrame:
    """Per non-empty domain, the k domains whose term sets overlap most (Jaccard)."""
    terms = small_lookup(term_rows(trends.filter(F.col("root_domain") != ""), kind, ["root_domain"])
                         .select("root_domain", "language", "stem").distinct())
    shared = small_lookup(terms.groupBy("language", "stem").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
                          .select("language", "stem", F.monotonically_increasing_id().alias("term")))
    sets = (terms.join(shared, ["language", "stem"], "left").groupBy(F.col("root_domain").alias("name"))
            .agg(F.count(F.lit(1)).alias("size"), F.collect_list("term").alias("elements")))
    return closest_sets(sets, k).select(F.col("name").alias("root_domain"), "rank",
                                        F.col("other").alias("other_domain"), "n_shared", "jaccard")
