"""Similarity and graph jobs over item noun sets, without comparing all pairs.

* Near duplicates: short sets are looked up without the few nouns that a similar set may
  lack; long ones by MinHash signatures and banded locality-sensitive hashing. Items with
  identical sets are collapsed to one first.
* Stories: items that hold the same few nouns are chained in time instead of paired,
  which connects the same items with far fewer links.
* Connected components: the graph is contracted until no link is left.
* Term rank: PageRank by power iteration on a weighted co-occurrence graph.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from math import comb

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.operators.analytics import term_rows
from trendmill.operators.ranking import top_k_per_group
from trendmill.operators.sizing import small_lookup


def _noun_sets(trends: DataFrame, min_terms: int) -> DataFrame:
    sets = trends.select("item_id", "language", "pub_date",
                         F.array_sort(F.array_distinct("noun_stems")).alias("nouns"))
    return sets.filter(F.size("nouns") >= min_terms)


def _jaccard(a: str, b: str):
    inter = F.size(F.array_intersect(F.col(a), F.col(b)))
    return inter / (F.size(F.col(a)) + F.size(F.col(b)) - inter)


def _most_cut(n: int, threshold: float) -> int:
    """How many of ``n`` nouns a set may hold that a similar one lacks."""
    return max(x for x in range(n + 1) if (n - x) / n >= threshold)


def _cut_sets(sets: DataFrame, longest: int, threshold: float) -> DataFrame:
    """Each set without any of its nouns that a similar set may lack: set, cut, n_kept, h1, h2."""
    cuts = [sets.where(F.size("nouns") <= longest)
            .select("set", "language", "nouns", F.array().cast("array<string>").alias("cut"), F.lit(0).alias("at"))]
    for x in range(1, _most_cut(longest, threshold) + 1):
        cuts.append(cuts[-1].where((F.size("nouns") - x) / F.size("nouns") >= threshold)
                    .select("*", F.posexplode(F.slice("nouns", F.col("at") + 1, F.size("nouns"))).alias("i", "noun"))
                    .select("set", "language", "nouns", F.concat("cut", F.array("noun")).alias("cut"),
                            (F.col("at") + F.col("i") + 1).alias("at")))
    kept = F.array_except("nouns", "cut")
    return reduce(DataFrame.unionByName, cuts).select(
        "set", "cut", F.size(kept).alias("n_kept"), F.xxhash64("language", kept).alias("h1"),
        F.xxhash64(F.lit(1), "language", kept).alias("h2"))


def _similar_short_sets(sets: DataFrame, longest: int, threshold: float) -> DataFrame:
    """Pairs (a, b, jaccard) of sets with at most ``longest`` nouns, all of them and each once.

    Two sets become equal if each loses the nouns that the other lacks. A set looks only for
    sets that lose as many nouns as itself or fewer, and so few that the pair is similar, so
    common nouns bring no candidates that fail.
    """
    b = _cut_sets(sets, longest, threshold).withColumn("n", F.size("cut"))
    a = b.select(F.col("set").alias("a"), F.col("cut").alias("cut_a"), F.col("n").alias("n_a"), "n_kept", "h1", "h2",
                 F.explode(F.sequence(F.lit(0), "n")).alias("n")).where(
        (F.col("n_a") > 0) & (F.col("n_kept") / (F.col("n_kept") + F.col("n_a") + F.col("n")) >= threshold))
    # Far more rows than their tables' sizes suggest: not to be broadcast.
    return (a.join(b.withColumnRenamed("set", "b").hint("merge"), ["h1", "h2", "n_kept", "n"])
            .where(((F.col("n_a") > F.col("n")) | (F.col("a") < F.col("b"))) & ~F.arrays_overlap("cut_a", "cut"))
            .select("a", "b", (F.col("n_kept") / (F.col("n_kept") + F.col("n_a") + F.col("n"))).alias("jaccard")))


def _similar_long_sets(sets: DataFrame, longest: int, threshold: float, bands: int, rows_per_band: int) -> DataFrame:
    """Pairs (a, b, jaccard) of which one has more than ``longest`` nouns, by banded MinHash."""
    near = sets.where(F.size("nouns") >= (longest + 1) * threshold)
    sig = F.transform(F.sequence(F.lit(0), F.lit(bands * rows_per_band - 1)),
                      lambda i: F.array_min(F.transform("nouns", lambda s: F.xxhash64(s, i))))
    band_keys = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice(F.col("sig"), b * rows_per_band + 1, rows_per_band)))
    buckets = near.withColumn("sig", sig).select("language", "set", F.size("nouns").alias("n"), F.posexplode(band_keys).alias("band", "h"))
    a = buckets.where(F.col("n") > longest).select("language", "band", "h", F.col("set").alias("a"))
    b = buckets.select("language", "band", "h", F.col("set").alias("b"), "n")
    candidates = (a.join(b.hint("merge"), ["language", "band", "h"]).where((F.col("n") <= longest) | (F.col("a") < F.col("b")))
                  .select("a", "b").distinct())
    return (candidates.join(near.select(F.col("set").alias("a"), F.col("nouns").alias("na")), "a")
            .join(near.select(F.col("set").alias("b"), F.col("nouns").alias("nb")), "b")
            .withColumn("jaccard", _jaccard("na", "nb")).where(F.col("jaccard") >= threshold).select("a", "b", "jaccard"))


def near_duplicate_pairs(trends: DataFrame, threshold: float = 0.8, min_terms: int = 5,
                         bands: int = 20, rows_per_band: int = 5) -> DataFrame:
    """Pairs (item_a < item_b) of one language with noun-set Jaccard >= ``threshold``.

    Sets short enough to try all nouns that a similar set may lack (18 nouns at 0.8) are
    paired exactly. Pairs with a longer set are found by MinHash: with 20 bands of 5 rows a
    pair at similarity 0.8 becomes a candidate with probability 1 - (1 - 0.8^5)^20, above 0.999.
    """
    longest = 0
    while longest < 64 and sum(comb(longest + 1, x) for x in range(_most_cut(longest + 1, threshold) + 1)) <= 1000:
        longest += 1
    items = _noun_sets(trends, min_terms)
    sets = small_lookup(items.select("language", "nouns").distinct().withColumn("set", F.monotonically_increasing_id()))
    members = small_lookup(items.join(sets, ["language", "nouns"]).select("set", "item_id"))
    similar = (_similar_short_sets(sets, longest, threshold)
               .unionByName(_similar_long_sets(sets, longest, threshold, bands, rows_per_band)))
    across = (similar.join(members.select(F.col("set").alias("a"), F.col("item_id").alias("x")), "a")
              .join(members.select(F.col("set").alias("b"), F.col("item_id").alias("y")), "b").select("x", "y", "jaccard"))
    identical = (members.withColumnRenamed("item_id", "x").join(members.withColumnRenamed("item_id", "y"), "set")
                 .filter(F.col("x") < F.col("y")).select("x", "y", F.lit(1.0).alias("jaccard")))
    both = across.unionByName(identical)
    return both.select(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b"),
                       "jaccard")


def _rarest_first(sets: DataFrame, min_shared: int) -> DataFrame:
    """Per row of ``sets`` (with a number, ``row``) its nouns as numbers, those in fewest rows first.

    Nouns of a single row link nothing and are left out, as are rows that keep fewer than
    ``min_shared``. A noun of two languages has two numbers. ``at`` is the publication in microseconds.
    """
    nouns = sets.select("row", F.unix_micros("pub_date").alias("at"), "language", F.explode("nouns").alias("stem"))
    df = small_lookup(nouns.groupBy("language", "stem").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
                      .withColumn("term", F.monotonically_increasing_id()))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("df", "term"))), lambda x: x["term"])
    return (nouns.join(df, ["language", "stem"]).groupBy("row", "at").agg(ordered.alias("terms"))
            .filter(F.size("terms") >= min_shared))


def _each_first(rows: DataFrame, name: str, left: int) -> DataFrame:
    """Rows repeated for each of their ``terms`` that ``left`` others follow: it moves to ``name``."""
    firsts = F.slice("terms", 1, F.size("terms") - left)
    return (rows.select("*", F.posexplode(firsts).alias("_i", name))
            .withColumn("terms", F.slice("terms", F.col("_i") + 2, F.size("terms"))).drop("_i"))


def story_links(sets: DataFrame, min_shared: int = 4, max_hours: int = 48) -> DataFrame:
    """Links (u, v) between rows of ``sets`` that connect the same rows as all story edges do.

    An edge ties two rows of one language that share ``min_shared`` nouns and lie within
    ``max_hours``. Rows that hold the same ``min_shared`` nouns are linked to the one before
    them in time: where two of them are close enough, so are all neighbours between them. This
    grows with the rows, not with their pairs, but fast with the nouns of a row. So rows are
    grouped by the rarest noun they share, and a group with fewer pairs than noun
    combinations is compared pair by pair.
    """
    span = max_hours * 3600 * 1_000_000
    groups = _each_first(small_lookup(_rarest_first(sets, min_shared)), "c1", min_shared - 1)
    groups = groups.where("at is not null").withColumn("bucket", F.floor(F.col("at") / span))
    combinations = F.lit(1.0)
    for i in range(min_shared - 1):
        combinations = combinations * (F.size("terms") - i) / (i + 1)
    costs = (groups.groupBy("c1", "bucket").agg(F.count(F.lit(1)).alias("n"), F.sum(combinations).alias("n_sets"))
             .groupBy("c1").agg(F.sum(1.5 * F.col("n") * F.col("n")).alias("n_pairs"), F.sum("n_sets").alias("n_sets")))
    costs = small_lookup(costs.select("c1", "n_sets", (F.col("n_pairs") < F.col("n_sets")).alias("paired")))
    groups = groups.join(costs.select("c1", "paired"), "c1")

    # Rows meet in time order, so each goes to its group once.
    recent = Window.partitionBy("c1").orderBy("at").rangeBetween(-span, 0)
    pairs = (groups.where("paired").select("row", "terms", F.collect_list(F.struct("row", "terms")).over(recent).alias("recent"))
             .select(F.col("row").alias("u"), F.explode(F.transform(
                 F.filter("recent", lambda x: (x["row"] != F.col("row")) & (F.size(F.array_intersect(x["terms"], F.col("terms"))) >= min_shared - 1)),
                 lambda x: x["row"])).alias("v")))

    # Combinations are made after the shuffle, in tasks of about a million.
    total = costs.where("not paired").agg(F.sum("n_sets")).first()[0] or 0
    tasks = max(int(total // 1_000_000) + 1, int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    alike = groups.where("not paired").select("row", "at", "c1", "terms").repartition(tasks, "c1")
    for i in range(2, min_shared + 1):
        alike = _each_first(alike, f"c{i}", min_shared - i)
    before = F.lag(F.struct("row", "at")).over(
        Window.partitionBy(*[f"c{i}" for i in range(1, min_shared + 1)]).orderBy("at"))
    chained = (alike.drop("terms").withColumn("before", before).where(F.col("at") - F.col("before.at") <= span)
               .select(F.col("row").alias("u"), F.col("before.row").alias("v")))
    return pairs.unionByName(chained).select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame, src: str = "item_a", dst: str = "item_b") -> DataFrame:
    """Per node of ``edges``: ``node`` and ``component`` (the smallest node id in it).

    The graph is contracted until no link is left. In each round every node moves to the
    first of itself and its neighbours, in an order drawn anew every other round, and the
    links follow. A hub moves to the first of its neighbours, and the round after all others
    follow it there. Linked nodes stay linked or become one, and a node never leaves its component.
    Links within a merged node vanish, so the rounds get smaller fast, about log(n) of them.
    """
    links = small_lookup(edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).where("u != v"))
    moved = None
    for turn in count():
        if links.isEmpty():
            break
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        first = F.min(F.struct(F.xxhash64("v", F.lit(turn // 2)).alias("order"), F.col("v").alias("node"))).alias("first")
        own = F.struct(F.xxhash64("u", F.lit(turn // 2)).alias("order"), F.col("u").alias("node"))
        step = small_lookup(both.groupBy("u").agg(first).select("u", F.least(own, "first")["node"].alias("to")))
        to_u, to_v = step.withColumnRenamed("to", "a"), step.select(F.col("u").alias("v"), F.col("to").alias("b"))
        links = small_lookup(links.join(to_u, "u").join(to_v, "v").where("a != b")
                             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
        if moved is None:
            moved = step.select(F.col("u").alias("node"), F.col("to").alias("at"))
        else:
            moved = (moved.join(step.withColumnRenamed("u", "at"), "at", "left")
                     .select("node", F.coalesce("to", "at").alias("at")))
    if moved is None:
        return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    moved = small_lookup(moved)
    return moved.join(small_lookup(moved.groupBy("at").agg(F.min("node").alias("component"))), "at").select("node", "component")


def story_clusters(trends: DataFrame, min_shared: int = 4, max_hours: int = 48) -> DataFrame:
    """Items in stories of at least two items: item_id, cluster_id, size."""
    sets = small_lookup(_noun_sets(trends, min_shared).where("language is not null and item_id is not null")
                        .withColumn("row", F.monotonically_increasing_id()))
    # Rows of one item belong together.
    same = (sets.select(F.col("row").alias("u"), F.lag("row").over(Window.partitionBy("item_id").orderBy("row")).alias("v"))
            .where("v is not null"))
    comps = connected_components(story_links(sets, min_shared, max_hours).unionByName(same), "u", "v")
    items = small_lookup(comps.join(sets.select("item_id", F.col("row").alias("node")), "node")
                         .select("item_id", "component").distinct())
    stories = small_lookup(items.groupBy("component").agg(F.min("item_id").alias("cluster_id"), F.count(F.lit(1)).alias("size"))
                           .where("size > 1"))
    return items.join(stories, "component").select("item_id", "cluster_id", "size")


def story_summary(trends: DataFrame, clusters: DataFrame, k: int = 5) -> DataFrame:
    """Per story (``clusters``: item_id, cluster_id, size) what editors read about it.

    cluster_id, size, first and last publication, distinct feeds and non-empty
    publishers, its sorted languages, and its ``k`` heaviest nouns (most items,
    ties by noun) joined by ', '. The trend rows are joined to their stories once; what they
    hold is counted per story and value, so a very large story is never in one task.
    """
    def held(kind: str, values: Column) -> Column:
        return F.transform(values, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("value")))

    values = F.concat(
        held("feed", F.array("feed_id")), held("publisher", F.array("root_domain")), held("language", F.array("language")),
        held("noun", F.coalesce(F.array_distinct("noun_stems"), F.array().cast("array<string>"))))
    counted = small_lookup(
        trends.select("item_id", "pub_date", "feed_id", "root_domain", "language", "noun_stems")
        .join(clusters.select("item_id", "cluster_id", "size"), "item_id")
        .select("cluster_id", "size", "pub_date", F.inline(values))
        .groupBy("cluster_id", "size", "kind", "value")
        .agg(F.count(F.lit(1)).alias("n_items"), F.min("pub_date").alias("first"), F.max("pub_date").alias("last")))

    base = counted.groupBy("cluster_id", "size").agg(
        F.min("first").alias("first_pub_date"), F.max("last").alias("last_pub_date"),
        F.count(F.when(F.col("kind") == "feed", F.col("value"))).alias("n_feeds"),
        F.count_if((F.col("kind") == "publisher") & (F.col("value") != "")).alias("n_publishers"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "language", F.col("value")))).alias("languages"))
    nouns = counted.where("kind = 'noun'").select("cluster_id", F.col("value").alias("noun"), "n_items")
    top = (top_k_per_group(nouns, ["cluster_id"], [F.col("n_items").desc(), F.col("noun").asc()],
                           k, shard_cols=["noun"])
           .groupBy("cluster_id")
           .agg(F.array_sort(F.collect_list(F.struct("rank", "noun"))).alias("ranked"))
           .select("cluster_id", F.array_join(F.transform("ranked", lambda x: x["noun"]), ", ")
                   .alias("top_nouns")))
    return (base.join(top, "cluster_id", "left")
            .select("cluster_id", "size", "first_pub_date", "last_pub_date", "n_feeds",
                    "n_publishers", "languages",
                    F.coalesce("top_nouns", F.lit("")).alias("top_nouns")))


def cooccurrence_edges(trends: DataFrame, min_items: int = 2) -> DataFrame:
    """Undirected weighted edges (language, a, b, w) between nouns in >= ``min_items`` items."""
    from trendmill.operators.analytics import term_cooccurrence
    pairs = term_cooccurrence(trends, "noun", min_items)
    return pairs.select("language", F.col("stem_a").alias("a"), F.col("stem_b").alias("b"),
                        F.col("n_ab").alias("w"))


def page_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
              check_every: int = 5) -> DataFrame:
    """PageRank per language on undirected weighted edges; ranks sum to 1 per language.

    Rank flows along each edge in proportion to its weight over the sender's
    total weight; teleport is uniform over the language's nodes. The transition
    table is hash-partitioned on (language, src) once and the rank table on
    (language, node), so each round's join reuses both partitionings and only
    the per-node sum shuffles. Iteration goes on until no rank moves more than
    ``tol`` between checks; damping makes the steps shrink, so it ends. The rank table is checkpointed every
    ``check_every`` rounds: planning cost grows faster than linearly with the
    rounds chained in one plan, and five rounds per checkpoint measured fastest.
    """
    edges = edges.select("language", "a", "b", "w").checkpoint(eager=True)
    directed = (edges.select("language", F.col("a").alias("src"), F.col("b").alias("dst"), "w")
                .unionByName(edges.select("language", F.col("b").alias("src"),
                                          F.col("a").alias("dst"), "w")))
    out_w = directed.groupBy("language", "src").agg(F.sum("w").alias("w_total"))
    trans = (directed.join(out_w, ["language", "src"])
             .select("language", F.col("src").alias("node"), "dst",
                     (F.col("w") / F.col("w_total")).alias("p"))
             .repartition("language", "node")
             .checkpoint(eager=True))
    nodes = out_w.select("language", F.col("src").alias("node"))
    counts = nodes.groupBy("language").agg(F.count(F.lit(1)).alias("n"))
    base = (nodes.join(small_lookup(counts), "language")
            .select("language", "node", ((1 - damping) / F.col("n")).alias("teleport"),
                    (1.0 / F.col("n")).alias("rank"))
            .repartition("language", "node")
            .checkpoint(eager=True))
    teleport = base.select("language", "node", "teleport")
    ranks = base.select("language", "node", "rank")
    ranks = _iterate_ranks(trans, teleport, ranks, damping, tol, check_every)
    return ranks.select("language", F.col("node").alias("stem"), "rank")


def _iterate_ranks(trans: DataFrame, teleport: DataFrame, ranks: DataFrame, damping: float,
                   tol: float, check_every: int) -> DataFrame:
    for i in count(1):
        flow = (trans.join(ranks, ["language", "node"])
                .groupBy("language", F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new = (teleport.join(flow, ["language", "node"], "left")
               .select("language", "node",
                       (F.col("teleport") + damping * F.coalesce("inflow", F.lit(0.0)))
                       .alias("rank")))
        if i % check_every == 0:
            new = new.checkpoint(eager=True)
            delta = (new.join(ranks.withColumnRenamed("rank", "old"), ["language", "node"])
                     .agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0])
            ranks = new
            if delta is None or delta < tol:
                return ranks
        else:
            ranks = new
