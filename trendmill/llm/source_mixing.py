"""Mixing document sources to target weights by pivotal dependent rounding.

Each source gets a target number of words. A document of a source whose target is r
times its size is taken floor(r) times for sure and once more with probability
r - floor(r). These fractions are rounded dependently: two documents exchange expected
words until one of them is settled (taken or not), so the words taken stay near the
target instead of drifting as independent draws do. The unsettled documents, one per
group, meet again on the next level of a tree.

Everything runs in DataFrame operations. Groups are formed by hash, so a source that
holds a third of all documents is spread over as many groups as its size asks for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmill.llm.storage import read_corpus, stored

WORD = r"[^\x20\x09-\x0D]+"

# Documents rounded against each other in one group of the tree.
GROUP_SIZE = 64

# No document is taken more often than this.
MOST_COPIES = 3

SETTLED = "array<struct<doc_id:bigint,size:bigint,extra:int>>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    ``sizes`` has source and size. Sources in code-point order, null last, weigh
    ``weights`` in turn and share the sum of all sizes. A target stops at ``most_copies``
    times its source's size; what is over goes to the others by weight. With one price
    per unit of weight, every target is min(cap, price * weight): sources are capped in
    order of cap per weight, and the price is the first that uses up the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((place - 1) % len(weights) + 1).cast("int"))
    capped = (totals.withColumn("weight", weight)
              .withColumn("cap", (F.col("source_size") * most_copies).cast("double")))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    spent, passed = F.coalesce(F.sum("cap").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0))
    price = (F.sum("source_size").over(everything) - spent) / (F.sum("weight").over(everything) - passed)
    priced = capped.withColumn("price", price)
    # The price holds for the first source that it does not cap, and for all after it.
    settled = F.min(F.when(F.col("price") * F.col("weight") <= F.col("cap"),
                           F.struct(F.col("cap") / F.col("weight"), "price"))).over(everything)["price"]
    return priced.select("source", "source_size",
                         F.least("cap", F.coalesce(settled, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _draw(*key: Column) -> Column:
    """A repeatable uniform number in [0, 1) for a key."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 11) / F.lit(float(1 << 53))).cast("double")


def _settle(state: Column, item: Column) -> Column:
    """Let the group's unsettled document and the next one exchange expected words.

    Words move one way until a fraction reaches 0 or 1. The direction is drawn so that
    each document keeps its expected fraction.
    """
    held = state["held"]
    up = F.least((1 - held["part"]) * held["size"], item["part"] * item["size"])
    down = F.least(held["part"] * held["size"], (1 - item["part"]) * item["size"])
    moved = F.when(_draw(held["doc_id"], item["doc_id"], held["order"], item["order"]) * (up + down) < down, up).otherwise(-down)
    a, b = held["part"] + moved / held["size"], item["part"] - moved / item["size"]
    left_a, left_b = F.least(a, 1 - a) * held["size"], F.least(b, 1 - b) * item["size"]

    def with_part(doc: Column, part: Column) -> Column:
        return F.struct(doc["order"].alias("order"), doc["doc_id"].alias("doc_id"), doc["size"].alias("size"),
                        F.greatest(F.lit(0.0), F.least(F.lit(1.0), part)).alias("part"))

    def done(doc: Column, part: Column) -> Column:
        return F.array(F.struct(doc["doc_id"].alias("doc_id"), doc["size"].alias("size"), F.round(part).cast("int").alias("extra")))

    first_left = left_a > left_b
    return F.struct(F.when(first_left, with_part(held, a)).otherwise(with_part(item, b)).alias("held"),
                    F.concat(state["settled"], F.when(first_left, done(item, b)).otherwise(done(held, a))).alias("settled"))


def _round_groups(items: DataFrame, keys: list[str]) -> DataFrame:
    """Settle all but one document of every group: keys, held, settled."""
    docs = F.array_sort(F.collect_list(F.struct("order", "doc_id", "size", "part")))
    start = F.struct(F.col("docs")[0].alias("held"), F.array().cast(SETTLED).alias("settled"))
    return (items.groupBy(*keys).agg(docs.alias("docs"))
            .select(*keys, F.aggregate(F.slice("docs", 2, F.size("docs")), start, _settle).alias("state"))
            .select(*keys, "state.held", "state.settled"))


def _root(state: Column, held: Column) -> Column:
    """Round one of a source's last documents, largest first, to the smaller error.

    Left out, it leaves owed words that the smaller documents after it can make up for;
    taken, it may overshoot what is owed.
    """
    smaller = state["smaller"] - held["size"]
    taken = (held["size"] - state["owed"] <= F.greatest(F.lit(0.0), state["owed"] - smaller)).cast("int")
    return F.struct((state["owed"] - taken * held["size"]).alias("owed"), smaller.alias("smaller"),
                    F.concat(state["settled"], F.array(F.struct(held["doc_id"].alias("doc_id"), held["size"].alias("size"),
                                                                taken.alias("extra")))).alias("settled"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = MOST_COPIES,
                group_size: int = GROUP_SIZE) -> DataFrame:
    """How often each document is taken: doc_id, source, size, source_size, target, copies, taken.

    One row comes back per input row. Null texts and texts without a word have size 0
    and are not taken. Documents with equal ids are separate documents. The draw depends
    on ids, sizes and texts only, so reruns agree. Documents are rounded within their
    source and size class (a power of two), and the few left at the end, one per class,
    are rounded from the largest to the smallest, each making good the error before it.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"),
                               F.xxhash64("doc_id", "text").alias("order")), "mix-sizes")
    targets = stored(source_targets(sized, weights, most_copies), "mix-targets")
    size_class = F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int")
    classes = (sized.groupBy("source", size_class.alias("size_class")).agg(F.count("*").alias("n"))
               .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
               .select(F.col("source").alias("of"), F.col("size_class").alias("class"), "n", "source_size", "target",
                       F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")))
    classes = stored(classes, "mix-classes")
    rated = sized.withColumn("size_class", size_class).join(
        classes, F.col("source").eqNullSafe(F.col("of")) & (F.col("size_class") == F.col("class")))
    whole = F.floor(F.col("rate") + 1e-9)
    rated = rated.select("doc_id", "source", "size", "order", "size_class", "n", "source_size", "target", whole.alias("whole"),
                         F.greatest(F.lit(0.0), F.col("rate") - whole).alias("part"))
    largest = classes.agg(F.max("n")).first()[0] or 0
    same = ["source", "size_class", "source_size", "target", "whole"]
    items = rated.where("size > 0").withColumn("group", F.pmod("order", F.ceil(F.col("n") / group_size)))
    settled = []
    while True:
        level = stored(_round_groups(items, [*same, "n", "group"]), "mix-level")
        settled.append(level.select(*same, F.explode("settled").alias("doc")))
        largest = -(-largest // group_size)
        held = level.select(*same, F.ceil(F.col("n") / group_size).alias("n"), "held.*")
        if largest <= 1:
            break
        items = held.withColumn("group", F.pmod(F.xxhash64("order"), F.ceil(F.col("n") / group_size)))
    last = F.sort_array(F.collect_list(F.struct("size", "order", "doc_id", "part")), asc=False)
    owed = F.aggregate("docs", F.lit(0.0), lambda total, doc: total + doc["part"] * doc["size"])
    total = F.aggregate("docs", F.lit(0).cast("long"), lambda total, doc: total + doc["size"])
    start = F.struct(owed.alias("owed"), total.alias("smaller"), F.array().cast(SETTLED).alias("settled"))
    roots = (held.groupBy("source", "source_size", "target", "whole").agg(last.alias("docs"))
             .withColumn("state", F.aggregate("docs", start, _root))
             .select("source", F.lit(0).alias("size_class"), "source_size", "target", "whole",
                     F.explode("state.settled").alias("doc")))
    chosen = reduce(DataFrame.unionByName, [*settled, roots]).select(
        "source", "source_size", "target", "doc.doc_id", "doc.size", (F.col("whole") + F.col("doc.extra")).alias("copies"))
    empty = rated.where("size = 0").select("source", "source_size", "target", "doc_id", "size", F.lit(0).cast("long").alias("copies"))
    return chosen.unionByName(empty).select("doc_id", "source", "size", "source_size", "target", "copies",
                                            (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with all columns.

    A doc_id that stands for several rows is taken in all of them or, if its rows were
    drawn differently, as often as the largest draw.
    """
    drawn = (mix_sources(docs).groupBy(F.col("doc_id").alias("drawn_id")).agg(F.max("copies").cast("int").alias("drawn_copies"))
             .where("drawn_copies > 0"))
    return (docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["drawn_id"]))
            .withColumn("drawn_copies", F.explode(F.array_repeat(F.lit(0), F.col("drawn_copies"))))
            .select(*[docs[c] for c in docs.columns]))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents of a folder, one row per document."""
    return mix_sources(read_corpus(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")
