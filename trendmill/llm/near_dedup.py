"""Near-duplicate documents by DartMinHash signatures and banded joins.

Documents are compared as sets of shingles (runs of five words). Hashed darts are thrown
at the region each shingle covers; a signature keeps, for each of its coordinates, the
earliest dart that hits. Two documents agree in a coordinate with the probability of
their Jaccard similarity, and the work for a document does not grow with the signature
times its shingles. Documents that agree in a whole band of coordinates are candidates.

Links are checked exactly on the texts. A group of thousands of copies would need
millions of pairs, so in each band every member is compared with one leader only: the
member that shares most bands with others, which is the text the copies come from. Bands
whose members are not yet in one class get further leaders until no link is found. What
is left are documents that resemble each other without being copies, as those made from
one template, and perhaps a few copies among them. Similar sets share one of their rarest
shingles, so every pair left that does is compared, and no other can be similar enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendmill.llm.rolling import mix, range_hashes, window_hashes, word_hashes
from trendmill.llm.storage import keep_rows, read_corpus, stored
from trendmill.operators.graphs import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# 32 bands of 4 coordinates: two documents of similarity 0.8 share a band with a
# probability of 1 - (1 - 0.8**4)**32, all but one in 20 million.
BANDS, BAND_ROWS = 32, 4

# Shingles whose darts are thrown at once.
BATCH_SHINGLES = 200_000

_STEP = 0x9E3779B97F4A7C15
_GOLDEN = np.uint64(_STEP)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle."""
    words = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if 0 < len(words) < SHINGLE_WORDS:
        return range_hashes(words, np.array([0]), np.array([len(words)]))
    return np.unique(window_hashes(words, SHINGLE_WORDS))


def dart_signatures(elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, n_owners: int,
                    coordinates: int = BANDS * BAND_ROWS) -> np.ndarray:
    """DartMinHash signatures of weighted sets, one row per owner.

    An element of weight w owns the strip [0, w) of a plane whose other axis is time.
    Darts hit each unit of width once per unit of time on average, at places that depend
    on the element only. Darts beyond the element's weight miss. Each hit counts for one
    random coordinate, which keeps its earliest. Throwing stops when every coordinate is
    expected to be hit; owners left with a gap throw for twice as long. An owner without
    elements gets zeros.
    """
    signatures = np.zeros((n_owners, coordinates), dtype=np.uint64)
    total = np.bincount(owners, weights, n_owners)
    until = np.divide(coordinates * (np.log(coordinates) + 3), total, out=np.zeros(n_owners), where=total > 0)
    waiting = total > 0
    while waiting.any():
        earliest = np.full(n_owners * coordinates, np.inf)
        found = np.zeros(n_owners * coordinates, dtype=np.uint64)
        of = np.flatnonzero(waiting[owners])
        width = 1.0
        low = 0.0
        while len(of):
            # Strips are cut at 1, 2, 4, ... so that darts do not depend on the weight.
            _throw(elements[of], weights[of], owners[of], until, low, width, coordinates, earliest, found)
            low, width = low + width, low + width
            of = of[weights[of] > low]
        hit = np.isfinite(earliest).reshape(n_owners, coordinates)
        complete = waiting & hit.all(axis=1)
        signatures[complete] = found.reshape(n_owners, coordinates)[complete]
        waiting &= ~complete
        until[waiting] *= 2
    return signatures


def _throw(elements, weights, owners, until, low, width, coordinates, earliest, found) -> None:
    """Throw at [low, low + width) of every element until its owner's time is up."""
    seeds = mix(elements + np.uint64((int(low) + 1) * _STEP % (1 << 64)))
    times = np.zeros(len(seeds))
    for n in range(1, 1 << 62):
        draws = mix(seeds + np.uint64(n * _STEP % (1 << 64)))
        times = times - np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / width
        alive = times < until[owners]
        if not alive.all():
            seeds, times, owners, weights, draws = (x[alive] for x in (seeds, times, owners, weights, draws))
        if not len(seeds):
            return
        darts = mix(draws ^ _GOLDEN)
        place = low + width * (darts >> np.uint64(40)).astype(np.float64) / (1 << 24)
        on = place < weights
        cells = owners[on] * coordinates + ((darts[on] & np.uint64(0xFFFFFFFF)) % np.uint64(coordinates)).astype(np.int64)
        hits, ids = times[on], mix(darts[on])
        np.minimum.at(earliest, cells, hits)
        first = earliest[cells] == hits
        found[cells[first]] = ids[first]


def sign(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, node (128-bit hash of the shingle set) and band hashes of every row."""
    def signed(batches):
        for batch in batches:
            ids, hashes, texts = (column.to_pylist() for column in batch.columns)
            start, sets, held = 0, [], 0
            for n, text in enumerate(texts, 1):
                sets.append(shingles(text))
                held += len(sets[-1])
                if held >= BATCH_SHINGLES or n == len(texts):
                    yield _signed_rows(ids[start:n], hashes[start:n], sets)
                    start, sets, held = n, [], 0

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("string")).mapInArrow(
        signed, "doc_id long, text_hash long, node binary, bands array<long>")


def _signed_rows(ids: list, hashes: list, sets: list[np.ndarray]) -> pa.RecordBatch:
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets)
    signatures = dart_signatures(elements, np.ones(len(elements)), owners, len(sets))
    bands = signatures.reshape(len(sets), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sets), BANDS))
    for row in range(BAND_ROWS):
        keys = mix(keys * _GOLDEN + bands[:, :, row])
    nodes = [np.array([s.sum(), mix(s ^ _GOLDEN).sum()], dtype=np.uint64).tobytes() for s in sets]
    flat = pa.array(keys.astype(np.int64).ravel())
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(hashes, pa.int64()), pa.array(nodes, pa.binary()),
         pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, BANDS), pa.int32()), flat)],
        ["doc_id", "text_hash", "node", "bands"])


@F.pandas_udf(T.DoubleType())
def jaccard(left, right):
    """Jaccard similarity of two texts' shingle sets."""
    import pandas as pd

    seen: dict[str, np.ndarray] = {}
    out = []
    for a, b in zip(left, right):
        if b not in seen:
            seen = {b: shingles(b)}
        a, b = shingles(a), seen[b]
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(both / max(1, len(a) + len(b) - both))
    return pd.Series(out)


def pairs_left(nodes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Every pair of nodes in different classes that can reach ``similarity``: node, leader.

    ``nodes`` has node and class. Sets are ordered by how many nodes hold a shingle, those
    held within one class first. If two sets are similar enough, the first shingles of the
    smaller one (leader) and of the larger one (node) have one in common, and behind the
    first one that they share either has enough left for the rest of the overlap.
    """
    def cut(batches):
        for batch in batches:
            sets = [shingles(text).astype(np.int64) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                ["node", "class", "size", "shingles"])

    held = (nodes.join(texts, "node").select("node", "class", "text")
            .mapInArrow(cut, "node binary, class binary, size long, shingles array<long>")
            .select("node", "class", "size", F.explode("shingles").alias("shingle")))
    across = (held.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
              .where("low != high").select("shingle", "n"))

    def first(share: float) -> Column:
        return F.floor(share * F.col("size") + 1e-6) + 1 - (F.col("size") - F.size("common"))

    ordered = (held.join(across, "shingle").groupBy("node", "class", "size")
               .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
               .withColumns({"leading": first((1 - similarity) / (1 + similarity)), "own": F.col("size") - F.size("common")})
               .withColumn("common", F.slice("common", F.lit(1), F.greatest(first(1 - similarity), F.lit(0)).cast("int"))))
    rare = stored(ordered.select("node", "class", "size", "leading", "own", F.posexplode("common").alias("at", "of"))
                  .select("node", "class", "size", F.col("of.shingle").alias("shingle"), (F.col("at") < F.col("leading")).alias("leads"),
                          (F.col("size") - F.col("own") - F.col("at")).alias("rest")), "near-rare")
    # One of two classes is not the shingle's largest, so members of that one never meet each other.
    largest = (rare.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle")
               .agg(F.max(F.struct("n", "class")).alias("top"), F.count("*").alias("classes")).where("classes > 1")
               .select("shingle", F.col("top.class").alias("largest")))
    rare = rare.join(largest, "shingle").withColumn("main", F.col("class") == F.col("largest"))
    leaders = rare.where("leads").select("shingle", "main", F.col("node").alias("leader"), F.col("class").alias("lead_class"),
                                         F.col("size").alias("lead_size"), F.col("rest").alias("lead_rest"))
    facing = F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    overlap = similarity / (1 + similarity) * (F.col("size") + F.col("lead_size"))
    return (rare.select("shingle", "node", "class", "size", "rest", F.explode(facing).alias("main")).join(leaders, ["shingle", "main"])
            .where((F.col("class") != F.col("lead_class")) & (F.col("lead_size") <= F.col("size"))
                   & (F.col("lead_size") + 1e-6 >= similarity * F.col("size")) & (F.least("rest", "lead_rest") + 1e-6 >= overlap))
            .select("node", "leader").distinct())


def near_duplicate_links(docs: DataFrame, signed: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class (smallest node) of every node that has a link: node, component."""
    nodes = signed.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash", "bands")).alias("first"))
    nodes = stored(nodes.select("node", "first.*"), "near-nodes")
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    linked = stored(members.join(shared, "band").groupBy("node").agg(
        F.sum("size").alias("score"), F.collect_list("band").alias("bands")), "near-members")
    members = linked.select(F.explode("bands").alias("band"), "node", "score")
    wanted = nodes.join(linked, "node", "left_semi").select("node", "doc_id", "text_hash")
    texts = docs.select(F.col("doc_id").cast("long").alias("of"), F.xxhash64("text").alias("hash"), "text")
    # Repeated rows have equal texts, so one per node is enough.
    texts = stored(texts.join(wanted, F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
                   .select("node", "text").dropDuplicates(["node"]), "near-texts")
    classes = nodes.select("node", F.col("node").alias("component")).limit(0)
    links = led = None

    def similar(pairs: DataFrame) -> DataFrame:
        compared = (pairs.join(texts, "node")
                    .join(texts.select(F.col("node").alias("leader"), F.col("text").alias("lead_text")), "leader")
                    .select("node", "leader", jaccard("text", "lead_text").alias("similarity")))
        return stored(compared.where(F.col("similarity") >= similarity).select("node", "leader"), "near-links")

    while True:
        placed = (members.join(classes, "node", "left")
                  .withColumn("class", F.coalesce("component", "node")).drop("component"))
        open_bands = (placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"))
                      .where("low != high").select("band"))
        running = placed.join(open_bands, "band")
        free = running if led is None else running.join(led, ["band", "node"], "left_anti")
        leaders = stored(free.groupBy("band").agg(F.max(F.struct("score", "node", "class")).alias("top"))
                         .select("band", "top.node", F.col("top.class").alias("lead_class")), "near-leaders")
        # Only open bands have leaders. This join may split a very large band over many tasks.
        pairs = (placed.join(leaders.withColumnRenamed("node", "leader"), "band").where("class != lead_class")
                 .select("node", "leader").distinct())
        led = leaders.select("band", "node") if led is None else led.unionByName(leaders.select("band", "node"))
        new = similar(pairs)
        last = new.isEmpty()
        if last:
            new = similar(pairs_left(running.select("node", "class").distinct(), texts, similarity))
            if new.isEmpty():
                return classes
        links = new if links is None else links.unionByName(new)
        classes = stored(connected_components(links, "node", "leader"), "near-classes")
        if last:
            return classes


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Every document with its class of near duplicates: doc_id, keep_id, group_size, kept.

    One row comes back per input row, with text_hash (of the text) besides. Documents
    belong together when a chain of links with at least ``similarity`` connects them; the
    smallest doc_id stays (null last). Texts of fewer than five words are one shingle;
    null, empty and blank texts are equal. Of rows repeated with one doc_id, one stays.
    """
    signed = stored(sign(docs), "near-signatures")
    classes = near_duplicate_links(docs, signed, similarity)
    placed = stored(signed.join(classes, "node", "left").select(
        "doc_id", "text_hash", F.coalesce("component", "node").alias("class"),
        F.monotonically_increasing_id().alias("row_id")), "near-placed")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row_id")).alias("first")
    # Stored, so that the join may split the rows of a very large class over many tasks.
    groups = stored(placed.groupBy("class").agg(F.count("*").alias("group_size"), first).where("group_size > 1"), "near-sizes")
    alone = F.col("group_size").isNull()
    return placed.join(groups, "class", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row_id") == F.col("first.row_id"))).alias("kept"), "text_hash")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one of each class, with all their columns."""
    return keep_rows(docs, stored(near_duplicate_groups(docs), "near-groups"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all documents of a folder."""
    return near_duplicate_groups(read_corpus(spark, root, "documents")).drop("text_hash")
