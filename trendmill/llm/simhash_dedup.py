"""Near duplicates by SimHash fingerprints, linked through multi-index hashing.

A fingerprint has 64 bits; each says how most of a text's shingles hash there, so texts
that share most shingles differ in few bits. Fingerprints are cut into two halves, each
with a table of its own. Two fingerprints within a small distance are so close in at
least one half that listing the few values around it (a Hamming ball) finds the other one
in that half's table. Complete distances are checked then.

Only distinct fingerprints are compared, however many documents share one. Where very
many fingerprints agree in a half, comparing them with each other would grow with the
square of their number. There the ball is extended over the other half instead, and its
members are looked up as complete fingerprints: a fixed number for each, and none missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm.rolling import pieces
from trendmill.llm.storage import read_corpus, stored
from trendmill.operators.graphs import connected_components

SHINGLE_WORDS = 3
SEED = 42

# Fingerprints link up to this many differing bits.
DISTANCE = 2

HALF = 32

# Up to so many fingerprints that share a half are compared one by one.
COMPARED = 64

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def shingle_hashes(text: str | None):
    """XXH64 hashes of a text's shingles, as arrays; a shorter text is one shingle.

    ASCII letters are lower-cased. A long text is worked through in pieces.
    """
    from xxhash import xxh64_intdigest

    kept: list[bytes] = []
    whole = True
    for piece in pieces((text or "").encode("utf-8", "surrogatepass").translate(_LOWER)):
        words = kept + piece.split()
        kept = words[1 - SHINGLE_WORDS:]
        if len(words) >= SHINGLE_WORDS:
            whole = False
            runs = map(b" ".join, zip(*(words[n:] for n in range(SHINGLE_WORDS))))
            yield np.fromiter((xxh64_intdigest(run, SEED) for run in runs), np.uint64, len(words) - SHINGLE_WORDS + 1)
    if whole and kept:
        yield np.array([xxh64_intdigest(b" ".join(kept), SEED)], dtype=np.uint64)


def simhash(text: str | None) -> int:
    """The fingerprint of a text: a bit is set if it is in over half of the shingle hashes."""
    ones, total = np.zeros(64, dtype=np.int64), 0
    for hashes in shingle_hashes(text):
        for start in range(0, len(hashes), 1 << 14):
            part = hashes[start:start + (1 << 14)].astype("<u8")
            bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += np.add.reduce(bits, axis=0, dtype=np.uint16)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row; texts without words have 0."""
    def sign(batches):
        for batch in batches:
            found = np.array([simhash(text) for text in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, fingerprint long")


def _flips(half: int, least: int, most: int) -> list[int]:
    """Masks that flip ``least`` to ``most`` bits of one half (0: the low bits), as signed longs."""
    masks = [sum(1 << bit for bit in bits) for n in range(least, most + 1) for bits in combinations(range(half * HALF, half * HALF + HALF), n)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _half(fingerprint: Column, half: int) -> Column:
    return F.shiftrightunsigned(fingerprint, HALF) if half else fingerprint.bitwiseAND((1 << HALF) - 1)


def links_between(prints: DataFrame, distance: int = DISTANCE, compared: int = COMPARED) -> DataFrame:
    """Every pair of distinct fingerprints (column ``fingerprint``) that differ in at most ``distance`` bits.

    If two differ in more than ``distance // 2`` bits of the low half, they differ in fewer of
    the high half, so the second table needs a smaller ball. Pairs come as low, high once or
    more often.
    """
    found = None
    for half, radius in ((0, distance // 2), (1, distance - distance // 2 - 1)):
        if radius < 0:
            continue
        table = prints.select(F.col("fingerprint").alias("other"), _half(F.col("fingerprint"), half).alias("value"))
        crowded = stored(table.groupBy("value").count().where(F.col("count") > compared).select("value"), "simhash-crowded")
        ball = prints.select("fingerprint", F.explode(F.lit(_flips(half, 0, radius))).alias("flip"))
        # Of two fingerprints that differ in one bit only the one that has it looks for the other.
        ball = ball.where((F.bit_count("flip") != 1) | (F.col("fingerprint").bitwiseAND(F.col("flip")) != 0))
        near = F.col("fingerprint").bitwiseXOR(F.col("flip"))
        ball = ball.select("fingerprint", near.alias("near"), F.bit_count("flip").alias("used"), _half(near, half).alias("value"))
        differ = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
        pairs = (ball.join(crowded, "value", "left_anti").join(table, "value")
                 .where((F.col("fingerprint") != F.col("other")) & (differ <= distance)).select("fingerprint", "other"))
        if not crowded.isEmpty():
            rest = F.col("near").bitwiseXOR(F.col("more"))
            whole = ball.join(crowded, "value").select("fingerprint", "near", "used", F.explode(F.lit(_flips(1 - half, 0, distance))).alias("more"))
            whole = whole.where(F.col("used") + F.bit_count("more") <= distance).select("fingerprint", rest.alias("other"))
            pairs = pairs.unionByName(whole.where("fingerprint != other").join(prints.select(F.col("fingerprint").alias("other")), "other"))
        found = pairs if found is None else found.unionByName(pairs)
    return found.select(F.least("fingerprint", "other").alias("low"), F.greatest("fingerprint", "other").alias("high"))


def simhash_groups(docs: DataFrame, distance: int = DISTANCE, compared: int = COMPARED) -> DataFrame:
    """Every document with its fingerprint and the group it belongs to: doc_id, fingerprint, component_id.

    Documents are linked if their fingerprints differ in at most ``distance`` bits, and a group
    holds all that a chain of links reaches. It is named after its smallest doc_id (null if no
    member has one). Texts without words, null ones included, share fingerprint 0 and are
    linked like others. One row comes back per input row; an empty table gives none.
    """
    signed = stored(fingerprints(docs), "simhash-fingerprints")
    prints = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = stored(links_between(prints.select("fingerprint"), distance, compared).distinct(), "simhash-links")
    linked = connected_components(links, "low", "high").withColumnRenamed("node", "fingerprint")
    placed = stored(prints.join(linked, "fingerprint", "left")
                    .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "simhash-placed")
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Written first, so that a fingerprint shared by a third of the documents can be split in the join.
    named = stored(placed.join(names, "component").select("fingerprint", "component_id"), "simhash-components")
    return signed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of similar documents of a folder; fingerprints are written as hexadecimal digits."""
    found = simhash_groups(read_corpus(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
