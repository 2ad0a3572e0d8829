"""Exact duplicate texts, found through an extendible-hash index on shared files.

Texts are equal when they are identical after all ASCII white space is removed. The
index holds one entry per distinct text: its SHA-256 digest, the size of its group and
the document that stays. Entries live in buckets addressed by the leading bits of a
hash; a directory doubles until no bucket is overfull, and only overfull buckets are
split. Each writing task owns a range of buckets. Within a bucket, entries whose hashes
collide are told apart by comparing digest bytes.

Everything runs in DataFrame operations. Groups are folded before they are shuffled, so
a text copied into a third of all rows is one entry per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm.storage import keep_rows, read_corpus, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Entries a bucket may hold before it splits: about 100 MB of index.
BUCKET_ENTRIES = 1_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text without its ASCII white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def bucket_directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """The bucket of every directory slot, and the directory's depth in bits.

    ``keys`` has one long column ``key``. The directory starts with one slot and doubles
    until the fullest slot fits a bucket. A slot then points to the widest bucket around
    it (fewest leading bits) that is not overfull.
    """
    depth = 0
    while True:
        slots = keys.groupBy(_leading_bits(F.col("key"), depth).alias("slot")).count()
        fullest, total = slots.agg(F.max("count"), F.sum("count")).first()
        if (fullest or 0) <= bucket_entries or depth == 40:
            break
        # No slot can fit before the average does, so doublings up to there need no count.
        depth = max(depth + 1, (-(-total // bucket_entries) - 1).bit_length())
    widths = slots.select("slot", "count", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"))
    prefix = F.call_function("shiftright", F.col("slot"), F.lit(depth) - F.col("bits"))
    buckets = (widths.groupBy("bits", prefix.alias("prefix"))
               .agg(F.sum("count").alias("entries"), F.collect_list("slot").alias("slots"))
               .where((F.col("entries") <= bucket_entries) | (F.col("bits") == depth)))
    directory = (buckets.select(F.explode("slots").alias("slot"), "bits", "prefix")
                 .groupBy("slot").agg(F.min(F.struct("bits", "prefix")).alias("bucket")))
    return directory, depth


def _leading_bits(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def build_index(records: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """One stored entry per distinct text, in files that each cover a range of buckets.

    ``records`` has row_id, doc_id, n_chars and digest. The entry names the row that
    stays: most code points, then smallest doc_id (null last), then first row.
    """
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("rank"), (-F.col("row_id")).alias("row")))
    entries = stored(records.groupBy("digest").agg(F.count("*").alias("group_size"), best.alias("best"))
                     .select("digest", "group_size", (-F.col("best.rank")).alias("keep_id"),
                             (-F.col("best.row")).alias("keep_row"),
                             F.xxhash64("digest").alias("key")), "text-entries")
    directory, depth = bucket_directory(entries.select("key"), bucket_entries)
    placed = (entries.withColumn("slot", _leading_bits(F.col("key"), depth))
              .join(directory, "slot").drop("slot"))
    return stored(placed.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key"),
                  "text-index")


def exact_groups(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Every document with its group of equal texts and whether it stays.

    One row comes back per input row: doc_id, keep_id, group_size, kept, text_sha256 and
    text_hash (of the unchanged text). Null and blank texts are equal to each other. Of
    rows repeated with the same doc_id and text exactly one is kept. An empty table gives
    an empty result.
    """
    records = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"),
                                 F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                                 F.unhex(text_digest(F.col("text"))).alias("digest"),
                                 F.xxhash64("text").alias("text_hash")), "text-records")
    index = build_index(records, bucket_entries).select("digest", "group_size", "keep_id", "keep_row")
    return records.join(index, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("row_id") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), "text_hash")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return keep_rows(docs, stored(exact_groups(docs), "text-groups"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents of a folder."""
    return exact_groups(read_corpus(spark, root, "documents")).drop("text_hash")
