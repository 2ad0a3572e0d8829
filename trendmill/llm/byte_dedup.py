"""Removal of byte strings that occur more than once, by sorting suffixes.

Texts are compared as UTF-8 bytes. A suffix of the corpus begins at every byte; where
two suffixes agree in their first 200 bytes, the string they begin with is repeated.
Suffixes that lead with bytes seen nowhere else are set aside first. The others are
dealt to buckets by sampled range splitters over a hash of the 64 bytes that anchor
them, so strings that agree share a bucket. Each bucket sorts its suffixes by multikey
quicksort and marks neighbours that agree. Anchors with very many or very long surroundings
are spread over several buckets, which are then compared with each other. A bucket has a
bounded number of bytes, and so has what a task sorts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm.repeats import RANGES, as_ranges, block_index, covered, pieces_of_blocks, shared_blocks, with_places, with_repeats
from trendmill.llm.rolling import BYTE_VALUES, range_hashes
from trendmill.llm.storage import read_corpus, stored

STRING_BYTES, ANCHOR_BYTES = 200, 64

# Bytes around one anchor that a bucket takes; more are dealt to further buckets.
BUCKET_BYTES = 256 << 10

# Bytes whose suffixes are sorted together. Sorting takes about 100 times as much memory.
SORTED_BYTES = 512 << 10

SORTED = f"anchor long, block long, ranges {RANGES}, others array<struct<window:long,offset:long,found:boolean>>"


def _bytes(text: str) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)]


def sort_suffixes(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Group number of each suffix by its first ``width`` bytes, and the size of its group.

    Multikey quicksort with tokens of eight bytes: suffixes are sorted by their next token
    only among those that agree so far, and drop out once alone. After three tokens the
    rest of the string is one more token, a hash. Suffixes that drop out have group -1.
    """
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    tokens = np.zeros(len(data), dtype=np.uint64)
    for n in range(8):
        tokens = (tokens << np.uint64(8)) | padded[n:n + len(data)]
    lead = min(width, 24) // 8 * 8
    groups, sizes = np.full(len(starts), -1), np.ones(len(starts), dtype=np.int64)
    left, group = np.arange(len(starts)), np.zeros(len(starts), dtype=np.int64)
    for skip in range(0, lead + 8, 8):
        at = starts[left]
        token = tokens[at + skip] if skip < lead else range_hashes(BYTE_VALUES[data], at + lead, at + width)
        order = np.lexsort((token, group))
        left, group, token = left[order], group[order], token[order]
        new = np.ones(len(left), dtype=bool)
        new[1:] = (token[1:] != token[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new) - 1
        size = np.bincount(group)[group] if len(group) else group
        left, group, size = left[size > 1], group[size > 1], size[size > 1]
        if not len(left):
            return groups, sizes
    groups[left], sizes[left] = group, size
    return groups, sizes


def excerpts(docs: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """The bytes of each piece of a block: anchor, block, n, span, offset, content."""
    def cut(batches):
        for batch in batches:
            rows, size = [], 0
            for text, places in zip(*(column.to_pylist() for column in batch.columns)):
                data = (text or "").encode("utf-8", "surrogatepass")
                for p in places:
                    content = data[p["start"]:p["start"] + p["windows"] + width - 1]
                    rows.append((p["anchor"], p["block"], p["n"], p["span"], p["offset"], content))
                    size += len(content)
                    if size >= 4 * SORTED_BYTES:
                        yield _record_batch(rows)
                        rows, size = [], 0
            if rows:
                yield _record_batch(rows)

    return with_places(docs, blocks).mapInArrow(cut, "anchor long, block long, n long, span long, offset long, content binary")


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (*[pa.int64()] * 5, pa.binary()))],
                                      ["anchor", "block", "n", "span", "offset", "content"])


def _sort_bucket(rows: list[tuple], width: int, bucket_bytes: int) -> pa.RecordBatch:
    """Repeated strings of each piece of a block (ranges), and what other buckets must know (others)."""
    _, _, n, span, begin, contents = zip(*rows)
    lengths = np.array([len(content) for content in contents])
    data = np.frombuffer(b"".join(contents), dtype=np.uint8)
    windows = lengths - width + 1
    first = np.cumsum(windows) - windows
    owner = np.repeat(np.arange(len(rows)), windows)
    starts = (np.cumsum(lengths) - lengths - first)[owner] + np.arange(len(owner))
    groups, sizes = sort_suffixes(data, starts, width)
    repeated = (sizes > 1) | (np.array(n)[owner] > 1)
    # One suffix of each group speaks for all.
    speaks = groups < 0
    speaks[_leaders(groups)] = True
    found, others = [], []
    for row in range(len(rows)):
        own = slice(first[row], first[row] + windows[row])
        found.append(as_ranges(np.flatnonzero(repeated[own]) + begin[row]))
        others.append(None)
        if span[row] > bucket_bytes:
            offsets = np.flatnonzero(speaks[own])
            at = starts[own][offsets]
            hashes = range_hashes(BYTE_VALUES[data], at, at + width).astype(np.int64)
            others[-1] = [{"window": int(h), "offset": int(o) + begin[row], "found": bool(r)} for h, o, r in zip(hashes, offsets, repeated[own][offsets])]
    columns = [pa.array([row[0] for row in rows], pa.int64()), pa.array([row[1] for row in rows], pa.int64()),
               pa.array(found, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
               pa.array(others, pa.list_(pa.struct([("window", pa.int64()), ("offset", pa.int64()), ("found", pa.bool_())])))]
    return pa.RecordBatch.from_arrays(columns, ["anchor", "block", "ranges", "others"])


def _leaders(groups: np.ndarray) -> np.ndarray:
    """The first member of every group."""
    members = np.flatnonzero(groups >= 0)
    return members[np.unique(groups[members], return_index=True)[1]]


def repeated_strings(docs: DataFrame, width: int = STRING_BYTES, gram: int = ANCHOR_BYTES,
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """doc_id, text and the first bytes of repeated strings (ranges; null: none)."""
    def sort(batches):
        held, size, last = [], 0, None
        for batch in batches:
            for *row, bucket in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SORTED_BYTES and (row[0], bucket) != last:
                    yield _sort_bucket(held, width, bucket_bytes)
                    held, size = [], 0
                held.append(tuple(row))
                size, last = size + len(row[-1]), (row[0], bucket)
        if held:
            yield _sort_bucket(held, width, bucket_bytes)

    shared = shared_blocks(docs, _bytes, width, gram)
    index = stored(block_index(shared, width), "suffix-blocks")
    whole = index.where(~F.col("open")).select(
        "anchor", "block", F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("windows") - 1).alias("last"))).alias("ranges"))
    bucket = F.pmod(F.xxhash64("block", "offset"), F.ceil(F.col("span") / bucket_bytes))
    pieces = pieces_of_blocks(index.where("open"), max(1, bucket_bytes // 4))
    dealt = (stored(excerpts(docs, pieces, width), "suffixes").withColumn("bucket", bucket)
             .repartitionByRange("anchor", "bucket").sortWithinPartitions("anchor", "bucket"))
    ordered = stored(dealt.mapInArrow(sort, SORTED), "sorted-suffixes")
    spread = ordered.select("anchor", "block", F.explode("others").alias("other")).select("anchor", "block", "other.*")
    again = spread.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    across = (spread.where("not found").join(again, "window").groupBy("anchor", "block")
              .agg(F.collect_list(F.struct(F.col("offset").alias("first"), F.col("offset").alias("last"))).alias("ranges")))
    inside = ordered.select("anchor", "block", "ranges").where(F.size("ranges") > 0)
    return with_repeats(docs, shared, whole.unionByName(inside).unionByName(across))


def drop_repeated_strings(docs: DataFrame, width: int = STRING_BYTES, gram: int = ANCHOR_BYTES,
                          bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Every document without the bytes of strings that also start anywhere else.

    One row comes back per input row: doc_id, content (the bytes left), n_bytes (before),
    n_removed and n_spans (stretches removed). Cuts may fall inside a character, so the
    content is binary. All occurrences go, the first one too. Null and short texts have
    no repeated strings. Repeated rows are repeats of each other.
    """
    def remove(batches):
        for batch in batches:
            ids, texts, repeats = batch.columns
            rows = []
            for text, found in zip(texts.to_pylist(), repeats.to_pylist()):
                data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
                gone = covered(len(data), found, width)
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.binary(), *[pa.int64()] * 3)))],
                ["doc_id", "content", "n_bytes", "n_removed", "n_spans"])

    return repeated_strings(docs, width, gram, bucket_bytes).mapInArrow(
        remove, "doc_id long, content binary, n_bytes long, n_removed long, n_spans long")


def documents_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What repeated byte strings leave of all documents of a folder, as counts and a digest."""
    return drop_repeated_strings(read_corpus(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))
