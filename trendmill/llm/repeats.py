"""Blocks of text that may occur more than once, and removal of repeated stretches.

A window is a fixed number of consecutive units (words or bytes). Comparing all windows
of a corpus directly would shuffle several times its size. Instead every window is
filed under its anchor: the smallest hash among the short grams it contains. Windows
that are equal have equal anchors, wherever they occur. Neighbouring windows mostly
share one, so they form blocks, about one for every half window of text. Only blocks
whose anchor occurs again are looked at further.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.llm.rolling import range_hashes, sliding_min, window_hashes
from trendmill.llm.storage import stored

# Units worked on at once; a longer text is cut into overlapping stretches.
STRETCH = 1 << 18

# The low bits of an anchor's hash make room for a position while the minimum is taken.
POSITION_BITS = np.uint64(20)

BLOCKS = "doc_id long, text_hash long, start long, windows long, anchor long, block long, looped boolean"
RANGES = "array<struct<first:long,last:long>>"


def anchored_blocks(values: np.ndarray, width: int, gram: int):
    """Start, number of windows, anchor, content hash and loop mark of each block.

    A block is marked when its anchor gram occurs in it twice, be it in one window or in
    different ones: then windows within the block may equal each other, as in text that
    repeats a pattern.
    """
    for base in range(0, max(1, len(values) - width + 1), STRETCH):
        part = values[base:base + STRETCH + width - 1]
        if len(part) < width:
            return
        grams = window_hashes(part, gram)
        places = np.arange(len(grams), dtype=np.uint64) & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))
        high = grams >> POSITION_BITS << POSITION_BITS
        span = width - gram + 1
        first = sliding_min(high | places, span)
        last = sliding_min(high | (places ^ ((np.uint64(1) << POSITION_BITS) - np.uint64(1))), span)
        anchors = first >> POSITION_BITS
        twice = ((first ^ last) & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))) != (np.uint64(1) << POSITION_BITS) - np.uint64(1)
        twice[1:] |= (anchors[1:] == anchors[:-1]) & (first[1:] != first[:-1])
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        ends = np.append(starts[1:], len(anchors))
        yield (starts + base, ends - starts, anchors[starts], range_hashes(part, starts, ends + width - 1),
               np.logical_or.reduceat(twice, starts))


def keyed(docs: DataFrame, *more: str | Column) -> DataFrame:
    """Documents as doc_id, text_hash and text; the first two identify a text."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("string").alias("text"), *more)


def shared_blocks(docs: DataFrame, values, width: int, gram: int) -> DataFrame:
    """All blocks whose anchor occurs in more than one place (columns of ``BLOCKS``).

    ``values`` turns a text into an array with one number per unit.
    """
    def find(batches):
        for batch in batches:
            for doc_id, text_hash, text in zip(*(column.to_pylist() for column in batch.columns)):
                for starts, windows, anchors, blocks, looped in anchored_blocks(values(text or ""), width, gram):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc_id] * len(starts), pa.int64()), pa.array([text_hash] * len(starts), pa.int64()),
                         *(pa.array(column.astype(np.int64)) for column in (starts, windows, anchors, blocks)), pa.array(looped)],
                        ["doc_id", "text_hash", "start", "windows", "anchor", "block", "looped"])

    def gathered(batches):
        held, rows = [], 0
        for batch in find(batches):
            held.append(batch)
            rows += batch.num_rows
            if rows >= 50_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    blocks = stored(keyed(docs).mapInArrow(gathered, BLOCKS), "blocks")
    again = blocks.groupBy("anchor").agg(F.count("*").alias("n"), F.bool_or("looped").alias("loops")).where("n > 1 or loops")
    return stored(blocks.join(again.select("anchor"), "anchor"), "shared-blocks")


def block_index(shared: DataFrame, width: int) -> DataFrame:
    """One row per distinct block: anchor, block, n occurrences, one of its places, span, open.

    ``span`` counts the units of all distinct blocks of the anchor. With only one block, and
    no loop, all its windows are repeated. Otherwise (open) they must be compared one by one.
    """
    place = F.min(F.struct("doc_id", "text_hash", "start", "windows")).alias("place")
    blocks = stored(shared.groupBy("anchor", "block").agg(F.count("*").alias("n"), F.bool_or("looped").alias("looped"), place),
                    "block-index")
    kinds = blocks.groupBy("anchor").agg(F.count("*").alias("kinds"), F.bool_or("looped").alias("loops"),
                                           F.sum(F.col("place.windows") + width - 1).alias("span"))
    return blocks.drop("looped").join(kinds, "anchor").select(
        "anchor", "block", "n", "place.*", "span", ((F.col("kinds") > 1) | F.col("loops")).alias("open"))


def pieces_of_blocks(blocks: DataFrame, windows: int) -> DataFrame:
    """Blocks cut into pieces of at most ``windows`` windows; ``offset`` counts those before a piece."""
    cut = blocks.withColumn("offset", F.explode(F.sequence(F.lit(0).cast("long"), F.col("windows") - 1, F.lit(windows).cast("long"))))
    return cut.withColumns({"start": F.col("start") + F.col("offset"), "windows": F.least(F.lit(windows), F.col("windows") - F.col("offset"))})


def with_places(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Texts with the pieces of blocks that name them as their place."""
    of = blocks.groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash")).agg(
        F.collect_list(F.struct("anchor", "block", "n", "span", "offset", "start", "windows")).alias("blocks"))
    texts = keyed(docs)
    return texts.join(of, texts["doc_id"].eqNullSafe(of["of_id"]) & (texts["text_hash"] == of["of_hash"])).select("text", "blocks")


def with_repeats(docs: DataFrame, shared: DataFrame, ranges: DataFrame) -> DataFrame:
    """doc_id, text and the starts of repeated windows (as ranges; null: none) of every document.

    ``ranges`` has the repeated windows of distinct blocks: anchor, block, ranges.
    """
    moved = F.transform("ranges", lambda r: F.struct((r["first"] + F.col("start")).alias("first"), (r["last"] + F.col("start")).alias("last")))
    found = (shared.join(ranges, ["anchor", "block"])
             .groupBy(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"))
             .agg(F.flatten(F.collect_list(moved)).alias("repeats")))
    texts = keyed(docs)
    return texts.join(found, texts["doc_id"].eqNullSafe(found["of_id"]) & (texts["text_hash"] == found["of_hash"]), "left").select(
        "doc_id", "text", "repeats")


def covered(length: int, repeats: list[dict] | None, width: int) -> np.ndarray:
    """Which of ``length`` units lie in a window that starts in one of the ranges."""
    steps = np.zeros(length + 1, dtype=np.int64)
    if repeats:
        np.add.at(steps, [r["first"] for r in repeats], 1)
        np.add.at(steps, [r["last"] + width for r in repeats], -1)
    return np.cumsum(steps[:-1]) > 0


def as_ranges(offsets: np.ndarray) -> list[dict]:
    """Sorted offsets as ranges of consecutive ones."""
    cuts = np.flatnonzero(np.diff(offsets) != 1) + 1
    return [{"first": int(run[0]), "last": int(run[-1])} for run in np.split(offsets, cuts) if len(run)]
