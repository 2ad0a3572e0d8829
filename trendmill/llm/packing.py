"""Packing tokenised documents into fixed-length training sequences, best fit first.

Documents become token ids and are cut only if longer than a sequence. Every task packs
the pieces it holds by best fit in order of falling length. Nearly full sequences are
final. The others are packed again, as single items, by fewer tasks, which merges them
in a tree until one task holds the rest or merging no longer helps.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm.storage import read_corpus, stored

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2

# A sequence with at most this share of free tokens is final at once.
FREE_SHARE = 0.01

# Items one task packs against each other; more are packed in several batches.
TASK_ITEMS = 500_000

# How the vocabulary's tokenizer splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long, filled long"


@lru_cache(maxsize=1)
def _encoders(folder: str):
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
    return fast, Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> np.ndarray:
    """Ids of a text in the 50k byte-level vocabulary.

    The rank file holds the same vocabulary as the tokenizer file and encodes several
    times faster. It gives up on very long runs of white space, which the tokenizer takes.
    """
    fast, tokenizer = _encoders(folder)
    try:
        return fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")


def tokenize(docs: DataFrame, folder: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every document's ids into pieces of at most one sequence.

    A document is the ids of its text (null: none) and an end token. Of a document longer
    than a sequence, only the first piece is shorter than a sequence.
    """
    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.append(token_ids(text or "", folder), np.array([END_OF_TEXT], dtype="<u4"))
                first = len(ids) % sequence_tokens or sequence_tokens
                bounds = [0, *range(first, len(ids) + 1, sequence_tokens)]
                rows += [(doc_id, n, start, end - start, zlib.crc32(ids[start:end].tobytes()))
                         for n, (start, end) in enumerate(zip(bounds, bounds[1:]))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and how full each bin is.

    Items go in order of falling length into the fullest bin that still has room. Bit f
    of ``room`` says whether a bin with f free tokens is open.
    """
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    room, filled = 0, []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = room >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[free].pop()
            if not open_bins[free]:
                room &= ~(1 << free)
        else:
            free, chosen = capacity, len(filled)
            filled.append(0)
        bins[item], offsets[item] = chosen, filled[chosen]
        filled[chosen] += length
        free -= length
        if free:
            open_bins[free].append(chosen)
            room |= 1 << free
    return bins, offsets, np.array(filled, dtype=np.int64)


def _pack_tasks(capacity: int, level: int):
    """Pack what a task holds; rows of one sequence_id move together."""
    def pack(batches):
        made = 0
        held: list[pa.RecordBatch] = []
        rows = 0

        def flush():
            nonlocal made
            table = pa.Table.from_batches(held)
            sequence, offset, filled = (table[name].to_numpy() for name in ("sequence_id", "offset", "filled"))
            _, first, item = np.unique(sequence, return_index=True, return_inverse=True)
            bins, offsets, fill = best_fit(filled[first], capacity)
            names = (level << 56) + (TaskContext.get().partitionId() << 32) + made + bins
            made += len(fill)
            return pa.table({name: table[name] for name in table.column_names[:5]} | {
                "sequence_id": names[item], "offset": offsets[item] + offset, "filled": fill[bins][item]}).to_batches()

        for batch in batches:
            # Rows arrive sorted by sequence on later levels: a batch boundary may split one, so all of a task is held there.
            held.append(batch)
            rows += batch.num_rows
            if level == 0 and rows >= TASK_ITEMS:
                yield from flush()
                held, rows = [], 0
        if rows:
            yield from flush()

    return pack


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, task_items: int = TASK_ITEMS) -> DataFrame:
    """Place every piece (doc_id, piece, start, length, ids_crc32) in a sequence.

    Adds sequence_id, offset (from 0, without gaps) and filled, the sequence's tokens.
    """
    single = pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
                           F.col("length").alias("filled"))
    final = F.col("filled") >= int(capacity * (1 - FREE_SHARE))
    level, before, parts = 0, None, []
    packed = stored(single.mapInArrow(_pack_tasks(capacity, 0), PLACED), "packed")
    while True:
        parts.append(packed.where(final))
        rest = packed.where(~final)
        items, rows = rest.agg(F.count_if(F.col("offset") == 0), F.count("*")).first()
        tasks = -(-rows // task_items)
        if not items or (before is not None and (last_tasks == 1 or items > 0.99 * before)):
            parts.append(rest)
            return reduce(DataFrame.unionByName, parts)
        level, before, last_tasks = level + 1, items, tasks
        # Another hash on every level lets sequences meet new partners.
        mixed = rest.repartition(tasks, F.xxhash64("sequence_id", F.lit(level)))
        packed = stored(mixed.mapInArrow(_pack_tasks(capacity, level), PLACED), "packed")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece with its place in a sequence.

    Null and empty texts are documents of one end token. Repeated rows are packed as
    often as they occur. ``tokenizer_dir`` holds the vocabulary files, by default the
    folder that TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(stored(tokenize(docs, folder, sequence_tokens), "pieces"), sequence_tokens).drop("filled")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a folder packed into sequences of 1024 tokens."""
    return pack_documents(read_corpus(spark, root, "documents"))
