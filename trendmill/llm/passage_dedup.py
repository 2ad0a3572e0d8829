"""Removal of passages that occur more than once, by comparing blocks of text.

Texts are cut into blocks at anchors, in the same places wherever a passage stands. A block
that the corpus knows from another place, and in one form only, is repeated as a whole.
Where blocks with one anchor differ, their windows are compared one by one, so a passage
is removed exactly as far as the texts agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm.repeats import block_index, covered, pieces_of_blocks, shared_blocks, with_places, with_repeats
from trendmill.llm.rolling import window_hashes, word_hashes
from trendmill.llm.storage import read_corpus, stored

# A passage is repeated from this many words on. Anchors are grams of fewer words.
PASSAGE_WORDS, ANCHOR_WORDS = 35, 12

# Windows of a block that are compared as one batch.
BATCH_WINDOWS = 1 << 16


def _words(text: str) -> np.ndarray:
    return word_hashes(text.encode("utf-8", "surrogatepass"))


def boundary_windows(docs: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """The windows of blocks that agree with others in part: anchor, block, offset, n, window."""
    def cut(batches):
        for batch in batches:
            for text, places in zip(*(column.to_pylist() for column in batch.columns)):
                words = _words(text or "")
                for place in places:
                    size, start = place["windows"], place["start"]
                    hashes = window_hashes(words[start:start + size + width - 1], width).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array([place[name]] * size, pa.int64()) for name in ("anchor", "block", "n")),
                         pa.array(np.arange(size) + place["offset"]), pa.array(hashes)], ["anchor", "block", "n", "offset", "window"])

    return with_places(docs, pieces_of_blocks(blocks, BATCH_WINDOWS)).mapInArrow(cut, "anchor long, block long, n long, offset long, window long")


def repeated_passages(docs: DataFrame, width: int = PASSAGE_WORDS, gram: int = ANCHOR_WORDS) -> DataFrame:
    """doc_id, text and the first words of repeated windows (ranges; null: none)."""
    shared = shared_blocks(docs, _words, width, gram)
    index = stored(block_index(shared, width), "reference-blocks")
    whole = index.where(~F.col("open")).select(
        "anchor", "block", F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("windows") - 1).alias("last"))).alias("ranges"))
    windows = stored(boundary_windows(docs, index.where("open"), width), "boundary-windows")
    again = windows.groupBy("window").agg(F.sum("n").alias("total")).where("total > 1").select("window")
    partly = (windows.join(again, "window").groupBy("anchor", "block")
              .agg(F.collect_set(F.struct(F.col("offset").alias("first"), F.col("offset").alias("last"))).alias("ranges")))
    return with_repeats(docs, shared, whole.unionByName(partly))


def drop_repeated_passages(docs: DataFrame, width: int = PASSAGE_WORDS, gram: int = ANCHOR_WORDS) -> DataFrame:
    """Every document without the words of passages that also start anywhere else.

    One row comes back per input row: doc_id, text (the words left, joined by single
    spaces), n_words (before) and n_removed. All occurrences go, the first one too. Null
    and short texts have no passages. Repeated rows are repeats of each other.
    """
    def remove(batches):
        for batch in batches:
            ids, texts, repeats = batch.columns
            rows = []
            for text, found in zip(texts.to_pylist(), repeats.to_pylist()):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                gone = covered(len(words), found, width)
                left = [word for word, drop in zip(words, gone) if not drop] if found else words
                rows.append((b" ".join(left), len(words), len(words) - len(left)))
            yield pa.RecordBatch.from_arrays(
                [ids, *(pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64())))],
                ["doc_id", "kept", "n_words", "n_removed"])

    return (repeated_passages(docs, width, gram).mapInArrow(remove, "doc_id long, kept binary, n_words long, n_removed long")
            .select("doc_id", F.decode("kept", "UTF-8").alias("text"), "n_words", "n_removed"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages leave of all documents of a folder, as counts and a digest."""
    return drop_repeated_passages(read_corpus(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
