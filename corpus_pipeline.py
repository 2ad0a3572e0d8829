"""From raw documents to packed training sequences, in five stages.

Toxic documents go, exact copies and near copies are reduced to one document each, the
sources are mixed to their target weights, and what is left is packed into sequences.
Each stage gets all rows that the one before it kept, and its result is written before
the next one starts, so a failed run can go on from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendmill.llm.exact_dedup import drop_exact_copies
from trendmill.llm.near_dedup import drop_near_copies
from trendmill.llm.packing import pack_documents
from trendmill.llm.source_mixing import mixed_documents
from trendmill.llm.storage import read_corpus, stored
from trendmill.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the toxicity threshold, learnt from the folder's labels."""
    return drop_toxic(docs, read_corpus(spark, root, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_copies(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_corpus(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline-{name}")
    return docs
