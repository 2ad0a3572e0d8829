"""How the filters of a corpus overlap: what each removes, in whichever order they run.

Every document gets one bit per filter that it fails. Documents with equal bits fare
alike under every set of filters, so a part of the corpus is summed up by one cell of
counts per bit pattern. A walk in Gray-code order then visits all sets of filters,
switching one filter on or off at a time. Each cell counts how many active filters it
fails; when that count leaves or reaches zero, the cell's documents leave or rejoin the
survivors. The survivors of all sets are kept, and every step of every filter order is
the difference of two of them. The corpus is read once, however many orders there are.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm.storage import read_corpus, stored

FILTERS = "ABCDE"

SPACES = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> list[Column]:
    """Whether a text is too short (A), repetitive (B), loud (C) or full of symbols (D)."""
    words = F.array_remove(F.split(text, SPACES), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, CAPITALS, ""))
    return [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            100 * capitals > 5 * F.char_length(text), text.rlike("[#$%&*|]")]


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failures (bits), good and toxic (0 or 1) of every document.

    A copy (E) fails if an equal text has a smaller doc_id. Documents without an id have no
    smaller one, so they never count as copies. A document labelled more than once is good
    or toxic if any of its labels says so. Null texts are empty, null sources are ''.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    bits = sum((F.when(fails, 1 << n).otherwise(0) for n, fails in enumerate(text_failures(text))), F.lit(0))
    read = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(docs["source"].cast("string"), F.lit("")).alias("part"),
                              bits.alias("bits"), F.unhex(F.sha2(text, 256)).alias("digest")), "filter-documents")
    # Groups and labels are written first, so that a text or id that fills a third of the rows can be split in the joins.
    first = stored(read.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
                   .where("n > 1").select("digest", "first_id"), "filter-copies")
    marks = stored(labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                   .agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
                   .where("good = 1 or toxic = 1"), "filter-labels")
    copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False))
    return (read.join(first, "digest", "left").join(marks, "doc_id", "left")
            .select("part", (F.col("bits") + F.when(copy, 16).otherwise(0)).alias("failures"),
                    F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left of each part under every set of filters.

    ``cells`` has an axis of parts, one of failure patterns (2 to the number of filters) and
    one of counts. The second axis of the result is the set of active filters, as bits.
    """
    patterns = np.arange(cells.shape[1])
    failing = np.zeros(len(patterns), dtype=np.int64)
    left, active = cells.sum(axis=1), 0
    states = np.empty_like(cells)
    states[:, 0] = left
    for step in range(1, len(patterns)):
        switched = step & -step
        hit = (patterns & switched) > 0
        if active & switched:
            failing[hit] -= 1
            left = left + cells[:, hit & (failing == 0)].sum(axis=1)
        else:
            left = left - cells[:, hit & (failing == 0)].sum(axis=1)
            failing[hit] += 1
        active ^= switched
        states[:, active] = left
    return states


def filter_steps(states: np.ndarray, names: str) -> dict[str, np.ndarray]:
    """Every step of every filter order as columns, with an axis of parts and one of steps.

    ``states`` comes from ``survivors``; its counts are all, good and toxic documents.
    """
    orders = ["".join(order) for order in permutations(names)]
    bits = np.array([[1 << names.index(name) for name in order] for order in orders])
    after = np.cumsum(bits, axis=1)
    bits, after = bits.ravel(), after.ravel()
    everything = (1 << len(names)) - 1
    lost = states[:, after - bits] - states[:, after]
    rows = states[:, :, 0]
    # A filter meets the same set of earlier filters in as many orders as either side can be arranged.
    shares = {}
    for bit in (1 << n for n in range(len(names))):
        earlier = [s for s in range(everything + 1) if not s & bit]
        orders_of = np.array([factorial(s.bit_count()) * factorial(len(names) - 1 - s.bit_count()) for s in earlier])
        shares[bit] = (rows[:, earlier] - rows[:, [s | bit for s in earlier]]) @ orders_of
    return {"filter_order": np.repeat(orders, len(names)), "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
            "kept": rows[:, after], "removed": lost[:, :, 0], "redundant": rows[:, [0]] - rows[:, bits] - lost[:, :, 0],
            "unique_fails": rows[:, everything - bits] - rows[:, [everything]],
            "good_lost": lost[:, :, 1], "toxic_lost": lost[:, :, 2], "shapley": np.stack([shares[bit] for bit in bits], axis=1)}


def audit_filters(failures: DataFrame, names: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters ``names``, for each part of a corpus.

    ``failures`` has part, failures (bit n for the n-th name), good and toxic. A row tells
    what a step kept and removed, how many of its filter's failures earlier steps had removed
    (redundant), how many no other filter catches (unique_fails), the good and toxic documents
    among the removed, and the filter's removals summed over all orders (shapley). Steps that
    remove nothing have rows too. An empty table gives an empty result.
    """
    def walk(batches):
        for batch in batches:
            cells = np.zeros((batch.num_rows, 1 << len(names), 3), dtype=np.int64)
            for part, row in enumerate(batch.column("cells").to_pylist()):
                for cell in row:
                    cells[part, cell["failures"]] = cell["rows"], cell["good"], cell["toxic"]
            states = survivors(cells).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(list(states), pa.list_(pa.int64()))], ["part", "states"])

    def difference(batches):
        for batch in batches:
            for row in batch.to_pylist():
                steps = filter_steps(np.array(row["states"]).reshape(1, -1, 3), names)
                columns = {name: values[0] if values.ndim > 1 else values for name, values in steps.items()}
                n = len(columns["step"])
                yield pa.RecordBatch.from_pydict({"part": pa.array([row["part"]] * n, pa.string())} | {
                    name: pa.array(values.astype(np.int32) if name == "step" else values) for name, values in columns.items()})

    cells = failures.groupBy("part", "failures").agg(F.count("*").alias("rows"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failures", "rows", "good", "toxic")).alias("cells"))
    states = stored(parts.mapInArrow(walk, "part string, states array<long>"), "filter-states")
    return states.mapInArrow(difference, STEPS)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """How the five text filters overlap on all documents of a folder, by source."""
    return audit_filters(document_failures(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels")))
