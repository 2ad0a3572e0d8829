"""Which sets overlap most, by comparing blocks of sets with each other.

Every two sets that share an element have to be compared, so the work grows with the
square of the sets. What is sent and kept does not: each set goes once to each block, and
a pair of blocks returns only the best matches of its sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.operators.ranking import top_k_per_group
from trendmill.operators.sizing import small_lookup

BLOCK = 1000


def shared_counts(a: pd.Series, b: pd.Series) -> np.ndarray:
    """How many elements each set of ``a`` shares with each set of ``b`` (arrays without repeats)."""
    elements = np.concatenate(b.to_list())
    order = np.argsort(elements, kind="stable")
    elements, holders = elements[order], np.repeat(np.arange(len(b)), b.map(len))[order]
    counts = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, wanted in enumerate(a):
        start = np.searchsorted(elements, wanted, "left")
        n = np.searchsorted(elements, wanted, "right") - start
        places = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        counts[i] = np.bincount(holders[places], minlength=len(b))
    return counts


def _best(a: pd.DataFrame, b: pd.DataFrame, counts: np.ndarray, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best matches of each row of ``a``; ``b`` is sorted by name, so ties go to the first."""
    score = counts / (a["size"].to_numpy()[:, None] + b["size"].to_numpy() - counts)
    rows = np.arange(len(a))
    for _ in range(min(k, len(b))):
        best = score.argmax(axis=1)
        found = score[rows, best] > 0
        yield pd.DataFrame({"name": a["name"].to_numpy()[found], "other": b["name"].to_numpy()[best[found]],
                            "n_shared": counts[rows, best][found], "jaccard": score[rows, best][found]})
        score[rows, best] = 0


def closest_sets(sets: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """Per set the ``k`` others with the highest Jaccard similarity above 0, ties by name.

    ``sets`` has one row per set: name, size and ``elements``, an array of numbers that may
    leave out what no other set holds. Returns name, rank, other, n_shared, jaccard.
    """
    sets = small_lookup(sets.select("name", "size", "elements"))
    n = -(-sets.count() // block) or 1
    own = F.pmod(F.xxhash64("name"), F.lit(n)).cast("int")
    met = (sets.withColumn("own", own).select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("met"))
           .select("name", "size", "elements", "own", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j")))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        i, j = key
        rows = rows.sort_values("name")
        a, b = rows[rows["own"] == i], rows[rows["own"] == j]
        if a.empty or b.empty:
            return pd.DataFrame({"name": [], "other": [], "n_shared": [], "jaccard": []})
        counts = shared_counts(a["elements"], b["elements"])
        if i == j:
            np.fill_diagonal(counts, 0)
            return pd.concat(_best(a, b, counts, k))
        return pd.concat([*_best(a, b, counts, k), *_best(b, a, counts.T, k)])

    found = (met.repartition(n * (n + 1) // 2, "i", "j").groupBy("i", "j")
             .applyInPandas(compare, "name string, other string, n_shared long, jaccard double"))
    return top_k_per_group(found, ["name"], [F.col("jaccard").desc(), F.col("other").asc()], k, shard_cols=["other"]).select(
        "name", "rank", "other", "n_shared", "jaccard")
