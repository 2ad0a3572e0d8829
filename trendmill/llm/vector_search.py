"""Exact top-k search by inner product, with a table of distances to pivots.

Every vector's distance to a few dozen pivots is computed once. For a query, the
triangle inequality turns these distances into a lower bound on its distance to any
vector, and so into an upper bound on their inner product. Candidates are evaluated in
the order of that bound, for several queries at once, until it shows that no other can
enter a result.

Vectors are kept in blocks around their nearest pivot. A query first searches its own
block, then only those blocks whose bound still reaches its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmill.llm.storage import read_corpus, stored

SCALE = 64
QUERY_STEP = 20
TOP = 20

PIVOTS = 32

# Vectors in a block. With more than MOST_BLOCKS blocks they grow instead, which bounds the summaries a task reads.
BLOCK_VECTORS, MOST_BLOCKS = 10_000, 4_096

# Candidates evaluated before the first look at the bounds; each further step is twice as long.
FIRST_STEP = 256

# Bounds held at once: queries are searched together as far as these allow.
MOST_BOUNDS = 200_000

FOUND = "query_id long, vec_id long, score long"


def _as_array(column) -> np.ndarray:
    """Rows of equally long binary vectors as a matrix of doubles."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=np.float64).reshape(len(values), -1)


def quantized(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and vector (doubles as bytes) with components floor(scale * x).

    Vectors that are null or hold a null or non-finite component, and rows without an id,
    are left out. Shorter vectors are filled up with zeros.
    """
    sound = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = vectors.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"))
    length = sound.agg(F.max(F.size("embedding"))).first()[0] or 0

    def convert(batches):
        for batch in batches:
            ids, values = batch.columns
            rows = [np.floor(scale * np.array(row, dtype=np.float64)) for row in values.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([np.pad(row, (0, length - len(row))).tobytes() for row in rows], pa.binary())], ["vec_id", "vector"])

    return sound.mapInArrow(convert, "vec_id long, vector binary")


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors ** 2).sum(axis=1)[:, None] + (pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def _bound(query_square, square, away):
    """Most that an inner product can be, from squared norms and a distance; with room for rounding."""
    bound = (query_square + square - away ** 2) / 2
    return bound + 1e-9 * (query_square + square) + 0.5


def search_block(queries: tuple, block: tuple, pivots: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` best vectors of a block for each query: query, vector and score.

    ``queries`` has ids, vectors and the score each result must reach, ``block`` ids and
    vectors. Equal scores go to the smaller id. A query does not find its own id.
    """
    query_ids, query_vectors, floors = queries
    ids, vectors = block
    table, away = distances(vectors, pivots).T.copy(), distances(query_vectors, pivots)
    squares = (vectors ** 2).sum(axis=1)
    together = max(1, MOST_BOUNDS // len(ids))
    found = []
    for start in range(0, len(query_ids), together):
        part = slice(start, start + together)
        asked, own_ids, least = query_vectors[part], query_ids[part], floors[part].astype(np.float64)
        gap = np.zeros((len(asked), len(ids)))
        for to_pivot, own in zip(table, away[part].T):
            np.maximum(gap, np.abs(to_pivot - own[:, None]), out=gap)
        bound = _bound((asked ** 2).sum(axis=1)[:, None], squares, gap)
        left, size = np.argsort(-bound.max(axis=0)), FIRST_STEP
        query, best_ids, best = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
        while len(left := left[(bound[:, left] >= least[:, None]).any(axis=0)]):
            step, left, size = left[:size], left[size:], 2 * size
            scores = asked @ vectors[step].T
            row, column = np.nonzero((scores >= least[:, None]) & (ids[step] != own_ids[:, None]))
            query, best_ids = np.concatenate([query, row]), np.concatenate([best_ids, ids[step[column]]])
            best = np.concatenate([best, scores[row, column]])
            order = np.lexsort((best_ids, -best, query))
            order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < top]
            query, best_ids, best = query[order], best_ids[order], best[order]
            last = np.searchsorted(query, np.arange(len(asked)), side="right") - 1
            full = np.bincount(query, minlength=len(asked)) == top
            least[full] = np.maximum(least[full], best[last[full]])
        found.append((own_ids[query], best_ids, best.astype(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found))


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def nearest(vectors: DataFrame, top: int = TOP, query_step: int = QUERY_STEP, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """The ``top`` highest inner products of every query: query_id, rank, vec_id, score.

    ``vectors`` is the result of ``quantized``. Queries are the vectors whose id is
    divisible by ``query_step``; they are compared with every vector but their own. Rows
    repeated with one id count once. No vectors give an empty result.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors.dropDuplicates(["vec_id"]), "vectors")
    drawn = vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).toArrow()
    if not drawn.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = _as_array(drawn["vector"])

    def place(batches):
        for batch in batches:
            near = distances(_as_array(batch.column("vector")), pivots).argmin(axis=1) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int32())], ["vec_id", "vector", "cell"])

    placed = stored(vectors.mapInArrow(place, "vec_id long, vector binary, cell int"), "vector-cells")
    cells = {row.cell: row["count"] for row in placed.groupBy("cell").count().collect()}
    block_vectors = max(block_vectors, -(-sum(cells.values()) // (MOST_BLOCKS - PIVOTS)))
    parts = F.create_map(*(F.lit(x) for cell, n in cells.items() for x in (cell, -(-n // block_vectors))))
    blocks = stored(placed.select("vec_id", "vector", (F.col("cell") * MOST_BLOCKS + F.pmod(F.xxhash64("vec_id"), parts[F.col("cell")]))
                                  .cast("int").alias("block")), "vector-blocks")

    def search_own(key, table):
        """A block's queries against the block itself, and the block's summary."""
        ids, values = table["vec_id"].to_numpy(), _as_array(table["vector"])
        away = distances(values, pivots)
        summary = np.concatenate([away.min(axis=0), away.max(axis=0), [(values ** 2).sum(axis=1).max()]])
        asked = np.flatnonzero(ids % query_step == 0)
        rows = [pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "summary": pa.array([summary.tobytes()], pa.binary())})]
        if len(asked):
            found = search_block((ids[asked], values[asked], np.full(len(asked), -np.inf)), (ids, values), pivots, top)
            rows.append(pa.table(dict(zip(("query_id", "vec_id", "score"), found))))
        fields = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64()), ("block", pa.int32()), ("summary", pa.binary())])
        return pa.concat_tables(
            [pa.table({f.name: part[f.name] if f.name in part.column_names else pa.nulls(part.num_rows, f.type) for f in fields}) for part in rows])

    own = stored(blocks.groupBy("block").applyInArrow(search_own, FOUND + ", block int, summary binary"), "own-blocks")
    summaries = own.where("summary is not null").select("block", "summary").toArrow()
    names, bounds = summaries["block"].to_numpy(), _as_array(summaries["summary"])
    nearest_edge, farthest_edge, largest = bounds[:, :len(pivots)], bounds[:, len(pivots):-1], bounds[:, -1]
    own = own.where("query_id is not null").select("query_id", "vec_id", "score")
    reached = own.groupBy("query_id").agg(F.when(F.count("*") >= top, F.min("score")).alias("floor"))

    def choose_blocks(batches):
        """The other blocks in which a query may still find something."""
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, values, home = batch["vec_id"].to_numpy(), _as_array(batch["vector"]), batch["block"].to_numpy()
            floors = np.array([-np.inf if x is None else x for x in batch["floor"].to_pylist()])
            for n, away in enumerate(distances(values, pivots)):
                gap = np.maximum(0, np.maximum(nearest_edge - away, away - farthest_edge)).max(axis=1)
                chosen = names[(_bound(values[n] @ values[n], largest, gap) >= floors[n]) & (names != home[n])]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array(chosen, pa.int32()), "query_id": pa.array([ids[n]] * len(chosen), pa.int64()),
                    "vector": pa.array([values[n].tobytes()] * len(chosen), pa.binary()), "floor": pa.array([floors[n]] * len(chosen), pa.float64())})

    asked = blocks.where(F.col("vec_id") % query_step == 0).join(reached.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
    visits = asked.select("vec_id", "vector", "block", "floor").mapInArrow(
        choose_blocks, "block int, query_id long, vector binary, floor double")

    def search_other(queries, block):
        if not queries.num_rows or not block.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        found = search_block((queries["query_id"].to_numpy(), _as_array(queries["vector"]), queries["floor"].to_numpy()),
                             (block["vec_id"].to_numpy(), _as_array(block["vector"])), pivots, top)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    others = visits.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(search_other, FOUND)
    return _best(own.unionByName(others), top).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of a folder among all others."""
    return nearest(quantized(read_corpus(spark, root, "embeddings")))
