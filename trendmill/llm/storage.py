"""Intermediate tables on shared storage, and the corpus tables jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.session import new_work_path


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and return the written table.

    What is computed once is read by every later step, and a lost executor costs no
    more than the tasks it was running: the files are on storage all executors share.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table (documents, labels, pages, embeddings) of a folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def keep_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``decisions`` keeps.

    ``decisions`` has one row per document: doc_id, text_hash (xxhash64 of the text) and
    kept. Rows that share doc_id and text are told apart by nothing else, so where only
    some of them are kept, one is.
    """
    keys = (decisions.groupBy(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
            .agg(F.count_if("kept").alias("n_kept"), F.count("*").alias("n_rows")).where("n_kept > 0"))
    split = keys.where("n_kept < n_rows")

    def matches(rows: DataFrame, to: DataFrame):
        return rows["doc_id"].eqNullSafe(to["kept_id"]) & (F.xxhash64(rows["text"]) == to["kept_hash"])

    staying = docs.join(keys, matches(docs, keys), "left_semi")
    if split.isEmpty():
        return staying
    folded = (staying.join(split, matches(staying, split), "left_semi")
              .groupBy("doc_id", F.xxhash64("text").alias("text_hash"))
              .agg(F.first(F.struct(*[staying[c] for c in staying.columns])).alias("row")).select("row.*"))
    return staying.join(split, matches(staying, split), "left_anti").unionByName(folded)
