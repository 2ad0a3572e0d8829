"""The trend table: upserts by item id and day-partitioned Parquet writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from trendmill.schemas import TRENDS, TRENDS_COLUMNS
from trendmill.sources.tables import read_or_empty

PARTITION_COLUMN = "pub_day"


def checked_batch(updates: DataFrame) -> DataFrame:
    """Identical rows collapse; two different rows for one item id raise at run time.

    Ids alone tell whether any repeats; a batch without repeats is left where it is. Else
    rows are hash-partitioned on item id once; the duplicate removal (keyed on all columns)
    and the per-id conflict count both run on that partitioning.
    """
    rows = updates.select(*TRENDS_COLUMNS)
    if rows.groupBy("item_id").count().where("count > 1").isEmpty():
        return rows
    distinct = rows.repartition("item_id").dropDuplicates()
    n = F.count(F.lit(1)).over(Window.partitionBy("item_id"))
    return (distinct.withColumn("_n", n)
            .withColumn("_ok", F.when(F.col("_n") > 1, F.raise_error(
                F.concat(F.lit("conflicting trend rows for item_id "), F.col("item_id"))))
                .otherwise(F.lit(True)))
            .filter(F.col("_ok")).drop("_n", "_ok"))


def upsert_trends(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert by item id; on conflict every other column is replaced, arrays included.

    Applying the same batch twice gives the same table.
    """
    batch = checked_batch(updates)
    kept = existing.select(*TRENDS_COLUMNS).join(updates.select("item_id"), "item_id", "left_anti")
    return kept.unionByName(batch)


def write_trends(trends: DataFrame, path: str, mode: str = "append") -> bool:
    """Write a trend batch partitioned by UTC publication day.

    An empty batch writes nothing (no folder, no marker file); returns whether
    rows were written.

    Rows are range-partitioned on (day, item id) first: each task then writes a
    contiguous run of days, so the table gets few files per day, and a day
    holding a large share of the rows is still split over several tasks.
    """
    if trends.isEmpty():
        return False
    (trends.select(*TRENDS_COLUMNS)
     .withColumn(PARTITION_COLUMN, F.to_date("pub_date"))
     .repartitionByRange(PARTITION_COLUMN, "item_id")
     .write.mode(mode).partitionBy(PARTITION_COLUMN).parquet(path))
    return True


STORED_TRENDS = StructType(TRENDS.fields + [StructField(PARTITION_COLUMN, DateType())])


def read_trends(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_trends``; filters on pub_day prune folders.

    A table that nothing has been written to yet is empty.
    """
    return read_or_empty(spark, STORED_TRENDS, path).select(*TRENDS_COLUMNS)


# Data of a compacted table that one file holds, before compression.
FILE_BYTES = 256 << 20


def compact_trends(spark: SparkSession, path: str, target: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write the trend table at ``path`` to ``target`` with few files per day; returns it.

    Files hold neighbouring item ids, and their number follows from the size of the data: a
    day has one file for every ``file_bytes`` begun, and at most one more. The table at
    ``path`` stays as it is, so readers have a complete table until they are pointed to the
    new one. A run that breaks off leaves a ``target`` to be ignored: it lacks ``_SUCCESS``.
    An empty table writes nothing.
    """
    trends = read_trends(spark, path)
    arrays = [F.array_join(c.name, " ") for c in TRENDS.fields if c.name.endswith("_stems")]
    texts = F.octet_length(F.concat_ws(" ", "item_id", "feed_id", "language", "root_domain", *arrays))
    size = trends.agg(F.sum(texts + 8)).first()[0]
    if size:
        (trends.withColumn(PARTITION_COLUMN, F.to_date("pub_date"))
         .repartitionByRange(-(-size // file_bytes), PARTITION_COLUMN, "item_id")
         .sortWithinPartitions(PARTITION_COLUMN, "item_id")
         .write.mode("error").partitionBy(PARTITION_COLUMN).parquet(target))
    return read_trends(spark, target)
