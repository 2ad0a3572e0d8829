"""Small aggregates, computed once and joined by their stored size.

Spark broadcasts a join side when it knows that the side is small enough
(``spark.sql.autoBroadcastJoinThreshold``, in bytes). For a table read from storage
it does; for an aggregate over a fact table it can only guess.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendmill.session import new_work_path


def small_lookup(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and return the stored copy.

    The aggregate behind ``df`` is computed once, and joins with the copy are planned
    from its size: by broadcast if it is small, by a shuffle otherwise.
    """
    path = new_work_path(df.sparkSession, "lookup")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
