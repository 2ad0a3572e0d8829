"""Parquet tables under one folder, read with their declared schemas.

A folder holds one ``<name>.parquet`` entry per table (a file or a folder of
files). Readers never infer a schema, so a file with a drifted type fails at
read time instead of silently changing the plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendmill.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, schema: StructType | str, path: str) -> DataFrame:
    """A table that jobs append to; empty as long as none has written to it."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table: every file under its path, in arrival order.

    The path is given as a glob so that the table may be a single Parquet file
    or a folder that new part files are added to.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(root, name) + "*")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).feeds``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def feeds(self) -> DataFrame:
        return self.read("feeds")

    @cached_property
    def feed_schedules(self) -> DataFrame:
        return self.read("feed_schedules")

    @cached_property
    def feed_items(self) -> DataFrame:
        return self.read("feed_items")

    @cached_property
    def prior_trends(self) -> DataFrame:
        return self.read("prior_trends")

    @cached_property
    def lexicon(self) -> DataFrame:
        return self.read("lexicon")

    @cached_property
    def stopwords(self) -> DataFrame:
        return self.read("stopwords")

    @cached_property
    def suffix_rules(self) -> DataFrame:
        return self.read("suffix_rules")
