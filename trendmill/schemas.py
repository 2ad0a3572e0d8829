"""Declared schemas of the input and output tables.

Every read uses these; nothing is inferred from the files.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType,
                               StructField, StructType, TimestampType)

_S = StringType()
_TS = TimestampType()
_B = BooleanType()
_ARR = ArrayType(StringType())

FEEDS = StructType([
    StructField("id", _S), StructField("url", _S), StructField("categories", _ARR),
    StructField("language", _S), StructField("root_domain", _S),
    StructField("enabled", _B), StructField("mining", _B), StructField("deleted_at", _TS),
])

FEED_SCHEDULES = StructType([
    StructField("id", _S), StructField("next_mining_at", _TS),
    StructField("mining_locked_until", _TS), StructField("updated_at", _TS),
])

FEED_ITEMS = StructType([
    StructField("id", _S), StructField("feed_id", _S), StructField("categories", _ARR),
    StructField("language", _S), StructField("pub_date", _TS), StructField("content", _S),
])

TRENDS = StructType([
    StructField("item_id", _S), StructField("feed_id", _S), StructField("language", _S),
    StructField("pub_date", _TS), StructField("category_stems", _ARR),
    StructField("noun_stems", _ARR), StructField("verb_stems", _ARR),
    StructField("adjective_stems", _ARR), StructField("root_domain", _S),
])

LEXICON = StructType([
    StructField("language", _S), StructField("form", _S),
    StructField("lemma", _S), StructField("pos", _S),
])

STOPWORDS = StructType([StructField("language", _S), StructField("word", _S)])

SUFFIX_RULES = StructType([StructField("rule", _S)])

TOKENS = StructType([
    StructField("item_id", _S), StructField("position", IntegerType()),
    StructField("token", _S), StructField("lemma", _S), StructField("pos", _S),
    StructField("is_alpha", _B),
])

REJECTS = StructType([
    StructField("feed_id", _S), StructField("item_id", _S), StructField("reason", _S),
])

ITEM_ARRIVALS = StructType([StructField("item_id", _S), StructField("arrived_at", _TS)])

PRIOR_REJECTS = StructType([StructField("run_at", _TS), *REJECTS.fields])

TRENDS_COLUMNS = [f.name for f in TRENDS.fields]

TABLE_SCHEMAS = {
    "feeds": FEEDS,
    "feed_schedules": FEED_SCHEDULES,
    "feed_items": FEED_ITEMS,
    "filed_items": FEED_ITEMS,
    "prior_trends": TRENDS,
    "lexicon": LEXICON,
    "stopwords": STOPWORDS,
    "suffix_rules": SUFFIX_RULES,
    "item_arrivals": ITEM_ARRIVALS,
    "prior_rejects": PRIOR_REJECTS,
}
