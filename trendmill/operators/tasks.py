"""Mining tasks: items enriched from their feed, with text, language and rejects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.config import DESCRIPTION_TAG, SUPPORTED_LANGUAGES, TITLE_TAG
from trendmill.functions.arrays import empty_strings
from trendmill.functions.language import (is_supported, language_defaulted,
                                          resolved_language)
from trendmill.functions.markup import item_fields, strip_html_each
from trendmill.functions.text import unicode_trim
from trendmill.functions.urls import url_is_invalid
from trendmill.operators.domains import root_domains
from trendmill.operators.feeds import compact_labels
from trendmill.operators.sizing import small_lookup


def merge_categories_col(feed_labels, item_labels):
    """Sorted, case-sensitive union of two label lists; NULLs dropped."""
    return F.array_sort(F.array_union(compact_labels(feed_labels), compact_labels(item_labels)))


def feed_attributes(feeds: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Per feed the columns a task needs, with its publisher domain resolved once."""
    domains = root_domains(feeds, suffix_rules)
    return (feeds.select(F.col("id").alias("feed_id"), F.col("url").alias("feed_url"),
                         F.col("language").alias("feed_language"),
                         F.col("categories").alias("feed_categories"),
                         url_is_invalid(F.col("url")).alias("url_invalid"))
            .join(domains, "feed_id", "left"))


def build_tasks(items: DataFrame, feeds: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Pair each item (raw columns, one row per id) with its feed.

    Adds the resolved ``language`` (item tag, else feed tag, else English) with
    ``language_defaulted``, merged ``categories``, ``feed_url``, ``root_domain``
    and ``url_invalid``. The feed side is stored first: where it is small it is
    joined by broadcast, so the items' content is not shuffled and a feed
    carrying a large share of all items causes no skew.
    """
    attrs = small_lookup(feed_attributes(feeds, suffix_rules))
    joined = items.join(attrs, "feed_id", "inner")
    return joined.select(
        F.col("id").alias("item_id"), "feed_id",
        resolved_language(F.col("language"), F.col("feed_language")).alias("language"),
        language_defaulted(F.col("language"), F.col("feed_language")).alias("language_defaulted"),
        merge_categories_col(F.col("feed_categories"), F.col("categories")).alias("categories"),
        "pub_date", "feed_url", "root_domain", "url_invalid", "content")


def with_text(df: DataFrame, content_col: str = "content", title_tag: str = TITLE_TAG,
              description_tag: str = DESCRIPTION_TAG) -> DataFrame:
    """Adds ``title``, ``description`` (extracted), their stripped texts and ``text``.

    ``text`` is the stripped title, a space if the title is non-empty, then the
    stripped description, trimmed at both ends. Drops the content column.
    """
    fields = item_fields(F.col(content_col), title_tag, description_tag)
    with_fields = df.withColumn("_f", fields).drop(content_col)
    t = F.coalesce(F.col("_f.title_text"), F.lit(""))
    d = F.coalesce(F.col("_f.description_text"), F.lit(""))
    text = unicode_trim(F.concat(t, F.when(t != "", F.lit(" ")).otherwise(F.lit("")), d))
    return (with_fields
            .withColumn("title", F.col("_f.title"))
            .withColumn("description", F.col("_f.description"))
            .withColumn("title_text", F.col("_f.title_text"))
            .withColumn("description_text", F.col("_f.description_text"))
            .withColumn("text", text)
            .drop("_f"))


def with_reject_reason(tasks: DataFrame,
                       languages: Sequence[str] = SUPPORTED_LANGUAGES) -> DataFrame:
    """Adds ``reject_reason``: 'missing_url', 'invalid_url', 'unsupported_language' or NULL.

    The language check needs the markup-stripped categories; the UDF that
    strips them receives NULL for rows of supported languages, so only the
    others pay for parsing. One projection keeps the rows' partitioning.
    """
    supported = is_supported(F.col("language"), languages)
    base_reason = (F.when(F.col("feed_url").isNull(), "missing_url")
                   .when(F.col("url_invalid"), "invalid_url"))
    stripped = strip_html_each(F.when(~supported, F.col("categories")))
    labels_blank = ~F.exists(F.coalesce(stripped, empty_strings()),
                             lambda x: F.coalesce(unicode_trim(x), F.lit("")) != "")
    all_blank = (F.col("text") == "") & labels_blank
    return tasks.withColumn(
        "reject_reason",
        F.coalesce(base_reason,
                   F.when(~supported & ~all_blank, F.lit("unsupported_language"))))


# Columns of decided tasks that mining and reject reporting read; runs keep
# only these when they materialize the decided set, not the extracted fields.
DECIDED_COLUMNS = ["item_id", "feed_id", "language", "pub_date", "root_domain", "categories",
                   "text", "reject_reason"]


def reject_rows(due: DataFrame, tasks_with_reasons: DataFrame) -> DataFrame:
    """Feed-level rejects of due feeds without url plus item-level rejects."""
    feed_level = (due.filter(F.col("url").isNull())
                  .select(F.col("id").alias("feed_id"), F.lit(None).cast("string").alias("item_id"),
                          F.lit("missing_url").alias("reason")))
    item_level = (tasks_with_reasons
                  .filter(F.col("reject_reason").isin("invalid_url", "unsupported_language"))
                  .select("feed_id", "item_id", F.col("reject_reason").alias("reason")))
    return feed_level.unionByName(item_level)
