"""Jobs over item text: extraction, cleaning, tokens and stems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.config import DESCRIPTION_TAG, SUPPORTED_LANGUAGES, TITLE_TAG
from trendmill.functions.language import is_supported
from trendmill.functions.text import collapse_whitespace
from trendmill.operators.annotate import (TOKEN_PATTERN, annotate_tokens as annotate_op,
                                          flag_stopwords as flag_op, route_language as route_op,
                                          tokenize)
from trendmill.operators.sizing import small_lookup
from trendmill.operators.stems import category_stems, collect_stems as collect_op
from trendmill.operators.tasks import build_tasks, with_text
from trendmill.operators.unknown_words import guess_words, learn_endings
from trendmill.plans.common import item_tasks
from trendmill.plans.items import RESOLVE_LANGUAGE_SQL
from trendmill.sources import Tables


def _item_text(t: Tables, title_tag: str = TITLE_TAG,
               description_tag: str = DESCRIPTION_TAG) -> DataFrame:
    """Extracted fields of every delivered item row, repeated deliveries included.

    Extraction runs where the rows are read; callers drop the identical copies
    of an item after selecting the columns they need, so the raw content is
    never shuffled.
    """
    items = t.feed_items.select(F.col("id").alias("item_id"), "feed_id", "pub_date", "content")
    return with_text(items, "content", title_tag, description_tag)


def extract_fields(spark: SparkSession, root: str, title_tag: str = TITLE_TAG,
                   description_tag: str = DESCRIPTION_TAG) -> DataFrame:
    """Original title and description of each item's XML, decoded once."""
    return (_item_text(Tables(spark, root), title_tag, description_tag)
            .select("item_id", "title", "description").dropDuplicates(["item_id"]))


def strip_html(spark: SparkSession, root: str) -> DataFrame:
    """Extracted title and description with markup removed and entities decoded again."""
    return (_item_text(Tables(spark, root))
            .select("item_id", "title_text", "description_text").dropDuplicates(["item_id"]))


def compose_text(spark: SparkSession, root: str) -> DataFrame:
    """The one text each item is annotated from."""
    return _item_text(Tables(spark, root)).select("item_id", "text").dropDuplicates(["item_id"])


def unparsed_items(spark: SparkSession, root: str) -> DataFrame:
    """Items whose content yields neither an original title nor a description."""
    t = Tables(spark, root)
    reason = (F.when(F.col("content").isNull(), "null_content")
              .when(collapse_whitespace(F.col("content")) == "", "empty_content")
              .otherwise("no_fields"))
    parsed = with_text(t.feed_items.select(F.col("id").alias("item_id"), "feed_id", "content",
                                           reason.alias("reason")), "content")
    return (parsed.filter(F.col("title").isNull() & F.col("description").isNull())
            .select("item_id", "feed_id", "reason").dropDuplicates(["item_id"]))


def syndicated_stories(spark: SparkSession, root: str) -> DataFrame:
    """Wire copies: one normalized original title carried by items of several feeds."""
    t = Tables(spark, root)
    titled = (_item_text(t)
              .select("item_id", "feed_id", "pub_date",
                      F.lower(collapse_whitespace(F.col("title_text"))).alias("title"))
              .filter(F.col("title").isNotNull() & (F.col("title") != "")))
    return (titled.groupBy("title")
            .agg(F.countDistinct("item_id").alias("n_items"),
                 F.countDistinct("feed_id").alias("n_feeds"),
                 F.min("pub_date").alias("first_pub_date"))
            .filter(F.col("n_feeds") >= 2))


def route_language(spark: SparkSession, root: str) -> DataFrame:
    """Each known item's resolved language, its code and whether it can be annotated."""
    tasks = item_tasks(Tables(spark, root))
    return route_op(tasks.select("item_id", "language"), "language", SUPPORTED_LANGUAGES)


def _supported_texts(t: Tables) -> DataFrame:
    tasks = build_tasks(t.feed_items, t.feeds, t.suffix_rules).filter(is_supported(F.col("language")))
    texts = with_text(tasks.select("item_id", "language", "content"), "content")
    return texts.select("item_id", "language", "text").dropDuplicates(["item_id"])


def annotate_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of supported items with lemma, part of speech and alphabetic flag."""
    t = Tables(spark, root)
    tokens = tokenize(_supported_texts(t), ["item_id", "language"], "text")
    return annotate_op(tokens, t.lexicon).select("item_id", "position", "token", "lemma",
                                                 "pos", "is_alpha")


def unlisted_words(spark: SparkSession, root: str) -> DataFrame:
    """Words of the items that the lexicon lacks, with their items and a guessed lemma and part of speech."""
    t = Tables(spark, root)
    tokens = F.filter(F.regexp_extract_all(F.col("text"), F.lit(TOKEN_PATTERN), 0), lambda x: x.rlike(r"^\p{L}+$"))
    words = F.array_distinct(F.transform(tokens, F.lower))
    known = t.lexicon.select(F.lower("language").alias("language"), F.lower("form").alias("word")).distinct()
    counted = small_lookup(_supported_texts(t).select("language", F.explode(words).alias("word"))
                           .groupBy("language", "word").agg(F.count("*").alias("n_items")).join(known, ["language", "word"], "left_anti"))
    return (counted.join(guess_words(counted, learn_endings(t.lexicon)), ["language", "word"])
            .select("language", "word", "n_items", "lemma", "pos"))


def flag_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Stop-word flags of every token, tested on the token and on its lemma."""
    t = Tables(spark, root)
    tokens = tokenize(_supported_texts(t), ["item_id", "language"], "text")
    flagged = flag_op(annotate_op(tokens, t.lexicon), t.stopwords)
    return flagged.select("item_id", "position", "is_stop", "lemma_is_stop")


def collect_stems(spark: SparkSession, root: str) -> DataFrame:
    """Per supported item, sorted distinct noun, verb and adjective lemmas of its text."""
    t = Tables(spark, root)
    tokens = tokenize(_supported_texts(t), ["item_id", "language"], "text", keep_empty=True, distinct=True)
    flagged = flag_op(annotate_op(tokens, t.lexicon, fixed_lexicon=True), t.stopwords)
    return collect_op(flagged, "item_id")


def stem_categories(spark: SparkSession, root: str) -> DataFrame:
    """Per supported item, its merged category labels as lemma phrases."""
    t = Tables(spark, root)
    tasks = item_tasks(t).filter(is_supported(F.col("language")))
    return category_stems(tasks.select("item_id", "language", "categories"), t.lexicon,
                          t.stopwords)


ROUTE_LANGUAGE_SQL = f"""
SELECT item_id, language, lower(split_part(language, '-', 1)) AS code,
  lower(split_part(language, '-', 1)) IN ('en', 'de', 'es', 'fr', 'it', 'pt', 'nl', 'pl', 'ru')
    AS supported
FROM ({RESOLVE_LANGUAGE_SQL})
"""
