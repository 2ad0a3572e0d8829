"""Reducing annotated items to stem arrays.

Text stems: tokens that are all letters, not stop words (tested on the token)
and have a lemma; lower-cased lemmas, distinct and sorted by code point, split
into nouns (NOUN, PROPN), verbs (VERB; AUX is not a verb) and adjectives (ADJ).

Category stems: each label becomes a phrase of the lower-cased lemmas of its
all-letter tokens whose lemma is not a stop word, in token order; empty phrases
are dropped; phrases keep the label order and repeats. Labels repeat heavily
across items, so phrases are computed once per distinct (language, label) and
joined back, which also keeps the markup UDF off the per-item path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.config import ADJECTIVE_POS, NOUN_POS, VERB_POS
from trendmill.functions.arrays import empty_strings
from trendmill.functions.markup import strip_html
from trendmill.functions.text import unicode_trim
from trendmill.operators.annotate import annotate_tokens, flag_stopwords, tokenize
from trendmill.operators.sizing import small_lookup


def _stem(keep: Column, pos: Sequence[str]) -> Column:
    return F.when(keep & F.col("pos").isin(list(pos)), F.lower(F.col("lemma")))


def collect_stems(flagged_tokens: DataFrame, key: str = "item_id") -> DataFrame:
    """Per key: ``noun_stems``, ``verb_stems`` and ``adjective_stems``.

    Keys whose only row has a NULL token (no text) get three empty arrays. The aggregation
    sorts its rows, so they hold stems alone, not what these are made from.
    """
    keep = (F.coalesce(F.col("is_alpha"), F.lit(False)) & ~F.coalesce(F.col("is_stop"), F.lit(False))
            & F.col("lemma").isNotNull() & (F.col("lemma") != ""))
    stems = flagged_tokens.select(key, _stem(keep, NOUN_POS).alias("noun_stems"), _stem(keep, VERB_POS).alias("verb_stems"),
                                  _stem(keep, ADJECTIVE_POS).alias("adjective_stems"))
    return stems.groupBy(key).agg(*(F.array_sort(F.collect_set(name)).alias(name) for name in stems.columns[1:]))


def text_stems(texts: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
               key: str = "item_id", text_col: str = "text",
               language_col: str = "language") -> DataFrame:
    """Tokenize, annotate, flag and collect: one row of stems per input row."""
    tokens = tokenize(texts, [key, language_col], text_col, keep_empty=True)
    flagged = flag_stopwords(annotate_tokens(tokens, lexicon, language_col), stopwords,
                             language_col)
    return collect_stems(flagged, key)


def label_phrases(labels: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """For distinct (``language``, ``label``) pairs, the lemma ``phrase`` of each label.

    Labels that are blank after markup removal, or whose phrase is empty, get no row.
    """
    cleaned = (labels.select("language", "label").distinct()
               .withColumn("clean", unicode_trim(strip_html(F.col("label"))))
               .filter(F.col("clean").isNotNull() & (F.col("clean") != "")))
    tokens = tokenize(cleaned, ["language", "label"], "clean")
    flagged = flag_stopwords(annotate_tokens(tokens, lexicon), stopwords)
    kept = flagged.filter(F.col("is_alpha") & ~F.col("lemma_is_stop"))
    return (kept.groupBy("language", "label")
            .agg(F.array_sort(F.collect_list(F.struct("position", F.lower("lemma").alias("w"))))
                 .alias("ws"))
            .select("language", "label",
                    F.array_join(F.transform("ws", lambda x: x["w"]), " ").alias("phrase"))
            .filter(F.col("phrase") != ""))


def category_stems(items: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                   key: str = "item_id") -> DataFrame:
    """Per key: ``category_stems`` from ``categories`` and ``language``.

    ``categories`` must already be in the order phrases should follow.
    """
    labelled = items.select(key, "language",
                            F.posexplode("categories").alias("cpos", "label"))
    phrases = label_phrases(labelled, lexicon, stopwords)
    phrases = small_lookup(phrases)
    per_label = labelled.join(phrases, ["language", "label"], "inner")
    collected = (per_label.groupBy(key)
                 .agg(F.array_sort(F.collect_list(F.struct("cpos", "phrase"))).alias("ps"))
                 .select(key, F.transform("ps", lambda x: x["phrase"]).alias("category_stems")))
    return (items.select(key).join(collected, key, "left")
            .select(key, F.coalesce("category_stems", empty_strings()).alias("category_stems")))
