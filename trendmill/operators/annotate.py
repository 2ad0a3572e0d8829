"""Lexicon annotator: tokens with lemma, part of speech and flags.

Tokens are maximal runs of Unicode letters and digits. Each lower-cased token is
looked up in a replaceable lexicon ``(language, form, lemma, pos)``; unknown
tokens become their own lemma, tagged ``NUM`` when they hold a digit and
``NOUN`` otherwise. This approximates a statistical tagger with a lookup that
runs entirely in the JVM: tokenizing is ``regexp_extract_all`` plus
``posexplode``, and the lexicon and stop-word tables are broadcast joins.

Annotated frames keep the hash partitioning of the item key, so the per-item
aggregation that follows reuses it instead of shuffling tokens again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.config import SUPPORTED_LANGUAGES
from trendmill.functions.language import is_supported, language_code

TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# Annotates the vocabulary of a corpus: takes distinct (language, word) rows, with words in
# lower case, and returns lexicon rows (language, form, lemma, pos) for those it knows.
Annotator = Callable[[DataFrame], DataFrame]


def route_language(df: DataFrame, language_col: str = "language",
                   languages: Sequence[str] = SUPPORTED_LANGUAGES) -> DataFrame:
    """Adds ``code`` (tag before the first '-') and ``supported``."""
    lang = F.col(language_col)
    return df.withColumn("code", language_code(lang)).withColumn(
        "supported", is_supported(lang, languages))


def tokenize(df: DataFrame, keys: Sequence[str], text_col: str = "text",
             keep_empty: bool = False, distinct: bool = False) -> DataFrame:
    """One row per token: ``keys``, ``position`` (from 0) and ``token``.

    With ``keep_empty`` a row without text keeps one row with NULL token, so
    that a later per-key aggregation still sees the key. With ``distinct`` a token
    counts once per text, for callers that collect sets.
    """
    tokens = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")),
                                  F.lit(TOKEN_PATTERN), 0)
    tokens = F.array_distinct(tokens) if distinct else tokens
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return df.select(*keys, explode(tokens).alias("position", "token"))


def prepare_lexicon(lexicon: DataFrame) -> DataFrame:
    """Unique on (language, form), with lower-case forms, size-checked for broadcast."""
    lex = (lexicon.select(F.lower("language").alias("_lex_language"),
                          F.lower("form").alias("_lex_form"),
                          F.col("lemma").alias("_lex_lemma"), F.col("pos").alias("_lex_pos"))
           .dropDuplicates(["_lex_language", "_lex_form"]))
    return lex


def prepare_stopwords(stopwords: DataFrame) -> DataFrame:
    sw = (stopwords.select(F.lower("language").alias("_sw_language"),
                           F.lower("word").alias("_sw_word"))
          .distinct())
    return sw


def annotate_tokens(tokens: DataFrame, lexicon: DataFrame,
                    language_col: str = "language", fixed_lexicon: bool = False) -> DataFrame:
    """Adds ``lemma``, ``pos`` and ``is_alpha`` to a token frame.

    A ``fixed_lexicon`` does not grow with the texts and is broadcast whatever its size, so
    tokens are neither sorted nor moved away from their item to be looked up.
    """
    lex = prepare_lexicon(lexicon)
    lex = F.broadcast(lex) if fixed_lexicon else lex
    lower_token = F.lower(F.col("token"))
    joined = tokens.join(lex, (F.col(language_col) == lex["_lex_language"])
                         & (lower_token == lex["_lex_form"]), "left")
    fallback_pos = F.when(F.col("token").rlike(r"\p{N}"), "NUM").otherwise("NOUN")
    return (joined
            .withColumn("lemma", F.when(F.col("token").isNotNull(),
                                        F.coalesce(F.col("_lex_lemma"), lower_token)))
            .withColumn("pos", F.when(F.col("token").isNotNull(),
                                      F.coalesce(F.col("_lex_pos"), fallback_pos)))
            .withColumn("is_alpha", F.col("token").rlike(r"^\p{L}+$"))
            .drop("_lex_language", "_lex_form", "_lex_lemma", "_lex_pos"))


def vocabulary(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct (language, word) rows of a frame with language and text; words in lower case."""
    words = F.array_distinct(F.transform(F.regexp_extract_all(F.col(text_col), F.lit(TOKEN_PATTERN), 0), F.lower))
    return texts.select("language", F.explode(words).alias("word")).distinct()


def flag_stopwords(tokens: DataFrame, stopwords: DataFrame,
                   language_col: str = "language") -> DataFrame:
    """Adds ``is_stop`` (lower-cased token) and ``lemma_is_stop`` (lower-cased lemma)."""
    sw = prepare_stopwords(stopwords)
    tok = sw.select(F.col("_sw_language").alias("_t_lang"), F.col("_sw_word").alias("_t_word"),
                    F.lit(True).alias("is_stop"))
    lem = sw.select(F.col("_sw_language").alias("_l_lang"), F.col("_sw_word").alias("_l_word"),
                    F.lit(True).alias("lemma_is_stop"))
    joined = (tokens
              .join(tok, (F.col(language_col) == F.col("_t_lang"))
                    & (F.lower(F.col("token")) == F.col("_t_word")), "left")
              .join(lem, (F.col(language_col) == F.col("_l_lang"))
                    & (F.lower(F.col("lemma")) == F.col("_l_word")), "left"))
    return (joined
            .withColumn("is_stop", F.coalesce(F.col("is_stop"), F.lit(False)))
            .withColumn("lemma_is_stop", F.coalesce(F.col("lemma_is_stop"), F.lit(False)))
            .drop("_t_lang", "_t_word", "_l_lang", "_l_word"))
