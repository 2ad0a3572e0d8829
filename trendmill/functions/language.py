"""Language tags: normalization, resolution and routing to an annotator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendmill.config import DEFAULT_LANGUAGE, SUPPORTED_LANGUAGES
from trendmill.functions.text import unicode_trim


def normalize_language(col: Column) -> Column:
    """Reduce a free-form tag to two lower-case characters or NULL.

    Trim and lower-case; keep the first two letters when there are at least
    two, else the first two characters when there are two, else NULL. This is
    truncation, not a lookup: 'german' gives 'ge' and '12' gives '12'.
    """
    cleaned = F.lower(unicode_trim(col))
    letters = F.regexp_replace(cleaned, r"\P{L}", "")
    return (F.when(F.length(letters) >= 2, F.substring(letters, 1, 2))
            .when(F.length(cleaned) >= 2, F.substring(cleaned, 1, 2)))


def resolved_language(item_tag: Column, feed_tag: Column,
                      default: str = DEFAULT_LANGUAGE) -> Column:
    """The item's normalized tag, else the feed's, else the default."""
    return F.coalesce(normalize_language(item_tag), normalize_language(feed_tag),
                      F.lit(default))


def language_defaulted(item_tag: Column, feed_tag: Column) -> Column:
    return normalize_language(item_tag).isNull() & normalize_language(feed_tag).isNull()


def language_code(language: Column) -> Column:
    """Lower-cased part of a tag before the first '-'."""
    return F.lower(F.substring_index(language, "-", 1))


def is_supported(language: Column,
                 languages: Sequence[str] = SUPPORTED_LANGUAGES) -> Column:
    return F.coalesce(language_code(language).isin(list(languages)), F.lit(False))
