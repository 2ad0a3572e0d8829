"""Turning prepared tasks into trend rows: one row per task, four stem arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.config import ADJECTIVE_POS, NOUN_POS, SUPPORTED_LANGUAGES, VERB_POS
from trendmill.functions.arrays import empty_strings
from trendmill.functions.language import is_supported
from trendmill.operators.annotate import Annotator, TOKEN_PATTERN, prepare_lexicon, prepare_stopwords, vocabulary
from trendmill.operators.sizing import small_lookup
from trendmill.operators.stems import category_stems, label_phrases
from trendmill.schemas import TRENDS_COLUMNS

_BASE = ["item_id", "feed_id", "language", "pub_date", "root_domain"]


def _prepared(tasks: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Languages without an annotator get no text and no labels."""
    supported = is_supported(F.col("language"), languages)
    return tasks.select(
        *_BASE,
        F.when(supported, F.coalesce(F.col("text"), F.lit(""))).otherwise(F.lit(""))
        .alias("text"),
        F.when(supported, F.coalesce(F.col("categories"), empty_strings()))
        .otherwise(empty_strings()).alias("categories"))


def _labels_of(df: DataFrame, languages: Sequence[str]) -> DataFrame:
    supported = is_supported(F.col("language"), languages)
    return df.filter(supported).select(
        "language", F.coalesce(F.col("categories"), empty_strings()).alias("categories"))


# What an element of an item is, and what it gives.
_ITEM, _WORD, _LABEL = 0, 1, 2
_NOTHING, _NOUN, _VERB, _ADJECTIVE, _CATEGORY = 0, 1, 2, 3, 4


def _listed_words(lexicon: DataFrame) -> DataFrame:
    """What the words of the lexicon give: language, source, value, kind, stem."""
    lemma, pos = F.coalesce("_lex_lemma", "_lex_form"), F.coalesce("_lex_pos", F.lit("NOUN"))
    kind = (F.when(lemma == "", _NOTHING).when(pos.isin(list(NOUN_POS)), _NOUN).when(pos.isin(list(VERB_POS)), _VERB)
            .when(pos.isin(list(ADJECTIVE_POS)), _ADJECTIVE).otherwise(_NOTHING))
    return prepare_lexicon(lexicon).select(
        F.col("_lex_language").alias("language"), F.lit(_WORD).alias("source"), F.col("_lex_form").alias("value"),
        kind.alias("kind"), F.lower(lemma).alias("stem"))


def mine_tasks(tasks: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
               languages: Sequence[str] = SUPPORTED_LANGUAGES,
               label_source: DataFrame | None = None, annotator: Annotator | None = None) -> DataFrame:
    """Exactly one trend row per task.

    ``tasks`` carries item_id, feed_id, language, pub_date, root_domain,
    categories and text, one row per item. Languages without an annotator get
    empty arrays; tasks with blank text and no labels still yield a row.

    The text tokens and the category labels of an item are exploded together
    into one frame, annotated by joins (stop words and lexicon for tokens, the
    stored per-label phrases for labels) and folded back into the four arrays
    by one aggregation. That sorts a row for every stem, so these rows are kept
    narrow: the item's other columns travel in a single row of their own, and
    words that give no stem are left out. A lexicon does not grow with the items, so it is
    sent to them: words are not shuffled to be looked up, and an item's stems are folded
    where its words are made.

    ``label_source`` (``language`` and ``categories`` columns) may name a
    cheaper frame holding at least the tasks' labels, such as the tasks before
    text extraction and reject filtering; phrases are built from its labels.

    An ``annotator`` takes the place of the lexicon. It gets every word of the tasks' texts
    and labels once, so a model behind it never sees a word twice.
    """
    prepared = _prepared(tasks, languages)
    source = prepared if label_source is None else _labels_of(label_source, languages)
    if annotator is not None:
        labels = source.select("language", F.array_join("categories", " ").alias("text"))
        lexicon = small_lookup(annotator(small_lookup(vocabulary(prepared.select("language", "text").unionByName(labels)))))
    listed = _listed_words(lexicon)
    # What an annotator returns grows with the words of the items, so its size decides.
    listed = F.broadcast(listed) if annotator is None else listed
    phrases = small_lookup(label_phrases(
        source.select("language", F.explode("categories").alias("label")), lexicon, stopwords))

    # Stems are sets of words made of letters, so each such word is needed once.
    tokens = F.filter(F.array_distinct(F.regexp_extract_all(F.col("text"), F.lit(TOKEN_PATTERN), 0)),
                      lambda x: x.rlike(r"^\p{L}+$"))

    def element(source: int, position: Column, value: Column) -> Column:
        return F.struct(F.lit(source).alias("source"), position.alias("position"), value.alias("value"))

    elements = F.concat(
        F.array(element(_ITEM, F.lit(0), F.col("item_id"))),
        F.transform(F.array_distinct(F.transform(tokens, F.lower)), lambda x: element(_WORD, F.lit(0), x)),
        F.transform("categories", lambda x, i: element(_LABEL, i, x)))
    rows = (prepared.select(*_BASE, F.explode(elements).alias("e"))
            .select("item_id", "language", "e.*", F.when(F.col("e.source") == _ITEM, F.struct(*_BASE[1:])).alias("item")))
    key = ["language", "source", "value"]
    stop = prepare_stopwords(stopwords).select(
        F.col("_sw_language").alias("language"), F.lit(_WORD).alias("source"), F.col("_sw_word").alias("value"))
    labels = phrases.select("language", F.lit(_LABEL).alias("source"), F.col("label").alias("value"), "phrase")
    # A word that the lexicon lacks is a noun.
    kind = F.coalesce("kind", F.when(F.col("phrase").isNotNull(), _CATEGORY).when(F.col("source") == _WORD, _NOUN)
                      .otherwise(_NOTHING))
    found = (rows.join(stop, key, "left_anti").join(listed, key, "left").join(labels, key, "left")
             .select("item_id", "item", kind.alias("kind"), "position", F.coalesce("stem", "phrase", "value").alias("stem"))
             .where((F.col("kind") != _NOTHING) | F.col("item").isNotNull()))

    def of_kind(kind: int) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("kind") == kind, F.col("stem"))))

    labelled = F.sort_array(F.collect_list(F.when(F.col("kind") == _CATEGORY, F.struct("position", "stem"))))
    out = found.groupBy("item_id").agg(
        F.first("item", ignorenulls=True).alias("item"), F.transform(labelled, lambda x: x["stem"]).alias("category_stems"),
        of_kind(_NOUN).alias("noun_stems"), of_kind(_VERB).alias("verb_stems"), of_kind(_ADJECTIVE).alias("adjective_stems"))
    return out.select("*", "item.*").select(*TRENDS_COLUMNS)
