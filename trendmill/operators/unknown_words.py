"""Lemma and part of speech of words that the lexicon lacks, guessed from their endings.

The lexicon shows how a language inflects: which endings its verbs have, and what turns
them into lemmas. Every form votes for each of its endings, up to ``LONGEST`` letters, with
its part of speech and with the change that leads to its lemma. A new word follows the
longest ending on which enough forms agree. All of this is counting and joining, so it
runs on a corpus' vocabulary of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.operators.sizing import small_lookup

GUESSED_POS = ("NOUN", "PROPN", "VERB", "ADJ")

# Letters of an ending, and forms that must share one before it counts.
LONGEST, AGREEING = 6, 3


def _endings(word: Column) -> Column:
    """The endings of a word from the longest to the empty one."""
    return F.transform(F.sequence(F.least(F.lit(LONGEST), F.char_length(word)), F.lit(0)), lambda n: F.right(word, n))


def _best(votes: DataFrame, keys: list[str], choice: list[str]) -> DataFrame:
    """Of the choices under each key the most frequent one (ties: the least), with all votes."""
    counted = votes.groupBy(*keys, *choice).agg(F.count("*").alias("n"))
    ranked = counted.groupBy(*keys).agg(F.sum("n").alias("votes"), F.min(F.struct((-F.col("n")).alias("rank"), *choice)).alias("best"))
    return ranked.select(*keys, "votes", *(F.col(f"best.{name}").alias(name) for name in choice))


def learn_endings(lexicon: DataFrame) -> DataFrame:
    """What each ending of a language says: language, ending, pos, cut and added, votes.

    ``cut`` letters are taken off a form and ``added`` is put there to get its lemma. One
    part of speech is chosen per ending, and then the change most usual for that one.
    """
    forms = (lexicon.where(F.col("pos").isin(*GUESSED_POS))
             .select(F.lower("language").alias("language"), F.lower("form").alias("form"), F.lower("lemma").alias("lemma"), "pos")
             .where("form != '' and lemma != ''").dropDuplicates(["language", "form"]))
    shared = F.aggregate(F.sequence(F.lit(1), F.char_length("form")), F.lit(0),
                         lambda most, n: F.when(F.left("form", n) == F.left("lemma", n), n).otherwise(most))
    rows = small_lookup(forms.withColumn("shared", shared).select(
        "language", "pos", (F.char_length("form") - F.col("shared")).alias("cut"),
        F.substring("lemma", F.col("shared") + 1, F.char_length("lemma")).alias("added"), F.explode(_endings(F.col("form"))).alias("ending")))
    pos = _best(rows, ["language", "ending"], ["pos"])
    # A change that takes off more than the ending says nothing about other words.
    changes = _best(rows.where(F.col("cut") <= F.char_length("ending")), ["language", "ending", "pos"], ["cut", "added"]).drop("votes")
    return small_lookup(pos.join(changes, ["language", "ending", "pos"], "left"))


def guess_words(words: DataFrame, endings: DataFrame) -> DataFrame:
    """Adds lemma and pos to ``words`` (language, word), one row per word.

    Both follow the longest known ending that enough forms share; the lemma may need a
    longer or shorter one than the part of speech does. A word of a language without any
    lexicon is a noun and its own lemma.
    """
    known = endings.where((F.col("votes") >= AGREEING) | (F.col("ending") == ""))
    asked = words.select("language", "word", F.explode(_endings(F.col("word"))).alias("ending"))
    found = asked.join(known, ["language", "ending"], "left").groupBy("language", "word").agg(
        F.max_by("pos", F.when(F.col("pos").isNotNull(), F.char_length("ending"))).alias("pos"),
        F.max_by(F.struct("cut", "added"), F.when(F.col("cut").isNotNull(), F.char_length("ending"))).alias("change"))
    lemma = F.concat(F.left("word", F.char_length("word") - F.col("change.cut")), F.col("change.added"))
    return found.select("language", "word", F.when(lemma != "", lemma).otherwise(F.col("word")).alias("lemma"), F.coalesce("pos", F.lit("NOUN")).alias("pos"))


def extend_lexicon(lexicon: DataFrame, words: DataFrame) -> DataFrame:
    """The lexicon with guesses for those of ``words`` (language, word) that it lacks."""
    known = lexicon.select(F.lower("language").alias("language"), F.lower("form").alias("word"))
    missing = words.select("language", "word").distinct().join(known, ["language", "word"], "left_anti")
    guessed = guess_words(missing, learn_endings(lexicon)).withColumnRenamed("word", "form")
    return lexicon.select("language", "form", "lemma", "pos").unionByName(guessed)
