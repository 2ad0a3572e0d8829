"""Guesses for words that the lexicon lacks, and mining with another annotator."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from trendmill.operators.mining import mine_tasks
from trendmill.operators.unknown_words import GUESSED_POS, extend_lexicon, guess_words, learn_endings
from trendmill.plans.text import annotate_tokens, route_language, unlisted_words

TASKS = "item_id string, feed_id string, language string, pub_date timestamp, root_domain string, categories array<string>, text string"


def test_guesses_for_a_fifth_of_the_lexicon(spark, sf001):
    lexicon = (spark.read.parquet(f"{sf001}/lexicon.parquet").where(F.col("pos").isin(*GUESSED_POS))
               .withColumn("part", F.pmod(F.xxhash64("form", "language"), F.lit(5))))
    asked = lexicon.where("part = 0")
    found = guess_words(asked.selectExpr("language", "form as word"), learn_endings(lexicon.where("part > 0")))
    both = asked.join(found.selectExpr("language", "word as form", "lemma as lemma_guess", "pos as pos_guess"), ["language", "form"])
    n, pos, lemma = both.selectExpr("count(*)", "avg(int(pos = pos_guess))", "avg(int(lower(lemma) = lemma_guess))").first()
    assert n == asked.count() and pos >= 0.7 and lemma >= 0.8


def test_longest_ending_that_enough_words_share_decides(spark):
    """Invented words: -ing is cut from verbs, -s from nouns."""
    forms = [("en", f"{stem}ing", stem, "VERB") for stem in ("balm", "corp", "delt", "frub")]
    forms += [("en", f"{stem}s", stem, "NOUN") for stem in ("gab", "hod", "jun", "kel", "lom")]
    lexicon = spark.createDataFrame(forms + [("en", "odding", "odding", "ADJ")], "language string, form string, lemma string, pos string")
    words = spark.createDataFrame([("en", w) for w in ("zorping", "wugs", "ing", "q")] + [("xx", "wugs")], "language string, word string")
    found = {(r.language, r.word): (r.lemma, r.pos) for r in guess_words(words, learn_endings(lexicon)).collect()}
    assert found["en", "zorping"] == ("zorp", "VERB") and found["en", "wugs"] == ("wug", "NOUN")
    assert found["xx", "wugs"] == ("wugs", "NOUN") and found["en", "ing"][0] and len(found) == 5
    extended = extend_lexicon(lexicon, words.union(lexicon.select("language", "form")))
    assert extended.count() == extended.select("language", "form").distinct().count() == 15


def test_unlisted_words_are_those_the_lexicon_lacks(spark, sf0001):
    known = {(r.language, r.form) for r in spark.read.parquet(f"{sf0001}/lexicon.parquet").collect()}
    languages = {r.item_id: r.language for r in route_language(spark, sf0001).collect()}
    expected = {}
    for r in annotate_tokens(spark, sf0001).where("is_alpha").collect():
        key = (languages[r.item_id], r.token.lower())
        if key not in known:
            expected.setdefault(key, set()).add(r.item_id)
    found = unlisted_words(spark, sf0001).collect()
    assert {(r.language, r.word): r.n_items for r in found} == {key: len(ids) for key, ids in expected.items()}
    assert found and all(r.lemma and r.lemma == r.lemma.lower() and r.pos in GUESSED_POS for r in found)


def test_mining_with_another_annotator(spark):
    """A stub takes words in -y for adjectives and everything else for verbs in capitals."""
    asked = []

    def stub(words):
        asked.extend((r.language, r.word) for r in words.collect())
        return words.selectExpr("language", "word as form", "upper(word) as lemma", "if(word like '%y', 'ADJ', 'VERB') as pos")

    tasks = spark.createDataFrame([("1", "f", "en", None, "", ["Runny Nose"], "Happy dogs bark. Dogs!"), ("2", "f", "en", None, "", [], "bark")], TASKS)
    empty = spark.createDataFrame([], "language string, form string, lemma string, pos string")
    stopwords = spark.createDataFrame([("en", "bark")], "language string, word string")
    rows = {r.item_id: r for r in mine_tasks(tasks, empty, stopwords, annotator=stub).collect()}
    assert sorted(asked) == [("en", w) for w in ("bark", "dogs", "happy", "nose", "runny")]
    assert (rows["1"].verb_stems, rows["1"].adjective_stems, rows["1"].noun_stems) == (["dogs"], ["happy"], [])
    assert [re.sub("[^a-z ]", "", c.lower()) for c in rows["1"].category_stems] == ["runny nose"] and rows["2"].verb_stems == []
