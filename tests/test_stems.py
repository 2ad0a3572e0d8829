"""Tokens, lemmas, stop words and stem arrays with a small lexicon built here."""

from __future__ import annotations


from trendmill.operators.annotate import annotate_tokens, flag_stopwords, tokenize
from trendmill.operators.mining import mine_tasks
from trendmill.operators.sizing import small_lookup
from trendmill.operators.stems import category_stems, collect_stems, text_stems

LEXICON = [
    ("en", "city", "city", "NOUN"), ("en", "lisbon", "Lisbon", "PROPN"),
    ("en", "paints", "paint", "VERB"), ("en", "painted", "paint", "VERB"), ("en", "has", "have", "AUX"),
    ("en", "riper", "ripe", "ADJ"), ("en", "slowly", "slowly", "ADV"), ("en", "overs", "over", "NOUN"),
    ("en", "the", "the", "DET"), ("en", "is", "be", "AUX"),
    ("en", "cats", "cat", "NOUN"), ("en", "dogs", "dog", "NOUN"),
    ("en", "fox", "fox", "NOUN"), ("en", "jumps", "jump", "VERB"),
    ("en", "quick", "quick", "ADJ"), ("en", "over", "over", "ADP"),
    ("de", "autos", "auto", "NOUN"), ("de", "die", "der", "DET"),
]
STOPWORDS = [("en", "the"), ("en", "over"), ("en", "is"), ("de", "die"), ("de", "der")]


def tables(spark):
    """The two lookups as stored tables, whose size Spark knows."""
    lex = spark.createDataFrame(LEXICON, "language string, form string, lemma string, pos string")
    sw = spark.createDataFrame(STOPWORDS, "language string, word string")
    return small_lookup(lex), small_lookup(sw)


def stems_of(spark, rows):
    lex, sw = tables(spark)
    texts = spark.createDataFrame(rows, "item_id string, language string, text string")
    return {r.item_id: (r.noun_stems, r.verb_stems, r.adjective_stems)
            for r in text_stems(texts, lex, sw).collect()}


def test_tokens_lemmas_and_fallbacks(spark):
    lex, sw = tables(spark)
    texts = spark.createDataFrame([("a", "en", "The City of abc123 walks, 42!")],
                                  "item_id string, language string, text string")
    tokens = flag_stopwords(annotate_tokens(tokenize(texts, ["item_id", "language"], "text"), lex),
                            sw)
    got = [(r.position, r.token, r.lemma, r.pos, r.is_alpha, r.is_stop)
           for r in tokens.orderBy("position").collect()]
    assert got == [(0, "The", "the", "DET", True, True),
                   (1, "City", "city", "NOUN", True, False),
                   (2, "of", "of", "NOUN", True, False),
                   (3, "abc123", "abc123", "NUM", False, False),
                   (4, "walks", "walks", "NOUN", True, False),
                   (5, "42", "42", "NUM", False, False)]


def test_which_tokens_become_stems(spark):
    """Each text shows one rule."""
    found = stems_of(spark, [
        ("names are nouns, sorted in lower case", "en", "Lisbon city LISBON"),
        ("forms of one verb are one stem; auxiliaries are none", "en", "painted has paints"),
        ("adverbs are left out", "en", "riper slowly"),
        ("the token is tested for stop words, not its lemma", "en", "over overs the"),
        ("tokens with digits are left out", "en", "city2 42"),
        ("unlisted words are nouns", "en", "Wumple"),
        ("blank text", "en", " \n"),
    ])
    assert found == {
        "names are nouns, sorted in lower case": (["city", "lisbon"], [], []),
        "forms of one verb are one stem; auxiliaries are none": ([], ["paint"], []),
        "adverbs are left out": ([], [], ["ripe"]),
        "the token is tested for stop words, not its lemma": (["over"], [], []),
        "tokens with digits are left out": ([], [], []),
        "unlisted words are nouns": (["wumple"], [], []),
        "blank text": ([], [], []),
    }


def test_category_phrases_keep_order_and_repeats(spark):
    lex, sw = tables(spark)
    items = spark.createDataFrame([
        ("a", "en", ["Cats", "The", "The Cats"]),
        ("b", "en", ["dogs <i>over</i> cats", "<b>The</b>", " "]),
        ("c", "de", ["Die Autos"]),
        ("d", "en", []),
    ], "item_id string, language string, categories array<string>")
    got = {r.item_id: r.category_stems for r in category_stems(items, lex, sw).collect()}
    assert got == {"a": ["cat", "cat"], "b": ["dog cat"], "c": ["auto"], "d": []}


def test_mine_tasks_gives_one_row_per_task(spark):
    lex, sw = tables(spark)
    tasks = spark.createDataFrame([
        ("i1", "f1", "en", None, "example.com", ["Cats"], "The City walks"),
        ("i2", "f1", "zh", None, "example.com", [], ""),
        ("i3", "f2", "en", None, "", [], ""),
    ], "item_id string, feed_id string, language string, pub_date timestamp, "
       "root_domain string, categories array<string>, text string")
    rows = {r.item_id: r for r in mine_tasks(tasks, lex, sw).collect()}
    assert set(rows) == {"i1", "i2", "i3"}
    assert rows["i1"].noun_stems == ["city", "walks"] and rows["i1"].category_stems == ["cat"]
    for k in ("i2", "i3"):
        r = rows[k]
        assert (r.category_stems, r.noun_stems, r.verb_stems, r.adjective_stems) == ([], [], [], [])


def test_mine_tasks_keeps_label_order_and_repeats(spark):
    lex, sw = tables(spark)
    tasks = spark.createDataFrame([
        ("i1", "f1", "en", None, "", ["dogs", "Cats", "The", "The Cats", "apple"], "quick fox"),
        ("i2", "f1", "en", None, "", ["zebra crossing", "Apple"], ""),
    ], "item_id string, feed_id string, language string, pub_date timestamp, "
       "root_domain string, categories array<string>, text string")
    rows = {r.item_id: r for r in mine_tasks(tasks, lex, sw).collect()}
    assert rows["i1"].category_stems == ["dog", "cat", "cat", "apple"]
    assert (rows["i1"].noun_stems, rows["i1"].adjective_stems) == (["fox"], ["quick"])
    assert rows["i2"].category_stems == ["zebra crossing", "apple"]
    assert rows["i2"].noun_stems == []


def test_collect_stems_reuses_item_partitioning(spark):
    lex, sw = tables(spark)
    texts = (spark.createDataFrame([("a", "en", "City")], "item_id string, language string, text string")
             .repartition(4, "item_id"))
    tokens = flag_stopwords(annotate_tokens(
        tokenize(texts, ["item_id", "language"], "text", keep_empty=True), lex), sw)
    plan = collect_stems(tokens)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(item_id") <= 1
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan


def test_stems_are_collected_without_sorting_or_moving_tokens(spark):
    _, sw = tables(spark)
    large = small_lookup(spark.createDataFrame(
        LEXICON + [("en", f"word{i}", f"lemma{i}", "NOUN") for i in range(5000)],
        "language string, form string, lemma string, pos string"))
    texts = (spark.createDataFrame([("a", "en", "Dogs, dogs, DOGS! The fox jumps over 12 cats"), ("b", "en", "12 12"), ("c", "en", None),
                                    (None, "en", "quick dogs")], "item_id string, language string, text string")
             .dropDuplicates(["item_id"]))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20KB")
    try:
        tokens = tokenize(texts, ["item_id", "language"], "text", keep_empty=True, distinct=True)
        stems = collect_stems(flag_stopwords(annotate_tokens(tokens, large, fixed_lexicon=True), sw))
        plan = stems._jdf.queryExecution().executedPlan().toString()
        rows = {r.item_id: (r.noun_stems, r.verb_stems, r.adjective_stems) for r in stems.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning(item_id") == 1
    assert rows == {"a": (["cat", "dog", "fox"], ["jump"], []), "b": ([], [], []), "c": ([], [], []), None: (["dog"], [], ["quick"])}


def test_mine_tasks_plan_broadcasts_lookups_and_runs_no_python(spark):
    lex, sw = tables(spark)
    tasks = spark.createDataFrame([
        ("i1", "f1", "en", None, "example.com", ["<b>Cats</b>"], "The City walks"),
        ("i2", "f2", "en", None, "", [], "quick fox"),
    ], "item_id string, feed_id string, language string, pub_date timestamp, "
       "root_domain string, categories array<string>, text string").repartition(4, "item_id")
    plan = mine_tasks(tasks, lex, sw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    # Label phrases (the only markup work) are computed and stored beforehand.
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_words_are_not_shuffled_to_a_large_lexicon(spark):
    _, sw = tables(spark)
    large = small_lookup(spark.createDataFrame(
        LEXICON + [("en", f"word{i}", f"lemma{i}", "NOUN") for i in range(5000)],
        "language string, form string, lemma string, pos string"))
    tasks = spark.createDataFrame([
        ("i1", "f1", "en", None, "example.com", ["Cats", "Dogs", "cats"], "Painted dogs, dogs, a quick fox over Lisbon"),
        ("i2", "f1", "en", None, "", None, None), (None, "f2", "en", None, "", ["Cats"], "riper"),
    ], "item_id string, feed_id string, language string, pub_date timestamp, "
       "root_domain string, categories array<string>, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20KB")
    try:
        mined = mine_tasks(tasks, large, sw)
        plan = mined._jdf.queryExecution().executedPlan().toString()
        rows = {r.item_id: r for r in mined.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan
    assert rows["i1"].category_stems == ["cat", "dog", "cat"]
    assert (rows["i1"].noun_stems, rows["i1"].verb_stems) == (["a", "dog", "fox", "lisbon"], ["paint"])
    assert rows["i2"].noun_stems == rows["i2"].category_stems == []
    assert rows[None].adjective_stems == ["ripe"] and rows[None].category_stems == ["cat"]


def test_mine_tasks_sorts_narrow_rows(spark):
    lex, sw = tables(spark)
    tasks = spark.createDataFrame([("i1", "f1", "en", None, "example.com", ["Cats"], "The City walks")],
                                  "item_id string, feed_id string, language string, pub_date timestamp, "
                                  "root_domain string, categories array<string>, text string")
    plan = mine_tasks(tasks, lex, sw)._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "ObjectHashAggregate(keys=[" in line]
    assert grouped and not any("root_domain" in line.split("functions=")[0] for line in grouped)
