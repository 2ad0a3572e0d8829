"""Vector search against brute force, page texts on made-up pages, and held-out accuracy."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, with_clashing_columns
from trendmill.llm.html_text import extract_text
from trendmill.llm.language_id import document_languages, identify, learn_profiles
from trendmill.llm.toxicity import (backoff_counts, count_grams, drop_toxic, log_ratios, one_of_each_text, packed,
                                    score_documents, word_scores)
from trendmill.llm.vector_search import nearest, quantized


def best_by_brute_force(vectors, top):
    whole = {n: np.floor(64 * np.array(v)) for n, v in vectors.items()}
    return {(q, rank, n, int(score)) for q in whole if q % 20 == 0 for rank, (score, n) in enumerate(
        sorted(((whole[q] @ v, n) for n, v in whole.items() if n != q), key=lambda x: (-x[0], x[1]))[:top], 1)}


@pytest.mark.parametrize("n, top, block", [(900, 20, 100), (900, 20, 10_000), (12, 20, 5)])
def test_search_matches_brute_force(spark, n, top, block):
    draw = np.random.default_rng(n)
    centres = draw.normal(size=(6, 16))
    vectors = {i: (centres[draw.integers(6)] + draw.normal(size=16) * 0.3).round(2).tolist() for i in range(n)}
    vectors |= {i: vectors[0] for i in range(2, min(n, 60))}  # many ties
    rows = [(i, v, "x") for i, v in vectors.items()] + [
        (n + 20, None, "x"), (n + 21, [1.0, None] + [0.0] * 14, "x"), (n + 22, [float("nan")] * 16, "x"),
        (n + 23, [float("inf")] * 16, "x"), (None, vectors[1], "x"), (3, vectors[3], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = {tuple(r) for r in nearest(quantized(table), top, block_vectors=block).collect()}
    assert found == best_by_brute_force(vectors, top)


def test_search_in_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(quantized(table)).count() == 0


PAGE = """<!doctype html><html><head><title>No</title><style>p {{}}</style></head><body class="page p{n}">
<header class="top"><h1>Daily</h1><p>Site name</p></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="wrap"><div class="story s{n}"><h1>{title}</h1><p>{first}<p>Fish &amp; chips&nbsp;&#8211; caf&eacute;
 <b>bold</b>ly   said.</p></div>
<div class="sidebar"><p>{noise}</p></div></div><script>var a = "<p>no</p>";</script>
<div class="comments"><p>First!</p></div><footer>(c)</footer></body></html>"""


def test_pages_are_read_along_the_paths_of_their_host(spark):
    """Made-up pages of one template; one has an article far shorter than its sidebar."""
    long, short = "Some words of prose. " * 30, "Brief."
    pages = [(n, f"https://news.example/{n}", PAGE.format(n=n, title=f"Title {n}", first=short if n == 9 else long,
                                                          noise="Read this too. " * 20)) for n in range(10)]
    pages += [(20, "https://news.example/x", None), (21, None, ""), (22, "odd", "plain <b>text"), (23, None, "<div><p>cut off <a hre")]
    table = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, paths string")
    found = {r.page_id: r.text for r in extract_text(table).collect()}
    for n in range(10):
        first = (short if n == 9 else long).strip()
        assert found[n] == f"Title {n} {first} Fish & chips – café boldly said."
    assert (found[20], found[21], found[22], found[23]) == ("", "", "plain text", "cut off")
    assert extract_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("opened, closed", [
    ('<div class="content with-sidebar">', "</div>"), ('<div id="page" class="has-sidebar">', "</div>"),
    ('<main class="no-ads">', "</main>"), ('<article class="post comments-open">', "</article>"),
    ('<div class="layout right-sidebar">', "</div>")])
def test_layout_classes_do_not_hide_the_article(spark, opened, closed):
    """Made-up pages whose article stands in an element named after what is beside it."""
    prose = "Some words of prose. " * 30
    html = (f'<body><div class="site-nav"><p>Start</p></div>{opened}<h1>Title</h1><p>{prose}</p><div class="ad-slot"><p>Buy!</p></div>'
            f'<div class="post-comments"><p>First!</p></div>{closed}<div class="left-sidebar"><p>More</p></div></body>')
    table = spark.createDataFrame([(1, "https://news.example/1", html)], "page_id long, url string, html string")
    assert extract_text(table).first().text == f"Title {prose.strip()}"


@pytest.mark.parametrize("html, text", [
    ('<p>One <span class="ad">Buy <b>it</b> now</span> two <a class="share-link" href="/s">Share</a> three</p>', "One two three"),
    ('<p>One <span class="ad">Buy<p>two</p>', "One two"),
    ('<span class="sponsored"><div><h1>Never closed</h1><p>The article</p></div>', "Never closed The article"),
    ('<p>The article</p><a class="ad" href="/x"><div>Buy</div></a><h1>End</h1>', "The article End"),
    ("<div>" * 50_000 + "Deep" + "</b>" * 1000, "Deep")])
def test_adverts_within_paragraphs_and_very_deep_pages(spark, html, text):
    """Made-up pages; adverts in a line go, and an unclosed one does not take the article with it."""
    table = spark.createDataFrame([(1, "https://news.example/1", html)], "page_id long, url string, html string")
    assert extract_text(table).first().text == text


def test_toxicity_on_held_out_documents(spark, data_dir):
    """Most toxic documents are found, and false alarms do not grow with the length of a text."""
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").dropna().distinct()
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("doc_id", "size(split(trim(text), '[ \\n]+')) as n_words")
    rows = score_documents(spark, root).where("held_out").join(labels, "doc_id").join(docs, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    assert len(toxic) > 20 and sum(toxic) / len(toxic) >= 0.9
    for least, most in ((0, 50), (50, 200), (200, 1000), (1000, 10**9)):
        clean = [r.predicted for r in rows if not r.toxic and least < r.n_words <= most]
        assert len(clean) > 50 and sum(clean) / len(clean) <= 0.05
    assert all(0 <= r.score <= 1 for r in rows)


def test_log_ratios_equal_kneser_ney_probabilities(spark):
    """Both models computed letter by letter from counts in dictionaries."""
    draw = random.Random(9)
    texts = [(" ".join("".join(draw.choices("abc", k=draw.randrange(1, 7))) for _ in range(6)), n % 3 == 0) for n in range(30)]
    counts, follows = (defaultdict(Counter), defaultdict(Counter)), defaultdict(Counter)
    vocabulary = {word for text, _ in texts for word in text.split()}
    for text, toxic in texts:
        for word in set(text.split()):
            for at, letter in enumerate(word + ".", 1):
                counts[toxic]["^" + word[:at - 1]][letter] += 1
    for word in vocabulary:
        for at, letter in enumerate(word + ".", 1):
            follows[("^" + word)[max(0, at - 4):at]][letter] += 1

    def probability(toxic, context, letter):
        seen, short = counts[toxic].get(context, Counter()), follows[context[-4:]]
        shared = short[letter] / short.total()
        return shared if not seen else max(seen[letter] - 0.75, 0) / seen.total() + 0.75 * len(seen) / seen.total() * shared

    expected = {word: sum(np.log(probability(True, "^" + word[:at], letter) / probability(False, "^" + word[:at], letter))
                          for at, letter in enumerate(word + ".")) for word in vocabulary}
    docs = documents(spark, [text for text, _ in texts])
    grams = count_grams(spark.createDataFrame(texts, "text string, toxic boolean"))
    found = word_scores(sorted(vocabulary), packed(log_ratios(grams, backoff_counts(docs))))
    assert found == pytest.approx([expected[word] for word in sorted(vocabulary)], abs=0.05)


def test_letter_counts_are_dealt_out_once(spark):
    texts = spark.createDataFrame([("river stone", True), ("river garden", False)], "text string, toxic boolean")
    ratios = log_ratios(count_grams(texts), backoff_counts(texts))
    plan = ratios._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(backoff_context") == 1 and "Join" not in plan


def test_sample_texts_are_not_shuffled(spark, tmp_path):
    spark.createDataFrame([(0, "river"), (1, "stone"), (2, "river"), (3, "")], "row long, text string").coalesce(1).write.parquet(f"{tmp_path}/sample")
    texts = one_of_each_text(spark.read.parquet(f"{tmp_path}/sample"))
    assert sorted(tuple(r) for r in texts.select("row", "text").collect()) == [(0, "river"), (1, "stone"), (3, "")]
    assert "Exchange hashpartitioning" not in texts._jdf.queryExecution().executedPlan().toString()


def test_letter_counts_are_shuffled_in_few_columns(spark):
    """A letter and its context name the longer run of letters, which needs no hash of its own."""
    texts = spark.createDataFrame([("river stone", True)], "text string, toxic boolean")
    assert len(count_grams(texts).columns) == 5 and len(backoff_counts(texts).columns) == 3
    contexts = [r.backoff_context for r in count_grams(texts.coalesce(1)).coalesce(1).collect()]
    assert len(set(contexts)) == 1 + sum(a != b for a, b in zip(contexts, contexts[1:]))


def test_toxicity_of_odd_rows(spark):
    """Made-up texts: a nonsense word stands for abuse."""
    draw = random.Random(5)
    plain = [" ".join(draw.choices("river stone garden winter letter market evening window".split(), k=12)) for _ in range(200)]
    texts = [text + " zxqvort" if n % 4 == 0 else text for n, text in enumerate(plain)]
    texts += [None, "", "  ", "zxqvort", (3, texts[3]), (None, "river")]
    docs = with_clashing_columns(documents(spark, texts))
    labels = spark.createDataFrame([(n, int(n % 4 == 0), "x") for n in range(200)] + [(None, 1, "x"), (5, None, "x"), (999, 1, "x")],
                                   "doc_id long, toxic int, text string")
    left = drop_toxic(docs, labels)
    assert left.columns == docs.columns
    ids = {r.doc_id for r in left.collect()}
    assert ids == {n for n in range(200) if n % 4} | {200, 201, 202, None}
    assert drop_toxic(docs, labels.limit(0)).count() == docs.count()
    assert drop_toxic(docs.limit(0), labels).count() == 0


def test_languages_of_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").where("lang is not null")
    found = document_languages(spark, root).where("held_out and lang_pred != 'und'").join(docs, "doc_id")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 500 and right / total >= 0.95


def test_languages_of_odd_rows(spark):
    table = spark.createDataFrame([(1, "der hund und die katze", "de"), (2, "the dog and the cat", "en"), (3, None, "en"), (4, "x", None)],
                                  "doc_id long, text string, lang string")
    profiles = learn_profiles(table)
    asked = with_clashing_columns(documents(spark, [None, "", "123 !?", "THE CAT and the dog", "und der hund", (0, None)]))
    assert [r.lang_pred for r in identify(asked, profiles).collect()] == ["und", "und", "und", "en", "de", "und"]
    assert {r.lang_pred for r in identify(asked, learn_profiles(table.limit(0))).collect()} == {"und"}
