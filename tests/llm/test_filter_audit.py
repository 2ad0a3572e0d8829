"""The filter audit against applying the filters one after another, in every order."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from tests.llm.corpus import documents, with_clashing_columns, words
from trendmill.llm.filter_audit import audit_filters, document_failures, filter_interactions, survivors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(draw):
    """Texts that fail any mix of the filters, copies and odd rows among them."""
    texts = []
    for _ in range(80):
        text = words(draw, draw.choice([5, 49, 50, 90]), draw.choice([15, 5000]))
        if draw.random() < 0.3:
            text = [word.upper() for word in text]
        if draw.random() < 0.3:
            text.append(draw.choice("#$%&*|"))
        texts.append(draw.choice([" ", "\n", " \t"]).join(text))
    return texts + draw.choices(texts, k=30) + [None, "", " ", None, "A" * 5 + "b" * 95, "A" * 6 + "b" * 94, "x " * 300_000]


def failed(row, rows):
    text = row.text or ""
    units = WORD.findall(text)
    return {"A": len(units) < 50, "B": 100 * len(set(units)) < 65 * len(units),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((other.text or "") == text and other.doc_id < row.doc_id for other in rows)}


def test_every_step_of_every_order_matches_filtering(spark):
    draw = random.Random(21)
    texts = made_up_texts(draw)
    docs = documents(spark, texts, [draw.choice(["web", "books", None, ""]) for _ in texts])
    labels = [(n, draw.choice([0, 1, None]), draw.choice([0, 1])) for n in range(0, len(texts), 2)]
    rows = docs.collect()
    faults = {r.doc_id: failed(r, rows) for r in rows}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    expected, removals = {}, Counter()
    for part in {r.source or "" for r in rows}:
        ids = {r.doc_id for r in rows if (r.source or "") == part}
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, name in enumerate(order, 1):
                fails = {i for i in ids if faults[i][name]}
                gone = left & fails
                alone = {i for i in fails if sum(faults[i].values()) == 1}
                left = left - gone
                removals[part, name] += len(gone)
                expected[part, order, step] = (len(left), len(gone), len(fails - gone), len(alone), len(gone & good), len(gone & toxic))
    table = with_clashing_columns(docs)
    found = audit_filters(document_failures(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    assert {tuple(r)[:3]: tuple(r)[3:9] for r in found} == expected and len(found) == len(expected)
    assert all(r.shapley == removals[r.part, r.filter_order[r.step - 1]] for r in found)


def test_walk_agrees_with_direct_counts():
    cells = np.random.default_rng(5).integers(0, 9, (3, 16, 2))
    states = survivors(cells)
    for active in range(16):
        assert (states[:, active] == cells[:, [p for p in range(16) if not p & active]].sum(axis=1)).all()


def test_empty_tables_and_missing_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(document_failures(documents(spark, []), none)).count() == 0
    found = audit_filters(document_failures(documents(spark, ["a"]), none)).collect()
    assert len(found) == 600 and not any(r.good_lost or r.toxic_lost for r in found)


def test_folder_job_covers_all_documents(spark, sf0001):
    found = filter_interactions(spark, sf0001)
    total = found.where("step = 1 and filter_order = 'ABCDE'").selectExpr("sum(kept + removed)").first()[0]
    assert total == spark.read.parquet(f"{sf0001}/documents.parquet").count()
