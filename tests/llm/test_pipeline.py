"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

from corpus_pipeline import STAGES
from trendmill.llm.storage import read_corpus, stored


def test_stages_hand_on_what_they_keep(spark, sf001):
    docs = read_corpus(spark, sf001, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in STAGES:
        before, docs = docs, stored(stage(spark, docs, sf001), f"test-{name}")
        counts.append(docs.count())
        if name == "packing":
            assert docs.select("doc_id").distinct().count() == before.select("doc_id").distinct().count()
        else:
            assert docs.columns == columns
            assert docs.join(before, "doc_id", "left_anti").isEmpty()
    toxic, exact, near = counts[1:4]
    assert counts[0] > toxic > exact > near > 0


def test_stages_take_an_empty_table(spark, sf001):
    docs = read_corpus(spark, sf001, "documents").limit(0)
    for _, stage in STAGES:
        docs = stage(spark, docs, sf001)
        assert docs.count() == 0
        docs = read_corpus(spark, sf001, "documents").limit(0)
