"""Source mixing against its rules, and packing as an exact round trip."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, with_clashing_columns, words
from trendmill.llm.packing import best_fit, pack, pack_documents
from trendmill.llm.source_mixing import mix_sources, mixed_documents


def expected_targets(sizes):
    """Reshare by weight until no source is above three times its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {name: n % 3 + 1 for n, name in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [name for name in names if name not in capped]
        left = total - sum(capped.values())
        shares = {name: left * weight[name] / sum(weight[f] for f in free) for name in free}
        over = [name for name in free if shares[name] > 3 * sizes[name]]
        if not over:
            return capped | shares
        capped |= {name: 3.0 * sizes[name] for name in over}


def mixed_corpus(spark, seed=1):
    draw = random.Random(seed)
    sources = [draw.choice(["a", "b", "b", "b", "b", "c", "d", "d", None, "tiny", "é"]) for _ in range(3000)]
    texts = [" ".join(words(draw, draw.choice([3, 20, 50, 90] + [400] * (s == "b")))) for s in sources]
    texts[:6] = [None, "", " ", texts[7], (5, "one two"), (5, "one two")]
    return documents(spark, texts, sources)


def test_every_source_comes_near_its_target(spark):
    found = mix_sources(with_clashing_columns(mixed_corpus(spark))).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for row in found:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
    assert len(found) == 3000 and {r.source_size for r in found} == set(sizes.values())
    assert target == pytest.approx(expected_targets(sizes))
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= max(60, 0.005 * wanted), source


def test_reruns_and_other_partitions_draw_alike(spark):
    docs = mixed_corpus(spark, 2)
    rows = [sorted(map(str, mix_sources(d).collect())) for d in (docs, docs.repartition(13))]
    assert rows[0] == rows[1]


def test_the_mix_holds_rows_as_often_as_taken(spark):
    docs = with_clashing_columns(mixed_corpus(spark, 3).where("doc_id > 5"))
    drawn = {r.doc_id: r.copies for r in mix_sources(docs).collect() if r.copies}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == drawn


def test_empty_tables(spark):
    nothing = documents(spark, [])
    assert mix_sources(nothing).count() == mixed_documents(nothing).count() == pack_documents(nothing).count() == 0


def test_texts_without_words_mix_to_nothing(spark):
    assert {r.taken for r in mix_sources(documents(spark, [None, "", " "])).collect()} == {0}


def test_packed_sequences_hold_every_token_once(spark):
    draw = random.Random(4)
    texts = [" ".join(words(draw, draw.choice([1, 5, 40, 90, 200, 900]))) for _ in range(300)]
    texts += [None, "", " " * 3000, "<|endoftext|> it's 12 o'clock\n\n  ok", "é \x00" * 50]
    docs = documents(spark, texts)
    rows = pack_documents(with_clashing_columns(docs)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append((row.offset, row.length))
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = sorted(pieces.pop(doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024)))
        assert [r.start for r in own] == [sum(r.length for r in own[:n]) for n in range(len(own))]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
        assert sum(r.length for r in own) == len(ids)
    assert not pieces
    for placed in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(placed)]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 1024
    in_one_task = len(best_fit(np.array([r.length for r in rows]), 1024)[2])
    assert len(sequences) <= 1 + 1.01 * in_one_task


def test_best_fit_takes_the_fullest_bin_with_room():
    bins, offsets, filled = best_fit(np.array([5, 7, 3, 2, 3]), 10)
    assert filled.tolist() == [10, 10] and bins.tolist() == [1, 0, 0, 1, 1] and offsets.tolist() == [0, 0, 7, 8, 5]


def test_underfull_bins_merge_across_tasks(spark):
    """Many tasks each hold a few pieces; merged, they fill their sequences."""
    from pyspark.sql import functions as F

    pieces = spark.range(0, 4000, 1, 40).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(0).cast("long").alias("start"),
        (F.pmod(F.xxhash64("id"), F.lit(700)) + 1).alias("length"), F.lit(0).cast("long").alias("ids_crc32"))
    packed = pack(pieces, task_items=500)
    total = pieces.agg(F.sum("length")).first()[0]
    assert packed.count() == 4000
    assert packed.select("sequence_id").distinct().count() <= 1.02 * total / 1024
