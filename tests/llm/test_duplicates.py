"""Duplicate removal against brute force: whole texts, passages, byte strings, near copies."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpus import documents, repetitive_texts, with_clashing_columns, words
from trendmill.llm.byte_dedup import drop_repeated_strings
from trendmill.llm.exact_dedup import bucket_directory, drop_exact_copies, exact_groups
from trendmill.llm.near_dedup import drop_near_copies, near_duplicate_groups
from trendmill.llm.passage_dedup import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def uncovered(units, windows_seen, width):
    """The units of a text that no repeated window covers."""
    gone = [False] * len(units)
    for start in range(len(units) - width + 1):
        if windows_seen[tuple(units[start:start + width])] > 1:
            gone[start:start + width] = [True] * width
    return [unit for unit, drop in zip(units, gone) if not drop], gone


def window_counts(texts, width):
    return Counter(tuple(units[n:n + width]) for units in texts for n in range(len(units) - width + 1))


def test_exact_groups_match_brute_force(spark):
    docs = documents(spark, repetitive_texts(1))
    rows = docs.collect()
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row.text or "")].append(row)
    expected = Counter()
    for text, members in groups.items():
        best = min(members, key=lambda r: (-len(r.text or ""), r.doc_id is None, r.doc_id))
        expected.update((r.doc_id, best.doc_id, len(members), sha256(text.encode()).hexdigest()) for r in members)
    found = exact_groups(docs, bucket_entries=3).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_directory_doubles_until_no_bucket_is_overfull(spark):
    from pyspark.sql import functions as F

    keys = spark.range(1000).select(F.xxhash64("id").alias("key"))
    directory, depth = bucket_directory(keys, bucket_entries=50)
    slots = keys.select(F.shiftrightunsigned("key", 64 - depth).alias("slot")).join(directory, "slot")
    sizes = [r["count"] for r in slots.groupBy("bucket").count().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 50


def test_dropping_exact_copies_keeps_columns_and_one_row_of_each_text(spark):
    docs = with_clashing_columns(documents(spark, repetitive_texts(2)))
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    plain = Counter(re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in left.collect())
    assert plain.keys() == {re.sub(r"[\x20\x09-\x0D]", "", r.text or "") for r in docs.collect()}
    assert set(plain.values()) == {1}


@pytest.mark.parametrize("seed, width, gram", [(3, 35, 12), (4, 6, 3)])
def test_passages_match_brute_force(spark, seed, width, gram):
    docs = documents(spark, repetitive_texts(seed))
    texts = [(r.doc_id, WORD.findall(r.text or "")) for r in docs.collect()]
    seen = window_counts([t for _, t in texts], width)
    expected = Counter()
    for doc_id, units in texts:
        left, gone = uncovered(units, seen, width)
        expected[doc_id, " ".join(left), len(units), sum(gone)] += 1
    found = Counter(tuple(r) for r in drop_repeated_passages(with_clashing_columns(docs), width, gram)
                    .select("doc_id", "text", "n_words", "n_removed").collect())
    assert found == expected


@pytest.mark.parametrize("seed, width, gram", [(5, 200, 64), (6, 30, 9)])
def test_byte_strings_match_brute_force(spark, seed, width, gram):
    docs = documents(spark, repetitive_texts(seed))
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = window_counts([t for _, t in texts], width)
    expected = Counter()
    for doc_id, data in texts:
        left, gone = uncovered(data, seen, width)
        spans = sum(b and not a for a, b in zip([False, *gone], gone))
        expected[doc_id, bytes(left), len(data), sum(gone), spans] += 1
    found = Counter((r.doc_id, bytes(r.content), r.n_bytes, r.n_removed, r.n_spans)
                    for r in drop_repeated_strings(with_clashing_columns(docs), width, gram).collect())
    assert found == expected


def test_lines_repeated_within_one_document_only_are_removed(spark):
    """Lines as long as a window is wide without its anchor, so that each window holds its anchor once."""
    draw = random.Random(12)
    line = " ".join(words(draw, 24)) + "\n"
    found = drop_repeated_passages(documents(spark, [line * 3, " ".join(words(draw, 90))])).collect()
    assert {(r.doc_id, r.n_words, r.n_removed) for r in found} == {(0, 72, 72), (1, 90, 0)}
    line = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=136)) + "\n"
    found = drop_repeated_strings(documents(spark, [line * 3, " ".join(words(draw, 90))])).collect()
    assert {(r.doc_id, r.n_removed) for r in found} == {(0, 411), (1, 0)}


def test_anchors_with_many_surroundings_are_compared_across_buckets(spark):
    """One phrase in many settings, some of which agree, dealt to buckets of a few blocks each."""
    draw = random.Random(7)
    phrase = "the same old phrase in all of them"
    ends = [" ".join(words(draw, 8)) for _ in range(10)]
    texts = [f"{' '.join(words(draw, 8))} {phrase} {draw.choice(ends)} {' '.join(words(draw, 5))}" for _ in range(60)]
    seen = window_counts([t.encode() for t in texts], 50)
    expected = {n: bytes(uncovered(t.encode(), seen, 50)[0]) for n, t in enumerate(texts)}
    found = {r.doc_id: bytes(r.content) for r in drop_repeated_strings(documents(spark, texts), 50, 20, bucket_bytes=200).collect()}
    assert found == expected


def test_very_long_texts_are_cut_and_compared_whole(spark):
    """Longer than what is hashed or sorted at once: a loop, and a text that stands twice with one byte changed."""
    draw = random.Random(15)
    long = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=700_000))
    at = 400_000
    docs = documents(spark, ["xy " * 400_000, long, long[:at] + "#" + long[at + 1:], "short"])
    found = {r.doc_id: (r.n_bytes, r.n_removed) for r in drop_repeated_strings(docs).collect()}
    assert found == {0: (1_200_000, 1_200_000), 1: (700_000, 699_999), 2: (700_000, 699_999), 3: (5, 0)}
    found = {r.doc_id: (r.n_words, r.n_words - r.n_removed) for r in drop_repeated_passages(docs).collect()}
    assert found[0] == (400_000, 0) and found[1][0] == len(WORD.findall(long)) and 0 < found[1][1] + found[2][1] <= 4


def shingle_set(text):
    units = WORD.findall(text or "")
    return frozenset(tuple(units[n:n + 5]) for n in range(max(1, len(units) - 4))) if units else frozenset()


def near_copy_texts(seed):
    """Groups of texts, each a chain of small edits, beside texts of their own and odd rows."""
    draw = random.Random(seed)
    texts = []
    for size in (1, 2, 5, 30):
        text = words(draw, 150)
        for _ in range(size):
            texts.append(" ".join(text))
            changed = draw.randrange(len(text))
            text = text[:changed] + words(draw, 1) + text[changed + 1:] if draw.random() < 0.7 else list(text)
    return texts + [" ".join(words(draw, 40)) for _ in range(20)] + [None, "", "  ", "two words", "two  words", (3, "again"), (3, "again")]


def near_classes(rows):
    """doc_id, keep_id and group_size of every row, from comparing all pairs; and the number of classes."""
    sets = [shingle_set(r.text) for r in rows]
    group = list(range(len(rows)))

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] == sets[b] or both >= 0.8 * (len(sets[a]) + len(sets[b]) - both):
                group[root(a)] = root(b)
    members = defaultdict(list)
    for n, row in enumerate(rows):
        members[root(n)].append(row.doc_id)
    return Counter((doc_id, min(ids), len(ids)) for ids in members.values() for doc_id in ids), len(members)


def test_near_duplicate_classes_match_all_pairs(spark):
    docs = documents(spark, near_copy_texts(8))
    expected, classes = near_classes(docs.collect())
    found = near_duplicate_groups(with_clashing_columns(docs)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == classes


def template_texts(seed, size=150):
    """Made-up texts of one template, none a near copy of another except the last two."""
    draw = random.Random(seed)
    template = words(draw, 260)
    texts = [template + words(draw, 36) for _ in range(size)]
    return [" ".join(text) for text in [*texts, texts[-1][:264] + words(draw, 26)]]


def test_near_copies_among_texts_of_one_template_are_found(spark):
    docs = documents(spark, template_texts(14))
    expected, classes = near_classes(docs.collect())
    assert classes == docs.count() - 1
    found = near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in found) == expected


def test_rows_of_a_large_class_are_not_tied_to_one_task(spark):
    docs = spark.createDataFrame([(1, "one two three four five six"), (2, "one two three four five six"), (3, "quite another text"),
                                  (3, "quite another text"), (4, None), (5, " "), (None, "alone without an id"), (6, "alone with an id")],
                                 "doc_id long, text string")
    groups = near_duplicate_groups(docs)
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in groups.collect()]
    assert Counter(found) == Counter([
        (1, 1, 2, True), (2, 1, 2, False), (3, 3, 2, True), (3, 3, 2, False), (4, 4, 2, True), (5, 4, 2, False),
        (None, None, 1, True), (6, 6, 1, True)])
    # A join splits a very large key only if neither side was grouped by it in the same plan.
    assert "Aggregate" not in groups._jdf.queryExecution().executedPlan().toString()


def test_dropping_near_copies_keeps_columns(spark):
    docs = with_clashing_columns(documents(spark, near_copy_texts(9)))
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == near_duplicate_groups(docs).where("kept").count()


@pytest.mark.parametrize("operator", [exact_groups, drop_exact_copies, drop_repeated_passages, drop_repeated_strings,
                                      near_duplicate_groups, drop_near_copies])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [])).count() == 0
