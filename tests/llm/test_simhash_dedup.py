"""SimHash fingerprints and their links against direct computation over all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import documents, repetitive_texts, with_clashing_columns, words
from trendmill.llm import rolling
from trendmill.llm.simhash_dedup import links_between, simhash, simhash_groups


def direct_fingerprint(text):
    units = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(units[n:n + 3]) for n in range(max(1, len(units) - 2))] if units else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def edited_texts(seed):
    """Groups of texts with small edits, beside texts of their own and odd rows."""
    draw = random.Random(seed)
    texts = repetitive_texts(seed)
    for size in (3, 25):
        text = words(draw, 400)
        for _ in range(size):
            changed = draw.randrange(len(text))
            texts.append(" ".join(text[:changed] + words(draw, 1) + text[changed + 1:]).upper())
    return texts


def test_fingerprints_and_groups_match_all_pairs(spark):
    docs = documents(spark, edited_texts(41))
    rows = [(r.doc_id, direct_fingerprint(r.text)) for r in docs.collect()]
    group = {own: own for _, own in rows}

    def root(own):
        while group[own] != own:
            own = group[own]
        return own

    for a in group:
        for b in group:
            if (a ^ b).bit_count() <= 2:
                group[root(a)] = root(b)
    first = {}
    for doc_id, own in rows:
        if doc_id is not None:
            first[root(own)] = min(doc_id, first.get(root(own), doc_id))
    found = simhash_groups(with_clashing_columns(docs)).collect()
    key = lambda row: tuple(-1 if value is None else value for value in row)
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found), key=key) == sorted(
        ((doc_id, own, first.get(root(own))) for doc_id, own in rows), key=key)
    assert len(set(first.values())) < len(group)


@pytest.mark.parametrize("distance, compared", [(0, 64), (1, 64), (2, 64), (2, 3), (3, 5), (4, 0)])
def test_links_match_all_pairs(spark, distance, compared):
    """Crowds of fingerprints that agree in one half are looked up whole instead of compared."""
    draw = random.Random(distance)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for half in (0, 32):
        start = draw.getrandbits(64)
        prints |= {start ^ (1 << draw.randrange(half, half + 32)) ^ (1 << draw.randrange(half, half + 32)) for _ in range(40)}
    prints |= {p ^ (1 << draw.randrange(64)) for p in list(prints)[:60]} | {0, 1 << 63}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}
    found = links_between(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance, compared)
    assert {tuple(r) for r in found.collect()} == expected


def test_long_texts_are_hashed_whole_in_pieces(monkeypatch):
    draw = random.Random(43)
    text = " \n".join(words(draw, 3000))
    whole = direct_fingerprint(text)
    monkeypatch.setattr(rolling, "PIECE_BYTES", 40)
    assert simhash(text) == whole == direct_fingerprint(text)
    assert simhash("one  two") == direct_fingerprint("ONE TWO")


def test_empty_table(spark):
    assert simhash_groups(documents(spark, [])).count() == 0


def test_hashes_equal_those_of_spark(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0] % (1 << 64) == xxh64_intdigest(b"a b c", 42)
