"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams in order. A document's own list is
compared with each profile by how far its n-grams are out of place; the language with
the smallest distance wins.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmill.llm.storage import read_corpus

# N-grams of one to three letters; a profile keeps the most frequent ones.
LONGEST, PROFILE_SIZE = 3, 300

# Documents with a known language that profiles are learnt from, at most. Drawn by hash.
TRAINING_DOCUMENTS = 20_000

# Letters counted at once; longer texts are counted in pieces.
PIECE_LETTERS = 1 << 20

# Scales distances (0 to 1) to scores: a lead of this much makes a language e times likelier.
SOFTNESS = 0.05

UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, packed into 64 bits, and how often each occurs.

    Letters are lower-cased; everything between words counts as one space. A text without
    a letter has no n-grams.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    text = (text or "").lower()
    for start in range(0, len(text), PIECE_LETTERS):
        points = np.frombuffer(text[start:start + PIECE_LETTERS].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        points = np.concatenate([[32], np.where(_letters()[points], points, 32), [32]]).astype(np.uint64)
        points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]
        if len(points) < 2:
            continue
        grams, packed = [], points
        for length in range(1, LONGEST + 1):
            if length > 1:
                packed = (packed[:-1] << np.uint64(21)) | points[length - 1:]
            grams.append(packed[packed != 32])
        found.append(np.unique(np.concatenate(grams), return_counts=True))
    if len(found) < 2:
        return found[0] if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in found])).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; ties go to the smaller code."""
    return grams[np.lexsort((grams, -counts))[:PROFILE_SIZE]]


def learn_profiles(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """A profile for every language in ``docs`` (doc_id, text, lang).

    At most ``training_documents`` documents are used, drawn by a hash of their id. Rows
    without text, language or id are ignored.
    """
    def count(batches):
        for batch in batches:
            by_language: dict[str, list] = {}
            for text, lang in zip(*(column.to_pylist() for column in batch.columns)):
                by_language.setdefault(lang, []).append(ngram_counts(text))
            for lang, found in by_language.items():
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([n for _, n in found]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()),
                                                  "gram": pa.array(grams.astype(np.int64)), "n": pa.array(counts)})

    known = docs.where("text is not null and lang is not null and doc_id is not null")
    drawn = (known.select(F.col("doc_id").alias("drawn_id")).orderBy(F.xxhash64("drawn_id")).limit(training_documents).distinct())
    sample = known.join(F.broadcast(drawn), known["doc_id"] == drawn["drawn_id"], "left_semi")
    counts = (sample.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram"))
    profiles: dict[str, list] = {}
    for row in counts.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return {lang: np.array(grams, dtype=np.uint64) for lang, grams in profiles.items()}


def out_of_place(own: np.ndarray, profile: np.ndarray) -> float:
    """Mean distance of a ranked list's n-grams from their place in a profile, 0 to 1.

    An n-gram the profile lacks counts as far out as can be.
    """
    order = np.argsort(profile)
    at = np.minimum(np.searchsorted(profile, own, sorter=order), len(profile) - 1)
    places = order[at]
    away = np.where(profile[places] == own, np.abs(places - np.arange(len(own))), PROFILE_SIZE)
    return float(away.mean()) / PROFILE_SIZE


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score of every document.

    Texts that are null or hold no letter are ``und`` with score 0, as is every text when
    there is no profile. The score is the winner's share of all languages' likelihoods.
    """
    names = sorted(profiles)

    def scan(batches):
        for batch in batches:
            ids, texts = batch.columns
            found = []
            for text in texts.to_pylist():
                own = ranked(*ngram_counts(text))
                if not len(own) or not names:
                    found.append((UNKNOWN, 0.0))
                    continue
                distances = np.array([out_of_place(own, profiles[name]) for name in names])
                best = int(distances.argmin())
                found.append((names[best], float(1 / np.exp((distances[best] - distances) / SOFTNESS).sum())))
            yield pa.RecordBatch.from_arrays([ids, pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, lang_pred string, score double")


def is_held_out(column: str = "doc_id"):
    """Whether a document is kept out of training, a fifth of all by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents of a folder, learnt outside the held-out fifth."""
    docs = read_corpus(spark, root, "documents")
    return (identify(docs, learn_profiles(docs.where(~is_held_out())))
            .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score"))
