"""Small made-up corpora for the tests of corpus preparation."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for columns of their own.
CLASHING = ("kept", "node", "size", "group", "anchor", "score", "class", "row_id", "digest", "target", "bucket")


def documents(spark, texts, sources=None, first=0):
    """A documents table; a text may be given as (doc_id, text)."""
    rows = []
    for n, text in enumerate(texts, first):
        doc_id, text = text if isinstance(text, tuple) else (n, text)
        source = sources[n - first] if sources else "web"
        rows.append((doc_id, text, "en", source, len(text or "")))
    return spark.createDataFrame(rows, DOCUMENTS)


def with_clashing_columns(docs):
    from pyspark.sql import functions as F

    return docs.withColumns({name: F.lit(name) for name in CLASHING})


def words(draw: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{draw.randrange(vocabulary)}é" for _ in range(n)]


def repetitive_texts(seed: int) -> list:
    """Texts with shared passages, loops, exact copies and odd rows."""
    draw = random.Random(seed)
    passage = words(draw, 60)
    texts = [" ".join(words(draw, draw.randrange(5, 200))) for _ in range(12)]
    for _ in range(8):
        start, end = draw.randrange(0, 20), draw.randrange(30, 61)
        texts.append(" \n".join(words(draw, draw.randrange(0, 50)) + passage[start:end] + words(draw, draw.randrange(0, 50))))
    texts += [texts[0], "\t" + texts[1] + "  ", "x " * 120, "ab cd ef " * 40, "ab cd " * 60 + texts[2]]
    texts += [None, "", " \n\t", "one", (7, texts[3]), (7, texts[3]), (None, texts[4]), (None, None), "\x00   \U0001f600" * 3]
    draw.shuffle(texts)
    return texts
