"""Toxicity scores from two class-conditional Kneser-Ney language models.

Both models spell words letter by letter: one learns from texts labelled toxic, one from
ordinary texts. What either has rarely or never seen is smoothed through backoff counts
that they share, taken from the words of all documents, so it tells little about the class.

Toxic writing is ordinary writing with a toxic word now and then. The log-likelihood of a
text as toxic therefore lets each word come from either model, and is compared with its
log-likelihood as ordinary. The difference is divided by the number of words: a long text
scores no higher than a short one that is as toxic.
"""

from __future__ import annotations

from collections import Counter, namedtuple
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendmill.llm.rolling import mix, range_hashes
from trendmill.llm.storage import read_corpus, stored

# Letters of context of a model (a whole word's beginning, mostly), and of the shared backoff.
CONTEXT, BACKOFF_CONTEXT = 12, 4
DISCOUNT = 0.75

# How often a toxic text is taken to use a word of the toxic model.
TOXIC_WORDS = 0.003

# Labelled documents the classifier learns from, at most. They are drawn by hash.
TRAINING_DOCUMENTS = 50_000

# From this score on a document counts as toxic.
THRESHOLD = 0.7

# Distinct words whose scores a task remembers.
REMEMBERED_WORDS = 200_000

# Characters of a text that are split into words at once.
STRETCH = 1 << 20

# Distinct words that a task spells at once; its grams are counted before they are shuffled.
SPELLED_WORDS = 60_000

# Distinct words that a task looks up at once.
SCORED_WORDS = 20_000

# A table entry is one number: the upper bits of a key, and below them its value in steps.
VALUE_BITS, VALUE_STEPS = 16, 256

Grams = namedtuple("Grams", "word letter context backoff_context")
Model = namedtuple("Model", "table slope middle")


def words_of(text: str | None):
    """Lists of lower-cased words that make up a text."""
    start, text = 0, text or ""
    while start < len(text):
        end = start + STRETCH
        while end < len(text) and not text[end].isspace():
            end += 1
        yield text[start:end].lower().split()
        start = end


def spell(words: list[str]) -> Grams:
    """Every letter of every word with its context, as hashes; words have start and end marks.

    A letter and a context are known together by the exclusive or of their hashes.
    """
    marked = [f"\x02{word}\x03" for word in words]
    letters = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.array([len(word) for word in marked])
    starts = np.cumsum(lengths) - lengths
    at = np.ones(len(letters), dtype=bool)
    at[starts] = False
    at, first = np.flatnonzero(at), np.repeat(starts, lengths - 1)
    values = mix(letters.astype(np.uint64) + np.uint64(1))
    near, nearer = np.maximum(first, at - CONTEXT), np.maximum(first, at - BACKOFF_CONTEXT)
    return Grams(np.repeat(np.arange(len(words)), lengths - 1), values[at],
                 range_hashes(values, near, at), range_hashes(values, nearer, at))


def word_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of all batches again, in groups of about ``SPELLED_WORDS``."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= SPELLED_WORDS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def count_grams(labelled: DataFrame) -> DataFrame:
    """Per letter in context, the number of toxic and ordinary texts whose words hold it, in parts to be summed.

    A word counts once for each text (text, toxic), so repeated lines do not weigh more.
    """
    def count_words(batches):
        for batch in batches:
            counts: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
                counts[toxic].update({word for words in words_of(text) for word in words})
            words = list(counts[0].keys() | counts[1].keys())
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()),
                                              "ordinary": pa.array([counts[0][w] for w in words], pa.int64()),
                                              "toxic": pa.array([counts[1][w] for w in words], pa.int64())})

    def spell_words(batches):
        for words, ordinary, toxic in (group.columns for group in word_groups(batches)):
            grams = spell(words.to_pylist())
            _, first, gram = np.unique(grams.context ^ grams.letter, return_index=True, return_inverse=True)
            # Neighbours share their contexts, which makes the shuffled rows easy to compress.
            order = np.lexsort((grams.context[first], grams.backoff_context[first]))
            named = {name: pa.array(getattr(grams, name)[first[order]].astype(np.int64)) for name in Grams._fields[1:]}
            yield pa.RecordBatch.from_pydict(named | {
                name: pa.array(np.bincount(gram, n.to_numpy()[grams.word])[order].astype(np.int64))
                for name, n in (("ordinary", ordinary), ("toxic", toxic))})

    words = (labelled.select("text", F.col("toxic").cast("int")).mapInArrow(count_words, "word string, ordinary long, toxic long")
             .groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")))
    return words.mapInArrow(spell_words, "letter long, context long, backoff_context long, ordinary long, toxic long")


def backoff_counts(docs: DataFrame) -> DataFrame:
    """In how many places of distinct words each letter follows a short context, in parts to be summed.

    Rows have letter, backoff_context and kinds. The words are those of all documents, labelled or not.
    """
    def distinct_words(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"word": pa.array(
                sorted({word for text in batch.column(0).to_pylist() for words in words_of(text) for word in words}), pa.string())})

    def count(batches):
        for group in word_groups(batches):
            grams = spell(group.column(0).to_pylist())
            _, first, kinds = np.unique(grams.backoff_context ^ grams.letter, return_index=True, return_counts=True)
            order = np.argsort(grams.backoff_context[first])
            yield pa.RecordBatch.from_pydict({"letter": pa.array(grams.letter[first[order]].astype(np.int64)), "kinds": pa.array(kinds[order]),
                                              "backoff_context": pa.array(grams.backoff_context[first[order]].astype(np.int64))})

    words = docs.select(F.col("text").cast("string")).mapInArrow(distinct_words, "word string").distinct()
    return words.mapInArrow(count, "letter long, kinds long, backoff_context long")


def log_ratios(grams: DataFrame, backoffs: DataFrame) -> DataFrame:
    """What each letter in context says for the toxic model: key, value.

    The value is the difference of the two models' log-probabilities. A context also has
    a value of its own, for letters never seen after it: the shared backoff cancels out
    and what is left is how much weight either model gives it. Its key is inverted, as the
    letters of a context are also those of a letter in a shorter context.

    A context ends with its short context, so all sums find their rows in one partition if
    both counts are dealt out together by it. They are shuffled only once.
    """
    in_context = Window.partitionBy("backoff_context", "context")

    def backed_off(label: str) -> Column:
        return F.when(F.col(f"{label}_all") > 0, DISCOUNT * F.col(f"{label}_kinds") / F.col(f"{label}_all")).otherwise(1.0)

    def probability(label: str) -> Column:
        seen = F.greatest(F.col(label) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{label}_all"), F.lit(1))
        return seen + backed_off(label) * F.col("shared")

    # Rows of the shared backoff have no long context.
    counts = (grams.unionByName(backoffs, allowMissingColumns=True).repartition("backoff_context")
              .groupBy("backoff_context", "context", "letter").agg(*(F.sum(n).alias(n) for n in ("ordinary", "toxic", "kinds"))))
    shared = F.sum("kinds").over(Window.partitionBy("backoff_context", "letter")) / F.sum("kinds").over(Window.partitionBy("backoff_context"))
    known = counts.withColumn("shared", shared).where("context is not null").select("*", F.min("letter").over(in_context).alias("first"), *(
        total for label in ("toxic", "ordinary") for total in (
            F.sum(label).over(in_context).alias(f"{label}_all"), F.count_if(F.col(label) > 0).over(in_context).alias(f"{label}_kinds"))))
    by_gram = F.struct(F.col("context").bitwiseXOR(F.col("letter")).alias("key"), F.log(probability("toxic") / probability("ordinary")).alias("value"))
    by_context = F.struct(F.bitwise_not("context").alias("key"), F.log(backed_off("toxic") / backed_off("ordinary")).alias("value"))
    return known.select(F.inline(
        F.when(F.col("letter") == F.col("first"), F.array(by_gram, by_context)).otherwise(F.array(by_gram))))


def packed(ratios: DataFrame) -> np.ndarray:
    """The table of log ratios as sorted numbers, 8 bytes for each entry."""
    low = (1 << VALUE_BITS) - 1
    steps = F.round(F.greatest(F.least(F.col("value"), F.lit(100.0)), F.lit(-100.0)) * VALUE_STEPS).cast("long")
    entries = ratios.select(F.col("key").bitwiseAND(~low).bitwiseOR(steps.bitwiseAND(low)).alias("entry")).toArrow()
    table = entries["entry"].to_numpy().view(np.uint64) if entries.num_rows else np.zeros(1, dtype=np.uint64)
    return np.sort(table)


def word_scores(words: list[str], table: np.ndarray) -> np.ndarray:
    """How much likelier the toxic model finds each word, as a log ratio."""
    grams = spell(words)
    high = np.uint64((1 << 64) - (1 << VALUE_BITS))

    def look_up(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = wanted & high
        # In order, neighbouring searches read the same part of the table.
        order, at = np.argsort(wanted), np.empty(len(wanted), dtype=np.int64)
        at[order] = np.searchsorted(table, wanted[order])
        found = table[np.minimum(at, len(table) - 1)]
        return (found & high) == wanted, (found & ~high).astype(np.uint16).view(np.int16) / VALUE_STEPS

    known, score = look_up(grams.context ^ grams.letter)
    unseen = ~known
    of_context, fallback = look_up(~grams.context[unseen])
    score[unseen] = np.where(of_context, fallback, 0.0)
    return np.bincount(grams.word, score, len(words))


class TextScorer:
    """Scores texts by one table and remembers what their words say."""

    def __init__(self, table: np.ndarray):
        self.table, self.known = table, {}

    def scores(self, texts: list[str | None]) -> list[float]:
        """Log of each text's mean gain in log-likelihood per word; more is more toxic.

        The gain is counted from what a word adds that only the ordinary model knows.
        """
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        distinct: set[str] = set()
        for text in texts:
            for words in words_of(text):
                distinct.update(words)
        new = [word for word in distinct if word not in self.known]
        for start in range(0, len(new), SCORED_WORDS):
            words = new[start:start + SCORED_WORDS]
            odds = np.exp(np.clip(word_scores(words, self.table), -50, 50))
            self.known.update(zip(words, np.log1p(odds * TOXIC_WORDS / (1 - TOXIC_WORDS)).tolist()))
        found = []
        for text in texts:
            total, n = 0.0, 0
            for words in words_of(text):
                total += sum(map(self.known.__getitem__, words))
                n += len(words)
            found.append(float(np.log(total / max(n, 1) + 1e-3)))
        return found


def text_scores(table):
    """A function of a text column: the score of each text by a broadcast table, before calibration."""
    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = TextScorer(table.value)
        for texts in batches:
            # Texts that share a STRETCH of the running length are scored together.
            parts = texts.str.len().fillna(0).cumsum() // STRETCH
            yield pd.Series([score for _, part in texts.groupby(parts) for score in scorer.scores(part.to_list())], dtype="float64")

    return score


def calibrate(scores: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve that reaches the threshold where the classes part.

    That is the cut with the best recall less twice the false positives, as most documents are
    clean; of equal cuts, the middle one.
    Without both classes the curve is flat below any threshold.
    """
    if toxic.all() or not toxic.any():
        return 0.0, 0.0
    order = np.argsort(scores)
    scores, toxic = scores[order], toxic[order]
    # What lies above each gap between neighbouring scores.
    caught, alarms = (np.cumsum(kind[::-1])[::-1][1:] / kind.sum() for kind in (toxic, ~toxic))
    gain = np.where(scores[1:] > scores[:-1], caught - 2 * alarms, -2.0)
    best = np.flatnonzero(gain >= gain.max() - 1e-9)
    cut = (scores[best[0]] + scores[best[-1] + 1]) / 2
    slope = 4 / max(np.median(scores[toxic]) - np.median(scores[~toxic]), 0.1)
    return float(slope), float(cut - np.log(THRESHOLD / (1 - THRESHOLD)) / slope)


def one_of_each_text(sample: DataFrame) -> DataFrame:
    """The first row (by ``row``) of each text of a stored sample; only digests of the texts are shuffled."""
    first = sample.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("row").alias("row")).select("row")
    return sample.join(F.broadcast(stored(first, "toxicity-sample-rows")), "row", "left_semi")


def fit(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Learn to score texts from ``labels`` (doc_id, toxic): a Model, whose table is broadcast.

    At most ``training_documents`` labelled documents are used, drawn by a hash of their
    id; the shared backoff is counted over all documents. Rows with a null id or label are
    ignored. Copies of one text count once. A fifth of the sample only calibrates.
    """
    spark = docs.sparkSession
    drawn = (labels.select(F.col("doc_id").cast("long").alias("labelled_id"), (F.col("toxic") > 0).alias("toxic")).dropna().distinct()
             .orderBy(F.xxhash64("labelled_id"), "toxic").limit(training_documents))
    texts = (docs.join(F.broadcast(drawn), docs["doc_id"] == drawn["labelled_id"])
             .select(F.coalesce(docs["text"], F.lit("")).alias("text"), drawn["toxic"], F.monotonically_increasing_id().alias("row")))
    texts = one_of_each_text(stored(texts, "toxicity-sample", "zstd")).withColumn("part", F.pmod(F.xxhash64("text"), F.lit(5)))
    table = spark.sparkContext.broadcast(packed(log_ratios(count_grams(texts.where("part > 0")), backoff_counts(docs))))
    scored = texts.where("part = 0").select(text_scores(table)("text").alias("score"), "toxic").toPandas()
    slope, middle = calibrate(scored["score"].to_numpy(float), scored["toxic"].to_numpy(bool))
    return Model(table, slope, middle)


def toxicity(text: Column, model: Model) -> Column:
    """Score of a text between 0 and 1; null and empty texts score as texts without toxic words."""
    return 1 / (1 + F.exp(-F.lit(model.slope) * (text_scores(model.table)(text) - F.lit(model.middle))))


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, a third of all by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_outside_held_out(docs: DataFrame, labels: DataFrame) -> Model:
    """A model learnt from the labels of documents that are not held out."""
    return fit(docs, labels.where(~is_held_out(F.col("doc_id"))))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with all their columns."""
    return docs.where(toxicity(docs["text"], fit_outside_held_out(docs, labels)) < THRESHOLD)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents of a folder, learnt from labels outside the held-out third."""
    docs = read_corpus(spark, root, "documents")
    model = fit_outside_held_out(docs, read_corpus(spark, root, "labels"))
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
