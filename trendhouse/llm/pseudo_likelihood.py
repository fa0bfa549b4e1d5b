"""Score documents by the likelihood of each word given the words on both sides.

A small network sees two words before and two after a masked position and
predicts the word there. Words fall into 1,024 classes by hash; a class is
predicted in two steps of 32 choices, so that a word costs little. Within its
class, a word has the probability of its share of the class in the corpus. The
sum of the log-probabilities of all words is the document's pseudo-likelihood.

Training covers every word of the corpus: each task starts from the same
weights, runs stochastic gradient descent over its own texts, and the results
are averaged by number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendhouse.llm.word_hashes import Texts, Words, find_words, hash_words, lower_ascii, text_blocks
from trendhouse.runtime import new_run_folder

AROUND = (-2, -1, 1, 2)
HALF_BITS = 5
HALF = 2**HALF_BITS
CLASSES = HALF * HALF
HIDDEN = 16
BATCH = 4096
LEARNING_RATE = 0.1
# Every task knows the counts of words with more than this part of the corpus; the others are joined.
COMMON_PART = 2**18

# Weights by name: embeddings for each place around the gap (the last row: beyond the text), then two output layers.
SHAPES = {"around": (len(AROUND), CLASSES + 1, HIDDEN), "bias": (HIDDEN,), "first": (HIDDEN, HALF), "first_bias": (HALF,),
          "second": (HIDDEN, HALF), "second_bias": (HALF, HALF)}
SIZES = {name: int(np.prod(shape)) for name, shape in SHAPES.items()}
N_WEIGHTS = sum(SIZES.values())


def initial_weights(seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, 0.1, N_WEIGHTS).astype(np.float32)


def _views(weights: np.ndarray) -> dict[str, np.ndarray]:
    parts = np.split(weights, np.cumsum(list(SIZES.values()))[:-1])
    return {name: part.reshape(SHAPES[name]) for name, part in zip(SHAPES, parts, strict=True)}


def _examples(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every word, and the classes around it."""
    words = find_words(texts)
    hashes = hash_words(texts, words, lower_ascii())
    classes = (hashes >> np.uint64(64 - 2 * HALF_BITS)).astype(np.int64)
    place = np.arange(len(classes))
    start, end = (np.repeat(edge, np.diff(words.bounds)) for edge in (words.bounds[:-1], words.bounds[1:]))
    around = np.full((len(AROUND), len(classes)), CLASSES)
    for row, shift in zip(around, AROUND, strict=True):
        inside = np.flatnonzero((place + shift >= start) & (place + shift < end))
        row[inside] = classes[inside + shift]
    return words, hashes.view(np.int64), classes, around


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _forward(w: dict[str, np.ndarray], classes: np.ndarray, around: np.ndarray):
    hidden = w["bias"] + w["around"][0][around[0]]
    for table, classes_there in zip(w["around"][1:], around[1:], strict=True):
        hidden += table[classes_there]
    np.tanh(hidden, out=hidden)
    high, low = classes >> HALF_BITS, classes & (HALF - 1)
    first = _log_softmax(hidden @ w["first"] + w["first_bias"])
    second = _log_softmax(hidden @ w["second"] + w["second_bias"][high])
    return hidden, high, low, first, second


def log_probabilities(weights: np.ndarray, classes: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Log-probability of each word's class given the words around it."""
    w, out = _views(weights), np.empty(len(classes), dtype=np.float32)
    for at in range(0, len(classes), BATCH):
        part = slice(at, at + BATCH)
        _, high, low, first, second = _forward(w, classes[part], around[:, part])
        row = np.arange(len(high))
        out[part] = first[row, high] + second[row, low]
    return out


def _summed(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum `values` by row number."""
    width = values.shape[1]
    cells = (rows[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, values.ravel(), minlength=n * width).reshape(n, width)


def train(weights: np.ndarray, squares: np.ndarray, classes: np.ndarray, around: np.ndarray) -> None:
    """One pass of gradient descent (Adagrad), in place; `squares` holds the summed squared gradients."""
    w = _views(weights)
    gradient = np.empty_like(weights)
    g = _views(gradient)
    for at in range(0, len(classes), BATCH):
        part = slice(at, at + BATCH)
        hidden, high, low, first, second = _forward(w, classes[part], around[:, part])
        row = np.arange(len(high))
        first, second = np.exp(first), np.exp(second)
        first[row, high] -= 1
        second[row, low] -= 1
        below = (first @ w["first"].T + second @ w["second"].T) * (1 - hidden * hidden)
        for table, classes_there in zip(g["around"], around[:, part], strict=True):
            table[:] = _summed(classes_there, below, CLASSES + 1)
        g["bias"][:], g["first_bias"][:] = below.sum(axis=0), first.sum(axis=0)
        g["first"][:], g["second"][:] = hidden.T @ first, hidden.T @ second
        g["second_bias"][:] = _summed(high, second, HALF)
        gradient /= len(high)
        squares += gradient * gradient
        weights -= LEARNING_RATE * gradient / np.sqrt(squares + 1e-8)


def train_on_corpus(texts: DataFrame, text_col: str = "text", rounds: int = 1) -> np.ndarray:
    """Train on every word of `texts`; each round averages what the tasks have learned."""
    spark = texts.sparkSession
    weights = initial_weights()
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, squares, n = shared.value.copy(), np.zeros(N_WEIGHTS, dtype=np.float32), 0
            for batch in batches:
                for _, _, block in text_blocks(batch[text_col]):
                    _, _, classes, around = _examples(block)
                    train(own, squares, classes, around)
                    n += len(classes)
            if n:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(N_WEIGHTS, dtype=np.int32)), pa.array(own.astype(np.float64) * n),
                     pa.array(np.full(N_WEIGHTS, n, dtype=np.float64))], ["place", "weighted", "n"])

        learned = (texts.select(text_col).mapInArrow(learn, "place int, weighted double, n double")
                   .groupBy("place").agg((F.sum("weighted") / F.sum("n")).alias("weight"))).toPandas()  # N_WEIGHTS rows
        weights = weights.copy()
        weights[learned["place"]] = learned["weight"]
    return weights


def word_counts(texts: DataFrame) -> DataFrame:
    """Return (word, n): how often each word, by its hash, occurs in the column text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, block in text_blocks(batch["text"]):
                found, n = np.unique(hash_words(block, find_words(block), lower_ascii()).view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, n_words, log_likelihood, mean_log_probability) for every row.

    The shares of words in their classes are those in `docs`. A null or empty
    text has no words, the sum 0 and no mean. Other columns of `docs` are
    ignored.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    word_counts(texts).write.parquet(folder.path("counts"))
    counts = spark.read.parquet(folder.path("counts"))
    of_class = np.ones(CLASSES)
    for row in counts.groupBy(F.shiftrightunsigned("word", 64 - 2 * HALF_BITS).alias("class")).agg(F.sum("n").alias("n")).collect():
        of_class[row["class"]] = row["n"]
    common = counts.where(F.col("n") * COMMON_PART > int(of_class.sum())).toPandas().sort_values("word")  # fewer than COMMON_PART rows
    known = np.append(common["word"].to_numpy(np.int64), np.iinfo(np.int64).max)
    shared = spark.sparkContext.broadcast((weights, np.log(of_class), known, np.log(np.append(common["n"].to_numpy(float), 1))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in text_blocks(batch["text"]):
                trained, log_of_class, known, log_known = shared.value
                words, hashes, classes, around = _examples(block)
                place = np.searchsorted(known, hashes)
                rare = known[place] != hashes
                each = log_probabilities(trained, classes, around) - log_of_class[classes] + np.where(rare, 0, log_known[place])
                text = words.text_of_word()
                sums = np.bincount(text, each, minlength=end - first)
                ends = pa.array(np.searchsorted(text[rare], np.arange(end - first + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(first, end - first), pa.array(np.diff(words.bounds).astype(np.int64)),
                     pa.array(sums.astype(np.float64)), pa.ListArray.from_arrays(ends, pa.array(hashes[rare]))],
                    ["id", "n_words", "log_likelihood", "rare"])

    (texts.mapInArrow(score, f"id {id_type}, n_words long, log_likelihood double, rare array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder.path("scored")))
    scored = spark.read.parquet(folder.path("scored"))
    rest = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("rest")))
    return (scored.drop("rare").join(rest, "row", "left")
            .withColumn("log_likelihood", F.col("log_likelihood") + F.coalesce("rest", F.lit(0.0)))
            .select(F.col("id").alias(id_col), "n_words", "log_likelihood",
                    F.try_divide("log_likelihood", "n_words").alias("mean_log_probability")))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Train on all documents, then score each of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_documents(docs, train_on_corpus(docs))
