"""Quality scores from random-indexing word vectors and a small neural network.

Every token has a fixed sparse random vector. One pass over the whole corpus
adds to each token the random vectors of its neighbours, which gives it a vector
of the company it keeps. A document is the mean of its tokens' vectors of both
kinds, and a two-layer network with a calibrated temperature scores that mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.examples import Adam, held_out, sample_examples, sigmoid
from marketlane.llm.text import DIGIT, LETTER, LOWER, SPACE, Hasher, byte_class, owners, runs, text_blocks
from marketlane.sources.tables import read_table

#: Tokens share this many vectors of this many dimensions, so the table's size does not depend on the corpus.
SLOTS, DIMENSIONS = 4096, 32
#: Entries of a random vector that are not zero.
NONZERO = 2
#: Neighbours on either side that count.
REACH = 2
#: Tokens in capitals share the first slot.
CAPITALS = 0
HIDDEN = 32
#: Examples of each label.
EXAMPLES = 3000

_WORD = LETTER | DIGIT
_MARK = ~(_WORD | SPACE)
_UPPER = byte_class(bytes(range(65, 91)))

_rng = np.random.default_rng(11)
_PLACES = np.argsort(_rng.random((SLOTS, DIMENSIONS)), 1)[:, :NONZERO]
_SIGNS = _rng.choice([-1.0, 1.0], (SLOTS, NONZERO))
_RANDOM = np.zeros((SLOTS, DIMENSIONS), np.float32)
np.put_along_axis(_RANDOM, _PLACES, _SIGNS.astype(np.float32), 1)


def token_slots(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the block's tokens, words and runs of marks in order, and where each text's begin."""
    lower = LOWER[data]
    words, word_ends = runs(lower, _WORD)
    marks, mark_ends = runs(lower, _MARK)
    starts = np.concatenate([words, marks])
    slots = 1 + Hasher(lower)(starts, np.concatenate([word_ends, mark_ends])) % np.uint64(SLOTS - 1)
    slots[:len(words)][_UPPER[data[words]] & _UPPER[data[word_ends - 1]] & (word_ends > words + 1)] = CAPITALS
    order = np.argsort(starts, kind="stable")
    return slots[order].astype(np.int64), owners(bounds, starts[order])


def neighbour_sums(docs: DataFrame) -> np.ndarray:
    """For every slot, the sum of its neighbours' random vectors over all texts: (SLOTS, DIMENSIONS)."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * DIMENSIONS)
        for batch in batches:
            for data, bounds in text_blocks(batch.column(0)):
                slots, first = token_slots(data, bounds)
                text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
                for gap in range(1, REACH + 1):
                    near = text[gap:] == text[:-gap]
                    left, right = slots[:-gap][near], slots[gap:][near]
                    for at, other in ((left, right), (right, left)):
                        for k in range(NONZERO):
                            total += np.bincount(at * DIMENSIONS + _PLACES[other, k], _SIGNS[other, k], total.size)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells].astype(np.int64))], ["cell", "value"])

    rows = docs.select("text").mapInArrow(add_up, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value"))
    found = rows.toPandas()  # at most SLOTS * DIMENSIONS rows
    out = np.zeros(SLOTS * DIMENSIONS)
    out[found["cell"].to_numpy(np.int64)] = found["value"].to_numpy(float)
    return out.reshape(SLOTS, DIMENSIONS)


@dataclass
class QualityModel:
    vectors: np.ndarray  # (SLOTS, 2 * DIMENSIONS): what a token is and the company it keeps
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pool(self, texts: pa.Array) -> np.ndarray:
        """The mean token vector of every text; zeros for a text without tokens."""
        out = [np.empty((0, self.vectors.shape[1]))]
        for data, bounds in text_blocks(texts):
            slots, first = token_slots(data, bounds)
            sizes = np.diff(first)
            sums = np.zeros((len(sizes), self.vectors.shape[1]))
            if len(slots):
                sums[sizes > 0] = np.add.reduceat(np.take(self.vectors, slots, 0), first[:-1][sizes > 0])
            out.append(sums / np.maximum(sizes, 1)[:, None])
        return np.concatenate(out)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((pooled - self.center) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(self.logits(self.pool(texts)) / self.temperature)


def fit(vectors: np.ndarray, texts: list[str], good: np.ndarray, weights: np.ndarray,
        epochs: int = 60, seed: int = 3) -> QualityModel:
    """Train on four fifths of the examples and set the temperature on the rest.

    ``weights`` make up for labels being sampled at different rates.
    """
    rng = np.random.default_rng(seed)
    model = QualityModel(vectors, np.zeros(1), np.ones(1), [])
    pooled = model.pool(pa.array(texts, pa.string()))
    model.center, model.scale = pooled.mean(0), pooled.std(0) + 1e-6
    model.layers = [rng.normal(0, np.sqrt(2 / pooled.shape[1]), (pooled.shape[1], HIDDEN)), np.zeros(HIDDEN),
                    rng.normal(0, np.sqrt(1 / HIDDEN), (HIDDEN, 1)), np.zeros(1)]
    order = rng.permutation(len(good))
    kept, rest = order[:len(order) // 5], order[len(order) // 5:]
    inputs = (pooled - model.center) / model.scale
    adam = Adam(model.layers, 0.003)
    for _ in range(epochs):
        rng.shuffle(rest)
        for i in range(0, len(rest), 64):
            rows = rest[i:i + 64]
            w1, b1, w2, b2 = model.layers
            hidden = np.maximum(inputs[rows] @ w1 + b1, 0)
            error = (weights[rows] * (sigmoid((hidden @ w2 + b2)[:, 0]) - good[rows]) / weights[rows].sum())[:, None]
            back = error @ w2.T * (hidden > 0)
            adam.step([inputs[rows].T @ back + 1e-3 * w1, back.sum(0), hidden.T @ error + 1e-3 * w2, error.sum(0)])
    if len(kept):
        z = model.logits(pooled[kept])

        def loss(t: float) -> float:
            p = np.clip(sigmoid(z / t), 1e-9, 1 - 1e-9)
            return -(weights[kept] * np.where(good[kept], np.log(p), np.log(1 - p))).sum()
        model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return model


def quality(model: QualityModel, text: Column) -> Column:
    """The probability that a text is of good quality; null and empty texts share one score."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts), pa.float64())
    return score(text)


def score_quality(docs: DataFrame, labelled: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """``docs`` with ``score``, learned from ``labelled`` (doc_id, label 0 or 1).

    Word vectors come from all texts, the network from at most ``examples`` texts of
    each label. Without texts of both labels every score is the labels' mean, or
    0.5 if there are none.
    """
    labelled = labelled.where(F.col("label").isin(0, 1))
    sample = sample_examples(docs, labelled, examples)
    good = sample["label"].to_numpy() == 1
    share = labelled.agg(F.avg("label")).first()[0]
    if good.all() or not good.any():
        return docs.withColumn("score", F.lit(0.5 if share is None else float(share)))
    company = neighbour_sums(docs)
    company /= np.linalg.norm(company, axis=1, keepdims=True) + 1e-9
    vectors = np.concatenate([_RANDOM, company], 1).astype(np.float32)
    weights = np.where(good, share / good.mean(), (1 - share) / (1 - good.mean()))
    model = fit(vectors, sample["text"].tolist(), good, weights)
    return docs.withColumn("score", quality(model, F.col("text")))


#: From this score on, a document counts as good.
THRESHOLD = 0.3


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    return (score_quality(docs, labels)
            .select("doc_id", held_out(5, 0).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
