"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed windows of a text's bytes, each keeps
its highest response in the window, and a softmax layer turns the responses into
language probabilities. A document's probabilities are the mean over all its
windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.examples import Adam, held_out, sample_examples
from marketlane.llm.text import LOWER, text_blocks
from marketlane.sources.tables import read_table

WINDOW = 256
#: Windows handled at once; their responses fit in the processor's cache.
STEP = 16
WIDTHS = (2, 3, 4)
FILTERS = 16
UNKNOWN = "und"
#: Examples per language.
EXAMPLES = 1500


@dataclass
class ByteNetwork:
    """``filters[i]`` is (width, 256, FILTERS): the weight of each byte at each place of a filter."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """By width, every filter's response at every place: (places, windows, FILTERS)."""
        out, places_first = [], np.ascontiguousarray(windows.T, np.intp)
        for bank in self.filters:
            places = WINDOW - len(bank) + 1
            total = np.take(bank[0], places_first[:places], 0, mode="clip")
            for k in range(1, len(bank)):
                total += np.take(bank[k], places_first[k:k + places], 0, mode="clip")
            out.append(total)
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), STEP):
            pooled = np.concatenate([r.max(0) for r in self.responses(windows[i:i + STEP])], 1)
            out[i:i + STEP] = _softmax(np.maximum(pooled, 0) @ self.dense + self.bias)
        return out


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of a block's texts, lower-cased, with the text each comes from and its length.

    The last window of a text is filled up with spaces.
    """
    counts = -(-np.diff(bounds) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    starts = bounds[:-1][text] + WINDOW * (np.arange(len(text)) - (np.cumsum(counts) - counts)[text])
    sizes = np.minimum(WINDOW, bounds[1:][text] - starts)
    padded = np.concatenate([LOWER[data], np.full(WINDOW, 32, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts]
    windows[np.arange(WINDOW) >= sizes[:, None]] = 32
    return windows, text, sizes


def fit(texts: list[str], labels: list[str], epochs: int = 6, seed: int = 7) -> ByteNetwork:
    """Train on one random window of each text per epoch, by Adam on the cross entropy."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    blocks = [cut_windows(*b) for b in text_blocks(pa.array(texts, pa.string()))]
    windows = np.concatenate([w for w, _, _ in blocks])
    counts = np.concatenate([np.bincount(t) for _, t, _ in blocks])
    first = np.cumsum(counts) - counts
    answers = np.eye(len(languages), dtype=np.float32)[[languages.index(x) for x in labels]]

    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    net = ByteNetwork(languages, [small(w, 256, FILTERS) for w in WIDTHS],
                      small(FILTERS * len(WIDTHS), len(languages)), np.zeros(len(languages), np.float32))
    adam = Adam([*net.filters, net.dense, net.bias], 0.01)
    columns = np.arange(FILTERS)
    for _ in range(epochs):
        picked = first + rng.integers(0, counts)
        order = rng.permutation(len(texts))
        for i in range(0, len(order), 32):
            rows = order[i:i + 32]
            batch = windows[picked[rows]]
            responses = net.responses(batch)
            best = [r.argmax(0) for r in responses]
            pooled = np.concatenate([np.take_along_axis(r, b[None], 0)[0] for r, b in zip(responses, best)], 1)
            error = (_softmax(np.maximum(pooled, 0) @ net.dense + net.bias) - answers[rows]) / len(rows)
            back = np.split((error @ net.dense.T) * (pooled > 0), len(WIDTHS), 1)
            gradients = []
            for bank, place, g in zip(net.filters, best, back):  # only the place of the maximum learns
                gradient = np.zeros_like(bank)
                for k in range(len(bank)):
                    np.add.at(gradient[k], (np.take_along_axis(batch, place + k, 1), columns), g)
                gradients.append(gradient)
            adam.step([*gradients, np.maximum(pooled, 0).T @ error, error.sum(0)])
    return net


def predict(network: ByteNetwork, text: Column) -> Column:
    """``struct(lang, score)`` for every text; ``und`` with score 0 for a null text or one without a letter."""
    languages = np.array(network.languages, object)

    @F.arrow_udf("struct<lang: string, score: double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [np.empty((0, len(languages)))]
            for data, bounds in text_blocks(texts):
                windows, of, sizes = cut_windows(data, bounds)
                weighted = network.probabilities(windows) * sizes[:, None]
                found.append(np.add.reduceat(weighted, np.searchsorted(of, np.arange(len(bounds) - 1)))
                             / np.diff(bounds)[:, None])
            share = np.concatenate(found)
            yield pa.StructArray.from_arrays(
                [pa.array(languages[share.argmax(1)], pa.string()),
                 pa.array(np.clip(share.max(1, initial=0), 0, 1), pa.float64())], ["lang", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), classify(text)).otherwise(none)


def identify_languages(docs: DataFrame, labelled: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from ``labelled`` (doc_id, label).

    At most ``examples`` labelled texts of each language are learned from. With no
    labelled text at all, every document gets ``und``.
    """
    sample = sample_examples(docs, labelled, examples)
    if sample.empty:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    network = fit(sample["text"].tolist(), sample["label"].tolist())
    return (docs.withColumn("_found", predict(network, F.col("text")))
            .withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").withColumn("held_out", held_out(4, 2))
    labelled = docs.where(~F.col("held_out")).select("doc_id", F.col("lang").alias("label"))
    return (identify_languages(docs.select("doc_id", "held_out", "text"), labelled)
            .select("doc_id", "held_out", "lang_pred", "score"))
