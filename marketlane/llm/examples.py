"""Bounded labelled samples and the optimiser the text classifiers share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlane.llm.text import small_batches

#: Longer texts are scored like all others but not used as examples.
LONGEST_EXAMPLE = 200_000
#: Parts in which a label's documents are ranked before its sample is.
SHARES = 64


def sample_examples(docs: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """Texts of at most ``per_label`` documents of each label, as ``(text, label)``.

    ``labels`` is ``(doc_id, label)``. Rows without id or label are passed over, and
    of rows that repeat an id the largest label counts. Documents are picked by a
    hash of their id, so the sample does not depend on partitioning.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    picked = known.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))
    for group in (["label", "share"], ["label"]):  # a label may hold most documents, so its shares are cut first
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        picked = picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    found = (small_batches(docs).select("doc_id", "text")
             .join(F.broadcast(picked.select("doc_id", "label")), "doc_id")  # at most per_label rows a label
             .where(F.length("text") <= LONGEST_EXAMPLE)
             .dropDuplicates(["doc_id"]).select("text", "label").toPandas())
    return found.sort_values(["label", "text"], ignore_index=True)


class Adam:
    """Adam steps over a list of arrays, updated in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999 ** self.steps) / (1 - 0.9 ** self.steps)
        for w, g, m, v in zip(self.weights, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= scale * m / (np.sqrt(v) + 1e-8)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def held_out(parts: int, part: int):
    """Whether a document is kept for evaluation: ``crc32(doc_id as text) mod parts = part``; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))
