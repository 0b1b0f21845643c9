"""Document rates that mix a corpus to target domain weights.

A document belongs to several domains in part. A classifier learned from a
labelled table gives each document its domain probabilities; projected gradient
descent then fits a nonnegative rate for every document, so that the expected
tokens of each domain match the targets while rates stay close to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.examples import Adam, sample_examples
from marketlane.llm.storage import stored
from marketlane.llm.text import LOWER, SPACE, mix, runs, text_blocks
from marketlane.sources.tables import read_table

#: Texts are described by the shares of their three-byte sequences, hashed to so many slots.
SLOTS = 2048
#: Examples of each domain.
EXAMPLES = 1000
#: Passes of the fit over the documents, and how strongly rates are held near one.
STEPS, HOLD = 20, 0.001

_FIRST, _SECOND = mix(np.arange(1, 257, dtype=np.uint64)), mix(np.arange(301, 557, dtype=np.uint64))
_THIRD = mix(np.arange(601, 857, dtype=np.uint64))


def _slots(data: np.ndarray) -> np.ndarray:
    """The slot of the three bytes that begin at each place of a block but the last two."""
    lower = LOWER[data]
    return ((_FIRST[lower[:-2]] ^ _SECOND[lower[1:-1]] ^ _THIRD[lower[2:]]) >> np.uint64(53)).astype(np.int64)


@dataclass
class DomainClassifier:
    """A softmax over mean slot weights: (SLOTS, domains)."""

    domains: list
    weights: np.ndarray
    bias: np.ndarray

    def describe(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Domain probabilities and token count of every text of a block."""
        means = np.zeros((len(bounds) - 1, len(self.domains)))
        if len(data) > 2:
            slots = _slots(data)
            for k, column in enumerate(np.ascontiguousarray(self.weights.T)):
                total = np.concatenate([[0.0], np.cumsum(column[slots]), [0.0, 0.0]])
                last = np.maximum(bounds[1:] - 2, bounds[:-1])  # without sequences that reach into the next text
                means[:, k] = (total[last] - total[bounds[:-1]]) / np.maximum(last - bounds[:-1], 1)
        z = means + self.bias
        odds = np.exp(z - z.max(1, keepdims=True))
        starts, _ = runs(data, ~SPACE)
        return odds / odds.sum(1, keepdims=True), np.diff(np.searchsorted(starts, bounds))


def fit_classifier(texts: list[str], labels: list, epochs: int = 150) -> DomainClassifier:
    domains = sorted(set(labels))
    shares = np.zeros((len(texts), SLOTS), np.float32)
    row = 0
    for data, bounds in text_blocks(pa.array(texts, pa.string())):
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 2:
                shares[row] = np.bincount(_slots(data[a:b]), minlength=SLOTS) / (b - a - 2)
            row += 1
    answers = np.eye(len(domains), dtype=np.float32)[[domains.index(x) for x in labels]]
    weights, bias = np.zeros((SLOTS, len(domains)), np.float32), np.zeros(len(domains), np.float32)
    adam = Adam([weights, bias], 0.5)
    for _ in range(epochs):
        z = shares @ weights + bias
        odds = np.exp(z - z.max(1, keepdims=True))
        error = (odds / odds.sum(1, keepdims=True) - answers) / len(texts)
        adam.step([shares.T @ error + 1e-6 * weights, error.sum(0)])
    return DomainClassifier(domains, weights, bias)


def _rates(shares: np.ndarray, pull: np.ndarray, pushes: np.ndarray) -> np.ndarray:
    """Rates after the gradient steps ``pushes``: (steps, domains), each the misfit of the domains at that step."""
    rates = np.ones(len(pull))
    for push in pushes:
        rates = np.maximum(rates - pull * (shares @ push) - HOLD * (rates - 1), 0)
    return rates


@dataclass
class Fit:
    """The steps that lead to the rates. ``pull``: a text's tokens as a share of the mean, one at most."""

    pushes: np.ndarray
    mean_tokens: float = 1.0

    def rates(self, shares: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return _rates(shares, np.minimum(tokens / self.mean_tokens, 1), self.pushes)


def describe(classifier: DomainClassifier, fit: Fit, text: Column) -> Column:
    """``struct(shares, tokens, rate)``: domain probabilities in the classifier's order, word count and rate."""
    width = len(classifier.domains)

    @F.arrow_udf("struct<shares: array<double>, tokens: long, rate: double>")
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [classifier.describe(*block) for block in text_blocks(texts)]
            shares = np.concatenate([np.empty((0, width)), *(s for s, _ in parts)])
            tokens = np.concatenate([np.empty(0, np.int64), *(t for _, t in parts)])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(shares) + 1) * width, pa.int32()), pa.array(shares.ravel()))
            yield pa.StructArray.from_arrays([lists, pa.array(tokens), pa.array(fit.rates(shares, tokens))],
                                             ["shares", "tokens", "rate"])
    return each(text)


def fit_rates(members: DataFrame, targets: np.ndarray, steps: int = STEPS) -> Fit:
    """Least-squares fit of the domains' expected tokens to their ``targets``, by projected gradient steps.

    ``members`` holds ``shares`` and ``tokens``. A step needs only the domains' misfit,
    so each pass sums one number per domain, and tasks replay the steps so far
    instead of keeping rates.
    """
    width = len(targets)
    mean, count = members.agg(F.avg("tokens"), F.count("*")).first()
    fit = Fit(np.empty((0, width)), mean or 1.0)

    def totals() -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(width)
            for batch in batches:
                shares, tokens = batch.column(0).flatten().to_numpy().reshape(-1, width), batch.column(1).to_numpy()
                total += (fit.rates(shares, tokens) * tokens) @ shares
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["domain", "tokens"])
        rows = members.select("shares", "tokens").mapInArrow(add_up, "domain long, tokens double")
        out = np.zeros(width)
        for row in rows.groupBy("domain").agg(F.sum("tokens").alias("tokens")).collect():  # one row a domain
            out[row["domain"]] = row["tokens"]
        return out / (fit.mean_tokens * max(count, 1))

    now = totals()
    reach = np.maximum(now, 1e-3)  # how far a domain's tokens move when its documents' rates move by one
    for _ in range(steps):
        fit.pushes = np.concatenate([fit.pushes, [(now - targets) / reach]])
        now = totals()
    return fit


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict | None = None, examples: int = EXAMPLES) -> DataFrame:
    """``docs`` with ``domain_shares`` (map), ``tokens`` and ``rate``.

    ``labelled`` is ``(doc_id, label)``; labels are the domains. ``targets`` gives each
    domain's share of the mixed tokens, equal shares if left out; the mix keeps
    the corpus' token total. A rate of 0 leaves a document out, 2 takes it twice.
    Null and empty texts keep rate 1. Without labels every rate is 1.
    """
    sample = sample_examples(docs, labelled, examples)
    if sample.empty:
        none = F.create_map().cast("map<string,double>")
        return docs.withColumns({"domain_shares": none, "tokens": F.lit(None).cast("long"), "rate": F.lit(1.0)})
    classifier = fit_classifier(sample["text"].tolist(), sample["label"].tolist())
    domains = classifier.domains
    wanted = np.array([1.0 if targets is None else targets.get(d, 0.0) for d in domains])
    start = Fit(np.empty((0, len(domains))))
    members = stored(docs.select(describe(classifier, start, F.col("text")).alias("m")).select("m.shares", "m.tokens"), "members")
    fit = fit_rates(members, wanted / wanted.sum())
    names = F.array(*[F.lit(str(d)) for d in domains])
    return (docs.withColumn("_m", describe(classifier, fit, F.col("text")))
            .withColumns({"domain_shares": F.map_from_arrays(names, "_m.shares"), "tokens": F.col("_m.tokens"),
                          "rate": F.col("_m.rate")}).drop("_m"))


def balanced_languages(spark: SparkSession, root: str) -> DataFrame:
    """A rate for every document that gives each language the same share of all tokens."""
    docs = read_table(spark, root, "documents")
    labelled = docs.select("doc_id", F.col("lang").alias("label"))
    return mix_to_targets(docs.select("doc_id", "text"), labelled).drop("text")
