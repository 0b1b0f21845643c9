"""Toxicity scores by weak supervision.

Many simple voters, lexicon entries and character patterns, each look for one
sign of toxic text. A generative label model estimates how accurate the voters
are and how they correlate, and turns their votes into posterior labels; a
linear classifier trained on those posteriors scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.examples import Adam, held_out, sample_examples, sigmoid
from marketlane.llm.text import LETTER, LOWER, Hasher, byte_class, owners, runs, text_blocks
from marketlane.sources.tables import read_table

#: Lexicon entries are whole words and word beginnings of these many bytes.
STEMS = (4, 5, 6, 8)
#: An entry is in at least this share of the toxic examples, and in at least so many of them.
LEAST_SHARE, LEAST_DOCS = 0.01, 3
#: A toxic example with so many entries needs no more. Keeps out the chance words of copied examples.
COVER = 12
#: Candidates for the lexicon.
CANDIDATES = 4096
#: An entry is at least this many times likelier in toxic than in clean examples.
LEAST_ODDS = 10
#: How often a given label is taken to be right.
TRUST = 0.98
#: Most entries in the lexicon.
ENTRIES = 512
#: Examples of each label.
EXAMPLES = 2000

_BANG, _STAR = byte_class(b"!"), byte_class(b"*@#$")
_UPPER = byte_class(bytes(range(65, 91)))


def _terms(data: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Starts of the block's words; hashes of the words and of their beginnings, lower-cased."""
    lower = LOWER[data]
    starts, ends = runs(lower, LETTER)
    hashed = Hasher(lower)
    return starts, [hashed(starts, ends), *(hashed(starts, np.minimum(ends, starts + n)) for n in STEMS)]


def _patterns(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Pattern votes by text: shouting marks, mostly capitals, letters masked by symbols."""
    sizes = np.diff(bounds)

    def count(hits: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(hits)])
        return total[bounds[1:]] - total[bounds[:-1]]

    masked = np.zeros(len(data), bool)
    masked[1:-1] = LETTER[data[:-2]] & _STAR[data[1:-1]] & LETTER[data[2:]]
    capitals = count(_UPPER[data])
    return np.stack([count(_BANG[data]) > 0.02 * sizes, capitals > 0.5 * np.maximum(count(LETTER[data]), 8),
                     count(masked) > 0], 1)


@dataclass
class Scorer:
    """A linear model over which lexicon entries (sorted hashes) and patterns a text shows."""

    entries: np.ndarray
    weights: np.ndarray
    bias: float

    def votes(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One row a text: whether each entry and each pattern is there."""
        found = np.zeros((len(bounds) - 1, len(self.entries)), bool)
        if len(self.entries):
            likely = np.zeros(1 << 16, bool)  # rules out nearly all words by 16 bits of their hash
            likely[self.entries & np.uint64(0xFFFF)] = True
            starts, forms = _terms(data)
            for hashes in forms:
                at = np.flatnonzero(likely[hashes & np.uint64(0xFFFF)])
                place = np.minimum(np.searchsorted(self.entries, hashes[at]), len(self.entries) - 1)
                same = self.entries[place] == hashes[at]
                found[np.searchsorted(bounds, starts[at[same]], "right") - 1, place[same]] = True
        return np.concatenate([found, _patterns(data, bounds)], 1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        parts = [self.votes(*block) @ self.weights + self.bias for block in text_blocks(texts)]
        return sigmoid(np.concatenate([np.empty(0), *parts]))


def mine_lexicon(texts: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Hashes of the words and word beginnings that mark toxic examples, the most widespread first."""
    def documents_with(chosen: np.ndarray, among: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        terms, held = np.empty(0, np.uint64), np.empty(0, int)
        for data, bounds in text_blocks(texts.filter(pa.array(chosen))):
            starts, forms = _terms(data)
            first = owners(bounds, starts)
            new = np.concatenate([np.unique(np.concatenate([f[a:b] for f in forms])) for a, b in zip(first[:-1], first[1:])])
            new = new if among is None else new[np.isin(new, among)]
            counts = np.concatenate([held, np.ones(len(new), int)])
            terms, place = np.unique(np.concatenate([terms, new]), return_inverse=True)
            held = np.bincount(place, counts, len(terms)).astype(int)
        return terms, held

    terms, held = documents_with(toxic, None)
    often = held >= max(LEAST_DOCS, LEAST_SHARE * toxic.sum())
    terms, held = terms[often], held[often]
    also, clean_held = documents_with(~toxic, terms)
    clean = np.zeros(len(terms))
    clean[np.searchsorted(terms, also)] = clean_held
    odds = (held / toxic.sum()) / ((clean + 0.5) / ((~toxic).sum() + 1))
    marks = np.flatnonzero(odds >= LEAST_ODDS)
    marks = np.sort(marks[np.argsort(-held[marks], kind="stable")][:CANDIDATES])
    terms, held = terms[marks], held[marks]

    finder = Scorer(terms, np.zeros(0), 0.0)
    shows = np.concatenate([finder.votes(*block) for block in text_blocks(texts.filter(pa.array(toxic)))])
    covered, chosen = np.zeros(len(shows), int), []
    for k in np.argsort(-held, kind="stable"):
        if (shows[:, k] & (covered < COVER)).sum() >= LEAST_DOCS:
            covered += shows[:, k]
            chosen.append(k)
    return terms[np.array(chosen[:ENTRIES], int)]


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Posterior probability that each text is toxic, from its votes.

    Each voter has a rate of voting on toxic and on clean texts, its accuracy, and
    abstains elsewhere. Voters that correlate among toxic texts share their weight,
    so that those who repeat each other count once. That nobody votes is evidence
    too. The given labels are one more voter, right ``TRUST`` of the time, and the
    start of the expectation maximisation.
    """
    posterior, given = labels.astype(float), np.where(labels, 1, -1) * np.log(TRUST / (1 - TRUST))
    votes = np.concatenate([votes, ~votes.any(1, keepdims=True)], 1).astype(float)
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 0.01, 0.99)
        hit, false = ((w @ votes + 0.05) / (w.sum() + 1) for w in (posterior, 1 - posterior))
        apart = (votes - hit) * np.sqrt(posterior)[:, None]
        spread = apart.T @ apart + 1e-6 * np.eye(votes.shape[1])
        scale = np.sqrt(np.diag(spread))
        weight = 1 / np.maximum(np.square(spread / scale / scale[:, None]).sum(0), 1)
        posterior = sigmoid(votes @ (weight * np.log(hit / false)) + np.log(share / (1 - share)) + given)
    return posterior


def fit(texts: list[str], toxic: np.ndarray, prior: float) -> Scorer:
    """Mine the lexicon, estimate the posterior labels and train the classifier on them.

    ``prior`` is the share of toxic texts among all labelled ones; the examples
    hold more of them.
    """
    column = pa.array(texts, pa.string())
    scorer = Scorer(np.sort(mine_lexicon(column, toxic)), np.zeros(0), 0.0)
    features = np.concatenate([scorer.votes(*block) for block in text_blocks(column)])
    target = label_model(features, toxic)

    weights, bias = np.zeros(features.shape[1]), np.zeros(1)
    adam, features = Adam([weights, bias], 0.05), features.astype(float)
    for _ in range(300):
        error = (sigmoid(features @ weights + bias) - target) / len(target)
        adam.step([features.T @ error + 1e-4 * weights, error.sum(keepdims=True)])
    share = np.clip(toxic.mean(), 0.01, 0.99)
    shift = np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    return Scorer(scorer.entries, weights, float(bias[0] + shift))


def toxicity(scorer: Scorer, text: Column) -> Column:
    """The probability that a text is toxic; a null or empty text shows no sign and gets the lowest score."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(scorer.scores(texts), pa.float64())
    return score(text)


def score_toxicity(docs: DataFrame, labelled: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """``docs`` with ``score``, learned from ``labelled`` (doc_id, label 0 or 1).

    At most ``examples`` texts of each label are learned from; other labels don't count. Without texts of
    both labels there is nothing to tell apart and every score is 0.
    """
    labelled = labelled.where(F.col("label").isin(0, 1))
    sample = sample_examples(docs, labelled, examples)
    toxic = sample["label"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return docs.withColumn("score", F.lit(0.0))
    prior = float(np.clip(labelled.agg(F.avg("label")).first()[0], 0.001, 0.999))
    return docs.withColumn("score", toxicity(fit(sample["text"].tolist(), toxic, prior), F.col("text")))


#: From this score on, a document counts as toxic.
THRESHOLD = 0.7


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out(3, 1)).select("doc_id", F.col("toxic").alias("label"))
    return (score_toxicity(docs, labels)
            .select("doc_id", held_out(3, 1).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
