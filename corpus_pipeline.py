"""The corpus pipeline: from raw documents to a clean, balanced training corpus.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns documents; the last one adds how often to use each. Stages
are written to shared storage in between, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.leakage import find_leaks
from marketlane.llm.mixing import mix_to_targets
from marketlane.llm.passages import remove_repeated_passages
from marketlane.llm.similarity import first_of_each_group
from marketlane.llm.storage import stored
from marketlane.llm.toxicity import THRESHOLD, score_toxicity
from marketlane.sources.tables import read_table


def keep_columns(docs: DataFrame, made: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage`` of ``docs``, with the columns of ``docs`` as they were, also those named like the ones that it makes."""
    own = {c: f"_own_{c}" for c in made if c in docs.columns}
    return (stage(docs.withColumnsRenamed(own)).drop(*made)
            .withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold, learned from all labels."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return keep_columns(docs, ["score"], lambda d: score_toxicity(d, labels).where(F.col("score") < THRESHOLD))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages an earlier one has; those of which nothing is left go."""
    def stage(docs: DataFrame) -> DataFrame:
        left = remove_repeated_passages(docs).where((F.col("removed_words") == 0) | F.col("text").rlike(r"\S"))
        return left.withColumn("n_chars", F.when(F.col("removed_words") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return keep_columns(docs, ["removed_words", "copied_from"], stage)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, and every document without one."""
    return first_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    leaks = stored(find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def balance_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the rate that gives each language the same share of tokens."""
    return mix_to_targets(docs, docs.select("doc_id", F.col("lang").alias("label")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", balance_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, applied to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
