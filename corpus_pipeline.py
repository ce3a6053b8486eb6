"""From raw documents to a training corpus, stage by stage.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage
before kept and ``root`` the folder of the other tables, and returns the
documents that it keeps.  Documents may share a ``doc_id`` or have none: every
row is judged by itself.  ``run`` writes each stage's result as Parquet to the
shared work folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import decontaminate, exact, mixing, near, quality
from verdant.llm.shared import matching_rows, read, stored, told_apart


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` (told apart) that ``dropped`` doesn't name, with the ids they came with."""
    kept = matching_rows(docs, dropped, "left_anti")
    return kept.withColumn("doc_id", F.col("given_id")).drop("given_id")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.train(docs, read(spark, root, "labels"))
    docs = told_apart(docs)
    return _without(docs, quality.quality_scores(docs, model).where("predicted = 0"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    docs = told_apart(docs)
    return _without(docs, exact.exact_duplicates(docs).where("not kept"))


def keep_one_alike(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    docs = told_apart(docs)
    return _without(docs, near.near_duplicates(docs).where("doc_id != component_id"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    docs = told_apart(docs)
    return _without(docs, decontaminate.contaminated(docs, read(spark, root, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put all documents in the order that mixes their sources by weight, with
    the time slot of each as ``mix_slot`` and its place in the source as
    ``mix_place``."""
    docs = told_apart(docs)
    order = mixing.mixing_order(docs, mixing.tempered_weights(docs)).select(
        F.col("doc_id").alias("_mixed"), F.col("slot").alias("mix_slot"), F.col("place").alias("mix_place"))
    return (docs.drop("mix_slot", "mix_place").join(order, docs["doc_id"] == order["_mixed"]).drop("_mixed")
            .withColumn("doc_id", F.col("given_id")).drop("given_id")
            .orderBy(F.col("mix_slot").asc_nulls_last(), "mix_place", "doc_id"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_alike),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take the folder's documents through all stages."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
