"""The corpus jobs: each reads its tables from a folder, ``<table>.parquet``
each, applies one operator to all rows and whole texts, and returns its result.

The operators return texts, spans and scores; some jobs reduce these to
counts and digests, which are cheap to store and to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import (alignment, decontaminate, exact, licences, lines, mixing, near, pii, quality, suffixes,
                         tokens, vectors)
from verdant.llm.shared import read

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text: counts of the base kinds, all spans as
    ``kind:start:end``, and a digest of the base ones."""
    found = pii.personal_data(read(spark, root, "documents"))
    base = [kind.name for kind in pii.BASE]

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in base],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every text without passages of lines that an earlier one holds."""
    return lines.remove_repeated_lines(read(spark, root, "documents"))


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """The order in which all documents are read for sources to keep their
    tempered weights."""
    docs = read(spark, root, "documents")
    return mixing.mixing_order(docs, mixing.tempered_weights(docs))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every text, learnt from the labels not held out."""
    docs = read(spark, root, "documents")
    return quality.quality_scores(docs, quality.train(docs, read(spark, root, "labels")))


def token_count_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every text.  The tokenizer file lies in ``tokenizer_dir``, by
    default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return tokens.token_counts(read(spark, root, "documents"), file.read())


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontaminate.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark"))


def repeated_strings_job(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated strings of 200 bytes leaves of every text: counts
    and a digest of the bytes kept."""
    return suffixes.remove_repeated_strings(read(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return near.near_duplicates(read(spark, root, "documents"))


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    return exact.exact_duplicates(read(spark, root, "documents"))


def licence_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in texts."""
    return licences.licence_notices(read(spark, root, "documents"))


def similar_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links to near duplicates of its label, and its group."""
    return vectors.similar_vectors(read(spark, root, "embeddings"))


def alignment_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every text, the groups as a
    digest.  The tokenizer files lie in ``tokenizer_dir``, by default the folder
    that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as first, \
            open(os.path.join(folder, PIECE_TOKENIZER), "rb") as second:
        return alignment.aligned(read(spark, root, "documents"), first.read(), second.read())
