"""Exact duplicates by composable polynomial fingerprints.

The fingerprint of a text is the polynomial of its bytes at a fixed point,
modulo two primes.  Polynomials compose: the value of ``A + B`` is that of
``A`` plus that of ``B`` times the point to the power ``len(A)``.  So a text
is cut into chunks whose values are computed side by side as one matrix
product, however long it is, and combined by their shifts.  Texts of one
fingerprint and length are then compared chunk by chunk, which separates those
that merely collide.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import LOWER, UPPER, encoded, map_batches, stored

CHUNK = 4096
"""Bytes hashed as one: byte times power times chunk stays below 2**53, where
doubles are exact."""
PRIMES = (2147483629, 2147483587)
POINTS = (1103515245, 1597334677)
COMPARED = 65536
"""Characters compared at a time."""


def _powers(primes: tuple[int, int], step: int, count: int) -> np.ndarray:
    """``count`` powers of each point to the multiples of ``step``."""
    table = np.ones((count, 2))
    for j, (point, prime) in enumerate(zip(POINTS, primes)):
        factor, value = pow(point, step, prime), 1
        for i in range(count):
            table[i, j] = value
            value = value * factor % prime
    return table


def fingerprinter(primes: tuple[int, int] = PRIMES):
    """A function from bytes to the fingerprint of that text, an integer below
    the product of the primes."""
    powers = _powers(primes, 1, CHUNK)
    shifts = [pow(point, CHUNK, prime) for point, prime in zip(POINTS, primes)]

    def combine(values: np.ndarray, j: int) -> int:
        total = 0
        for value in values[::-1]:
            total = (total * shifts[j] + int(value)) % primes[j]
        return total

    def fingerprint(text: bytes) -> int:
        data = np.frombuffer(text, np.uint8)
        whole = len(data) // CHUNK
        parts = [data[:whole * CHUNK].reshape(whole, CHUNK)[i:i + 256].astype(np.float64) @ powers
                 for i in range(0, whole, 256)]
        rest = data[whole * CHUNK:].astype(np.float64)
        values = np.vstack([*parts, rest @ powers[:len(rest)]])
        return combine(values[:, 0], 0) * primes[1] + combine(values[:, 1], 1)

    return fingerprint


def fingerprints(docs: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """``doc_id, fingerprint, n_bytes, text_sha256`` of every text with its
    letters A-Z in lower case."""
    def setup():
        fingerprint = fingerprinter(primes)

        def rows(batch):
            texts = [t.lower() for t in encoded(batch["text"])]  # bytes: A-Z only
            return {"doc_id": batch["doc_id"], "fingerprint": [fingerprint(t) for t in texts],
                    "n_bytes": [len(t) for t in texts],
                    "text_sha256": [hashlib.sha256(t).hexdigest() for t in texts]}
        return rows

    return map_batches(docs.select("doc_id", "text"), None,
                       "doc_id long, fingerprint long, n_bytes long, text_sha256 string", setup)


def _collisions(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Fingerprints (with lengths) that texts of different content share."""
    key = ["fingerprint", "n_bytes"]
    shared = stored(prints.groupBy(*key).count().where("count > 1").drop("count"), "shared_fingerprints")
    suspects = prints.join(shared, key).select("doc_id", *key)
    text = F.translate("text", UPPER, LOWER)
    chunks = (docs.select("doc_id", "text").join(suspects, "doc_id")
              .select(*key, F.posexplode(F.regexp_extract_all(
                  text, F.lit(f"(?s).{{1,{COMPARED}}}"), F.lit(0))).alias("place", "chunk")))
    return (chunks.groupBy(*key, "place").agg((F.min("chunk") != F.max("chunk")).alias("differs"))
            .where("differs").select(*key).distinct().withColumn("collides", F.lit(True)))


def exact_duplicates(docs: DataFrame, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the largest id among the
    documents of equal text, which stays), ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are equal when they are identical but for the case of A-Z; null
    equals empty.  Rows that repeat a ``doc_id`` count each in ``group_size``
    and share its fate.  A null ``doc_id`` stays only if all its equals have
    none.  No task gathers a group: groups are counted and compared by partial
    aggregates, and the joins back are split when one group is large.
    """
    prints = stored(fingerprints(docs, primes), "fingerprints")
    key = ["fingerprint", "n_bytes", "content"]
    collisions = stored(_collisions(docs, prints), "fingerprint_collisions")
    told = prints.join(collisions, ["fingerprint", "n_bytes"], "left")
    told = told.withColumn("content", F.when(F.col("collides"), F.col("text_sha256")).otherwise(""))
    groups = stored(told.groupBy(*key).agg(F.max("doc_id").alias("keep_id"),
                                           F.count(F.lit(1)).alias("group_size")), "equal_texts")
    return told.join(groups, key).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
