"""Near duplicates by SimHash fingerprints and an index of their byte positions.

Two 64-bit fingerprints that differ in at most three bits differ in at most
three of their eight bytes, so they share at least five bytes at the same
positions.  The index lists every distinct fingerprint under fourteen choices
of four positions, taken so that any three positions leave one choice intact:
fingerprints within reach always meet under some key, and by chance only once
in 2**32.  Those that meet are tallied: pairs with five shared positional bytes
go on to the exact count of differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import encoded, map_batches, per_task, stored
from verdant.operators.components import connected

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BYTES = 8
KEPT_POSITIONS = [c for c in combinations(range(BYTES), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
"""Choices of four byte positions: any three positions lie outside one of them."""
BLOCK = 4096
"""Fingerprints of one key compared with as many others in one step."""


def _hashes(text: bytes, words: int) -> list[int]:
    found = text.lower().split()  # bytes: A-Z only, split at ASCII white space
    if len(found) <= words:
        shingles = [b" ".join(found)] if found else []
    else:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    hashed = xxhash.xxh64_intdigest
    return [hashed(s, HASH_SEED) for s in shingles]


def simhash(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fingerprints of consecutive groups of ``counts`` hashes: a bit is set if
    over half the group has it; an empty group gives zero."""
    out = np.zeros(len(counts), np.uint64)
    some = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[some]
    for bit in range(64) if len(some) else ():
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts)
        out[some] |= (2 * ones > counts[some].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the SimHash ``fingerprint`` (as a signed long) of the
    word shingles of every text, repeats included."""
    def rows(batch):
        texts = encoded(batch["text"])
        made = []
        for start, end in per_task([len(t) for t in texts], 1 << 20):
            own = [_hashes(t, words) for t in texts[start:end]]
            counts = np.array([len(h) for h in own])
            made.append(simhash(np.fromiter((h for hs in own for h in hs), np.uint64, counts.sum()), counts))
        return {"doc_id": batch["doc_id"], "fingerprint": np.concatenate(made).view(np.int64)}

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id long, fingerprint long")


def _byte(position: int):
    return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(0xFF))


def _index(distinct: DataFrame) -> DataFrame:
    """Every fingerprint under the key of each choice of positions, with only
    the keys that more than one fingerprint has.  The fingerprints of a very
    common key are dealt into blocks, and each pair of blocks gets a key of
    its own, so that no task compares more than two blocks at once."""
    keys = []
    for number, positions in enumerate(KEPT_POSITIONS):
        key = F.lit(number).cast("long")
        for p in positions:
            key = F.shiftleft(key, 8).bitwiseOR(_byte(p))
        keys.append(key)
    listed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    common = listed.groupBy("key").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"),
                                               F.greatest(own, other).alias("high")))
    return (listed.join(common, "key").withColumn("pair", F.explode(pairs))
            .select("key", "pair.low", "pair.high", "fingerprint"))


def _links_of(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all ``values`` within ``distance`` bits: each joins
    two parts that no earlier link joined, so there are fewer than values."""
    parent = np.arange(len(values))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i in range(len(values) - 1):
        rest = np.arange(i + 1, len(values))
        rest = rest[parent[rest] != parent[i]]
        apart = values[rest] ^ values[i]
        shared = (apart.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        rest = rest[shared >= BYTES - distance]
        rest = rest[np.bitwise_count(values[rest] ^ values[i]) <= distance]
        for j in rest:
            a, b = root(i), root(int(j))
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((int(i), int(j)))
        if len(rest):
            while (parent[parent] != parent).any():
                parent = parent[parent]
    return links


def links(distinct: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: fingerprints within ``distance`` bits of each other, enough of
    them to connect all that are linked, directly or through others."""
    if not 0 <= distance <= 3:
        raise ValueError("the choices of byte positions hold for a distance of up to 3 bits")
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 4), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            held = np.vstack([held, np.column_stack([c.to_numpy() for c in batch.columns])])
            last = (held[:, :3] == held[-1, :3]).all(axis=1)
            yield found(held[~last])
            held = held[last]
        yield found(held)

    def found(rows: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero((rows[1:, :3] != rows[:-1, :3]).any(axis=1)) + 1
        made = []
        for group in np.split(rows[:, 3], edge):
            if len(group) > 1:
                made += [(group[i], group[j]) for i, j in _links_of(group.view(np.uint64), distance)]
        pairs = np.array(made, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)

    key = ["key", "low", "high"]
    return (_index(distinct).repartition(*key).sortWithinPartitions(*key)
            .mapInArrow(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that it reaches over links of at most
    ``distance`` differing bits, itself included.

    Words are runs between ASCII white space, A-Z in lower case; a text of
    fewer than ``words`` words is one shingle; texts without words have the
    fingerprint zero and are linked like any other.  Documents of one
    fingerprint enter the index once, so copies cost nothing.
    """
    prints = stored(fingerprints(docs, words), "simhash")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected(stored(links(nodes.select("fingerprint"), distance), "simhash_links"))
    smallest = (roots.join(nodes, roots["node"] == nodes["fingerprint"])
                .groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = roots.join(smallest, "root").select(F.col("node").alias("fingerprint"), "component_id")
    members = stored(nodes.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "alike")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
