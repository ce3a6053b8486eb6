"""Removal of every byte that lies in a repeated string of 200 bytes.

All suffixes of a corpus are too many to sort.  They are taken bucket by
bucket, and a sample of places, with ranks worked out beforehand, settles most
of them unsorted:

1. Every string of 200 bytes chooses one place in it, the 32 bytes with the
   smallest hash.  Equal strings choose the same place in themselves, so the
   chosen places cover all repeats, though they are little over a hundredth of
   all places.  A cover by place modulo a period would need a tenth of them.
2. Strings that chose the same place stand one behind the other and form a
   stretch.  Where a place's 32 bytes occur nowhere else, none of its strings
   repeats.  Where the whole stretch occurs again, all of them do.
3. The stretches left share their 32 bytes but differ elsewhere.  They form a
   suffix bucket, and buckets are sorted a few at a time.  The strings of a
   bucket too large for one task are counted one by one in the shuffle instead.

Strings are compared by 128 bits of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import encoded, map_batches, per_task, stored, told_apart

LENGTH = 200
SAMPLE = 32
PIECE = 1 << 18
"""Strings of one text looked at together."""
BUCKET = 4_000
"""Stretches that one task sorts as a bucket, at most."""
HELD = 1 << 20
"""Bytes of stretches sorted together."""

_DICE = np.random.default_rng(20250101)
_LETTERS = _DICE.integers(0, 1 << 63, (2, 256), np.uint64) * np.uint64(2) + np.uint64(1)
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


class Hashes:
    """Hashes of any stretch of ``data`` from running sums, of two kinds."""

    powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, data: np.ndarray, kind: int = 0):
        self.kind = kind
        up, self.down = self._powers(kind, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[kind][data] * up[:len(data)], out=self.sums[1:])

    @classmethod
    def _powers(cls, kind: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        if kind not in cls.powers or len(cls.powers[kind][0]) < size:
            room = 1 << max(20, int(size).bit_length())
            cls.powers[kind] = tuple(
                np.cumprod(np.r_[np.uint64(1), np.full(room - 1, base, np.uint64)])
                for base in (_BASES[kind], pow(_BASES[kind], -1, 1 << 64)))
        return cls.powers[kind]

    def of(self, start, end) -> np.ndarray:
        """The hash of ``data[start:end]`` for arrays or slices of places."""
        value = (self.sums[end] - self.sums[start]) * self.down[:len(self.sums)][start]
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        return value ^ (value >> np.uint64(29))

    def strings(self, length: int) -> np.ndarray:
        """The hashes of all strings of ``length`` bytes."""
        count = max(0, len(self.sums) - length)
        return self.of(slice(0, count), slice(length, length + count))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, text: np.ndarray, length: int = LENGTH, sample: int = SAMPLE) -> np.ndarray:
    """Rows ``(text, first, last, place, sample key, stretch key)`` for texts
    that lie end to end in ``data``; ``text`` numbers each byte's text.
    ``first`` and ``last`` are the places where strings of one stretch begin."""
    if len(data) < length:
        return np.empty((0, 6), np.int64)
    hashes = Hashes(data)
    keys = hashes.strings(sample)
    room = np.uint64(len(keys)).item().bit_length()
    ranked = keys >> np.uint64(room) << np.uint64(room) | np.arange(len(keys), dtype=np.uint64)
    chosen = (_smallest(ranked, length - sample + 1) & np.uint64((1 << room) - 1)).astype(np.int64)
    begins = np.flatnonzero(text[:len(data) - length + 1] == text[length - 1:])
    chosen = chosen[begins]
    if not len(begins):
        return np.empty((0, 6), np.int64)
    new = np.r_[True, (np.diff(chosen) != 0) | (np.diff(begins) != 1)]
    first, last = begins[new], begins[np.r_[new[1:], True]]
    place = chosen[new]
    whole = hashes.of(first, last + length) + (place - first).astype(np.uint64) * np.uint64(_BASES[1])
    return np.column_stack([text[first], first, last, place, keys[place].view(np.int64), whole.view(np.int64)])


def _all_stretches(docs: DataFrame, length: int, sample: int) -> DataFrame:
    def rows(batch):
        texts = encoded(batch["text"])
        pieces = [(n, at, t[at:at + PIECE + length - 1]) for n, t in enumerate(texts)
                  for at in range(0, len(t) - length + 1, PIECE)]
        made = [np.empty((0, 6), np.int64)]
        for start, end in per_task([len(p[2]) for p in pieces], PIECE):
            own = pieces[start:end]
            sizes = np.array([len(p[2]) for p in own])
            found = stretches(np.frombuffer(b"".join(p[2] for p in own), np.uint8),
                              np.repeat(np.arange(len(own)), sizes), length, sample)
            shift = (np.array([p[1] for p in own]) - np.cumsum(sizes) + sizes)[found[:, 0]]
            found[:, 1:4] += shift[:, None]
            found[:, 0] = np.array([p[0] for p in own])[found[:, 0]]
            made.append(found)
        made = np.vstack(made)
        return {"doc_id": batch["doc_id"].take(pa.array(made[:, 0])),
                **{name: made[:, i] for i, name in enumerate(("first", "last", "place", "sample", "whole"), 1)}}

    return map_batches(docs.select("doc_id", "text"), rows,
                       "doc_id long, first int, last int, place int, sample long, whole long")


def _cut_out(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the ``wanted`` stretches."""
    listed = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(
        "sample", "first", "last", "open", "crowded")).alias("parts"))
    joined = docs.select("doc_id", "text").join(listed, "doc_id")

    def rows(batch):
        made = [(doc_id, p["sample"], p["first"], p["last"], p["open"], p["crowded"],
                 text[p["first"]:p["last"] + length])
                for doc_id, text, parts in zip(batch["doc_id"].to_pylist(), encoded(batch["text"]),
                                               batch["parts"].to_pylist()) for p in parts]
        return dict(enumerate(zip(*made))) if made else {n: [] for n in range(7)}

    return map_batches(joined, rows, "doc_id long, sample long, first int, last int, "
                                     "open boolean, crowded boolean, bytes binary")


def _string_keys(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of every string in ``pieces`` and the number of its piece."""
    sizes = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), np.uint8)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    inside = owner[:len(data) - length + 1] == owner[length - 1:]
    return (Hashes(data).strings(length)[inside], Hashes(data, 1).strings(length)[inside],
            owner[:len(inside)][inside])


def repeated_in(pieces: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each piece, which of its strings occur more than once in all of them."""
    one, two, owner = _string_keys(pieces, length)
    order = np.lexsort((two, one))
    same = (np.diff(one[order]) == 0) & (np.diff(two[order]) == 0)
    again = np.zeros(len(one), bool)
    again[order] = np.r_[same, False] | np.r_[False, same]
    return np.split(again, np.flatnonzero(np.diff(owner)) + 1)


def _runs(flags: np.ndarray) -> np.ndarray:
    """First and last place of each run of true values."""
    edge = np.diff(np.r_[0, flags.astype(np.int8), 0])
    return np.column_stack([np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1])


def _sort_buckets(cut: DataFrame, length: int) -> DataFrame:
    """``doc_id, first, last`` of the repeated strings in open stretches."""
    schema = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > HELD and row["sample"] != held[-1]["sample"]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        yield found(held)

    def found(rows: list[dict]) -> pa.RecordBatch:
        made = []
        for row, again in zip(rows, repeated_in([r["bytes"] for r in rows], length) if rows else ()):
            if row["open"]:
                made += [(row["doc_id"], row["first"] + a, row["first"] + b) for a, b in _runs(again).tolist()]
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, m)) for m in made], schema=schema)

    return (cut.repartition("sample").sortWithinPartitions("sample")
            .mapInArrow(run, "doc_id long, first int, last int"))


def _count_strings(cut: DataFrame, length: int) -> DataFrame:
    """The same for stretches of crowded buckets, each string a row.  Equal
    strings are counted before they are shuffled."""
    def rows(batch):
        one, two, owner = _string_keys(batch["bytes"].to_pylist(), length)
        new = np.r_[True, np.diff(owner) != 0]
        within = np.arange(len(owner)) - np.maximum.accumulate(np.where(new, np.arange(len(owner)), 0))
        return {"doc_id": batch["doc_id"].take(pa.array(owner)), "open": batch["open"].take(pa.array(owner)),
                "first": batch["first"].to_numpy()[owner] + within,
                "one": one.view(np.int64), "two": two.view(np.int64)}

    strings = map_batches(cut, rows, "doc_id long, open boolean, first int, one long, two long")
    again = strings.groupBy("one", "two").count().where("count > 1").select("one", "two")
    return strings.where("open").join(again, ["one", "two"]).select("doc_id", "first", F.col("first").alias("last"))


def repeated_strings(docs: DataFrame, length: int = LENGTH, sample: int = SAMPLE,
                     bucket: int = BUCKET) -> DataFrame:
    """``doc_id, first, last``: ranges of places where strings of ``length``
    bytes begin that also begin elsewhere in the corpus.  Every row of ``docs``
    needs a ``doc_id`` of its own."""
    every = stored(_all_stretches(docs, length, sample), "stretches")
    common = stored(every.groupBy("sample").count().where("count > 1").select("sample"), "common_samples")
    shared = stored(every.join(common, "sample"), "shared_stretches")
    kinds = stored(shared.groupBy("sample", "whole").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "first", "last")).alias("one")), "stretch_kinds")
    whole = shared.join(kinds.where("times > 1").select("sample", "whole"), ["sample", "whole"])
    mixed = stored(kinds.groupBy("sample").agg(F.count(F.lit(1)).alias("kinds"), F.min("times").alias("least"))
                   .where("kinds > 1 and least = 1").select("sample", (F.col("kinds") > bucket).alias("crowded")),
                   "mixed_samples")
    wanted = kinds.join(mixed, "sample").select("sample", "one.*", (F.col("times") == 1).alias("open"), "crowded")
    cut = stored(_cut_out(docs, wanted, length), "cut_stretches")
    return (whole.select("doc_id", "first", "last")
            .union(_sort_buckets(cut.where("not crowded"), length))
            .union(_count_strings(cut.where("crowded"), length)))


def _remove(text: bytes, first: np.ndarray, last: np.ndarray, length: int) -> tuple[int, int, int, bytes]:
    """Size of the text, bytes and spans removed, and what is left."""
    if not len(first):
        return len(text), 0, 0, text
    change = np.bincount(first, minlength=len(text) + 1) - np.bincount(last + length, minlength=len(text) + 1)
    gone = np.cumsum(change[:-1]) > 0
    left = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return len(text), int(gone.sum()), len(_runs(gone)), left


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, sample: int = SAMPLE,
                            bucket: int = BUCKET) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` of its UTF-8 text,
    ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left.

    A byte goes if any string of ``length`` bytes around it also begins at
    another place, in this text or another.  Matches never run from one
    text into the next, and all are judged on the input.  The cuts follow bytes,
    so ``kept`` may hold broken characters.  Null counts as empty; shorter
    texts stay whole.  Rows may share a ``doc_id`` or have none.
    """
    docs = told_apart(docs.select("doc_id", "text"))
    ranges = (repeated_strings(docs, length, sample, bucket).groupBy("doc_id")
              .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    joined = docs.join(ranges, "doc_id", "left")

    def rows(batch):
        ends, ranges = batch["ranges"].offsets.to_numpy(), batch["ranges"].values
        first, last = ranges.field("first").to_numpy(), ranges.field("last").to_numpy()
        made = [_remove(text, first[a:b], last[a:b], length)
                for text, a, b in zip(encoded(batch["text"]), ends, ends[1:])]
        return {"doc_id": batch["given_id"], **dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), zip(*made)))}

    return map_batches(joined, rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
