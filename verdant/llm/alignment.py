"""How the tokens of two tokenizers line up, and which pairs belong together.

Both tokenizers cut the same bytes, one way each.  A token of the first and one
of the second are linked wherever they cover a common byte.  For every pair of
tokens an inverted list says which documents link it: documents are numbered
within segments, and for each segment the list holds a compressed bitmap of
documents, and further bitmaps (planes) for the binary digits of how often they
link the pair beyond the first time.  Segments have no document in common, so
the bits of all bitmaps of a pair add up to its documents, and those of all
planes, by the worth of their digit, to its links.  Going through the lists once
more hands these counts back to the documents as scores.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from verdant.llm.shared import per_task, stored
from verdant.llm.tokens import byte_letters

#: The splitting pattern of byte-level vocabularies whose file names none.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
STEP_BYTES = 1 << 20
"""Text that is lined up in one step."""
SEGMENT_BYTES = 8 << 20
DOCUMENT_BITS = 14
SEGMENT_DOCUMENTS = 1 << DOCUMENT_BITS
HELD_SEGMENTS = 256
SENT_PAIRS = 1_000_000
"""Pairs whose counts every task can get a copy of, some 40 MB; beyond that the lists are shuffled to the counts."""
LONG = pa.int64()
POSTINGS = pa.schema({"segment": LONG, "position": LONG, "doc_id": LONG, "n_a": LONG, "n_b": LONG, "n_groups": LONG,
                      "n_links": LONG, "groups": pa.string(), "pair": LONG, "plane": pa.int32(), "n_docs": LONG,
                      "packed": pa.bool_(), "docs": pa.binary()})
SCORES = pa.schema({"segment": LONG, "position": LONG, "count_sum": LONG, "n_best": LONG})


class Tokens:
    """The bytes of every token of one vocabulary, and how its numbers are
    written in a list of groups: with a comma, or with the sign that ends it."""

    def __init__(self, tokens: list[bytes], end: str):
        self.tokens = np.array(tokens, object)
        self.width = np.array([len(t) for t in tokens])
        self.written = np.array([f"{i}{sign}" for i in range(len(tokens)) for sign in (",", end)], "S")

    def join(self, ids: np.ndarray) -> bytes:
        return b"".join(self.tokens[ids].tolist())


class Pair:
    """Two tokenizers: byte-level merges from a ``.json`` file, and pieces with
    byte fallback from a ``.model`` file."""

    def __init__(self, byte_level: str, pieces: bytes):
        told = json.loads(byte_level)
        vocabulary, merges = told["model"]["vocab"], told["model"]["merges"]
        order = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        level = told["pre_tokenizer"]
        if (told["normalizer"] or level["type"] != "ByteLevel" or not level["use_regex"] or level["add_prefix_space"]
                or any(a >= b for a, b in zip(order, order[1:]))):
            raise ValueError("this kind of tokenizer file is not supported")
        byte = {letter: i for i, letter in enumerate(byte_letters())}
        known = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()
                 if all(letter in byte for letter in token)}
        self.first = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            names[i] = token
        self.a = Tokens(names, "|")
        texts = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.b = Tokens([bytes([int(t[1:-1], 16)]) if self.second.is_byte(i) else t.replace("▁", " ").encode()
                         for i, t in enumerate(texts)], ";")
        self.written = np.concatenate([self.a.written, self.b.written])
        if len(names) * len(texts) >> 63 - DOCUMENT_BITS:
            raise ValueError("the vocabularies are too large")

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both tokenizers' tokens of every text, none where the text is empty
        or the tokens don't spell a space and the text."""
        first = [self.first.encode_to_numpy(" " + t, disallowed_special=()).astype(np.int64) if t else [] for t in texts]
        second = [np.array(ids, np.int64) for ids in self.second.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            whole = (" " + text).encode() if text else None
            if self.b.join(second[i]) != whole or self.a.join(first[i]) != whole:
                first[i] = second[i] = np.empty(0, np.int64)
        return first, second


@lru_cache(maxsize=1)
def _pair(byte_level: str, pieces: bytes) -> Pair:
    """The same tokenizers for all tasks of a worker."""
    return Pair(byte_level, pieces)


def line_up(pair: Pair, texts: list[str], whole_groups: bool) -> tuple[dict[str, np.ndarray | list], np.ndarray]:
    """Counts and groups of every text; and of every link the pair of tokens and
    the text that it is in, as one number."""
    first, second = pair.encode(texts)
    counts = {"n_a": np.array(list(map(len, first))), "n_b": np.array(list(map(len, second)))}
    a, b = np.concatenate(first), np.concatenate(second)
    if not len(a):
        none = np.zeros(len(texts), np.int64)
        return counts | {"n_groups": none, "n_links": none, "groups": [""] * len(texts)}, a
    ends = [np.cumsum(side.width[ids]) for side, ids in ((pair.a, a), (pair.b, b))]
    is_end = np.zeros((2, ends[0][-1] + 1), bool)
    is_end[0, ends[0]] = is_end[1, ends[1]] = True
    both = is_end.all(axis=0)
    before = np.cumsum(both) - both  # groups that end earlier
    bounds = np.r_[0, ends[0]][np.r_[0, np.cumsum(counts["n_a"])]]  # bytes before each text, and all
    # Every stretch between neighbouring ends, of either side, is one link.
    links = np.flatnonzero(is_end.any(axis=0))
    at = [(np.cumsum(own) - own)[links] for own in is_end]
    text = np.searchsorted(bounds[1:], links)
    counts["n_groups"] = np.diff(np.r_[before, both.sum()][bounds + (bounds > 0)])
    counts["n_links"] = np.bincount(text, minlength=len(texts))
    # The numbers of each group's first tokens, then those of its second ones.
    group = [before[e] for e in ends]
    size = [np.bincount(g) for g in group]
    place = [np.arange(len(a)) + (np.cumsum(size[1]) - size[1])[group[0]], np.arange(len(b)) + np.cumsum(size[0])[group[1]]]
    order = np.empty(len(a) + len(b), np.int64)
    order[place[0]] = 2 * a + both[ends[0]]
    order[place[1]] = len(pair.a.written) + 2 * b + both[ends[1]]
    signs = pair.written[order].view(np.uint8).reshape(len(order), -1)
    written = signs[signs > 0].tobytes()
    stop = np.r_[0, np.cumsum(np.count_nonzero(signs, axis=1))][np.r_[0, np.cumsum(counts["n_a"] + counts["n_b"])]]
    texts_of = [written[s:max(s, e - 1)] for s, e in zip(stop, stop[1:])]
    counts["groups"] = [t.decode() if whole_groups or not t else hashlib.sha256(t).hexdigest() for t in texts_of]
    return counts, (a[at[0]] * len(pair.b.width) + b[at[1]] << DOCUMENT_BITS) + text


def bitmaps(keys: np.ndarray, n_docs: int, seconds: int) -> Iterator[dict]:
    """A segment's inverted lists: ``pair, plane, n_docs, packed, docs``.  Plane 0
    marks the documents that link a pair, plane k those where the k-th binary
    digit of the links beyond the first is one.  Lists of few documents hold
    their numbers in two bytes each, others are packed one bit a document.
    ``keys`` are the links as ``line_up`` gives them, and ``seconds`` is the size of
    the second vocabulary."""
    keys.sort()
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    more = np.diff(np.r_[starts, len(keys)]) - 1
    keys = keys[starts]
    for plane in range(int(more.max()).bit_length() + 1):
        own = keys if plane == 0 else keys[more >> (plane - 1) & 1 == 1]
        if not len(own):
            continue
        which, docs = np.divmod(own, SEGMENT_DOCUMENTS)
        begins = np.flatnonzero(np.r_[True, which[1:] != which[:-1]])
        sizes = np.diff(np.r_[begins, len(which)])
        width = -(-n_docs // 8)
        for packed in (False, True):
            chosen = (2 * sizes > width) == packed
            if not chosen.any():
                continue
            mine = docs[np.repeat(chosen, sizes)]
            if packed:
                byte = np.repeat(np.arange(chosen.sum()), sizes[chosen]) * width + (mine >> 3)
                data = np.bincount(byte, 1 << (mine & 7), minlength=chosen.sum() * width).astype(np.uint8)
                offsets = np.arange(chosen.sum() + 1) * width
            else:
                data, offsets = mine.astype("<u2"), np.r_[0, np.cumsum(sizes[chosen])] * 2
            lists = pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                          [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            first, second = np.divmod(which[begins[chosen]], seconds)
            yield {"pair": first << 32 | second, "plane": np.full(len(lists), plane),
                   "n_docs": sizes[chosen], "packed": np.full(len(lists), packed), "docs": lists}


def postings(docs: DataFrame, byte_level: str, pieces: bytes, whole_groups: bool = False) -> DataFrame:
    """A row for every document with its counts and groups, and one for every
    bitmap of documents (there ``pair`` is set)."""
    def rows(**columns) -> pa.RecordBatch:
        size = len(columns["segment"])
        return pa.RecordBatch.from_arrays([
            v.cast(f.type) if isinstance(v := columns.get(f.name), pa.Array) else
            pa.nulls(size, f.type) if v is None else pa.array(v, f.type) for f in POSTINGS], schema=POSTINGS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(byte_level, pieces)
        segment, taken, held = TaskContext.get().partitionId() << 32, 0, []

        def lists() -> Iterator[pa.RecordBatch]:
            if sum(map(len, held)):
                for made in bitmaps(np.concatenate(held), taken, len(pair.b.width)):
                    yield rows(segment=np.full(len(made["pair"]), segment), **made)

        size = 0
        for batch in batches:
            widths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            for start, end in steps(widths):
                if taken and (size >= SEGMENT_BYTES or taken + end - start > SEGMENT_DOCUMENTS):
                    yield from lists()
                    segment, taken, size, held = segment + 1, 0, 0, []
                counts, links = line_up(pair, pc.fill_null(batch["text"][start:end], "").to_pylist(), whole_groups)
                places = taken + np.arange(end - start)
                yield rows(segment=np.full(end - start, segment), position=places, doc_id=batch["doc_id"][start:end], **counts)
                held.append(links + taken)
                taken, size = taken + end - start, size + int(widths[start:end].sum())
        yield from lists()

    return docs.select("doc_id", "text").mapInArrow(run, from_arrow_schema(POSTINGS))


def steps(widths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts to line up together; many short ones are parted too."""
    for start, end in per_task(widths, STEP_BYTES):
        for first in range(start, end, SEGMENT_DOCUMENTS):
            yield first, min(end, first + SEGMENT_DOCUMENTS)


def pair_counts(lists: DataFrame) -> DataFrame:
    """``pair, links, documents, best``: how many links and documents hold each
    pair, and whether no other pair of its second token has more links."""
    worth = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    counts = stored(lists.where("pair is not null").groupBy("pair").agg(
        F.sum(F.col("n_docs") * worth).alias("links"),
        F.sum(F.when(F.col("plane") == 0, F.col("n_docs"))).alias("documents")), "pair_counts")
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("second")
    highest = counts.groupBy(second).agg(F.max("links").alias("highest"))
    return counts.select("*", second).join(highest, "second").select(
        "pair", "links", "documents", (F.col("links") == F.col("highest")).alias("best"))


def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hand the counts of pairs back to the documents in their lists."""
    held: dict[int, np.ndarray] = {}

    def add(segments: np.ndarray, docs: np.ndarray, total: np.ndarray, best: np.ndarray) -> None:
        own, which = np.unique(segments, return_inverse=True)
        sums = np.zeros((2, len(own) * SEGMENT_DOCUMENTS), np.int64)
        for values, worth in zip(sums, (total, best)):
            np.add.at(values, which * SEGMENT_DOCUMENTS + docs, worth)
        for i, segment in enumerate(own.tolist()):
            part = sums[:, i * SEGMENT_DOCUMENTS:(i + 1) * SEGMENT_DOCUMENTS]
            held[segment] = held[segment] + part if segment in held else part.copy()

    def made() -> Iterator[pa.RecordBatch]:
        for segment, (total, best) in held.items():
            some = np.flatnonzero(total)
            columns = np.full(len(some), segment), some, total[some], best[some]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), schema=SCORES)
        held.clear()

    for batch in batches:
        for packed in (False, True):
            rows = batch.filter(pc.equal(batch["packed"], packed))
            if not rows.num_rows:
                continue
            segment, plane, links, best = (rows[c].to_numpy(zero_copy_only=False) for c in ("segment", "plane", "links", "best"))
            times = 1 << np.maximum(plane.astype(np.int64) - 1, 0)
            if packed:
                lists = rows["docs"].to_pylist()
                which = np.repeat(np.arange(len(lists)), list(map(len, lists)))
                byte = np.frombuffer(b"".join(lists), np.uint8)
                at = np.arange(len(byte)) - np.flatnonzero(np.r_[True, which[1:] != which[:-1]])[which]
                spot, bit = np.nonzero(np.unpackbits(byte[:, None], axis=1, bitorder="little"))
                which, docs = which[spot], at[spot] * 8 + bit
            else:
                lists = rows["docs"].to_pylist()
                which = np.repeat(np.arange(len(lists)), [len(x) // 2 for x in lists])
                docs = np.frombuffer(b"".join(lists), "<u2").astype(np.int64)
            add(segment[which], docs, (links * times)[which], (best * times)[which])
        if len(held) > HELD_SEGMENTS:
            yield from made()
    yield from made()


def aligned(docs: DataFrame, byte_level: str, pieces: bytes, whole_groups: bool = False) -> DataFrame:
    """One row per document: ``doc_id``; ``n_a`` and ``n_b``, its tokens by the
    byte-level vocabulary ``byte_level`` (content of a ``.json`` file) and by
    ``pieces`` (content of a ``.model`` file); ``n_groups``, the stretches between
    places where tokens of both end; ``n_links``, pairs of tokens that cover a
    common byte; ``n_best``, links whose pair has the most links in all documents
    among those of its second token, ties included; ``count_sum``, the links that
    all documents hold of each link's pair, added up; and the groups as
    ``a1,a2|b1;a3|b2``, in full as ``groups`` or hashed as ``groups_sha256``.

    Special tokens written in a text are plain text.  A text that is null or
    empty, or that a tokenizer changes, has no tokens: all counts are zero and
    the groups are an empty string.  Rows may share an id or have none.
    """
    made = stored(postings(docs, byte_level, pieces, whole_groups), "postings")
    known = stored(pair_counts(made), "pair_scores")
    lists = made.where("pair is not null").select("segment", "plane", "packed", "docs", "pair")
    counts = known.select("pair", "links", F.col("best").cast("int").alias("best"))
    if known.count() <= SENT_PAIRS:
        scored = lists.join(F.broadcast(counts), "pair")  # a segment's lists lie together as they were written
    else:
        scored = lists.join(counts, "pair").repartition("segment")
    back = (scored.mapInArrow(scores, from_arrow_schema(SCORES)).groupBy("segment", "position")
            .agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    rows = made.where("pair is null").join(back, ["segment", "position"], "left")
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                       F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
                       F.col("groups").alias("groups" if whole_groups else "groups_sha256"))
