"""Benchmark items inside documents, found by SimHash over windows of an item's
size.

A window of a document is compared with the items of its length: the 64-bit
SimHash of its five-word shingles must lie within ``RADIUS`` bits of the item's,
and then the weighted similarity of the shingles themselves decides.  The index
of fingerprints has one table for each byte.  Fingerprints within 23 bits of
each other differ by at most two bits in one of their eight bytes, so the
tables list every item within the radius.  Only windows that share enough
shingles with an item to be alike are looked up for it.  Items of fewer than
five words have no shingle and are found as exact sequences of words.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from verdant.llm.shared import map_batches

UNSPACED = ("\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ecd\u0edc-\u0edf\u1000-\u103f\u1780-\u17d3\u3005-\u3007\u3041-\u3096"
            "\u30a1-\u30fa\u30fc\u3105-\u312f\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9d\U00020000-\U0003ffff")
"""Characters of scripts written without spaces: Thai, Lao, Burmese, Khmer,
Japanese and Chinese."""
WORD = re.compile(r"\w+")
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD_OR_CHARACTER = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 23
BLOCK_ITEMS = 20_000
"""Benchmark items that travel to the tasks at once; more take further passes."""
MIXER = np.uint64(0x9E3779B97F4A7C15)
WITHIN_TWO = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)) <= RADIUS // 8


def words_of(text: str | None) -> list[str]:
    """Runs of letters, digits and underscores, in lower case; in scripts
    without spaces each character is a word."""
    text = (text or "").lower()
    if text.isascii() or not HAS_UNSPACED.search(text):
        return WORD.findall(text)
    return WORD_OR_CHARACTER.findall(text)


def _shingles(words: list[str]) -> list[str]:
    return [" ".join(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]


def _votes(shingles: list[str]) -> np.ndarray:
    """One row of 64 votes, +1 or -1, for each shingle."""
    hashes = np.array([xxhash.xxh64_intdigest(s) for s in shingles], np.uint64)
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def _fingerprint(votes: np.ndarray) -> np.ndarray:
    """Eight bytes for each row of summed votes."""
    return np.packbits(votes > 0, axis=1)


def _similarity(a: Counter, b: Counter) -> float:
    """Shared over all shingles, each weighted by how often it occurs."""
    return (a & b).total() / (a | b).total()


class Items:
    """A block of benchmark items, ready to be looked up in texts."""

    def __init__(self, items: list[tuple[int, list[str]]]):
        self.short = defaultdict(lambda: defaultdict(list))
        for i, words in items:
            if len(words) < SHINGLE_WORDS:
                self.short[len(words)][tuple(words)].append(i)
        self.short = {size: dict(phrases) for size, phrases in self.short.items()}
        items = [item for item in items if len(item[1]) >= SHINGLE_WORDS]
        self.ids = [i for i, _ in items]
        self.shingles = [_shingles(w) for _, w in items]
        self.vocabulary = {w: n for n, w in enumerate(sorted({w for _, ws in items for w in ws}), 1)}
        sizes = [len(own) for own in self.shingles]
        keys = [np.unique(self.keys(self.numbers(words))) for _, words in items]
        owner = np.repeat(np.arange(len(items)), [len(k) for k in keys])
        keys = np.concatenate([np.empty(0, np.uint64), *keys])
        order = np.argsort(keys, kind="stable")
        self.sizes, self.owner = np.array(sizes, np.int64), owner[order]
        self.known, self.first = np.unique(keys[order], return_index=True)
        self.owners = np.diff(np.r_[self.first, len(keys)])
        self.prints = np.vstack([np.empty((0, 8), np.uint8),
                                 *(_fingerprint(_votes(s).sum(axis=0)[None]) for s in self.shingles)])

    def numbers(self, words: list[str]) -> np.ndarray:
        get = self.vocabulary.get
        return np.fromiter((get(w, 0) for w in words), np.uint64, len(words))

    @staticmethod
    def keys(numbers: np.ndarray) -> np.ndarray:
        """A number for each five consecutive words, equal for equal words."""
        key = np.zeros(max(0, len(numbers) - SHINGLE_WORDS + 1), np.uint64)
        for i in range(SHINGLE_WORDS):
            key = (key + numbers[i:i + len(key)]) * MIXER
        return key

    def shared(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that have one of ``keys``, and its position, by item and position."""
        if not len(self.known) or not len(keys):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        places = np.flatnonzero(self.known[at] == keys)
        at = at[places]
        times = self.owners[at]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        items, places = self.owner[np.repeat(self.first[at], times) + within], np.repeat(places, times)
        order = np.argsort(items, kind="stable")
        return items[order], places[order]

    def found_short(self, words: list[str]) -> Iterator[tuple[int, int, int, float]]:
        """The same as ``found`` for items too short for a shingle: the first
        place where all their words stand in order."""
        for size, phrases in self.short.items():
            first: dict[tuple[str, ...], int] = {}
            for start, phrase in enumerate(zip(*(words[i:] for i in range(size)))):
                if phrase in phrases and phrase not in first:
                    first[phrase] = start
            for phrase, start in first.items():
                for item_id in phrases[phrase]:
                    yield item_id, start, size, 1.0

    def found(self, words: list[str]) -> Iterator[tuple[int, int, int, float]]:
        """``(item_id, first word, words, similarity)`` of the best window for
        each item that the text holds."""
        items, places = self.shared(self.keys(self.numbers(words)))
        edges = np.flatnonzero(np.diff(items, prepend=-1, append=-1))
        count = len(words) - SHINGLE_WORDS + 1
        for start, end in zip(edges, edges[1:]):
            n, own = int(items[start]), places[start:end]
            size = int(self.sizes[n])
            here = min(size, count)
            # Two windows of these sizes are alike only if they share so many shingles.
            need = max(1, math.ceil(SIMILARITY * (size + here) / (1 + SIMILARITY) - 1e-9))
            if len(own) < need:
                continue
            low, high = own[need - 1:] - here + 1, own[:len(own) - need + 1]
            fits = low <= high
            if fits.any():
                best = self._compare(words, n, here, _numbers_within(low[fits], high[fits], count - here))
                if best:
                    yield self.ids[n], best[1], size + SHINGLE_WORDS - 1, best[0]

    def _compare(self, words: list[str], n: int, size: int, windows: np.ndarray) -> tuple[float, int] | None:
        """Similarity and first word of the window most like item ``n``."""
        best = None
        for part in np.split(windows, np.flatnonzero(np.diff(windows) > size) + 1):
            if not len(part):
                continue
            low = int(part[0])
            shingles = _shingles(words[low:int(part[-1]) + size + SHINGLE_WORDS - 1])
            run = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(_votes(shingles), axis=0, dtype=np.int32)])
            prints = _fingerprint(run[part - low + size] - run[part - low])
            listed = WITHIN_TWO[prints, self.prints[n]].any(axis=1)
            near = listed & (np.bitwise_count(prints ^ self.prints[n]).sum(axis=1) <= RADIUS)
            for start in part[near].tolist():
                alike = _similarity(Counter(shingles[start - low:start - low + size]), Counter(self.shingles[n]))
                if alike >= SIMILARITY and (best is None or alike > best[0]):
                    best = alike, start
        return best


def _numbers_within(low: np.ndarray, high: np.ndarray, last: int) -> np.ndarray:
    """All numbers from 0 to ``last`` in one of the ranges, in order."""
    low, high = np.clip(low, 0, last), np.clip(high, 0, last)
    sizes = high - low + 1
    return np.unique(np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()))


def _blocks(benchmark: DataFrame, size: int) -> Iterator[Items]:
    rows = ((r["item_id"], words_of(r["text"])) for r in benchmark.select("item_id", "text").toLocalIterator())
    with_words = (r for r in rows if r[1])
    while block := list(islice(with_words, size)):
        yield Items(block)


def contaminated(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, similarity``: for each document
    and benchmark item that it holds, the window most like the item (the first
    of equals), with a similarity of at least 0.8.

    Case and punctuation don't count.  Items of fewer than five words must occur
    word for word; those without words match nothing.  The benchmark is
    taken in blocks of ``block_items``, each compared with all documents.
    """
    schema = "doc_id long, item_id long, first_word int, n_words int, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, block_items):
        def rows(batch, items=items):
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            made = []
            for doc_id, text in zip(ids, texts):
                words = words_of(text)
                made += [(doc_id, *match) for match in items.found_short(words)]
                made += [(doc_id, *match) for match in items.found(words)]
            return dict(enumerate(zip(*made))) if made else {n: [] for n in range(5)}

        found = found.union(map_batches(docs.select("doc_id", "text"), rows, schema))
    return found
