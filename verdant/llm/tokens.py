"""Token counts by byte-pair merging of many words at once.

The pre-tokens of a batch that were not met before lie end to end in one array
of symbol numbers.  In each round every pre-token's pair of lowest rank merges,
in all pre-tokens side by side, until none has a pair left; the symbols that
survive are its tokens.  A very long pre-token goes through its rounds alone,
and each round touches only the places where its pair stands.  Counts are
remembered, so a word is worked out once in a worker.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import map_batches

LIMIT = 2048
REMEMBERED = 500_000
"""Words whose counts a worker keeps at most before it starts afresh."""
LONG = 1_000
"""Bytes from which a pre-token is merged alone."""
NONE = np.iinfo(np.int64).max
NOT_SPACE_HERE = re.compile("[\x1c-\x1f]")
"""Characters that str.split takes for white space and the tokenizer doesn't."""


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Merges:
    """Symbols and ranked merges of one vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list, end: str):
        self.size = max(vocabulary.values()) + 1
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.final = np.array([vocabulary[c + end] for c in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)

    def rank(self, symbols: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each of ``places``, ``NONE`` if it
        doesn't merge or the word ends there."""
        after = np.minimum(places + 1, len(symbols) - 1)
        wanted = symbols[places] * self.size + symbols[after]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        merges = (self.keys[at] == wanted) & (owner[places] == owner[after]) & (after > places)
        return np.where(merges, self.ranks[at], NONE)

    def counts(self, words: list[bytes], long: int = LONG) -> np.ndarray:
        """Tokens of each pre-token."""
        alone = np.array([len(w) >= long for w in words], bool)
        total = np.zeros(len(words), np.int64)
        total[alone] = [self.count_long(w) for w in words if len(w) >= long]
        if not alone.all():
            total[~alone] = self._side_by_side([w for w in words if len(w) < long])
        return total

    def count_long(self, word: bytes) -> int:
        """Tokens of one pre-token.  The places of each pair are listed under its
        rank, and symbols know their neighbours, so that a round costs as much as
        it merges, whatever the length of the word."""
        size = len(word)
        symbols = np.append(self.inner[np.frombuffer(word, np.uint8)], 0)
        symbols[size - 1] = self.final[word[-1]]
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        rank = np.full(size + 1, NONE)
        places_of: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def list_pairs(places: np.ndarray) -> None:
            wanted = symbols[places] * self.size + symbols[after[places]]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = (self.keys[at] == wanted) & (after[places] < size)
            rank[places] = np.where(found, self.ranks[at], NONE)
            places = places[found]
            places = places[np.argsort(rank[places], kind="stable")]
            kinds, starts = np.unique(rank[places], return_index=True)
            for kind, own in zip(kinds.tolist(), np.split(places, starts[1:])):
                if kind not in places_of:
                    places_of[kind] = []
                    heapq.heappush(ranks, kind)
                places_of[kind].append(own)

        list_pairs(np.arange(size))
        left = size
        while ranks:
            lowest = heapq.heappop(ranks)
            places = np.unique(np.concatenate(places_of.pop(lowest)))
            places = places[rank[places] == lowest]  # the others have changed since they were listed
            if not len(places):
                continue
            follows = np.r_[False, after[places[:-1]] == places[1:]]
            turn = np.arange(len(places))
            places = places[(turn - np.maximum.accumulate(np.where(follows, 0, turn))) % 2 == 0]
            gone = after[places]
            rank[gone] = NONE
            symbols[places] = self.made[lowest]
            after[places] = after[gone]
            before[after[places]] = places
            left -= len(places)
            changed = np.union1d(places, before[places])
            list_pairs(changed[changed >= 0])
        return left

    def _side_by_side(self, words: list[bytes]) -> np.ndarray:
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.inner[np.frombuffer(b"".join(words), np.uint8)]
        symbols[np.cumsum(sizes) - 1] = self.final[np.frombuffer(b"".join(w[-1:] for w in words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        rank = self.rank(symbols, owner, np.arange(len(symbols)))
        total = np.ones(len(words), np.int64)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            total[owner[starts]] = sizes
            lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            open_still = lowest != NONE  # finished words leave the arrays
            merge = _every_second((rank == lowest) & open_still)
            symbols[merge] = self.made[rank[merge]]
            keep = np.r_[True, ~merge[:-1]] & open_still
            symbols, owner, rank, merge = symbols[keep], owner[keep], rank[keep], merge[keep]
            changed = np.flatnonzero(merge | np.r_[merge[1:], False][:len(merge)])
            rank[changed] = self.rank(symbols, owner, changed)
        return total


def _every_second(chosen: np.ndarray) -> np.ndarray:
    """Of neighbouring choices the first, third and so on: merges from left to
    right that don't share a symbol."""
    places = np.arange(len(chosen))
    begins = np.where(chosen & ~np.r_[False, chosen[:-1]], places, 0)
    return chosen & ((places - np.maximum.accumulate(begins)) % 2 == 0)


class Counter:
    """Counts the tokens of texts as the tokenizer file defines them: an NFC,
    white-space and lower-case normaliser, a splitting pattern, and byte-level
    merges with an end-of-word suffix."""

    def __init__(self, path_text: str):
        told = json.loads(path_text)
        steps = [s["type"] for s in (told["normalizer"] or {}).get("normalizers", [])]
        split = told["pre_tokenizer"]["pretokenizers"][0]
        if steps != ["NFC", "Replace", "Lowercase"] or split["type"] != "Split" or not split["invert"]:
            raise ValueError("this kind of tokenizer file is not supported")
        model = told["model"]
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        special = [regex.escape(t["content"]) for t in told["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None
        self.known: dict[str, int] = {}
        self.words: dict[str, int] = {}

    def __call__(self, texts: Iterable[str | None]) -> list[int]:
        split = [self._words(t or "") for t in texts]
        fresh = {w for words in split for w in words} - self.words.keys()
        if len(self.words) + len(fresh) > REMEMBERED:
            self.words.clear()
            fresh = {w for words in split for w in words}
        self._learn(list(fresh))
        return [sum(map(self.words.__getitem__, words)) for words in split]

    @staticmethod
    def _words(text: str) -> list[str]:
        if NOT_SPACE_HERE.search(text):
            return [w for w in regex.split(r"\s+", text) if w]
        return text.split()

    def _learn(self, words: list[str]) -> None:
        """Count words that are new: special tokens count one each, the rest is
        normalised and split by the pattern."""
        count = dict.fromkeys(words, 0)
        plain, owner = words, words
        if self.special:
            holding = [w for w in words if "<" in w and self.special.search(w)]
            for word in holding:
                count[word] = len(self.special.findall(word))
            apart = [(piece, w) for w in holding for piece in self.special.split(w) if piece]
            held = set(holding)
            owner = [w for w in words if w not in held]
            plain = owner + [piece for piece, _ in apart]
            owner = owner + [w for _, w in apart]
        normal = _lower(unicodedata.normalize("NFC", "\n".join(plain))).split("\n") if plain else []
        numbers: dict[str, int] = {}
        uses: list[int] = []
        users: list[str] = []
        for text, word in zip(normal, owner):
            for part in (text,) if text.isalpha() else self.pattern.findall(text):
                uses.append(numbers.setdefault(part, len(numbers)))
                users.append(word)
        if numbers:
            counted = self.merges.counts([p.encode() for p in numbers])
            for word, tokens in zip(users, counted[uses].tolist()):
                count[word] += tokens
        self.words.update(count)


def _lower(text: str) -> str:
    """Lower case letter by letter, without Python's rule for a final sigma."""
    return text.lower() if text.isascii() else "".join(map(str.lower, text))


@lru_cache(maxsize=1)
def _counter(tokenizer: str) -> Counter:
    """The same counter, with the words it knows, for all tasks of a worker."""
    return Counter(tokenizer)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every whole text, null
    counting as empty.  ``tokenizer`` is the content of a tokenizer file."""
    def rows(batch):
        return {"doc_id": batch["doc_id"], "n_tokens": _counter(tokenizer)(batch["text"].to_pylist()),
                "n_bytes": batch["n_bytes"]}

    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = map_batches(sized, rows, "doc_id long, n_tokens long, n_bytes long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
