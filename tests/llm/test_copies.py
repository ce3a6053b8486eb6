"""Exact, near and partial copies against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from tests.llm.rows import ODD_TEXTS, clashing, documents, prose
from verdant.llm import near, suffixes
from verdant.llm.exact import CHUNK, PRIMES, POINTS, exact_duplicates, fingerprinter
from verdant.llm.lines import remove_repeated_lines
from verdant.operators.components import connected


def ascii_lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_fingerprints_compose():
    data = random.Random(1).randbytes(3 * CHUNK + 77)
    value = [sum(b * pow(p, i, q) for i, b in enumerate(data)) % q for p, q in zip(POINTS, PRIMES)]
    assert fingerprinter()(data) == value[0] * PRIMES[1] + value[1]


@pytest.mark.parametrize("primes", [PRIMES, (2, 3)])  # tiny primes make texts collide
def test_exact_duplicates(spark, primes):
    dice = random.Random(2)
    texts = [*ODD_TEXTS, *ODD_TEXTS, *[dice.choice(["Ab", "aB", "ba", "É", "é", "b" * 70000 + "C"]) for _ in range(60)]]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[ascii_lower(t)].append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(clashing(documents(spark, texts)), primes).collect()} == want
    assert exact_duplicates(documents(spark, texts).limit(0)).count() == 0


def plain_simhash(text: str | None) -> int:
    words = ascii_lower(text).split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links: dict[int, set[int]]) -> dict[int, int]:
    root = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            if (node := todo.pop()) not in root:
                root[node] = start
                todo += links[node]
    return root


@pytest.mark.parametrize("block", [near.BLOCK, 3])  # small blocks split common keys
def test_near_duplicates(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    dice = random.Random(3)
    texts = [*ODD_TEXTS]
    for _ in range(12):
        base = prose(dice, 150).split(" ")
        for _ in range(8):
            at = dice.randrange(len(base))
            texts.append(" ".join([*base[:at], prose(dice, 1), *base[at + 1:]]))
    prints = [plain_simhash(t) for t in texts]
    links = {i: {j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3} for i, p in enumerate(prints)}
    root = plain_components(links)
    want = {(i, f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    assert any(i != r and prints[i] != prints[r] for i, r in root.items())
    assert {tuple(r) for r in near.near_duplicates(clashing(documents(spark, texts))).collect()} == want


def test_positions_cover_every_distance():
    dice = random.Random(4)
    for _ in range(2000):
        changed = {b // 8 for b in dice.sample(range(64), 3)}
        assert any(not changed & set(kept) for kept in near.KEPT_POSITIONS)


def test_connected(spark):
    dice = random.Random(6)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(dice.randrange(90), dice.randrange(90)) for _ in range(50)]
    links = defaultdict(set)
    for a, b in pairs:
        links[a].add(b)
        links[b].add(a)
    got = connected(spark.createDataFrame(pairs, "a long, b long")).collect()
    want = {n: r for n, r in plain_components(links).items() if links[n] != {n}}
    assert len(got) == len(want) and dict(map(tuple, got)) == want


def plain_removal(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for n, t in enumerate(data):
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out.append((n, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


@pytest.mark.parametrize("bucket", [suffixes.BUCKET, 1])  # 1: every bucket is crowded
def test_repeated_strings(spark, bucket):
    dice = random.Random(7)
    shared = [prose(dice, n) for n in (12, 30, 60, 200)]
    texts = [t for t in ODD_TEXTS if len(t or "") < 9000]
    for _ in range(60):
        parts = [prose(dice, dice.randrange(40)) for _ in range(3)]
        cut = dice.choice(shared)
        texts.append(parts[0] + cut[dice.randrange(20):len(cut) - dice.randrange(20)] + parts[1] + dice.choice(["", cut]))
    texts += [texts[-1], texts[-2] + "x", "ab" * 300]
    got = suffixes.remove_repeated_strings(clashing(documents(spark, texts)), 60, 16, bucket).orderBy("doc_id").collect()
    want = plain_removal(texts, 60)
    assert [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == want
    assert any(0 < w[2] < w[1] for w in want)


def test_long_texts_are_taken_in_pieces(spark):
    long = prose(random.Random(8), suffixes.PIECE // 4)
    assert len(long) > suffixes.PIECE
    got = suffixes.remove_repeated_strings(documents(spark, [long, "x" + long, long[5000:5400]])).orderBy("doc_id")
    assert [(r.n_removed, r.n_spans) for r in got.collect()] == [(len(long), 1), (len(long), 1), (400, 1)]


def plain_lines(texts):
    first, windows = {}, []
    for n, t in enumerate(texts):
        lines = (t or "").split("\n")
        for i in range(max(1, len(lines) - 2) if t else 0):
            key = tuple(lines[i:i + 3])
            windows.append((n, i, key, lines))
            first.setdefault(key, (n, i))
    gone = defaultdict(set)
    for n, i, key, lines in windows:
        if first[key] != (n, i):
            gone[n] |= set(range(i, min(i + 3, len(lines))))
    return [(n, "\n".join(x for i, x in enumerate((t or "").split("\n")) if i not in gone[n]),
             (t or "").count("\n") + 1, len(gone[n])) for n, t in enumerate(texts)]


def test_repeated_lines(spark):
    dice = random.Random(9)
    pool = [prose(dice, 3).replace("\n", " ") for _ in range(12)] + [""]
    texts = [*ODD_TEXTS, *["\n".join(dice.choice(pool) for _ in range(dice.randrange(12))) for _ in range(200)]]
    got = remove_repeated_lines(clashing(documents(spark, texts))).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == plain_lines(texts)


def test_repeated_lines_with_null_and_shared_ids(spark):
    from verdant.llm.lines import remove_repeated_lines

    same = "one\ntwo\nthree"
    docs = spark.createDataFrame([(None, same), (None, f"{same}\nnull"), (7, f"seven\n{same}"), (7, "a\nb\nc\nd")],
                                 "doc_id long, text string")
    rows = remove_repeated_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, "null"), (0, same), (7, "a\nb\nc\nd"), (7, "seven")]


def test_repeated_strings_with_null_and_shared_ids(spark):
    """Rows that share an id, or have none, are cut each by its own repeats."""
    dice = random.Random(31)
    shared, own = prose(dice, 120), [prose(dice, 60 + 40 * i) for i in range(4)]
    rows = [(None, own[0] + shared), (None, own[1]), (5, own[2]), (5, shared + own[3])]
    got = suffixes.remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    alone = suffixes.remove_repeated_strings(spark.createDataFrame(
        [(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), bytes(r.kept)) for r in got) == sorted((str(rows[r.doc_id][0]), bytes(r.kept)) for r in alone)
    assert sum(r.n_removed > 0 for r in got) == 2
