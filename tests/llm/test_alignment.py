"""Links between two tokenizers' tokens against a plain loop over all pairs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.rows import ODD_TEXTS, clashing, documents, prose
from verdant.llm import alignment
from verdant.llm.tokens import byte_letters

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [*ODD_TEXTS, "<|endoftext|> and </s><s>", "a▁b", "ﬁne ½", "naïve  café\t\r\n", "🙂👩‍👩‍👧 ok", "\x00\x01", " lead", "İstanbul ß",
         "the the the the the"]


def plain(texts):
    """Result rows, token by token."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    byte = {letter: i for i, letter in enumerate(byte_letters())}
    linked, rows = Counter(), []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        spelt = [[bytes(byte[c] for c in t) for t in a.tokens],
                 [bytes([int(p[1:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                  for i in b for p in [second.id_to_piece(i)]]]
        a = a.ids
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelt):
            rows.append(([], [], [], []))
            continue
        spans = [[(sum(map(len, s[:i])), sum(map(len, s[:i + 1]))) for i in range(len(s))] if len(s) < 400 else None for s in spelt]
        if None in spans:
            spans = []
            for s in spelt:
                at, own = 0, []
                for t in s:
                    own.append((at, at + len(t)))
                    at += len(t)
                spans.append(own)
        links, low = [], 0
        for i, (s, e) in enumerate(spans[0]):
            while spans[1][low][1] <= s:
                low += 1
            j = low
            while j < len(b) and spans[1][j][0] < e:
                links.append((a[i], b[j]))
                j += 1
        cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = defaultdict(lambda: ([], []))
        for side, ids in enumerate((a, b)):
            cut = 0
            for (_, e), token in zip(spans[side], ids):
                while cuts[cut] < e:
                    cut += 1
                groups[cut][side].append(str(token))
        linked.update(links)
        rows.append((a, b, links, [",".join(x) + "|" + ",".join(y) for _, (x, y) in sorted(groups.items())]))
    highest = defaultdict(int)
    for (_, b), n in linked.items():
        highest[b] = max(highest[b], n)
    return [(i, len(a), len(b), len(groups), len(links), sum(linked[x] == highest[x[1]] for x in links),
             sum(linked[x] for x in links), ";".join(groups)) for i, (a, b, links, groups) in enumerate(rows)]


def files():
    with open(FILES[0], encoding="utf-8") as first, open(FILES[1], "rb") as second:
        return first.read(), second.read()


@pytest.mark.parametrize("segment", [alignment.SEGMENT_BYTES, 2000])  # small segments share out the lists
def test_aligned(spark, monkeypatch, segment):
    monkeypatch.setattr(alignment, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(alignment, "STEP_BYTES", segment // 2)
    monkeypatch.setattr(alignment, "SENT_PAIRS", alignment.SENT_PAIRS if segment > 2000 else 0)
    dice = random.Random(9)
    texts = TEXTS + [prose(dice, dice.randint(1, 300)) for _ in range(60)]
    want = plain(texts)
    got = alignment.aligned(clashing(documents(spark, texts)), *files(), whole_groups=True).collect()
    assert sorted(map(tuple, got)) == want
    assert sum(row[4] == 0 for row in want) == 3 and any(row[5] < row[4] for row in want)


def test_digest_ids_and_empty_table(spark):
    texts = ["same text", "same text", None]
    docs = documents(spark, texts).selectExpr("if(text is null, null, 1L) as doc_id", "text")
    got = sorted(tuple(r) for r in alignment.aligned(docs, *files()).na.fill(-1).collect())
    groups = hashlib.sha256(plain(texts)[0][-1].encode()).hexdigest()
    assert got == [(-1, 0, 0, 0, 0, 0, 0, ""), *[(1, *plain(texts)[0][1:-1], groups)] * 2]
    assert alignment.aligned(documents(spark, []), *files()).count() == 0


def test_pair_counts(spark):
    lists = alignment.postings(documents(spark, ["a a a", "a", "b"]), *files())
    got = {(r.pair >> 32, r.pair & 0xFFFFFFFF): (r.links, r.documents) for r in alignment.pair_counts(lists).collect()}
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a, b = ((first.encode(" " + t, add_special_tokens=False).ids[0], second.encode(t)[0]) for t in "ab")
    assert got == {a: (4, 2), b: (1, 1)}
