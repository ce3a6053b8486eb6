"""Personal data against plain patterns; licence notices by alignment."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

from tests.llm.rows import ODD_TEXTS, clashing, documents, prose
from verdant.llm import pii
from verdant.llm.licences import COVERAGE, TEMPLATES, Finder, aligned, licence_notices, longest_increasing

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        d = d * 2 if i % 2 else d
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[str]:
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in PLAIN.items()
            for m in re.finditer(pattern, text or "") if valid(kind, m.group())]


def found(spark, texts, kinds=None):
    rows = pii.personal_data(clashing(documents(spark, texts))).orderBy("doc_id").collect()
    return [[f"{s.kind}:{s.start}:{s.end}" for s in r.spans if kinds is None or s.kind in kinds] for r in rows]


def test_base_kinds_equal_plain_patterns(spark):
    dice = random.Random(5)
    # Numbers and addresses below are random characters made up for the test.
    pieces = ["@", ".", "_", "-", " ", "+", "(", "a", "b.c", "x@y.z", "1", "22", "255", "4111111111111111",
              "192.168.0.1", "+49 30 1234567", "é", "🙂", "\n", "00", "4111-1111 1111 1111"]
    texts = ODD_TEXTS + ["".join(dice.choice(pieces) for _ in range(dice.randrange(60))) for _ in range(1500)]
    assert found(spark, texts, PLAIN) == [plain_spans(t) for t in texts]


def test_checks_and_context_decide_on_further_kinds(spark):
    # All numbers are made up for the test or published as examples.
    texts = ["IBAN GB82 WEST 1234 5698 7654 32 ok", "IBAN GB83 WEST 1234 5698 7654 32 ok",
             "please call 555-123-4567 now", "the part 555-123-4567 now", "call +1 (017) 555-7713"]
    assert found(spark, texts) == [["iban:5:32"], [], ["local_phone:12:24"], [], ["phone:5:22"]]
    scores = pii.personal_data(documents(spark, ["mail a@b.cd", "contact a@b.cd"])).orderBy("doc_id").collect()
    assert scores[0].spans[0].score < scores[1].spans[0].score


def test_iban_before_capitals_and_digits(spark):
    # The account numbers are published examples.
    after = ["OK", "Please pay", "BIC COBADEFFXXX", "12 May", "ok", "", ", DE"]
    texts = [f"IBAN {number} {rest}" for number in ("GB82 WEST 1234 5698 7654 32", "NO9386011117947") for rest in after]
    assert found(spark, texts, ["iban"]) == [["iban:5:32"]] * len(after) + [["iban:5:20"]] * len(after)


def test_context_reaches_past_other_matches_and_after_a_span(spark):
    # The numbers are made up for the test.
    texts = ["call 555-123-4567 or 555-987-6543", "555-123-4567 (mobile)", "555-123-4567 (part)",
             "call 555-123-4567" + " " * 30 + "555-987-6543"]
    assert found(spark, texts, ["local_phone"]) == [
        ["local_phone:5:17", "local_phone:21:33"], ["local_phone:0:12"], [], ["local_phone:5:17"]]


def test_long_runs_take_linear_time(spark):
    texts = ["a" * 400_000, "1" * 400_000, "1." * 200_000, "a@" + "b." * 200_000, "+1" + "(" * 200_000]
    assert found(spark, texts, PLAIN)[:2] == [[], []]


def test_alignment():
    assert len(longest_increasing([3, 1, 4, 1, 5, 2, 6])) == 4
    pairs = aligned("the the cat sat on the mat".split(), "a the cat lay on the mat".split())
    assert [(1, 1), (2, 2), (4, 4), (5, 5), (6, 6)] == pairs


def test_licence_notices(spark):
    filler = prose(random.Random(1), 300)
    mit, cc = "Released under the MIT License.", "licensed under cc by-nc 4.0"
    texts = [*ODD_TEXTS, filler, filler + mit + filler + mit.upper(), cc, "released under the great license"]
    rows = licence_notices(clashing(documents(spark, texts))).orderBy("doc_id", "first_word").collect()
    n = len(ODD_TEXTS)
    assert [(r.doc_id - n, r.licence) for r in rows] == [(1, "MIT"), (1, "MIT"), (2, "CC-BY-NC-4.0"), (3, "MIT")]
    assert rows[0].coverage == 1.0 and rows[0].n_words == 5
    assert licence_notices(documents(spark, []).limit(0)).count() == 0


def common_words(text, template):
    """Length of the longest common subsequence of two word lists."""
    row = [0] * (len(template) + 1)
    for word in text:
        row, above = [0], row
        for j, other in enumerate(template):
            row.append(above[j] + 1 if word == other else max(row[j], above[j + 1]))
    return row[-1]


def test_notices_are_those_that_comparing_every_stretch_finds():
    """A made-up notice with words left out, added, replaced and moved, against all stretches of the text."""
    dice = random.Random(8)
    template = [f"term{letter}" for letter in "abcdefghijkl"]
    finder, seen = Finder({"own": " ".join(template)}, COVERAGE), Counter()
    for _ in range(600):
        copy = list(template)
        for n in range(dice.randrange(5)):
            at = dice.randrange(len(copy))
            match dice.randrange(4):
                case 0: copy.pop(at)
                case 1: copy.insert(at, f"other{n}")
                case 2: copy[at] = f"other{n}"
                case 3: copy.insert(dice.randrange(len(copy)), copy.pop(at))
        words = ["before"] * dice.randrange(30) + copy + ["after"] * dice.randrange(30)
        of = [i for i, word in enumerate(words) if word in template]
        best = max((n for a in of for b in of if b - a + 1 >= COVERAGE * len(template)
                    for n in [common_words(words[a:b + 1], template)]
                    if n >= COVERAGE * max(len(template), b - a + 1)), default=0)
        found = finder.found(" ".join(words))
        assert [round(f[3] * len(template)) for f in found] == [best] * (best > 0), words
        seen[best > 0] += 1
    assert min(seen.values()) > 50 and len(seen) == 2


def test_licence_headers_and_relatives():
    finder, dice = Finder(TEMPLATES, COVERAGE), random.Random(4)
    free = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General " \
           "Public License as published by the Free Software Foundation; either version {} of the License, or (at " \
           "your option) any later version."
    wanted = {
        free.format("program", ":", "", 3): "GPL-3.0-header", free.format("program", ";", "", 2): "GPL-2.0-header",
        free.format("library", ";", "Lesser ", 2.1): "LGPL-2.1-header",
        free.format("program", ":", "Affero ", 3): "AGPL-3.0-header",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Released under the ISC License.": "ISC", "Released under the GPL License.": None,
        "Licensed under CC BY-SA 3.0.": "CC-BY-SA-3.0", "Licensed under CC BY-XY 7.0.": None,
    }
    for notice, name in wanted.items():
        found = finder.found(f"{prose(dice, 40)} {notice} {prose(dice, 40)}")
        assert [f[0] for f in found] == [name] * (name is not None), notice


def test_full_licence_texts():
    finder, dice = Finder(TEMPLATES, COVERAGE), random.Random(4)
    full = {name: text for name, text in TEMPLATES.items() if name.endswith("-full")}
    assert len(full) >= 18
    for name, text in full.items():
        found = finder.found(f"{prose(dice, 300)} {text} {prose(dice, 300)}")
        assert [(f[0], f[3]) for f in found] == [(name, 1.0)]


def test_digest_of_no_spans_is_that_of_an_empty_string(spark, tmp_path):
    from verdant.llm.queries import personal_data_job

    documents(spark, [None, "x a@b.cd"]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = personal_data_job(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert rows[0].base_sha256 == hashlib.sha256(b"").hexdigest() and rows[0].spans == ""
    assert rows[1].base_sha256 == hashlib.sha256(b"email:2:8").hexdigest() and rows[1].n_email == 1
