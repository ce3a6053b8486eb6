"""Token counts against the tokenizer library, quality on held-out labels,
benchmark items against brute force, mixing by its bound, and the pipeline."""

from __future__ import annotations

import os
import random
import time
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import table_root
from tests.llm.rows import ODD_TEXTS, SCHEMA, clashing, documents, prose
from verdant.llm import decontaminate, mixing, quality
from verdant.llm.decontaminate import contaminated, words_of
from verdant.llm.shared import read, stored
from verdant.llm.tokens import Counter as Counted
from verdant.llm.tokens import token_counts


def test_token_counts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    dice = random.Random(1)
    letters = "abtheAB'sΣİé́ \n\t0½<|>endoftx🙂\x1c 漢!?-_"
    texts = [*ODD_TEXTS, "a<|startoftext|>b <|ENDOFTEXT|>", "aaaaaaa", "it's I'LL", "<|endoftext|><|endoftext|>",
             *["".join(dice.choice(letters) for _ in range(dice.randrange(50))) for _ in range(3000)]]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    with open(path, encoding="utf-8") as file:
        got = token_counts(clashing(documents(spark, texts)), file.read()).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == want
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in got] == [n > 2048 for n in want]


def test_very_long_words():
    """Merged alone or beside others, a word has as many tokens as the tokenizer library gives it."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        counter = Counted(file.read())
    dice = random.Random(4)
    words = ["".join(dice.choice(letters) for _ in range(dice.choice([1, 2, 3, 7, 60, 1500])))
             for letters in ("a", "ab", "the", "etaoinshr", "漢字かな", "éßøa") for _ in range(25)]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(words, add_special_tokens=False)]
    encoded = [w.encode() for w in words]
    assert counter.merges.counts(encoded, long=1).tolist() == want
    assert counter.merges.counts(encoded, long=10 ** 9).tolist() == want

    def seconds(size):
        word = "".join(dice.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(size)).encode()
        start = time.perf_counter()
        counter.merges.counts([word])
        return time.perf_counter() - start

    assert seconds(320_000) < 6 * max(seconds(80_000), 0.2)


def test_quality_on_held_out_labels(spark):
    root = table_root("sf0.1")
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    scores = quality.quality_scores(docs, quality.train(docs, labels))
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert all(crc32(str(r.doc_id).encode()) % 3 == 1 for r in rows)
    right = defaultdict(list)
    for r in rows:
        right[r.quality].append(r.predicted == r.quality)
    assert all(sum(of) / len(of) > 0.97 for of in right.values()) and len(right) == 2


def test_every_label_counts_for_quality(spark):
    """As many of all labelled documents pass as are labelled good, however many there are."""
    n = F.xxhash64("doc_id")  # the texts are made up for this test
    docs = spark.range(36_000).select(F.col("id").alias("doc_id")).withColumn("text", F.concat_ws(
        " ", F.hex(n), F.repeat(F.lit("so, it is "), F.pmod(n, F.lit(23)).cast("int")),
        *[F.repeat(F.lit(c), F.pmod(F.xxhash64(n, F.lit(c)), F.lit(211)).cast("int")) for c in "xX7"]))
    labels = docs.select("doc_id", (F.pmod(n, F.lit(23)) + F.pmod(F.xxhash64(n), F.lit(9)) > 14).cast("int").alias("quality"))
    rows = quality.quality_scores(docs, quality.train(docs, labels)).join(labels, "doc_id").where("not held_out")
    count, good, passed = rows.agg(F.count("*"), F.sum("quality"), F.sum("predicted")).first()
    assert count > 20_000 and passed == good


def test_quality_of_odd_texts_and_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    nothing = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    rows = quality.quality_scores(clashing(docs), quality.train(docs, nothing)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.5) for r in rows)


def best_similarity(words, item):
    if len(item) < 5:
        return float(any(words[i:i + len(item)] == item for i in range(len(words) - len(item) + 1)))
    grams = Counter(" ".join(item[i:i + 5]) for i in range(len(item) - 4))
    best = 0.0
    for start in range(max(1, len(words) - len(item) + 1)):
        window = words[start:start + len(item)]
        own = Counter(" ".join(window[i:i + 5]) for i in range(len(window) - 4))
        best = max(best, (own & grams).total() / max(1, (own | grams).total()))
    return best


@pytest.mark.parametrize("block", [5000, 3])
def test_contaminated(spark, block):
    dice = random.Random(2)
    items = [prose(dice, n) for n in (5, 9, 14, 25, 25, 40, 60)] + ["too short", None, "", prose(dice, 25)]
    texts = [*ODD_TEXTS]
    for item in items * 6:
        words = (item or "").split()
        for _ in range(dice.randrange(3)):
            if words:
                words[dice.randrange(len(words))] = "changed"
        texts.append(prose(dice, dice.choice([0, 30])) + " " + " ".join(words).upper() + "! " + prose(dice, 20))
    texts.append(items[5][10:])
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in contaminated(clashing(documents(spark, texts)), benchmark, block).collect()}
    want = {(n, i): s for n, t in enumerate(texts) for i, item in enumerate(items)
            if words_of(item) and (s := best_similarity(words_of(t), words_of(item))) >= 0.8}
    assert got == pytest.approx(want) and len(want) > 20


def test_contaminated_by_short_items_and_scripts_without_spaces(spark):
    # Questions made up for the test.
    items = ["水の沸点は何度ですか。", "Capital of France?", "中国最长的河流是哪一条？", "!?"]
    texts = ["問題集：水の沸点は何度ですか。答えは百度です。", "the capital of France is", "capital of all France",
             "请问中国最长的河流是哪一条？长江。", "水は何度で沸きますか"]
    for chosen in (items, items[1:2]):
        benchmark = spark.createDataFrame([(items.index(t), t) for t in chosen], "item_id long, text string")
        got = {(r.doc_id, r.item_id) for r in contaminated(documents(spark, texts), benchmark).collect()}
        assert got == {(n, i) for n, i in ((0, 0), (1, 1), (3, 2)) if items[i] in chosen}


@pytest.mark.parametrize("weights", [
    [0.5, 0.3, 0.15, 0.05, 1e-9], [1 / 3, 0.30049, 0.2, 0.16617], [(i + 1) ** 0.5 for i in range(1200)]])
def test_schedule_stays_within_one_block_of_the_exact_weights(weights):
    total, slots = sum(weights), 20_000 if len(weights) < 10 else 3_000
    done = [0] * len(weights)
    for slot, (source, block, at) in enumerate(mixing.schedule((w, slots) for w in weights), 1):
        assert at == slot - 1 and block == done[source]
        done[source] += 1
        assert all(abs(d - slot * w / total) < 1 + 1e-9 for d, w in zip(done, weights))
        if slot == slots:
            break


def test_more_than_a_thousand_sources(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('t', 50) as text", "concat('site', id % 1500) as source")
    rows = mixing.mixing_order(docs, mixing.tempered_weights(docs), block_chars=50).collect()
    assert len({r.slot for r in rows}) == len(rows) == 3000 and all(r.slot is not None for r in rows)


def test_a_large_corpus_has_larger_blocks(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 10)
    monkeypatch.setattr(mixing, "BLOCKS", 20)
    docs = spark.range(1000).selectExpr("id as doc_id", "repeat('t', 50) as text", "concat('site', id % 3) as source")
    rows = mixing.mixing_order(docs, {"site0": 1, "site1": 2, "site2": 1}).collect()
    assert len(rows) == 1000 and 20 <= len({r.slot for r in rows}) <= 23


def test_mixing_order(spark):
    docs = documents(spark, [*ODD_TEXTS, *["t" * (50 + i % 7) for i in range(600)]])
    weights = {"a": 2.0, "b": 1.0}
    rows = mixing.mixing_order(clashing(docs), weights, block_chars=500, group_rows=40).collect()
    assert len(rows) == docs.count() and all((r.slot is None) == (r.source is None) for r in rows)
    for source in ("a", "b", None):
        own = sorted((r.place, r.doc_id) for r in rows if r.source == source)
        sizes = {r.doc_id: len(r.text or "") for r in docs.collect()}
        ends = [place + sizes[i] for place, i in own]
        assert own[0][0] == 0 and sorted(p for p, _ in own)[1:] == sorted(ends)[:-1]
    taken = {r.slot: r.source for r in rows if r.source}
    assert len({(r.slot, r.source) for r in rows if r.source}) == len(taken)
    assert mixing.mixing_order(docs.limit(0), {}).count() == 0


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_pipeline(spark, name):
    root = table_root(name)
    docs = read(spark, root, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, root)
        assert set(columns) <= set(kept.columns)
        docs = stored(kept, "stage")
        assert 0.5 * before < docs.count() <= before
    slots = [r.mix_slot for r in docs.collect()]
    assert slots == sorted(slots)


def test_pipeline_of_nothing(spark):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, table_root("sf0.001"))
    assert docs.count() == 0


def test_rows_without_ids_of_their_own_lose_no_clean_document(spark):
    """Four texts under no id and under one shared id, a copy, and a benchmark item."""
    dice = random.Random(21)
    texts = [prose(dice, 200) for _ in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (9, texts[3]), (None, None), (None, "")]
    docs = spark.createDataFrame([(i, t, None, "a", None) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text or "") for r in kept.collect()) == sorted(
        [("None", texts[0]), ("None", texts[1]), ("5", texts[2]), ("9", texts[3]), ("None", "")])
    alike = corpus_pipeline.keep_one_alike(spark, docs, "")
    assert {r.text for r in alike.collect() if r.text} == set(texts)


def test_a_text_full_of_items_takes_seconds():
    """Items of equal length, 1,000 of 15,000 in one text."""
    dice = random.Random(22)
    words = [[dice.choice("abcdefghij") + str(dice.randrange(5000)) for _ in range(40)] for _ in range(15_000)]
    items = decontaminate.Items(list(enumerate(words)))
    began = time.process_time()
    found = {i for i, *_ in items.found([w for own in words[:1000] for w in own])}
    assert found == set(range(1000)) and time.process_time() - began < 10
