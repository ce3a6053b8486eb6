"""Documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "word", "two words", "\x1c\x1d", "é" * 3000, "a" * 30000, "x y " * 4000,
             "line\n" * 50, "!!! ??? ...", "日本語 の テキスト", "A@b.c_d@e.fg", "\n\n\n"]


def documents(spark, texts, first_id=0):
    """A table of ``texts`` with ids in order, and sources that include null."""
    return spark.createDataFrame(
        [(first_id + i, t, None, [None, "a", "b"][i % 3], None) for i, t in enumerate(texts)], SCHEMA)


def clashing(docs):
    """The same with further columns whose names operators might use themselves."""
    from pyspark.sql import functions as F

    for name in ("fingerprint", "count", "key", "spans", "first", "score", "slot", "place", "block", "_size",
                 "n_bytes", "ranges", "starts", "quality", "kept", "mix_slot", "item_id"):
        docs = docs.withColumn(name, F.lit("clash"))
    return docs


def prose(dice: random.Random, words: int) -> str:
    """Invented words with now and then a new line."""
    def word():
        return "".join(dice.choice(["ba", "ko", "ri", "tu", "ne", "sol", "mar"]) for _ in range(dice.randint(1, 4)))
    return "".join(word() + dice.choice([" "] * 9 + [".\n"]) for _ in range(words))
