"""Personal data in texts, found with DataFrame functions alone.

Patterns propose spans, checks confirm them (the Luhn sum of card numbers, the
remainder 97 of IBANs, the range of address parts), and words nearby raise the
score.  Email and IP addresses, card numbers and international phone numbers
always count once confirmed; kinds that are easily mistaken need the score.

The patterns say the same as their plain forms but never try a start in the
middle of a run that failed as a whole, so long texts take linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL = "A-Za-z0-9._%+-"
NEEDED_SCORE = 0.5
NEARBY = 40
"""Characters before and after a span in which context words count."""
TOGETHER = 256
"""Matches placed one by one before they join the others: an array is copied
whenever it grows."""


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))
    each = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: (
        F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _mod_97(value: Column) -> Column:
    compact = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(compact, 5, 99), F.substring(compact, 1, 4))

    def step(total: Column, i: Column) -> Column:
        code = F.ascii(F.substring(turned, i, F.lit(1)))
        return F.when(code < 58, total * 10 + code - 48).otherwise(total * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


def _address_parts(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")


def _digits(low: int, high: int):
    return lambda value: F.length(F.regexp_replace(value, "[^0-9]", "")).between(low, high)


IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
"""Countries by the length of their IBANs."""
IBAN = "|".join(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
                for length, codes in IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    confirmed: object
    score: float
    context: str
    """Words, as alternatives of a pattern, that add 0.3 to the score."""


BASE = (
    Kind("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.7, "e-?mail|contact|write|courriel|correo"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         _address_parts, 0.6, "ip|address|host|server|adresse"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
         _luhn, 0.7, "card|visa|credit|payment|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         _digits(8, 15), 0.6, "phone|tel|call|mobile|fax|telefon"),
)
FURTHER = (
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])",
         _mod_97, 0.6, "iban|account|bank|konto|compte|cuenta"),
    Kind("local_phone", r"(?<![0-9A-Za-z+.(-])(?<!\+[0-9]{1,3}[ -])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])"
                        r"[0-9]{3}[ .-][0-9]{4}(?![0-9.-]?[0-9])",
         lambda v: F.lit(True), 0.3, "phone|tel|call|mobile|fax|telefon"),
)
"""Kinds beside the base ones; they count from a score of 0.5."""


def _pairs(kind: Kind, found: str) -> Column:
    """Each match with the text before it, back to the match before, and the
    characters that follow it."""
    following = F.regexp_extract_all("text", F.lit(f"(?:{kind.pattern})(?=((?s:.{{0,{NEARBY}}})))"), F.lit(1))
    return F.when(F.size(found) > 0, F.arrays_zip(F.split("text", kind.pattern, -1).alias("gap"),
                                                  F.col(found).alias("value"), following.alias("after")))


def _spans(kind: Kind, pairs: str) -> Column:
    """The confirmed spans of ``kind``, whose places follow from ``pairs``."""
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,score:double>>")

    def last(text: Column) -> Column:
        return F.substring(text, -NEARBY, NEARBY)

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        before = last(F.concat(done["before"], last(pair["gap"])))
        near = F.lower(F.concat_ws(" ", before, pair["after"]))
        score = F.lit(kind.score) + F.when(near.rlike(rf"\b(?:{kind.context})\b"), 0.3).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        pair["value"].alias("value"), score.alias("score"))
        good = pair["value"].isNotNull() & kind.confirmed(pair["value"])
        if kind in FURTHER:
            good = good & (score >= NEEDED_SCORE)
        passed = last(F.concat(before, F.coalesce(pair["value"], F.lit(""))))
        return F.struct(end.alias("at"), passed.alias("before"), F.when(good, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    def steps(done: Column, part: Column) -> Column:
        start = F.struct(done["at"].alias("at"), done["before"].alias("before"), empty.alias("spans"))
        here = F.aggregate(F.slice(pairs, part * TOGETHER + 1, TOGETHER), start, step)
        return F.struct(here["at"].alias("at"), here["before"].alias("before"), F.concat(done["spans"], here["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), empty.alias("spans"))
    parts = F.sequence(F.lit(0), F.floor(F.size(pairs) / TOGETHER).cast("int"))
    placed = F.aggregate(parts, nothing, steps, lambda done: done["spans"])
    return F.when(F.size(pairs) > 0, placed).otherwise(empty)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and an array ``spans`` of ``kind, start, end, value, score``
    for every document: the base kinds in their order, then the further ones,
    each by its place in the text.

    Places are code points, the end exclusive.  Within a kind, spans are the
    leftmost ones that don't overlap; spans of different kinds may.  Null and
    empty texts have none.
    """
    kinds = BASE + FURTHER
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    matched = text.select("*", *[F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(f"_{k.name}")
                                 for k in kinds])
    paired = matched.select("doc_id", *[_pairs(k, f"_{k.name}").alias(f"_{k.name}") for k in kinds])
    return paired.select("doc_id", F.concat(*[_spans(k, f"_{k.name}") for k in kinds]).alias("spans"))
