"""Ranges of days as blocks, so that days meet ranges in an equi-join.

Blocks of one level are twice as long as those of the level below and begin at
multiples of their length.  Every range falls into at most two blocks a level,
and every day lies in exactly one block of a range that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = 22
"""The longest blocks have 2**21 days, more than half of the calendar."""


def _block(level: int, number: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), number.cast("bigint").alias("number"))


def blocks_of_range(start: str, end: str) -> Column:
    """The blocks that make up the days from ``start`` to ``end``, both included;
    null or none for a range without a first or last day or with no day in it."""
    a, b = F.unix_date(start).cast("bigint"), F.unix_date(end).cast("bigint")
    blocks = []
    for level in range(LEVELS):
        first, last = -F.shiftright(-a, level), F.shiftright(b + 1, level) - 1

        def whole(number: Column, level: int = level) -> Column:
            """Whether the block of the next level around this one also fits."""
            if level == LEVELS - 1:
                return F.lit(False)
            above = F.shiftright(number, 1)
            return (F.shiftleft(above, level + 1) >= a) & (F.shiftleft(above + 1, level + 1) <= b + 1)

        blocks += [F.when((first <= last) & ~whole(first), _block(level, first)),
                   F.when((first < last) & ~whole(last), _block(level, last))]
    return F.array_compact(F.array(*blocks))


def blocks_of_day(day: str) -> Column:
    """The block of every level that holds ``day``."""
    number = F.unix_date(day).cast("bigint")
    return F.array(*[_block(level, F.shiftright(number, level)) for level in range(LEVELS)])
