"""Literals, statuses, money and calendar arithmetic as Spark Columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from a string, date or datetime."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, (_dt.datetime, _dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``date`` literal from a string, date or datetime."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def clean_status(c: ColumnLike) -> Column:
    """Status as compared by lenient rules: blanks trimmed, upper case."""
    return F.upper(F.trim(col(c)))


def contains_ci(c: ColumnLike, text: str) -> Column:
    """Case-insensitive substring test; blanks inside values count."""
    return F.lower(col(c)).contains(text.lower())


# ---- money ---------------------------------------------------------------

def billed_quantity(quantity: ColumnLike, loaded: ColumnLike) -> Column:
    """Loaded quantity when a line was loaded short, else the ordered quantity.

    A null loaded quantity means "not loaded yet" and bills as ordered.
    """
    q, lq = col(quantity), col(loaded)
    return F.when(lq.isNotNull() & (lq < q), lq).otherwise(q)


def line_amount(quantity: ColumnLike, unit_price: ColumnLike) -> Column:
    """quantity x unit price rounded half-up to cents; an unpriced line is 0.

    Spark multiplies decimals exactly (the product widens) and ``round`` on a
    decimal rounds half-up, so no binary floating point is involved.
    """
    return F.coalesce(F.round(col(quantity) * col(unit_price), 2), F.lit(0).cast("decimal(2,0)"))


def money(c: ColumnLike, precision: int = 38, scale: int = 2) -> Column:
    return col(c).cast(f"decimal({precision},{scale})")


# ---- calendar ------------------------------------------------------------

CYCLE_MONTHS = {"MONTHLY": 1, "SIX_MONTH": 6, "YEARLY": 12}


def cycle_months(cycle: ColumnLike) -> Column:
    """Months in a billing cycle; ``ANNUAL`` is read as ``YEARLY``; unknown is null."""
    c = col(cycle)
    expr = F.when(c == "ANNUAL", F.lit(12))
    for name, months in CYCLE_MONTHS.items():
        expr = expr.when(c == name, F.lit(months))
    return expr


def period_end(start: ColumnLike, months: ColumnLike) -> Column:
    """Inclusive end of a period: start + months (month end clamped) - 1 day."""
    return F.date_sub(F.add_months(col(start), col(months) if not isinstance(months, int) else F.lit(months)), 1)


def month_start(ts: ColumnLike) -> Column:
    return F.trunc(col(ts).cast("date"), "month")
