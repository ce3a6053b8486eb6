"""Every broken rule of a dataset, from one pass over each table.

A single scan of a table turns each row into facts: rules that the row breaks on
its own, the values of its keys, and the rows of other tables that it names.
Repeated keys and references to nothing then come from the facts of all tables
together, however many keys and references the rule book has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.operators.quality import RuleBook, column_checks, marketplace_rules, row_checks, row_key
from verdant.sources.storage import spread, write_snapshot

BROKEN, KEY, REFERENCE = "broken", "key", "reference"
SHARES = 32
"""Shares in which the rows that name one missing value are picked."""


def _fact(kind: str, rule: str | Column, domain: str | None = None, value: Column | None = None,
          detail: Column | None = None) -> Column:
    return F.struct(F.lit(kind).alias("kind"), (F.lit(rule) if isinstance(rule, str) else rule).alias("rule"),
                    F.lit(domain).cast("string").alias("domain"),
                    (F.lit(None) if value is None else value).cast("array<string>").alias("value"),
                    (F.lit(None) if detail is None else detail).cast("string").alias("detail"))


def _key_fact(rule: str, domain: str, columns: tuple[str, ...], condition: Column | None = None) -> Column:
    """The value of a key, unless part of it is null."""
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return F.when(known if condition is None else known & condition,
                  _fact(KEY, rule, domain, F.array(*[F.col(c).cast("string") for c in columns])))


def _domain(table: str, columns: tuple[str, ...]) -> str:
    return f"{table}({','.join(columns)})"


def facts(tables: dict[str, DataFrame], book: RuleBook, kinds: tuple[str, ...] = (BROKEN, KEY, REFERENCE)) -> DataFrame:
    """``table_name, row, row_key, kind, rule, domain, value, detail`` of all tables.

    ``row`` tells the rows of a table apart, repeated ones too.  A key that only
    serves references has the rule ``parent``.  Tables read with
    ``read_declared`` also report the values that do not convert.
    """
    parts = []
    for table, df in tables.items():
        found = []
        if BROKEN in kinds:
            found += [F.when(~F.coalesce(ok, F.lit(True)), _fact(BROKEN, name, detail=detail))
                      for name, ok, detail in column_checks(book, table) + row_checks(book, table)]
            if "accepted" in df.columns:
                found.append(F.when(~F.col("accepted"), _fact(BROKEN, F.col("reason"), detail=F.lit("does not convert"))))
        if KEY in kinds:
            found += [_key_fact(f"unique:{','.join(key)}", _domain(table, key), key) for t, key in book.unique if t == table]
            found += [_key_fact(f"partial_unique:{','.join(key)}", f"some {_domain(table, key)}", key, condition)
                      for t, key, condition in book.partial if t == table]
        if REFERENCE in kinds:
            unique = {_domain(*u) for u in book.unique} if KEY in kinds else set()
            parents = {(p, k) for child, _, p, k in book.references if p == table and child in tables}
            found += [_key_fact("parent", _domain(p, (k,)), (k,)) for p, k in sorted(parents) if _domain(p, (k,)) not in unique]
            found += [F.when(F.col(c).isNotNull(), _fact(REFERENCE, f"fk:{c}", _domain(p, (k,)), F.array(F.col(c).cast("string"))))
                      for t, c, p, k in book.references if t == table and p in tables]
        if found:
            parts.append(df.select(F.lit(table).alias("table_name"), F.monotonically_increasing_id().alias("row"),
                                   row_key(df).alias("row_key"), F.array_compact(F.array(*found)).alias("found"))
                           .select("table_name", "row", "row_key", F.explode("found").alias("f"))
                           .select("table_name", "row", "row_key", "f.*"))
    return reduce(DataFrame.unionByName, parts)


def keys_seen_again(found: DataFrame) -> DataFrame:
    """The key facts whose value another one may share, out of stored facts.

    Nearly all keys are seen once.  Their hashes, which are small, are counted
    first; the values themselves are picked only where a hash comes again.  That
    join keeps the few repeated hashes in memory and sorts no keys.
    """
    keys = (found.filter((F.col("kind") == KEY) & (F.col("rule") != "parent"))
                 .withColumn("_hash", F.xxhash64("domain", "value")))
    again = (spread(keys.select("_hash", "row"), "row").groupBy("_hash").agg(F.count(F.lit(1)).alias("count"))
             .filter("count > 1").select("_hash"))
    again = write_snapshot(again, "repeated_hashes", area="work").hint("shuffle_hash")
    return write_snapshot(keys.join(again, "_hash", "left_semi").drop("_hash"), "keys_seen_again", area="work")


def repeated_keys(keys: DataFrame) -> DataFrame:
    """``table_name, rule, domain, value, count`` of key values seen more than once."""
    return (keys.groupBy("table_name", "rule", "domain", "value").agg(F.count(F.lit(1)).alias("count"))
                .filter("count > 1"))


def orphans(found: DataFrame, book: RuleBook) -> DataFrame:
    """Reference facts whose value no parent row has.

    Each value named is looked up once, however many rows name it.  Rows that name
    a missing one are then picked in ``SHARES`` shares, so a value that very many
    rows name does not gather them in one task.
    """
    name = ["domain", "value"]
    references = found.filter(F.col("kind") == REFERENCE)
    named = sorted({_domain(parent, (key,)) for _, _, parent, key in book.references})
    parents = found.filter((F.col("kind") == KEY) & F.col("domain").isin(named)).select(*name)
    missing = write_snapshot(spread(references.select(*name, "row"), "row").select(*name).distinct()
                             .join(parents, name, "left_anti"), "missing_parents", area="work")
    shares = missing.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return (references.withColumn("_share", F.pmod("row", F.lit(SHARES)).cast("int"))
                      .join(shares, [*name, "_share"], "left_semi").drop("_share"))


def check_unique(tables: dict[str, DataFrame], book: RuleBook | None = None) -> DataFrame:
    """Every primary or unique key value that appears more than once, with its count."""
    book = book or marketplace_rules()
    rule = "unique:"
    found = write_snapshot(facts(tables, book, (KEY,)), "keys", area="work")
    return (repeated_keys(keys_seen_again(found)).filter(F.col("rule").startswith(rule))
            .select("table_name", F.substring("rule", len(rule) + 1, 1000).alias("key_name"),
                    F.array_join("value", ",").alias("key_value"), "count"))


def check_foreign_keys(tables: dict[str, DataFrame], book: RuleBook | None = None) -> DataFrame:
    """Child rows whose non-null reference names no parent row."""
    book = book or marketplace_rules()
    found = write_snapshot(facts(tables, book, (REFERENCE,)), "references", area="work")
    return orphans(found, book).select(
        F.col("table_name").alias("child_table"), F.substring("rule", 4, 1000).alias("child_column"), "row_key",
        F.col("value")[0].cast("bigint").alias("missing_value")).distinct()


def violating_rows(tables: dict[str, DataFrame], book: RuleBook | None = None) -> DataFrame:
    """One row for every row and each rule that it breaks: ``table_name, rule, row,
    row_key, detail``.  Rows that share a key report the shared value as ``row_key``."""
    book = book or marketplace_rules()
    found = write_snapshot(facts(tables, book), "row_facts", area="work")
    columns = ["table_name", "rule", "row", "row_key", "detail"]
    keys = keys_seen_again(found)
    shared = write_snapshot(repeated_keys(keys), "repeated_keys", area="work").drop("table_name", "rule")
    repeated = (keys.join(shared, ["domain", "value"])
                     .withColumn("row_key", F.array_join("value", ","))
                     .withColumn("detail", F.concat(F.lit("count="), F.col("count").cast("string"))))
    missing = orphans(found, book).withColumn("detail", F.concat(F.lit("missing "), F.col("value")[0]))
    return reduce(DataFrame.unionByName, [df.select(*columns) for df in (
        found.filter(F.col("kind") == BROKEN), repeated, missing)])


def violation_report(broken: DataFrame) -> DataFrame:
    """All violations in one table: ``table_name, rule, row_key, detail``.

    ``broken`` comes from ``violating_rows``.  Repeats of the same ``(table_name,
    rule, row_key)`` appear once.
    """
    return broken.groupBy("table_name", "rule", "row_key").agg(F.min("detail").alias("detail"))


def dataset_summary(tables: dict[str, DataFrame], broken: DataFrame) -> DataFrame:
    """Per table ``rows_read`` and ``violation_rows``, plus an ``ALL`` row.

    Repeated rows count each time.  A user with several active subscriptions is
    reported, but makes none of their rows unfit to load.
    """
    read = reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(t).alias("table_name"), "rows_read")
        for t, df in tables.items()])
    bad = (spread(broken.filter(~F.col("rule").startswith("partial_unique:")).select("table_name", "row"), "table_name", "row")
                 .distinct()
                 .groupBy("table_name").agg(F.count(F.lit(1)).alias("violation_rows")))
    per = read.join(bad, "table_name", "left").na.fill(0, ["violation_rows"])
    return (per.rollup("table_name").agg(F.sum("rows_read").alias("rows_read"),
                                         F.sum("violation_rows").alias("violation_rows"))
               .na.fill("ALL", ["table_name"]))
