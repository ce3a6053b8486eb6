"""Repeated passages of lines: windows of three consecutive lines that occur
more than once keep their first occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import map_batches, stored

WINDOW = 3


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, _row, line, first_key, second_key``: two hashes of each ``size``
    consecutive lines, together 128 bits, and where they begin."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("lines") - size, F.lit(0)))

    def keys(line):
        window = F.concat_ws("\n", F.slice("lines", line + 1, size))
        return F.struct(line.alias("line"), F.xxhash64(window).alias("first_key"),
                        F.xxhash64(F.lit(1), window).alias("second_key"))

    return (docs.where(F.length("text") > 0).select("doc_id", "_row", F.split("text", "\n").alias("lines"))
            .select("doc_id", "_row", F.explode(F.transform(starts, keys)).alias("window"))
            .select("doc_id", "_row", "window.*"))


def _without(text: str | None, starts: list[int] | None, size: int) -> tuple[str, int, int]:
    """The text without the windows at ``starts``, its lines, and those removed."""
    lines = (text or "").split("\n")
    gone = {i for s in starts or () for i in range(s, min(s + size, len(lines)))}
    kept = [line for i, line in enumerate(lines) if i not in gone] if gone else lines
    return "\n".join(kept), len(lines), len(gone)


def remove_repeated_lines(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, text, n_lines, n_removed`` for every document, its text without
    the lines that a repeated window covers.

    The occurrence of the smallest ``doc_id`` (null before all others) and line
    is the first and stays;
    of every later one all lines go, windows that overlap merging into one
    stretch.  Texts of fewer than ``size`` lines are one window.  Null and
    empty texts come back empty, with no lines removed.  Windows are judged on
    the input.  Rows are told apart by a key of their own, stored with them, so
    ids may be null or shared.
    """
    docs = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row")), "keyed_documents")
    key = ["first_key", "second_key"]
    windows = stored(_windows(docs, size), "line_windows")
    place = F.struct("doc_id", "_row", "line")
    first = stored(windows.groupBy(*key).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
                   .where("times > 1").drop("times"), "first_windows")
    later = windows.join(first, key).where(place > F.col("first")).select("_row", "line")
    marked = later.groupBy("_row").agg(F.collect_set("line").alias("starts"))
    joined = docs.join(marked, "_row", "left").select("doc_id", "text", "starts")

    def rows(batch):
        made = [_without(t, s, size) for t, s in zip(batch["text"].to_pylist(), batch["starts"].to_pylist())]
        return {"doc_id": batch["doc_id"], **dict(zip(("text", "n_lines", "n_removed"), map(list, zip(*made))))}

    return map_batches(joined, rows, "doc_id long, text string, n_lines int, n_removed int")
