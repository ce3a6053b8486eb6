"""Near duplicates among vectors, by products of small whole numbers.

Every vector is scaled to length one and its components are rounded to whole
numbers from -127 to 127.  Blocks of rounded vectors are multiplied with each
other; how far a product can lie from the true cosine follows from the lengths
of the two rounding errors.  Only pairs that may reach the threshold within
that bound are computed again in double precision, so rounding neither adds nor
loses a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.blocks import compared, finite, in_blocks, matrix
from verdant.llm.shared import stored
from verdant.operators.components import connected

THRESHOLD = 0.98
BLOCK = 4096
STRIP = 512
"""Rows of one block that are multiplied with a whole other block in one step."""
SLACK = 1e-5
"""More than single precision can be off in scaling a product of two vectors."""
FOUND = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("other", pa.int64())])


class Rounded:
    """A block of vectors in whole numbers, with what rounding cost each."""

    def __init__(self, vectors: np.ndarray):
        wide = vectors.astype(np.float64)
        wide /= np.abs(wide).max(axis=1, keepdims=True)  # no square overflows or vanishes
        self.unit = wide / np.linalg.norm(wide, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(axis=1) / 127
        self.whole = np.rint(self.unit / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(self.unit - self.whole * self.scale[:, None], axis=1)
        # single precision holds sums of products of such numbers exactly up to 2**24
        self.factor = self.whole.astype(np.float32 if 127 ** 2 * wide.shape[1] < 1 << 24 else np.float64)


def possible(a: Rounded, b: Rounded, rows: slice, threshold: float) -> np.ndarray:
    """Which pairs may have a cosine of ``threshold``: with u = u' + e and
    v = v' + f, u.v differs from u'.v' by at most |e| + |u'||f|, and |u'| is at
    most 1 + |e|."""
    near = a.factor[rows] @ b.factor.T
    near *= a.scale[rows, None].astype(near.dtype)
    near *= b.scale.astype(near.dtype)
    near += ((1 + a.error[rows].max()) * b.error).astype(near.dtype)
    return near >= (threshold - SLACK - a.error[rows, None]).astype(near.dtype)


def joining(linked: np.ndarray, rows: np.ndarray, cols: np.ndarray, part: np.ndarray) -> Iterator[tuple[int, int]]:
    """Of the links, those that join two parts that no earlier one joined.
    ``part`` numbers the part of each vector and is brought up to date."""
    for row, own in zip(rows, linked):
        ends = cols[own]
        fresh = ends[part[ends] != part[row]]
        if len(fresh):
            parts, first = np.unique(part[fresh], return_index=True)
            part[np.isin(part, parts)] = part[row]
            yield from ((row, end) for end in fresh[first])


def links_between(left: dict, right: dict, same: bool, threshold: float) -> pa.RecordBatch:
    """Links of two blocks (or within one): how many vectors each node is linked
    with, and enough links to connect the nodes, both as ``node, links, other``."""
    a = Rounded(matrix(left["embedding"]))
    b = a if same else Rounded(matrix(right["embedding"]))
    nodes = np.concatenate([left["node"].to_numpy(), [] if same else right["node"].to_numpy()]).astype(np.int64)
    copies = [side["copies"].to_numpy().astype(np.float64) for side in (left, right)]
    offset = 0 if same else len(a.unit)
    counts, part, made = np.zeros(len(nodes)), np.arange(len(nodes)), []
    for start in range(0, len(a.unit), STRIP):
        maybe = possible(a, b, slice(start, start + STRIP), threshold)
        if same:
            maybe[np.arange(len(maybe)), start + np.arange(len(maybe))] = False
        rows, cols = np.flatnonzero(maybe.any(axis=1)), np.flatnonzero(maybe.any(axis=0))
        if not len(rows):
            continue
        linked = (a.unit[start + rows] @ b.unit[cols].T >= threshold) & maybe[np.ix_(rows, cols)]
        counts[start + rows] += linked @ copies[1][cols]
        if not same:
            counts[offset + cols] += copies[0][start + rows] @ linked
        made += joining(linked, start + rows, offset + cols, part)
    some = np.flatnonzero(counts)
    ends = nodes[np.array(made, np.int64).reshape(-1, 2)]
    blank = pa.nulls(len(ends), pa.int64())
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([nodes[some], ends[:, 0]])),
        pa.concat_arrays([pa.array(counts[some].astype(np.int64)), blank]),
        pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(ends[:, 1])])], schema=FOUND)


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id, embedding, label``): ``vec_id``,
    ``n_links`` (other rows of the same label with a cosine of at least
    ``threshold``), ``component_id`` (smallest ``vec_id`` that it reaches over
    links, itself included) and ``kept``, whether that is its own.

    Rows without a label and vectors that are null, empty, zero or hold a null
    or a component that is not finite have no links, and so have vectors of
    different lengths with each other.  Equal vectors are compared once,
    however many rows hold them.  Rows may share a ``vec_id``; one without an id
    is kept if no row that it reaches has one.

    Every two blocks of a label are compared, so the work grows with the square
    of the largest label; it is spread over one step per pair of blocks.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold is a cosine above 0")
    vectors = vectors.select("vec_id", "embedding", "label")
    usable = vectors.where(F.col("label").isNotNull() & finite("embedding") & F.exists("embedding", lambda x: x != 0))
    nodes = stored(usable.groupBy("label", "embedding")
                   .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
                   .withColumns({"node": F.monotonically_increasing_id(), "length": F.size("embedding")}), "vectors")
    group = ["label", "length"]
    blocks = stored(in_blocks(nodes.select(*group, "node", "copies", "embedding"), group, "node", BLOCK), "vector_blocks")
    left = blocks.select(*group, F.col("rows").alias("left_rows"), F.col("block").alias("left_block"),
                         F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block"))
    pairs = left.join(blocks, [*group, "block"]).select(
        "left_rows", F.col("rows").alias("right_rows"), (F.col("left_block") == F.col("block")).alias("same"))

    def compare(left: dict, right: dict, same: bool) -> Iterator[pa.RecordBatch]:
        yield links_between(left, right, same, threshold)

    found = stored(compared(pairs, compare, "node long, links long, other long"), "vector_links")
    counts = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    smallest = stored(roots.join(nodes, "node").groupBy("root").agg(F.min("first_id").alias("component_id")),
                      "vector_components")
    known = stored(nodes.join(counts, "node", "left").join(roots, "node", "left").join(smallest, "root", "left")
                   .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("component_id"))
                           .alias("component_id"), F.lit(True).alias("found")), "vectors_linked")
    component = F.when(F.col("found"), F.col("component_id")).otherwise(F.col("vec_id"))
    return vectors.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
