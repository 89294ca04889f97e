"""Near-duplicate vectors: an exact range join over pivot cells in the angle metric."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.components import connected_components, merge_labels
from caselens.llm.storage import stage

BLOCK_ROWS = 4096
MAX_PIVOTS = 256
_SLICE = 512
_SLACK = 1e-6

_USABLE = ("v IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) "
           "AND exists(v, x -> x <> 0)")


def _matrix(column: pa.Array) -> np.ndarray:
    """List column -> unit rows in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _angles(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(x @ pivots.T, -1, 1))


class _Block:
    """The vectors of one block; others are compared with them as they stream by."""

    def __init__(self, min_cosine: float):
        self.min_cosine, self.parts, self.x = min_cosine, [], None

    def add(self, rows: pa.RecordBatch) -> None:
        self.parts.append(rows)

    def load(self) -> None:
        if self.x is None:
            rows = pa.Table.from_batches(self.parts)
            self.ids, self.copies = rows["item"].to_numpy(), rows["copies"].to_numpy()
            self.x = _matrix(rows["v"].combine_chunks())
            self.rough = self.x.astype(np.float32)
            self.links = np.zeros(len(self.ids), np.int64)
            self.label = np.arange(len(self.ids))
            for at in range(0, len(self.ids), _SLICE):
                i, j = self.near(self.x[at:at + _SLICE], at)
                i, j = (i + at)[j > i + at], j[j > i + at]
                np.add.at(self.links, i, self.copies[j])
                np.add.at(self.links, j, self.copies[i])
                merge_labels(self.label, i, j)

    def near(self, y: np.ndarray, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of y, own row from ``start`` on) at the cosine or above: sought in single, decided in double precision."""
        i, j = np.nonzero(y.astype(np.float32) @ self.rough[start:].T >= self.min_cosine - 1e-4)
        j += start
        sure = np.einsum("ij,ij->i", y[i], self.x[j]) >= self.min_cosine
        return i[sure], j[sure]

    def compare(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        self.load()
        ids, copies, y = rows["item"].to_numpy(), rows["copies"].to_numpy(), _matrix(rows["v"])
        for at in range(0, len(ids), _SLICE):
            i, j = self.near(y[at:at + _SLICE])
            if len(i):
                np.add.at(self.links, j, copies[i + at])
                found, first = np.unique(i, return_index=True)
                merge_labels(self.label, j, j[first][np.searchsorted(found, i)])
                counts = np.bincount(i, weights=self.copies[j]).astype(np.int64)[found]
                yield _links(ids[found + at], counts, self.ids[j[first]])

    def close(self) -> Iterator[pa.RecordBatch]:
        self.load()
        some = np.flatnonzero(self.links)
        yield _links(self.ids[some], self.links[some], self.ids[self.label[some]])


def _links(item: np.ndarray, links: np.ndarray, peer: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(item), pa.array(links), pa.array(peer)], ["item", "links", "peer"])


def _range_join(points: DataFrame, min_cosine: float, block_rows: int) -> DataFrame:
    """Distinct usable vectors of one length (item, copies, v) -> (item, links, peer).

    ``links`` are partial counts of the vectors linked to an item; the (item, peer)
    pairs span the components.  A few pivot vectors cut the space into cells of their
    nearest points; cells with more than ``block_rows`` points are cut into blocks.  By the
    triangle inequality a point can only have a partner in a cell whose pivot is at most
    twice the range farther than its own, and within the cell's radius plus the range.
    It is copied to the blocks of those cells, one of each two blocks doing the work
    for both, and every block is joined by itself.
    """
    rows = points.count()
    pivots = np.array([r["v"] for r in points.orderBy(F.xxhash64("item"), "item")
                       .limit(min(MAX_PIVOTS, max(1, math.ceil(rows / block_rows)))).select("v").collect()], dtype=np.float64)
    pivots /= np.abs(pivots).max(axis=1, keepdims=True)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    reach = math.acos(min_cosine) + _SLACK

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if rows.num_rows:
                angles = _angles(_matrix(rows["v"]), pivots)
                yield pa.RecordBatch.from_arrays([pa.array(angles.argmin(axis=1)), pa.array(angles.min(axis=1))], ["cell", "angle"])

    cells = (points.select("v").mapInArrow(nearest, "cell long, angle double")
             .groupBy("cell").agg(F.count("*").alias("n"), F.max("angle").alias("radius")).collect())
    blocks, radius = np.zeros(len(pivots), np.int64), np.full(len(pivots), -np.inf)
    for c in cells:
        blocks[c["cell"]], radius[c["cell"]] = math.ceil(c["n"] / block_rows), c["radius"]
    first, cell_of, total = np.cumsum(blocks) - blocks, np.repeat(np.arange(len(pivots)), blocks), int(blocks.sum())

    def copied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for at in range(0, rows.num_rows, 1024):
                part = rows.slice(at, 1024)
                angles = _angles(_matrix(part["v"]), pivots)
                cell, near = angles.argmin(axis=1), angles.min(axis=1)
                own = first[cell] + part["item"].to_numpy() % blocks[cell]
                reached = (angles <= near[:, None] + 2 * reach) & (angles <= radius + reach)
                ahead = (np.arange(total) - own[:, None]) % total
                works = (2 * ahead < total) | (2 * ahead == total) & (own[:, None] < np.arange(total))
                i, block = np.nonzero(reached[:, cell_of] & works & (ahead > 0) | (ahead == 0))
                taken = part.take(pa.array(i))
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(block != own[i]), *taken.columns],
                                                 ["block", "copied", "item", "copies", "v"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current = None, None
        for rows in batches:
            block, copy = rows["block"].to_numpy(), rows["copied"].to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(2 * block + copy, prepend=-1))
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(block)]):
                if block[a] != current:
                    if state:
                        yield from state.close()
                    state, current = _Block(min_cosine), block[a]
                if copy[a]:
                    yield from state.compare(rows.slice(a, b - a))
                else:
                    state.add(rows.slice(a, b - a))
        if state:
            yield from state.close()

    kind = points.schema["v"].dataType.simpleString()
    return (points.select("item", "copies", "v").mapInArrow(copied, f"block long, copied boolean, item long, copies long, v {kind}")
            .repartition(total, "block").sortWithinPartitions("block", "copied")
            .mapInArrow(joined, "item long, links long, peer long"))


def embedding_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                         min_cosine: float = 0.9, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, n_links, component_id, kept), one row per row of ``vectors``.

    Two vectors link if their cosine, in double precision, is at least ``min_cosine``
    (above 0).  ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest id reachable, and ``kept`` marks the row that has it.  Vectors that are NULL,
    empty or zero, or hold a NULL or non-finite number, link with nothing; the others link with
    vectors of their own length only.  Equal vectors are compared once, as one.
    Rows without an id link with nothing; rows that share an id count as separate rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    usable = rows.where(f"id IS NOT NULL AND {_USABLE}")
    points = stage(usable.groupBy("v").agg(F.min("id").alias("item"), F.count("*").alias("copies")), "points")
    # A vector that is the only one of its length has nothing to be compared with.
    lengths = [r["n"] for r in points.groupBy(F.size("v").alias("n")).count().where("count > 1").orderBy("n").collect()]
    joins = [_range_join(points.where(F.size("v") == n), min_cosine, block_rows) for n in lengths]
    none = vectors.sparkSession.createDataFrame([], "item long, links long, peer long")
    links = stage(reduce(DataFrame.unionByName, joins) if joins else none, "vector-links")
    found = connected_components(links.select(F.col("item").alias("a"), F.col("peer").alias("b")))
    counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    classes = (points.join(counts, "item", "left").join(found, F.col("item") == F.col("node"), "left")
               .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "item").alias("component_id")))
    linked = usable.join(classes, "v").select("id", "n_links", "component_id")
    alone = (rows.where(f"NOT (id IS NOT NULL AND {_USABLE})")
             .select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
