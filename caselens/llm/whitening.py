"""Whitening vectors: projections on their principal components, each with variance 1.

The components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred rows X.  Every step
multiplies X by a direction v and the transpose of X by the result u; both are kept orthogonal to all
earlier ones.  The singular values and vectors of the small bidiagonal matrix then give those of X.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.llm.storage import stage

BLOCK_ROWS = 1024
_SMALL = 1e-14  # of the length of all rows together: a coupling that no longer matters
_FLAT = 1e-12  # likewise: a product X v that is nothing but rounding


@dataclass(frozen=True)
class Mean:
    """The number of distinct vectors and their exact sums."""

    count: int
    sums: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` less the mean; its whole part first, so that no digits are lost."""
        whole = self.sums // self.count
        return (x - whole) - (self.sums - whole * self.count) / self.count


@dataclass(frozen=True)
class Rows:
    """The distinct vectors, stored as blocks of whole numbers, and their mean."""

    blocks: DataFrame
    mean: Mean

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all blocks of what ``part`` returns for the centred rows of one; tasks add theirs first."""
        centred, width = self.mean.centred, len(self.mean.sums)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for block in batch["block"]:
                    own = part(centred(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width)))
                    total = own if total is None else total + own
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["part"])

        sums = self.blocks.mapInArrow(add, "part array<double>").select(F.posexplode("part").alias("at", "value"))
        return np.array([r["value"] for r in sums.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()])


def distinct_rows(numbers: DataFrame) -> Rows | None:
    """The distinct vectors of ``numbers`` (x array<long>), all of one length; None if there are none."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                x = batch["x"].slice(at, BLOCK_ROWS)
                values = x.flatten().to_numpy()
                sums = values.reshape(len(x), -1).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary()), pa.array([len(x)], pa.int64()), pa.array([sums.tolist()], pa.list_(pa.int64()))],
                                                 ["block", "n", "sums"])

    blocks = stage(numbers.select("x").distinct().mapInArrow(pack, "block binary, n long, sums array<long>"), "vector-blocks")
    count = blocks.agg(F.sum("n")).first()[0]
    if not count:
        return None
    sums = blocks.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).orderBy("at")
    sums = np.array([r["value"] for r in sums.collect()], np.int64)
    return Rows(blocks.select("block"), Mean(count, sums))


def _unit(v: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, float]:
    """``v`` made orthogonal to the columns of ``others``, with length 1, and the length it had."""
    for _ in range(2):
        v = v - others @ (others.T @ v)
    length = float(np.linalg.norm(v))
    return (v / length if length else v), length


def principal_components(rows: Rows, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """(unit components as columns, their variances from the largest on, the variance of all dimensions together).

    Left vectors have one entry a row and are never stored: u is X g for a short vector g, so one pass over the rows gives
    its products with all earlier ones, its length, and the next direction.  The steps end when the leading components stand
    and what no step has reached yet is less than the last of them, or after as many steps as there are dimensions.
    Components without variance are left out.
    """
    width, random = len(rows.mean.sums), np.random.default_rng(0)
    energy = float(rows.total(lambda x: np.array([np.square(x).sum()]))[0])
    right, short, back = (np.zeros((width, 0)) for _ in range(3))  # v, g and the transpose of X times u, for each step
    alphas, betas, reached = [], [], 0.0
    v, beta = _unit(random.normal(size=width), right)[0], 0.0
    while energy and len(alphas) < width:
        g = v - beta * short[:, -1] if beta else v
        earlier = np.column_stack([short, g])

        def products(x: np.ndarray) -> np.ndarray:
            left = x @ earlier
            return np.concatenate([left.T @ left[:, -1], x.T @ left[:, -1]])

        found = rows.total(products)
        overlap, square, next_v = found[:short.shape[1]], found[short.shape[1]], found[short.shape[1] + 1:]
        g, next_v = g - short @ overlap, next_v - back @ overlap
        alpha = math.sqrt(max(0.0, square - overlap @ overlap))
        if alpha <= _FLAT * math.sqrt(energy):  # the rows have no part in this direction
            alpha, g, next_v = 0.0, np.zeros(width), np.zeros(width)
        else:
            g, next_v = g / alpha, next_v / alpha
        right, short, back = (np.column_stack(pair) for pair in ((right, v), (short, g), (back, next_v)))
        alphas.append(alpha)
        v, beta = _unit(next_v - alpha * v, right)
        if beta <= _SMALL * math.sqrt(energy):
            v, beta = _unit(random.normal(size=width), right)[0], 0.0
        reached += alpha ** 2 + beta ** 2
        left, values, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        betas.append(beta)
        if len(values) >= most and beta * np.abs(left[-1, :most]).max() <= _SMALL * values[0] and energy - reached < values[most - 1] ** 2:
            break
    if not alphas:
        return np.zeros((width, 0)), np.zeros(0), 0.0
    real = np.flatnonzero(values[:most] > 1e-10 * values[0])
    return right @ turned[real].T, values[real] ** 2 / rows.mean.count, energy / rows.mean.count


def whitened_vectors(vectors: DataFrame, most: int = 16, steps: int = 64, shift: int = 1_000_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector on the leading components: (id, component, n, deviation, whitened, explained, identity_error).

    An entry c counts as the whole number x = floor(``steps`` * c) + ``shift``, so that sums are exact.  The components are those of the ``n``
    distinct x-vectors.  ``deviation`` is the exact squared length of n x - S, with S their sum; ``explained`` is the component's share
    of all variance, and ``identity_error`` the largest difference between the covariance of the whitened distinct vectors and the identity.

    Vectors that are NULL or empty, hold NULL or non-finite entries, or have another length than most vectors (the longer one, if two are as frequent)
    have no rows.  Components without variance are left out, so a table with one distinct vector gives none.
    """
    entry = F.col("vector")
    numbers = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
               .where((F.size(entry) > 0) & F.forall(entry, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))))
               .select("id", F.transform(entry, lambda c: F.floor(steps * c).cast("long") + shift).alias("x")))
    common = numbers.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    numbers = numbers.where(F.size("x") == (common["width"] if common else 0))
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = distinct_rows(numbers)
    if rows is None:
        return vectors.sparkSession.createDataFrame([], schema)
    components, variances, all_variance = principal_components(rows, most)
    axes, n, centred = components / np.sqrt(variances), rows.mean.count, rows.mean.centred
    if not len(variances):
        return vectors.sparkSession.createDataFrame([], schema)
    covariance = rows.total(lambda x: ((x @ axes).T @ (x @ axes)).ravel()) / n
    error = float(np.abs(covariance - np.eye(len(variances)).ravel()).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = centred(batch["x"].flatten().to_numpy().reshape(len(batch), -1)) @ axes
            owner, k = pa.array(np.repeat(np.arange(len(batch)), len(variances))), len(batch)
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(owner), pa.array(np.tile(np.arange(1, len(variances) + 1, dtype=np.int32), k)), pa.array(np.full(len(owner), n)), batch["deviation"].take(owner),
                pa.array(values.ravel()), pa.array(np.tile(variances / all_variance, k)), pa.array(np.full(len(owner), error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    sums = F.array(*[F.lit(int(s)) for s in rows.mean.sums])
    apart = F.zip_with("x", sums, lambda x, s: (x * n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, y: (total + y * y).cast("decimal(38,0)"))
    return numbers.withColumn("deviation", deviation).mapInArrow(project, schema)
