"""Whitening vectors by their leading principal components.

The components come from Chebyshev-filtered subspace iteration (Zhou and Saad,
"A Chebyshev-Davidson algorithm for large symmetric eigenproblems", 2007). The
covariance matrix is never formed: every product with it is one pass over the
vectors, each task adding up (x - mean)((x - mean)' Q) for its rows. A polynomial
of the covariance damps the unwanted part of the spectrum, QR keeps the subspace
orthonormal, and Rayleigh-Ritz reads off components and eigenvalues. That repeats
until the residual of every wanted component certifies it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martforge.session import materialize

COMPONENTS = 32
GUARD = 16          # extra columns of the subspace, which speed up convergence
DEGREE = 12         # passes over the vectors between two orthonormalisations
MOST_ROUNDS = 60
# A component is certified when its residual is this small beside the largest
# eigenvalue; double precision leaves about 1e-15 for each product.
TOLERANCE = 1e-13
_FAN_IN = 64        # partial sums that one task or the driver adds up
_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Components (columns, unit length) of vectors centred by ``sums / count``."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.eigenvalues / self.total_variance

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.count, self.sums)


def _centred(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """``vectors`` less their mean; whole numbers lose no digit before the division."""
    if vectors.dtype.kind == "i":
        return (vectors * count - sums) / count
    return vectors - sums / count


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` whose vector is filled, finite and as long as most such vectors.

    Of equally frequent lengths the larger one counts.
    """
    bad = F.exists(column, lambda v: v.isNull() | F.isnan(v.cast("double"))
                   | (F.abs(v.cast("double")) == F.lit(math.inf)))
    filled = rows.where(F.col(column).isNotNull() & (F.size(column) > 0)).where(~bad)
    length = filled.groupBy(F.size(column).alias("length")).count().orderBy(
        F.desc("count"), F.desc("length")).first()
    return filled.where(F.size(column) == (length["length"] if length else 0))


def _blocks(vectors: DataFrame, column: str) -> tuple[DataFrame, str]:
    """The vectors as blocks of raw numbers, which later passes read without unpacking."""
    whole = isinstance(vectors.schema[column].dataType.elementType, T.IntegralType)
    kind = "<i8" if whole else "<f8"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_ROWS):
                part = batch.column(0).slice(at, _BLOCK_ROWS)
                values = part.flatten().to_numpy(zero_copy_only=False).astype(kind)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(part)], pa.int32()), pa.array([values.tobytes()], pa.binary())],
                    names=["n", "block"])

    typed = vectors.select(F.col(column).cast(f"array<{'bigint' if whole else 'double'}>"))
    return materialize(typed.mapInArrow(pack, "n int, block binary"), "vector-blocks"), kind


def _add_up(blocks: DataFrame, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over all blocks: per task, then along a tree of tasks."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for n, block in zip(batch["n"], batch["block"]):
                value = part(np.frombuffer(block, kind).reshape(n, -1))
                total = value if total is None else total + value
        if total is not None:
            yield pd.DataFrame({"task": [TaskContext.get().partitionId()],
                                "kind": [total.dtype.str], "total": [total.tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["task", "kind", "total"]), *batches])
        if len(rows):
            rows = rows.sort_values("task")
            yield pd.DataFrame({"task": [rows["task"].iloc[0]], "kind": [rows["kind"].iloc[0]],
                                "total": [_sum_rows(rows).tobytes()]})

    schema = "task int, kind string, total binary"
    partial, tasks = blocks.mapInPandas(per_task, schema), blocks.rdd.getNumPartitions()
    while tasks > _FAN_IN:
        tasks = math.ceil(tasks / _FAN_IN)
        partial = partial.repartition(tasks, "task").mapInPandas(merge, schema)
    return _sum_rows(partial.toPandas().sort_values("task"))


def _sum_rows(rows: pd.DataFrame) -> np.ndarray:
    return np.sum([np.frombuffer(t, k) for k, t in zip(rows["kind"], rows["total"])], axis=0)


def _filtered(product: Callable[[np.ndarray], np.ndarray], basis: np.ndarray,
              first: np.ndarray, cut: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance, applied to ``basis``.

    It stays small for eigenvalues between 0 and ``cut`` and grows fast beyond;
    scaled so that it is 1 at ``top``. ``first`` is ``product(basis)``.
    """
    half = cut / 2
    scale = half / (half - top)
    grown, before = (first - half * basis) * (scale / half), basis
    step = scale
    for _ in range(DEGREE - 1):
        after = 1 / (2 / scale - step)
        grown, before = (2 * after / half * (product(grown) - half * grown)
                         - step * after * before), grown
        step = after
    return grown


def fit_whitening(vectors: DataFrame, column: str = "vector",
                  components: int = COMPONENTS) -> Whitening | None:
    """The leading ``components`` of ``usable_vectors``; fewer if they vary in fewer directions.

    Every statistic covers all vectors, with divisor n. Returns None when there
    are none. Raises an error if the components can't be certified. Whole numbers
    are exact as long as 64 bits hold n times each of them; give larger ones as
    doubles.
    """
    blocks, kind = _blocks(vectors, column)
    count = blocks.agg(F.sum("n")).first()[0]
    if not count:
        return None
    sums = _add_up(blocks, kind, lambda x: x.sum(axis=0))
    dims = len(sums)

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = _centred(x, count, sums)
            return centred.T @ (centred @ columns)
        return _add_up(blocks, kind, part).reshape(dims, -1) / count

    variance = float(_add_up(blocks, kind, lambda x: np.array(
        [np.square(_centred(x, count, sums)).sum()]))[0]) / count
    width = min(dims, components + GUARD)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, width)))[0]
    for _ in range(MOST_ROUNDS):
        image = product(basis)
        values, turn = np.linalg.eigh((small := basis.T @ image) / 2 + small.T / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        floor = max(values[0], 0) * 1e-12
        wanted = int((values[:components] > floor).sum())
        residual = np.linalg.norm(image - basis * values, axis=0)[:wanted]
        if (residual <= TOLERANCE * values[0]).all():
            break
        grown = _filtered(product, basis, image, max(values[-1], floor), values[0])
        basis = np.linalg.qr(grown)[0]
    else:
        raise ArithmeticError(f"components not certified: residuals up to {residual.max():.3g}")
    chosen, eigenvalues = basis[:, :wanted], values[:wanted]
    if not wanted:
        return Whitening(count, sums, chosen, eigenvalues, variance, 0.0)
    scaled = chosen / np.sqrt(eigenvalues)
    mean = _add_up(blocks, kind, lambda x: (_centred(x, count, sums) @ scaled).sum(axis=0)) / count

    def spread(x: np.ndarray) -> np.ndarray:
        whitened = _centred(x, count, sums) @ scaled - mean
        return whitened.T @ whitened
    covariance = _add_up(blocks, kind, spread).reshape(wanted, wanted) / count
    error = float(np.abs(covariance - np.eye(wanted)).max(initial=0.0))
    return Whitening(count, sums, chosen, eigenvalues, variance, error)


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "vector") -> DataFrame:
    """``vectors`` (usable ones) with ``whitened``, an array of one number per component.

    A column of that name is replaced.
    """
    scaled = fitted.components / np.sqrt(fitted.eigenvalues)

    @F.pandas_udf("array<double>")
    def project(batch: pd.Series) -> pd.Series:
        return pd.Series(list(fitted.centred(np.stack(batch.to_list())) @ scaled)
                         if len(batch) else [], dtype=object)
    return vectors.withColumn("whitened", project(column))
