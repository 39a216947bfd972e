"""Principal components and whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X stay on the executors. Each step multiplies them by one
direction v, and the result u = Xv back into the space of the vectors, Xᵀu, in
one pass over the table. What comes back is as long as one vector, whatever the
number of rows. Both sequences of directions are kept orthogonal to all earlier
ones, so XV = UB with a small bidiagonal B, whose singular values and vectors
give the components and their deviations.

The vectors lie on an integer grid. Their sums, and with them the centre, are
therefore exact in any order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.storage import stored

#: Variance below this share of the largest is rounding, not a component.
NO_VARIANCE = 1e-12
#: Tasks that add up the partial sums of a pass.
MERGE_TASKS = 8


def on_grid(vector: Column | str, per_unit: int, shift: int = 0) -> Column:
    """A vector's entries as whole numbers of steps, ``per_unit`` to one, plus ``shift``.

    Null if the vector is null or holds null, infinite or undefined entries.
    """
    c = F.col(vector) if isinstance(vector, str) else vector
    c = c.cast("array<double>")
    finite = F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(c, lambda x: F.floor(x * per_unit) + shift))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(rows: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], dtype: str) -> np.ndarray:
    """The sum of ``part(matrix of rows)`` over all rows; ``part`` returns an array of fixed length."""
    arrow_type = pa.from_numpy_dtype(np.dtype(dtype))

    def total(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        out = None
        for one in arrays:
            out = one if out is None else out + one
        if out is not None:
            yield pa.RecordBatch.from_arrays([pa.array([out.astype(dtype)], pa.list_(arrow_type))], ["part"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(part(_matrix(b.column(0), size)) for b in batches if b.num_rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from total(row for b in batches if b.num_rows
                         for row in b.column(0).flatten().to_numpy(zero_copy_only=False).reshape(b.num_rows, -1))

    schema = "part array<long>" if dtype == "int64" else "part array<double>"
    parts = rows.select("grid").mapInArrow(multiply, schema).repartition(MERGE_TASKS).mapInArrow(merge, schema)
    return np.sum([r["part"] for r in parts.collect()], axis=0)


@dataclass
class Whitening:
    """Centre, components (columns of ``axes``, by falling variance) and their variances."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, grid: np.ndarray) -> np.ndarray:
        return (grid - self.sums // self.n) - (self.sums % self.n) / self.n

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ (self.axes / np.sqrt(self.variances))


def _orthogonal(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``v`` without its share in the columns of ``basis``; the second turn removes rounding."""
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def bidiagonalise(product: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, float, np.ndarray]],
                  size: int, wanted: int, total: float) -> tuple[np.ndarray, np.ndarray]:
    """Leading right singular vectors (columns) and singular values of a tall matrix X.

    ``product(W, v)`` returns (XW)ᵀXv, |Xv|² and XᵀXv; ``total`` is the sum of
    squares of X. The loop ends when the wanted vectors stand still and what is
    left of ``total`` can't hide a larger one, or when the whole space is covered.
    """
    draw = np.random.default_rng(0)
    right = np.zeros((size, 0))  # directions v
    made_of = np.zeros((size, 0))  # each u is X times one of these columns
    back = np.zeros((size, 0))  # Xᵀu of each u
    small = np.zeros((size, size))  # UᵀXV: bidiagonal, but where the sequence had to start anew
    v = draw.standard_normal(size)
    v /= np.linalg.norm(v)
    while True:
        k = right.shape[1]
        right = np.column_stack([right, v])
        shares, squared, returned = product(made_of, v)
        small[:len(shares), k] = shares
        height = squared - shares @ shares
        rest = np.zeros(size)
        if height > NO_VARIANCE * total / size:
            height = np.sqrt(height)
            small[made_of.shape[1], k] = height
            rest = (returned - back @ shares) / height
            made_of = np.column_stack([made_of, (v - made_of @ shares) / height])
            back = np.column_stack([back, rest])
            rest = _orthogonal(rest, right)
        used = small[:made_of.shape[1], :k + 1]
        u, found, vt = np.linalg.svd(used, full_matrices=False)
        left = total - (used ** 2).sum()
        if k + 1 == size or left <= NO_VARIANCE * total / size:
            break
        beta = np.linalg.norm(rest)
        if len(found) > wanted and left < found[wanted - 1] ** 2 and \
                np.abs(beta * u[-1, :wanted]).max() <= 1e-13 * found[0]:
            break
        if beta <= np.sqrt(NO_VARIANCE * total / size):  # an invariant subspace: go on outside it
            rest = _orthogonal(draw.standard_normal(size), right)
            beta = np.linalg.norm(rest)
        v = rest / beta
    return (right @ vt.T)[:, :wanted], found[:wanted]


def fit_whitening(rows: DataFrame, size: int, components: int) -> Whitening:
    """Components of the rows' column ``grid``, which holds whole-number arrays of length ``size``."""
    sums = _summed(rows, size, lambda x: np.append(x.sum(axis=0), len(x)), "int64")
    fit = Whitening(int(sums[-1]), sums[:-1], np.zeros((size, 0)), np.zeros(0), 0.0)
    squares = _summed(rows, size, lambda x: np.array([(fit.centred(x) ** 2).sum()]), "float64")[0]
    if squares == 0:
        return fit

    def product(made_of: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        def part(grid: np.ndarray) -> np.ndarray:
            x = fit.centred(grid)
            u = x @ v
            return np.concatenate([(x @ made_of).T @ u, [u @ u], x.T @ u])

        found = _summed(rows, size, part, "float64")
        k = made_of.shape[1]
        return found[:k], found[k], found[k + 1:]

    axes, deviations = bidiagonalise(product, size, min(components, size), squares)
    real = deviations ** 2 > NO_VARIANCE * deviations[0] ** 2
    fit.axes, fit.variances = axes[:, real], deviations[real] ** 2 / fit.n
    fit.total_variance = squares / fit.n

    def covariance(grid: np.ndarray) -> np.ndarray:
        white = fit.whitened(grid)
        return (white.T @ white).reshape(-1)

    k = int(real.sum())
    found = _summed(rows, size, covariance, "float64").reshape(k, k) / fit.n
    fit.identity_error = float(np.abs(found - np.eye(k)).max())
    return fit


def _deviations(grid: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of (n * x - sum)² of every row, exactly; None where it doesn't fit 64 bits."""
    reach = max(n * max(int(grid.max(initial=0)), -int(grid.min(initial=0))), *map(abs, sums.tolist()))
    if reach < 1 << 61:
        far = grid * n - sums
        if int(np.abs(far).max(initial=0)) ** 2 * len(sums) < 1 << 63:
            return (far * far).sum(axis=1).tolist()
    exact = ((grid.astype(object) * n - sums.astype(object)) ** 2).sum(axis=1)
    return [d if d < 1 << 63 else None for d in exact.tolist()]


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", grid_col: str = "grid") -> DataFrame:
    """Whitened coordinates of every vector on its leading principal components.

    ``grid_col`` holds whole-number vectors (:func:`on_grid`). Returns the id and
    ``n`` (vectors fitted), ``deviation`` (sum over the entries of (n * x - sum)²),
    ``whitened`` (one number a component, by falling variance), ``explained`` (share
    of the whole variance of each) and ``identity_error`` (largest distance of an entry
    of the whitened covariance from the identity matrix).

    Defined cases: null and empty vectors, and those that aren't of the commonest
    length (the greater of equally common ones), take no part. Repeated rows count
    each. Directions without variance are no components, so equal vectors have
    none. A deviation beyond 64 bits is null. Without vectors the result is empty.
    Other columns are ignored.
    """
    rows = stored(vectors.select(F.col(id_col).alias("id"), F.col(grid_col).cast("array<long>").alias("grid"))
                  .where(F.size("grid") > 0), "grid-vectors")
    sizes = rows.groupBy(F.size("grid").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    common = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    size = common["size"] if common else 1
    rows = rows.where(F.size("grid") == size)
    fit = fit_whitening(rows, size, components) if common else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                grid = _matrix(batch.column(1), size)
                white = fit.whitened(grid)
                ends = np.arange(len(grid) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(_deviations(grid, fit.n, fit.sums), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(white.reshape(-1)))],
                    [id_col, "deviation", "whitened"])

    id_type = rows.schema["id"].dataType.simpleString()
    placed = rows.mapInArrow(place, f"`{id_col}` {id_type}, deviation long, whitened array<double>")
    shares = (fit.variances / fit.total_variance).tolist() if fit and fit.total_variance else []
    return placed.select(
        id_col, F.lit(fit.n if fit else 0).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(s) for s in shares]).cast("array<double>").alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"))
