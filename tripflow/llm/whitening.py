"""Embedding whitening: leading components of the covariance by Jacobi-Davidson.

The covariance matrix is never formed.  All that the solver asks of the cluster
is the matrix times a few columns, which is one pass over the stored vectors:
each task centres its vectors, multiplies twice and sends one row per dimension.
On the driver, small projected problems are solved in a growing subspace.  It is
extended by corrections to every component not yet exact, found by inner MINRES
steps that run side by side so that they share their passes, and kept free of
the components found so far.

Entries are put on an integer grid of 1/64 first, so that distinct vectors,
sums and deviations are exact.  A row is left out when its vector is null, has
a null, infinite or not-a-number entry or one of 2**47 or more, or has not the
commonest length.  Directions without variance have no component, so a single
distinct vector gives no rows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.session import saved

GRID = 64
OFFSET = 1_000_000
BLOCK_ROWS = 4096
INNER_STEPS = 5
EPS = np.finfo(float).eps


@dataclass
class Whitening:
    """Vectors fitted, sums less the offset, unit components as columns and their variances."""

    n: int
    sums: list
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def grid_vector(vector: Column) -> Column:
    """The vector on the integer grid, NULL if an entry is missing or not a usable number."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < F.lit(2.0**47)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID) + OFFSET))


def on_grid(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and grid vector ``x`` of every usable row."""
    rows = vectors.select(F.col(id_column).alias("id"), grid_vector(F.col(vector_column)).alias("x")).dropna(subset=["x"])
    lengths = rows.groupBy(F.size("x").alias("length")).count()
    length = lengths.agg(F.max_by("length", F.struct("count", "length"))).first()[0]
    return rows.where(F.size("x") == F.lit(length))


def _matrix(column: pa.ListArray, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _packed(batches):
    """Vectors packed as the smallest integers that hold them, which makes later passes cheap to read."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            x = _matrix(part.column(0), part.num_rows) - OFFSET
            kind = np.promote_types(np.min_scalar_type(x.min()), np.min_scalar_type(-abs(int(x.max())) - 1))
            yield pa.RecordBatch.from_pydict({"rows": [part.num_rows], "kind": [kind.str], "block": [x.astype(kind).tobytes()]})


def _blocks(batch):
    for rows, kind, block in zip(*(batch.column(i).to_pylist() for i in range(3))):
        yield np.frombuffer(block, kind).reshape(rows, -1)


def _added_up(blocks: DataFrame, part, width: int, kind: str = "double") -> np.ndarray:
    """The sum of ``part(block)``, a matrix with ``width`` columns, over all blocks."""
    names = [f"c{i}" for i in range(width)]

    def local(batches):
        total = None
        for batch in batches:
            for block in _blocks(batch):
                found = part(block)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *map(pa.array, total.T)], ["row", *names])

    schema = "row int, " + ", ".join(f"{c} {kind}" for c in names)
    rows = blocks.mapInArrow(local, schema).groupBy("row").agg(*[F.sum(c).alias(c) for c in names]).collect()
    return np.array([tuple(r)[1:] for r in sorted(rows)])


def _sum_parts(block: np.ndarray) -> np.ndarray:
    """Upper and lower halves of each entry summed apart, and the rows, which cannot overflow."""
    x = block.astype(np.int64)
    return np.stack([(x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0), np.full(x.shape[1], len(x))], axis=1)


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn from each distinct grid vector once; None if there is none."""
    blocks = saved(vectors.select("x").distinct().mapInArrow(_packed, "rows long, kind string, block binary"), "grid-vectors")
    parts = _added_up(blocks, _sum_parts, 3, "long")
    if not len(parts):
        return None
    sums = [(int(high) << 32) + int(low) for high, low, _ in parts]
    n = int(parts[0][2])
    whole = np.array([s // n for s in sums])
    fraction = np.array([s % n / n for s in sums])

    def centred(block):
        return (block - whole) - fraction

    def product(columns):
        def part(block):
            x = centred(block)
            return x.T @ (x @ columns)

        return _added_up(blocks, part, columns.shape[1]) / n

    trace = _added_up(blocks, lambda block: (centred(block) ** 2).sum(0)[:, None], 1).sum() / n
    variances, axes = leading_components(product, len(sums), min(components, len(sums)))
    real = variances > trace * len(sums) * EPS
    variances, axes = variances[real], axes[:, real]
    if not len(variances):
        return Whitening(n, sums, axes, variances, variances, 0.0)
    scaled = axes / np.sqrt(variances)

    def gram(block):
        y = centred(block) @ scaled
        return y.T @ y

    error = np.abs(_added_up(blocks, gram, len(variances)) / n - np.eye(len(variances))).max()
    return Whitening(n, sums, axes, variances, variances / trace, float(error))


def _orthonormal(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal set for what ``columns`` add to ``basis``."""
    for _ in range(2):
        columns = columns - basis @ (basis.T @ columns)
        columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    left, size, _ = np.linalg.svd(columns, full_matrices=False)
    columns = left[:, size > 1e-8]
    return columns - basis @ (basis.T @ columns)


def leading_components(product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit vectors, of a symmetric matrix.

    ``product(columns)`` multiplies the matrix with some columns.  Components
    whose residual is at rounding level are locked: they stay in the subspace
    and get no further corrections.  It ends when all are, or when three rounds
    in a row leave a largest residual of under 1e-10 as it was, since rounding
    then allows no more.
    """
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(size, min(size, wanted + 4))))[0]
    image, best, stalled = product(basis), np.inf, 0
    while True:
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors, images = basis @ turn, image @ turn
        leading, found = vectors[:, :wanted], values[:wanted]
        residuals = images[:, :wanted] - leading * found
        norms = np.linalg.norm(residuals, axis=0)
        stalled = stalled + 1 if best / 2 <= norms.max() < 1e-10 * abs(values[0]) else 0
        best = min(best, norms.max())
        inexact = norms > 4 * size * EPS * abs(values[0])
        if not inexact.any() or basis.shape[1] == size or stalled == 3:
            return found, leading
        if basis.shape[1] + inexact.sum() > max(5 * wanted, 40):
            basis, image = vectors[:, : wanted + 4], images[:, : wanted + 4]
        steps = _corrections(product, leading, found[inexact], residuals[:, inexact])
        added = _orthonormal(np.hstack([steps, rng.normal(size=(size, 1))]), basis)[:, : size - basis.shape[1]]
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])


def _corrections(product, known: np.ndarray, values: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Approximate solutions t of (A - value) t = -residual, orthogonal to ``known``, one per column.

    Each column is solved by its own MINRES recurrence; all share the passes.
    """

    def outside(v):
        return v - known @ (known.T @ v)

    floor = np.finfo(float).tiny
    now = outside(-residuals)
    beta = np.linalg.norm(now, axis=0) + floor
    now, left = now / beta, beta
    before = direction = older = solution = np.zeros_like(now)
    cosine = last_cosine = np.ones_like(values)
    sine = last_sine = np.zeros_like(values)
    for _ in range(INNER_STEPS):
        following = outside(product(now) - now * values)
        alpha = (now * following).sum(0)
        following = following - now * alpha - before * beta
        after = np.linalg.norm(following, axis=0) + floor
        turned = cosine * alpha - last_cosine * sine * beta
        size = np.hypot(turned, after)
        step = (now - older * (last_sine * beta) - direction * (sine * alpha + last_cosine * cosine * beta)) / size
        last_cosine, cosine, last_sine, sine = cosine, turned / size, sine, after / size
        solution = solution + step * (cosine * left)
        left = -sine * left
        older, direction, before, now, beta = direction, step, now, following / after, after
    return solution


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` (one value per component) of every row of ``on_grid``.

    ``deviation`` adds (n*x - sum)**2 over the dimensions exactly; it is NULL
    where it does not fit a long.
    """
    n, sums = model.n, np.array(model.sums, dtype=object)
    whole, fraction = np.array([s // n for s in model.sums]), np.array([s % n / n for s in model.sums])
    scaled = model.axes / np.sqrt(model.variances)
    id_type = vectors.schema["id"]

    def apply(batches):
        for batch in batches:
            x = _matrix(batch.column(1), batch.num_rows) - OFFSET
            far = np.abs(x - whole).max(initial=0) + 1.0
            if (n * far) ** 2 * max(1, len(sums)) < 2.0**62 and n * float(np.abs(x).max(initial=0)) < 2.0**62:
                deviation = ((n * x - sums.astype(np.int64)) ** 2).sum(1).tolist()
            else:
                deviation = [int(d) for d in ((n * x.astype(object) - sums) ** 2).sum(1)]
            values = (((x - whole) - fraction) @ scaled).ravel()
            width = scaled.shape[1]
            lists = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * width, values)
            exact = pa.array([d if d < 2**63 else None for d in deviation], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), exact, lists], ["id", "deviation", "whitened"])

    return vectors.mapInArrow(apply, f"id {id_type.dataType.simpleString()}, deviation long, whitened array<double>")
