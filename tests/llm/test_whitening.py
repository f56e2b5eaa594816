"""Whitening against a dense eigensolver, and odd vectors."""

import numpy as np
import pytest

from tripflow.llm import jobs
from tripflow.llm.whitening import fit_whitening, leading_components, on_grid, whiten


@pytest.mark.parametrize("size, wanted", [(1, 1), (5, 5), (64, 16), (300, 16)])
def test_leading_components_of_random_matrices(size, wanted):
    rng = np.random.default_rng(size)
    root = rng.normal(size=(size, size))
    matrix = root @ np.diag(np.linspace(1, 3, size)) @ root.T
    values, vectors = leading_components(lambda columns: matrix @ columns, size, wanted)
    expected = np.linalg.eigvalsh(matrix)[::-1][:wanted]
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-11 * expected[0]


def test_equals_dense_whitening(spark, small_dir):
    rows = jobs.whiten_embeddings(spark, small_dir).collect()
    table = {r.vec_id: r.embedding for r in jobs.table(spark, small_dir, "embeddings").collect()}
    x = {k: np.floor(64 * np.array(v, float)).astype(int) + 1_000_000 for k, v in table.items()}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(rows) == 16 * len(table)
    signs = {}
    for r in rows:
        at = r.component - 1
        expected = (n * x[r.vec_id] - sums) / n @ axes[:, at] / np.sqrt(values[at])
        sign = signs.setdefault(at, 1 if expected * r.whitened > 0 else -1)
        assert r.whitened == pytest.approx(sign * expected, abs=1e-8)
        assert r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum() and r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[at] / np.trace(centred.T @ centred / n))


def test_odd_vectors(spark):
    """Made-up rows: nulls, infinities, other lengths, repeats, huge entries and a column named like the result's."""
    inf, nan = float("inf"), float("nan")
    rows = [(1, [0.0, 1.0], 1), (2, [0.0, 1.0], 1), (None, [2.0, 1.0], 1), (3, None, 1), (4, [None, 1.0], 1), (5, [nan, 1.0], 1),
            (6, [inf, 1.0], 1), (7, [1.0], 1), (8, [], 1), (9, [-1e12, 1.0], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int")
    vectors = on_grid(frame, "vec_id", "embedding")
    model = fit_whitening(vectors)
    assert model.n == 3 and len(model.variances) == 1  # the second dimension never varies
    got = {r.id: (r.deviation, r.whitened) for r in whiten(vectors, model).collect()}
    grid = {1: 0, 2: 0, None: 128, 9: -64 * 10**12}
    total = sum({k: v for k, v in grid.items() if k != 2}.values())
    expected = {k: (3 * v - total) ** 2 for k, v in grid.items()}
    assert {k: d for k, (d, _) in got.items()} == {k: v if v < 2**63 else None for k, v in expected.items()}
    assert fit_whitening(on_grid(frame.where("vec_id = 3"), "vec_id", "embedding")) is None
    assert not len(fit_whitening(on_grid(frame.where("vec_id < 3"), "vec_id", "embedding")).variances)
