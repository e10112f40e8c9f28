"""Whitened vectors equal those of numpy's eigenvectors, up to sign."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pytest

from relgraph.llm.spectrum import count_below, leading_eigenpairs
from relgraph.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<double>"


def test_counts_and_eigenpairs():
    random = np.random.default_rng(1)
    for size in (1, 2, 5, 30):
        spread = random.normal(size=(2 * size + 1, size))
        repeated = np.concatenate([spread[:, :(size + 1) // 2]] * 2, 1)[:, :size]
        for data in (spread, repeated, np.concatenate([np.eye(size), -np.eye(size)]), 1e-9 * spread):
            matrix = np.cov(data.T, bias=True).reshape(size, size)
            expected = np.linalg.eigvalsh(matrix)
            for shift in np.append(random.normal(size=5) * expected[-1], expected[-1] * 0.99):
                assert count_below(matrix, shift) == (expected < shift).sum()
            values, vectors = leading_eigenpairs(matrix, 4)
            assert len(values) == min(4, (expected > 1e-12 * expected[-1]).sum())
            assert np.allclose(values, expected[::-1][:len(values)], rtol=1e-12, atol=0)
            assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * expected[-1])
            assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_indefinite_matrix_needs_pairs_of_rows():
    assert count_below(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


@pytest.mark.parametrize("offset", [0.0, 2.0**30])
def test_equals_numpy(spark, offset):
    """Also far from the origin, where products of uncentred entries would lose all digits."""
    random = np.random.default_rng(2)
    vectors = offset + random.normal(size=(60, 5)) * [5, 4, 3, 2, 1]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())] * 20
    bad = [(90, None), (91, []), (92, [1.0, None, 2.0, 3.0, 4.0]), (93, [float("nan")] * 5), (94, [float("inf")] * 5), (95, [1.0, 2.0])]
    found = whiten(spark.createDataFrame([(*r, 1) for r in rows + bad], VECTORS + ", component int"), components=3).collect()
    x = np.floor(256 * vectors).astype(int)
    sums, n = x.sum(0), len(x)
    variance, axes = np.linalg.eigh(np.cov((x - x[0]).T, bias=True))
    assert len(found) == 3 * len(rows)
    for r in found:
        axis = -r.component
        off = [n * int(a) - int(s) for a, s in zip(x[r.vec_id], sums, strict=True)]
        assert (r.n, r.deviation) == (n, sum(o * o for o in off))
        assert abs(r.whitened) == pytest.approx(abs(np.array(off) / n @ axes[:, axis]) / variance[axis] ** 0.5, abs=1e-6)
        assert r.explained == pytest.approx(variance[axis] / variance.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_too_few_vectors(spark):
    """Without variance there are no components, and so no rows."""
    assert whiten(spark.createDataFrame([], VECTORS)).collect() == []
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, VECTORS)).collect() == []
    line = whiten(spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], VECTORS)).collect()
    assert [(r.component, abs(round(r.whitened, 9))) for r in line] == [(1, 1.0)] * 2


def test_entries_beyond_long(spark):
    found = whiten(spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 1.0]), (3, [0.0, 2.0])], VECTORS), components=1).collect()
    assert len(found) == 3 and all(r.deviation is None for r in found)


def test_a_new_python_process_unpacks_vectors():
    """A task's process may have loaded nothing else that brings in Arrow's functions."""
    code = "import pyarrow as pa; from relgraph.llm.whitening import _unpack; print([x.tolist() for x in _unpack(pa.array([bytes([1, 2])]), 2)])"
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert done.stdout.strip() == "[[[1, 2]]]", done.stderr
