"""Eigenvectors and whitening against numpy, on small made-up vectors."""

import numpy as np
import pytest

from tillroll.llm import whitening
from tillroll.llm.eigen import leading_eigen


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (2, 2), (5, 3), (40, 40), (90, 7)])
def test_eigenvectors_match_numpy(size, rank):
    draw = np.random.default_rng(size)
    rows = draw.standard_normal((3 * size, rank)) @ draw.standard_normal((rank, size))
    matrix = rows.T @ rows
    values, vectors = leading_eigen(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1][: min(rank, 32)]
    assert np.allclose(values, expected, rtol=1e-12, atol=1e-12 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * expected[0])


@pytest.mark.parametrize("diagonal", [[1.0] * 6, [3.0, 3, 1, 1, 0], [1e-20, 1, 1 + 1e-12, 2]])
def test_equal_eigenvalues_keep_right_angles(diagonal):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(diagonal),) * 2))[0]
    values, vectors = leading_eigen(turn @ np.diag(diagonal) @ turn.T, 32)
    assert len(values) == sum(value > 1e-10 for value in diagonal)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def table(spark, vectors):
    rows = [(k, None if v is None else [None if c is None else float(c) for c in v], "n") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string")


def test_whitened_vectors_match_numpy(spark):
    draw = np.random.default_rng(7)
    good = draw.standard_normal((200, 6)).astype(np.float32) * [1, 2, 3, 4, 5, 6]
    odd = [None, [], [1, None, 1, 1, 1, 1], [float("nan")] * 6, [float("inf")] * 6, [1, 2]]
    vectors = table(spark, [*odd, *good, good[0]]).repartition(3)
    model = whitening.fit_whitening(vectors, most=4)
    x = np.floor(64 * np.array([*good, good[0]], np.float32).astype(float)).astype(np.int64) + 1_000_000
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ components[:, :1:-1] / np.sqrt(values[:1:-1])
    got = whitening.whiten(vectors, model).orderBy("id").collect()
    assert [r["id"] for r in got] == [*range(6, 207)]
    assert np.allclose(np.abs([r["whitened"] for r in got]), np.abs(want), atol=1e-9)
    assert [r["deviation"] for r in got] == ((201 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(model.explained, values[:1:-1] / values.sum())
    assert whitening.identity_error(vectors, model) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2]] * 5])
def test_vectors_that_do_not_vary(spark, vectors):
    frame = table(spark, vectors)
    model = whitening.fit_whitening(frame)
    assert (len(model.values), whitening.identity_error(frame, model)) == (0, 0)
    assert all(row["whitened"] == [] for row in whitening.whiten(frame, model).collect())


def test_large_entries_fit(spark):
    frame = table(spark, [[3e38, 1], [-3e38, 2], [0, 3]])
    rows = whitening.whiten(frame, whitening.fit_whitening(frame)).collect()
    assert len(rows) == 3 and all(np.isfinite(row["whitened"]).all() for row in rows)
