"""Whitening against a full eigendecomposition of the covariance."""

import numpy as np
import pytest

from marketdeck.llm import whitening


@pytest.mark.parametrize("width, count, spectrum", [
    (64, 32, np.linspace(5, 1, 64)), (300, 12, np.exp(-np.arange(300) / 9)), (64, 32, np.repeat([3.0, 1.0], [40, 24])),
    (64, 32, np.repeat([1.0, 0.0], [4, 60])), (5, 32, np.arange(5, 0, -1.0)), (1, 1, np.ones(1)), (6, 6, np.zeros(6))])
def test_eigenvectors_settle_at_rounding_error(width, count, spectrum):
    rng = np.random.default_rng(width)
    turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
    matrix = turn * spectrum @ turn.T
    # Products differ from run to run, as sums over partitions do.
    multiply = lambda block: matrix @ block * (1 + 1e-15 * rng.normal(size=block.shape))
    values, vectors = whitening.leading_eigenvectors(multiply, width, count)
    assert np.abs(values - spectrum[:count]).max() < 1e-13 * max(1, spectrum[0])
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * max(1, spectrum[0])
    assert np.abs(vectors.T @ vectors - np.eye(vectors.shape[1])).max() < 1e-13


def test_whitened_embeddings_match_plain_version(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5] @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 100
    good = [(i % 290, row.tolist()) for i, row in enumerate(rows)] + [(None, rows[0].tolist()), (7, rows[7].tolist())]
    bad = [(1, None), (2, [None] * 6), (3, [float("nan")] + [1.0] * 5), (4, [float("-inf")] * 6), (5, [1.0]), (6, [])]
    table = spark.createDataFrame([(*row, 3) for row in good + bad], "vec_id long, embedding array<double>, n int").repartition(5)
    got = whitening.whiten_embeddings(table, 4).toPandas()
    x = np.floor(64 * np.array([v for _, v in good])).astype(int) + 1000000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = centred @ vectors / np.sqrt(values)
    deviation = np.square(n * x - x.sum(axis=0)).sum(axis=1)
    assert len(got) == 4 * n and set(got["n"]) == {n} and (got["identity_error"] < 1e-10).all()
    trace = np.square(centred).sum() / n
    for k in range(4):
        part = got[got["component"] == k + 1]
        assert np.allclose(part["explained"], values[k] / trace, rtol=1e-10)
        assert sorted(part["deviation"]) == sorted(deviation)
        mine = part.sort_values(["deviation", "vec_id"])["whitened"].to_numpy()
        ids = np.array([np.nan if i is None else i for i, _ in good], dtype=float)
        theirs = want[np.lexsort([ids, deviation]), k]
        assert min(np.abs(mine - theirs).max(), np.abs(mine + theirs).max()) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3, [(1, None)]])
def test_vectors_that_do_not_vary_have_no_components(spark, rows):
    assert whitening.whiten_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0
