"""Whitened embeddings against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerloom.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize("block_rows", [7, 1024])
def test_components_equal_numpy(spark, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 10)) * np.arange(1, 11) + 3).astype(np.float32)
    vectors[7] = vectors[8]
    odd = [None, [], [1.0] * 9 + [None], [float("nan")] * 10, [float("inf")] * 10, [1.0, 2.0]]
    rows = [(i if i != 5 else None, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(1000 + i, v, "clash") for i, v in enumerate(odd)]
    found = whitening.whitened(spark.createDataFrame(rows, SCHEMA).repartition(5)).toPandas()
    x = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 8 * n and found.vec_id.isna().sum() == 8 and found.identity_error.max() < 1e-9
    for component in range(8):
        own = found[(found.component == component + 1) & found.vec_id.notna()].set_index("vec_id").sort_index()
        wanted = np.delete(expected[:, component], 5)
        assert min(np.abs(own.whitened - wanted).max(), np.abs(own.whitened + wanted).max()) < 1e-8
        assert np.allclose(own.explained, values[::-1][component] / values.sum())
        assert own.deviation.tolist() == np.delete(((n * x - sums) ** 2).sum(1), 5).tolist()


def test_vectors_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, None)], [(1, [1.0, 2.0], None)], [(i, [1.0, 2.0], None) for i in range(5)]):
        assert whitening.whitened(spark.createDataFrame(rows, SCHEMA)).count() == 0
    on_a_line = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i], None) for i in range(6)], SCHEMA)
    assert {r.component for r in whitening.whitened(on_a_line).collect()} == {1}
