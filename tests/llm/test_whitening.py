"""Whitening against a direct eigendecomposition, on easy, ill-conditioned and degenerate vectors."""

import numpy as np
import pytest

from tidemark.llm.whitening import fit_whitening, on_grid, orthogonal_factor, solve_triangular, whitened_embeddings


def stored(spark, tmp_path, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    return whitened_embeddings(spark, str(tmp_path)).collect()


def test_report_equals_direct_computation(spark, tmp_path):
    rng = np.random.default_rng(1)
    # Made-up vectors; incomplete ones must neither show up nor move the fit, repeated ones count twice.
    raw = (rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10))).astype(np.float32)
    rows = [(k, v.tolist(), k % 3) for k, v in enumerate(raw)] + [(0, raw[0].tolist(), None)]
    rows += [(900, None, 1), (901, [1.0] * 9 + [None], 1), (902, [1.0] * 9 + [float("nan")], 1), (903, [float("inf")] + [1.0] * 9, 1)]
    got = stored(spark, tmp_path, rows)
    x = np.floor(1024 * np.vstack([raw, raw[:1]]).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 8 * n and {r.vec_id for r in got} == set(range(300))
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-10
    for k in range(8):
        own = sorted((r for r in got if r.component == k + 1), key=lambda r: r.vec_id)
        own = own[1:]  # id 0 is there twice
        want = centred[:300] @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        have = np.array([r.whitened for r in own])
        assert np.allclose(have, want * np.sign(have[0] * want[0]), atol=1e-8)
        assert own[0].explained == pytest.approx(values[-1 - k] / values.sum(), rel=1e-10)
        assert [r.deviation for r in own] == ((n * x[:300] - sums) ** 2).sum(1).tolist()


def test_small_components_survive_a_condition_beyond_a_plain_covariance():
    rng = np.random.default_rng(2)
    q, _ = np.linalg.qr(rng.normal(size=(500, 6)))
    v, _ = np.linalg.qr(rng.normal(size=(6, 6)))
    sizes = 10.0 ** -np.arange(0, 12, 2)
    a = q * sizes @ v.T

    def gram_of(factors):
        rows = a
        for r in factors:
            rows = solve_triangular(rows, r)
        return rows.T @ rows

    found = np.linalg.svd(orthogonal_factor(gram_of, *a.shape), compute_uv=False)
    assert np.allclose(found, sizes, rtol=1e-4, atol=0)
    plain = np.sqrt(np.abs(np.linalg.eigvalsh(a.T @ a)[::-1]))
    assert not np.allclose(plain, sizes, rtol=1e-2, atol=0)


def test_dependent_and_constant_dimensions_have_no_variance(spark, tmp_path):
    rng = np.random.default_rng(3)
    one = rng.normal(size=(50, 2)).astype(np.float32)
    rows = [(k, [*v.tolist(), float(v[0]), 1.0], 0) for k, v in enumerate(one)]
    got = stored(spark, tmp_path, rows)
    assert len(got) == 4 * 50
    for r in got:
        assert (r.whitened is None) == (r.component > 2) and r.identity_error < 1e-8
    assert sum(r.explained for r in got if r.vec_id == 0) == pytest.approx(1)


def test_few_or_no_vectors(spark, tmp_path):
    got = stored(spark, tmp_path / "one", [(1, [1.0, 2.0], 0)])
    assert [(r.component, r.n, r.deviation, r.whitened) for r in got] == [(1, 1, 0, None), (2, 1, 0, None)]
    assert stored(spark, tmp_path / "none", [(1, None, 0)]) == []
    short = stored(spark, tmp_path / "short", [(1, [1.0], 0), (2, [], 0), (3, [1.0, 2.0], 0), (4, [1.5, 2.5], 0)])
    assert {r.vec_id for r in short} == {3, 4} and {r.n for r in short} == {2}
    mixed = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "id long, v array<double>")
    with pytest.raises(ValueError, match="length"):
        fit_whitening(on_grid(mixed, "id", "v"))
