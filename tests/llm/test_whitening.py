import numpy as np

from placeworks.llm import whitening


def _polynomial(roots):
    """Coefficients of the product of all (x - root), the constant first."""
    found = [1]
    for root in roots:
        found = [a - root * b for a, b in zip([0, *found], [*found, 0])]
    return found


def test_products_are_exact():
    rng = np.random.Generator(np.random.PCG64(3))
    for most in (1 << 10, 1 << 39):
        x = rng.integers(-most, most, (4096, 3))
        want = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(3)] for i in range(3)]
        assert whitening.exact_products(x).tolist() == want


def test_polynomials_are_exact(spark):
    rng = np.random.Generator(np.random.PCG64(5))
    a = rng.integers(-9, 9, (7, 5)).astype(object)
    for matrix in (a.T @ a, np.diag([4, 4, 0, 9, 4]).astype(object), a @ a.T, np.zeros((3, 3), object), np.full((1, 1), 10**30, object)):
        found = whitening.characteristic_polynomial(spark, matrix)
        traces, power, want = [], np.eye(len(matrix), dtype=object), [1]
        for k in range(1, len(matrix) + 1):  # Newton's identities
            power = power @ matrix
            traces.append(power.trace())
            want.append(-sum(w * t for w, t in zip(want[::-1], traces)) // k)
        assert found == want[::-1]


def test_roots_are_counted_and_found():
    roots = [9, 9, 9, 5, 2, 0]
    polynomial = _polynomial(roots)
    assert [whitening.roots_above(polynomial[::-1], b) for b in (-1, 0, 1, 2, 5, 8, 9)] == [6, 5, 5, 4, 3, 3, 0]
    turn = np.array([[3, 4], [-4, 3]], object)  # a turn times 5
    matrix = np.diag([2, 9, 9, 9]).astype(object) * 25
    matrix[:2, :2] = turn @ matrix[:2, :2] @ turn.T // 25
    found = [whitening.component(matrix, _polynomial([225, 225, 225, 50]), k) for k in range(4)]
    assert [f[0] for f in found] == [225, 225, 225, 50]
    vectors = np.array([f[1] for f in found])
    assert np.allclose(vectors @ vectors.T, np.eye(4), atol=1e-15)
    assert np.allclose(vectors @ matrix.astype(float), np.diag([225, 225, 225, 50]) @ vectors, atol=1e-11)


def _rows(spark, vectors):
    rows = [(i, v, 1.0) for i, v in vectors]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened double").repartition(4)


def test_whitened_vectors_match_a_dense_solver(spark):
    rng = np.random.Generator(np.random.PCG64(9))
    x = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5
    good = [(i, v) for i, v in enumerate(x.tolist())] + [(0, x[0].tolist()), (None, x[1].tolist())]
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6),
           (905, [1e300] * 6)]
    pairs = [(1000, [1.0, 1.0]), (1001, [3.0, 1.0])]
    got = whitening.whiten(_rows(spark, good + odd + pairs), most=4).collect()
    assert sorted(r.vec_id for r in got if r.vec_id is not None) == sorted(i for i, _ in good + pairs if i is not None)
    steps = np.floor(np.array([v for _, v in good]) * 64)
    centred = steps - steps.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(steps))
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    ids = [i for i, _ in good]
    rows = [r for r in got if r.n == len(good)]
    white = np.array([r.whitened for r in rows])
    want = np.array([want[ids.index(r.vec_id)] for r in rows])
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(rows[0].explained, values[::-1][:4] / values.sum())
    assert rows[0].identity_error < 1e-12
    exact = ((len(steps) * steps - steps.sum(axis=0))**2).sum(axis=1)
    assert all(r.deviation == exact[ids.index(r.vec_id)] for r in rows)
    assert sorted((r.vec_id, r.n, abs(r.whitened[0]), len(r.whitened)) for r in got if r.n == 2) == [(1000, 2, 1, 1), (1001, 2, 1, 1)]


def test_vectors_without_spread_have_no_components(spark):
    same = whitening.whiten(_rows(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(2, 0, [], [])] * 2
    assert whitening.whiten(_rows(spark, [(1, None)])).collect() == []
