"""Whitening of embeddings over the exact characteristic polynomial of their scatter.

Vectors are rounded to whole steps, so counts, sums and products are integers and their scatter matrix is
exact, in whatever order tasks add up. Its characteristic polynomial is found modulo many primes, by
reduction to Hessenberg form, and put together by the Chinese remainder theorem. All roots are real, so
signs of shifted coefficients count the roots above any bound, repeated ones included; halving isolates
each root to far more digits than a double holds. Inverse iteration in whole numbers then finds the
vector that the shifted matrix takes to nothing.

Spark adds up the scatter over all vectors, and its tasks work on the primes and on the components. The
driver holds one matrix and one polynomial, whose size depends on the vectors' length alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: An entry c becomes floor(STEPS * c).
STEPS = 64
#: Vectors with an entry of so many steps are left out, like those that aren't finite.
LARGEST = 1 << 40
#: Roots are isolated to steps of 2**-ROOT_BITS; vectors are solved for with SOLVE_BITS behind the point.
ROOT_BITS, SOLVE_BITS = 128, 320
_ROWS = 4096
_HALF = 20


def _whole(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(flat * STEPS).astype(np.int64).reshape(len(vectors), -1)


def exact_products(x: np.ndarray) -> np.ndarray:
    """x.T @ x of up to 4096 integer rows as Python integers; doubles hold each partial product exactly."""
    if np.abs(x).max(initial=0) < 1 << _HALF:
        part = x.astype(float)
        return (part.T @ part).astype(np.int64).astype(object)
    high, low = (x >> _HALF).astype(float), (x & ((1 << _HALF) - 1)).astype(float)
    hh, hl, ll = ((a.T @ b).astype(np.int64).astype(object) for a, b in ((high, high), (high, low), (low, low)))
    return (hh << 2 * _HALF) + ((hl + hl.T) << _HALF) + ll


def _partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products per vector length; a leading 1 in each vector gives counts and sums too."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for size in np.unique(sizes).tolist():
            vectors = batch["vector"].filter(pa.array(sizes == size))
            for at in range(0, len(vectors), _ROWS):
                x = _whole(vectors.slice(at, _ROWS))
                total[size] = total.get(size, 0) + exact_products(np.column_stack([np.ones(len(x), np.int64), x]))
    for size, products in total.items():
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), size)), pa.array(i), pa.array(j),
             pa.array([Decimal(v) for v in products[i, j]], pa.decimal128(38, 0))], ["size", "i", "j", "product"])


def _is_prime(n: int) -> bool:
    """Miller's test; these bases decide for every n below 3 * 10**9."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x != 1 and all(pow(x, 1 << k, n) != n - 1 for k in range(twos)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """Primes below 2**31, from the largest down, whose product exceeds ``bound``."""
    found, product, n = [], 1, (1 << 31) + 1
    while product <= bound:
        n -= 2
        if _is_prime(n):
            found.append(n)
            product *= n
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo the prime p, the constant first."""
    h, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(d - 2):
        pivot = k + 1 + int((h[k + 1:, k] != 0).argmax())
        if not h[pivot, k]:
            continue
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    leading = np.zeros((d + 1, d + 1), np.int64)  # of each leading square of h
    leading[0, 0] = 1
    for k in range(d):
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        leading[k + 1] = (np.roll(leading[k], 1) - (weights[:, None] * leading[:k + 1] % p).sum(axis=0)) % p
    return leading[d]


def combined(residues: np.ndarray, primes: list[int]) -> list[int]:
    """The integers, of either sign, with these residues (primes by numbers)."""
    product = math.prod(primes)
    weights = np.array([product // p * pow(product // p, -1, p) for p in primes], object)
    return [v - product if 2 * v > product else v for v in (weights @ residues.astype(object) % product).tolist()]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), the constant first, of a matrix without negative roots."""
    d = len(matrix)
    primes = primes_beyond(2 * (2 + int(matrix.trace()) // d)**d)  # twice the product of all 1 + root at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch["p"].to_pylist():
                yield pa.RecordBatch.from_pydict({"p": [p], "c": [polynomial_modulo(matrix, p).tolist()]})
    found = dict(spark.createDataFrame([(p,) for p in primes], "p long").mapInArrow(run, "p long, c array<long>").collect())
    return combined(np.array([found[p] for p in primes]), primes)


def roots_above(polynomial: list[int], bound: int) -> int:
    """How many roots exceed ``bound``, each as often as it repeats; all must be real. Takes the constant last."""
    signs, rest = [], polynomial
    while rest:  # coefficients of the polynomial shifted by the bound
        rest = list(accumulate(rest, lambda total, c: total * bound + c))
        if last := rest.pop():
            signs.append(last > 0)
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve for columns in fixed-point numbers, by elimination with row exchanges."""
    a, d = np.concatenate([matrix, right], axis=1), len(matrix)
    for k in range(d):
        pivot = max(range(k, d), key=lambda i: abs(a[i, k]))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1:, k] << SOLVE_BITS) // a[k, k]
        a[k + 1:, k:] -= (factor[:, None] * a[k, k:]) >> SOLVE_BITS
    x = np.zeros_like(right)
    for k in range(d - 1, -1, -1):
        x[k] = ((a[k, d:] << SOLVE_BITS) - a[k, k + 1:d] @ x[k + 1:]) // a[k, k]
    return x


def _orthonormal(columns: np.ndarray) -> np.ndarray:
    """Unit vectors in fixed-point numbers, each without its share of those before it."""
    done = []
    for v in columns.T:
        for _ in range(2):
            for u in done:
                v = v - ((v @ u >> SOLVE_BITS) * u >> SOLVE_BITS)
            v = (v << SOLVE_BITS) // max(math.isqrt(int(v @ v)), 1)
        done.append(v)
    return np.stack(done, axis=1)


def component(matrix: np.ndarray, polynomial: list[int], k: int) -> tuple[float, np.ndarray]:
    """The k-th largest root, from 0, and its unit vector; the vectors of a repeated root are at right angles."""
    d = len(matrix)
    scaled = [c << ROOT_BITS * (d - i) for i, c in enumerate(polynomial)][::-1]
    low, high = -1, int(matrix.trace()) << ROOT_BITS
    above_low, above_high = d, 0
    while high - low > 1:  # more than k roots exceed low, at most k exceed high
        middle = (low + high) // 2
        if above_low - above_high > 1:
            above = roots_above(scaled, middle)
        else:  # the sign turns at the one root left in between
            value = reduce(lambda total, c: total * middle + c, scaled)
            above = above_high if not value or (value > 0) == (above_high % 2 == 0) else above_low
        if above > k:
            low, above_low = middle, above
        else:
            high, above_high = middle, above
    shifted = matrix << ROOT_BITS
    shifted[np.diag_indices(d)] -= high
    columns = k - above_high + 1
    start = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 30, (d, d))[:, :columns].astype(object)
    vectors = _orthonormal(start)
    for _ in range(2):
        vectors = _orthonormal(_solve(shifted, vectors))
    v = np.array([x / (1 << SOLVE_BITS) for x in vectors[:, -1].tolist()])
    return high / (1 << ROOT_BITS), v * np.sign(v[np.abs(v).argmax()])


@dataclass
class Whitening:
    """Fitted to ``n`` vectors of one length with these ``sums``, in steps.

    ``roots`` belong to the scatter of n * vector, the ``components`` are the columns of a matrix, and
    ``explained`` is each component's share of all variance.
    """

    n: int
    sums: np.ndarray
    roots: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> tuple[list[int | None], np.ndarray]:
        """The exact sum of (n * x - sums)**2, null if a long can't hold it, and the whitened vectors."""
        reach = self.n * int(np.abs(x).max(initial=0)) + int(np.abs(self.sums).max(initial=0))
        exact = np.int64 if reach**2 * max(x.shape[1], 1) < 1 << 63 else object
        centred = x.astype(exact) * self.n - self.sums.astype(exact)
        deviation = [v if v < 1 << 63 else None for v in (centred**2).sum(axis=1).tolist()]
        return deviation, centred.astype(float) @ (self.components / np.sqrt(self.roots))


def _usable(vectors: DataFrame) -> DataFrame:
    v = F.col("embedding").cast("array<double>")
    fits = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST // STEPS))
    return vectors.filter(F.col("embedding").isNotNull() & fits & (F.size("embedding") > 0)) \
        .select("vec_id", F.size("embedding").cast("long").alias("size"), v.alias("vector"))


def _fit(spark: SparkSession, products: np.ndarray, most: int) -> Whitening:
    n, sums = int(products[0, 0]), products[0, 1:]
    scatter = n * products[1:, 1:] - np.outer(sums, sums)
    common = math.gcd(*scatter.ravel().tolist()) or 1
    matrix = scatter // common
    polynomial = characteristic_polynomial(spark, matrix)
    kept = min(most, len(matrix) - next(i for i, c in enumerate(polynomial) if c))  # roots that aren't 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch["id"].to_pylist():
                root, vector = component(matrix, polynomial, k)
                yield pa.RecordBatch.from_pydict({"k": [k], "root": [root], "vector": [vector.tolist()]})
    found = sorted(spark.range(0, kept, 1, max(kept, 1)).mapInArrow(run, "k long, root double, vector array<double>").collect())
    roots = np.array([f.root for f in found])
    return Whitening(n, sums, roots * common, np.array([f.vector for f in found]).reshape(kept, len(matrix)).T,
                     roots / max(int(matrix.trace()), 1))


def _add_errors(rows: DataFrame, models: dict[int, Whitening]) -> None:
    """Measure how far the covariance of all whitened vectors is from the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                _, white = models[size].apply(_whole(batch["vector"].filter(pa.array(sizes == size))))
                white = np.column_stack([np.ones(len(white)), white])
                total[size] = total.get(size, 0) + white.T @ white
        for size, sums in total.items():
            yield pa.RecordBatch.from_pydict({"size": np.full(sums.size, size), "at": np.arange(sums.size), "sum": sums.ravel()})
    sums = rows.select("size", "vector").mapInArrow(run, "size long, at long, sum double").groupBy("size", "at").agg(F.sum("sum"))
    found = {(size, at): total for size, at, total in sums.collect()}
    for size, model in models.items():
        width = len(model.roots) + 1
        mean = np.array([found[size, at] for at in range(width * width)]).reshape(width, width) / model.n
        covariance = mean[1:, 1:] - np.outer(mean[0, 1:], mean[0, 1:])
        model.identity_error = float(np.abs(covariance - np.eye(width - 1)).max(initial=0))


def whiten(vectors: DataFrame, most: int = 32) -> DataFrame:
    """Turn ``vectors`` (vec_id, embedding) into their first ``most`` components, uncorrelated and of variance 1.

    Returns a row per usable vector: vec_id, n (vectors fitted to), deviation (exact sum of (n * x - sum of all
    x)**2 over its entries x in steps; null if a long can't hold it), whitened and explained (per component, by
    falling variance), and identity_error (the largest error in the covariance of all whitened vectors).

    Vectors are left out if they are null or empty, or if an entry is null, not finite or beyond 2**34. Repeated
    rows count and stay. Each vector length is fitted by itself. Components without variance don't exist, so
    equal vectors have none. Other columns are left out.
    """
    spark, rows = vectors.sparkSession, _usable(vectors)
    summed = rows.select("size", "vector").mapInArrow(_partial_products, "size long, i long, j long, product decimal(38,0)")
    products: dict[int, np.ndarray] = {}
    for size, i, j, total in summed.groupBy("size", "i", "j").agg(F.sum("product")).toLocalIterator():
        matrix = products.setdefault(size, np.zeros((size + 1, size + 1), object))
        matrix[i, j] = matrix[j, i] = int(total)
    models = {size: _fit(spark, p, most) for size, p in products.items()}
    _add_errors(rows, models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part, model = batch.filter(pa.array(sizes == size)), models[size]
                deviation, white = model.apply(_whole(part["vector"]))
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], pa.array([model.n] * len(white)), pa.array(deviation, pa.int64()),
                     pa.array(list(white), pa.list_(pa.float64())),
                     pa.array([model.explained] * len(white), pa.list_(pa.float64())),
                     pa.array([model.identity_error] * len(white))],
                    ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {id_type}, n long, deviation long, whitened array<double>, "
                                "explained array<double>, identity_error double")
