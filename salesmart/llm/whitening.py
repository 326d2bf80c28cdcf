"""Whiten embeddings along their leading principal components, by Jacobi-Davidson.

The covariance matrix is never formed. Its products with a few vectors at a time are one
distributed pass over centred embeddings. A small search space is kept; Rayleigh-Ritz in
it gives the current components. For those whose residual is not yet down to double
precision, a correction equation, projected away from the current components, is solved
by a few steps of MINRES and widens the space. Components that are exact stay in the
space but get no further corrections.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.vector_search import quantise
from salesmart.session import scratch_dir

COMPONENTS = 4
ROWS = 4096              # embeddings stored together as one matrix
ROUGH = 1e-2             # relative residual above which a correction is not worth a good solution
INNER_STEPS = 6          # MINRES steps of a correction; one while residuals are rough
OUTER_STEPS = 200
NEAR = 1e-11             # the most that rounding may leave of a residual that no longer falls

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, one system per column, in lockstep.

    ``product`` is symmetric in every column. Columns whose Krylov space is used up keep
    their solution.
    """
    solution = np.zeros_like(right)
    beta = np.linalg.norm(right, axis=0)
    alive = beta > 0
    before, current = np.zeros_like(right), right / np.where(alive, beta, 1)
    rest, tiny = beta, 1e-15 * np.where(alive, beta, 1)
    direction, older = np.zeros_like(right), np.zeros_like(right)
    beta = np.zeros_like(beta)
    cos, sin, last_cos, last_sin = (np.full_like(beta, v) for v in (1.0, 0.0, 1.0, 0.0))
    for _ in range(steps):
        image = product(current) - beta * before
        alpha = (current * image).sum(axis=0)
        image -= alpha * current
        following = np.linalg.norm(image, axis=0)
        # The new column of the tridiagonal matrix after the last two rotations.
        upper, middle = last_sin * beta, last_cos * beta
        middle, diagonal = cos * middle + sin * alpha, cos * alpha - sin * middle
        length = np.hypot(diagonal, following)
        alive = alive & (length > tiny)
        length = np.where(alive, length, 1)
        last_cos, last_sin = cos, sin
        cos, sin = diagonal / length, following / length
        direction, older = (current - middle * direction - upper * older) / length, direction
        solution += np.where(alive, cos * rest, 0) * direction
        rest = -sin * rest
        before, current = current, image / np.where(following > 0, following, 1)
        beta = following
        if not alive.any():
            break
    return solution


def _orthonormal(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``vectors`` made orthonormal to ``basis`` and each other, without those that add no direction."""
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
        lengths = np.linalg.norm(vectors, axis=0)
        vectors = vectors[:, lengths > 1e-12] / lengths[lengths > 1e-12]
        left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, sizes > 1e-10]
    return vectors


def leading_components(product: Product, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix.

    ``product`` multiplies the matrix, of ``width`` rows and no negative eigenvalue, with the
    columns of a block. Residuals end below ``width`` roundings of the largest eigenvalue.
    Signs are such that each vector's largest entry is positive.
    """
    count = min(count, width)
    kept = min(width, 3 * count)
    nothing = np.zeros((width, 0))
    basis = _orthonormal(np.random.default_rng(0).standard_normal((width, kept)), nothing)
    image = product(basis)
    precision, best, stuck = width * np.finfo(float).eps, np.inf, 0
    for _ in range(OUTER_STEPS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1][:kept], turn[:, ::-1][:, :kept]
        ritz, ritz_image = basis @ turn, image @ turn
        residual = ritz_image - values * ritz
        sizes = np.linalg.norm(residual, axis=0) / max(values[0], np.finfo(float).tiny)
        worst = sizes[:count].max(initial=0)
        stuck = stuck + 1 if worst > best / 2 else 0
        best = min(best, worst)
        if worst <= precision or basis.shape[1] == width or (worst <= NEAR and stuck > 3):
            vectors = ritz[:, :count]
            return values[:count], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
        unfinished = sizes > precision
        shift = values[unfinished]
        if basis.shape[1] > 3 * kept:
            # A fresh product keeps rounding errors from adding up.
            basis = _orthonormal(ritz, nothing)
            image = product(basis)

        def projected(block):
            block = block - ritz @ (ritz.T @ block)
            block = product(block) - shift * block
            return block - ritz @ (ritz.T @ block)

        correction = minres(projected, -residual[:, unfinished], 1 if worst > ROUGH else INNER_STEPS)
        added = _orthonormal(correction, basis)
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])
    raise RuntimeError(f"components did not converge; relative residual {worst}")


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Whole-number vectors as rows, filled up with zeros to ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _exact_product(matrix: np.ndarray, vector) -> np.ndarray:
    """``matrix @ vector`` in whole numbers of any size."""
    largest = max(int(matrix.max(initial=0)), -int(matrix.min(initial=0))) * max(map(abs, vector), default=0)
    kind = np.int64 if largest * len(vector) < 1 << 62 else object
    return matrix.astype(kind) @ np.array(vector, kind)


def _squares(matrix: np.ndarray) -> np.ndarray:
    """The exact squared length of every row."""
    largest = max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    matrix = matrix if largest ** 2 * matrix.shape[1] < 1 << 62 else matrix.astype(object)
    return (matrix * matrix).sum(axis=1)


def _decimals(values) -> pa.Array:
    return pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))


def _pack(width: int):
    """Embeddings to matrices of ROWS rows in the narrowest integers, with their sums."""
    kinds = [np.int16, np.int32, np.int64]

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                matrix = _matrix(batch["vector"].slice(start, ROWS), width)
                kind = next(k for k in kinds if np.iinfo(k).min <= matrix.min() and matrix.max() <= np.iinfo(k).max)
                sums = _decimals([*_exact_product(matrix.T, [1] * len(matrix)), sum(map(int, _squares(matrix)))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(matrix)], pa.int64()), pa.array([matrix.astype(kind).tobytes()], pa.binary()),
                     pa.ListArray.from_arrays(pa.array([0, len(sums)], pa.int32()), sums)], ["n", "data", "sums"])
    return run


@dataclass(frozen=True)
class Whitening:
    """What turns embeddings of ``width`` whole numbers into whitened components."""

    width: int
    n: int                    # distinct embeddings it was fitted on
    sums: list[int]           # of each dimension over them
    variances: np.ndarray     # eigenvalues, falling
    components: np.ndarray    # unit eigenvectors, one per column
    explained: np.ndarray     # shares of the whole variance
    identity_error: float     # largest entry of the whitened covariance minus the identity

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.n for s in self.sums])
        return (matrix - mean) @ self.components / np.sqrt(self.variances)


class _Stored:
    """The fitted embeddings as stored matrices; every sum over them is one distributed pass."""

    def __init__(self, blocks: DataFrame, width: int):
        self.blocks, self.width = blocks, width

    def total(self, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of ``work`` over all matrices, added up per task and then per entry."""
        width = self.width

        def run(batches):
            total = None
            for batch in batches:
                for n, data in zip(batch["n"].to_pylist(), batch["data"]):
                    raw = data.as_buffer()
                    matrix = np.frombuffer(raw, f"i{raw.size // (n * width)}").reshape(n, width)
                    part = work(matrix).ravel()
                    total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)],
                                                 ["place", "value"])

        rows = (self.blocks.select("n", "data").mapInArrow(run, "place int, value double")
                .groupBy("place").agg(F.sum("value")).collect())
        return np.array([value for _, value in sorted(rows)])


def fit_whitening(vectors: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Fit the ``count`` leading components of the distinct rows of ``vector`` (whole numbers).

    Shorter vectors are filled up with zeros. There are fewer components where the vectors
    have fewer dimensions or less variance; None where they have no variance at all.
    """
    spark = vectors.sparkSession
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if not width:
        return None
    folder = scratch_dir(spark, "whitening")
    (vectors.select("vector").distinct()
     .mapInArrow(_pack(width), "n long, data binary, sums array<decimal(38,0)>").write.parquet(folder))
    blocks = spark.read.parquet(folder).persist(StorageLevel.MEMORY_AND_DISK)
    sums = dict(blocks.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").cast("decimal(38,0)")).collect())
    n = blocks.agg(F.sum("n")).first()[0]
    *sums, squares = [int(sums[i]) for i in range(width + 1)]
    trace = (n * squares - sum(s * s for s in sums)) / n ** 2
    if not trace:
        blocks.unpersist()
        return None
    stored, mean = _Stored(blocks, width), np.array([s / n for s in sums])

    def covariance(block: np.ndarray) -> np.ndarray:
        def work(matrix):
            centred = matrix - mean
            return centred.T @ (centred @ block)
        return stored.total(work).reshape(block.shape) / n

    values, components = leading_components(covariance, width, count)
    some = values > values[0] * width * np.finfo(float).eps
    model = Whitening(width, n, sums, values[some], components[:, some], values[some] / trace, 0.0)

    def work(matrix):
        whitened = model.apply(matrix)
        return whitened.T @ whitened
    found = stored.total(work).reshape(2 * (int(some.sum()),)) / n
    blocks.unpersist()
    return replace(model, identity_error=float(np.abs(found - np.eye(len(found))).max()))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` (one value per component) and ``deviation`` of every row.

    ``deviation`` is the exact squared distance from the mean, times the square of the
    number of fitted vectors.
    """
    def run(batches):
        for batch in batches:
            matrix = _matrix(batch["vector"], model.width)
            whitened = model.apply(matrix)
            cross = _exact_product(matrix, model.sums)
            own = sum(s * s for s in model.sums)
            deviation = [model.n ** 2 * int(a) - 2 * model.n * int(b) + own for a, b in zip(_squares(matrix), cross)]
            places = np.arange(len(matrix) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.ListArray.from_arrays(pa.array(places), pa.array(whitened.ravel())),
                 _decimals(deviation)], ["vec_id", "whitened", "deviation"])
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(
        run, f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)")


def whitened_components(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """One row per embedding and component, numbered from 1 by falling variance.

    ``embeddings`` has ``vec_id`` and ``embedding``; components count as floor(256 * x).
    Rows with a null vector, or with a null or not finite component, are left out.
    Repeated vectors are fitted once and all come back. Returns ``vec_id``, ``component``,
    ``n``, ``deviation`` (null beyond the range of a long), ``whitened``, ``explained`` and
    ``identity_error``; no rows if the vectors do not vary.
    """
    vectors = embeddings.select("vec_id", quantise(F.col("embedding")).alias("vector")).where("vector is not null")
    model = fit_whitening(vectors, count)
    if model is None:
        model = Whitening(0, 1, [], np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        vectors = vectors.limit(0)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return (whiten(vectors, model)
            .select("vec_id", F.posexplode("whitened").alias("place", "whitened"), "deviation")
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(explained, F.col("place")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four leading whitened components of the ``embeddings`` table."""
    return whitened_components(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
