"""Whitening of embedding vectors: their leading principal components, each scaled to unit variance.

Vectors are rounded down to a grid, so that equal ones are found and sums are exact. The components come from a subspace
iteration that never forms the covariance matrix: Spark multiplies the covariance with a few directions in one pass over the
vectors, a Chebyshev polynomial of such products damps all that lies outside the wanted spectrum, and the iteration ends
when the residuals prove that the directions are eigenvectors.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read_table
from strata.session import shared_dir

_LONG = np.iinfo(np.int64)
#: Vectors in a stored block.
_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """What was learned from ``n`` distinct vectors on a grid of 1 / ``steps``.

    ``sums`` are the exact sums per dimension. Column k of ``components`` is the unit eigenvector of the covariance's k-th
    largest eigenvalue, ``variances[k]``; ``trace`` is the sum of all eigenvalues. ``identity_error`` is the largest entry,
    absolutely, of the whitened vectors' covariance minus the identity; None if no component has any variance.
    """

    steps: int
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float | None

    @property
    def means(self) -> np.ndarray:
        return np.array([total / self.n for total in self.sums]) if self.n else np.zeros(0)

    @property
    def scales(self) -> np.ndarray:
        """Square roots of the variances; NaN where a component has none beyond rounding."""
        floor = 1e-12 * max(self.variances, default=0.0)
        return np.sqrt(np.where(self.variances > floor, self.variances, np.nan))


def _usable(vector: str) -> Column:
    finite = lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite)


def _grid(vectors: pa.ListArray, dims: int, steps: int) -> np.ndarray:
    """Vectors as rows of whole multiples of 1 / ``steps``; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * steps)
    rows = np.zeros((len(vectors), dims), np.int64)
    fits = (values >= _LONG.min) & (values < -float(_LONG.min))
    whole = np.where(fits, values, 0).astype(np.int64)
    rows[np.arange(dims) < lengths[:, None]] = np.where(fits, whole, np.where(values < 0, _LONG.min, _LONG.max))
    return rows


def _distinct_blocks(vectors: DataFrame, vector: str, dims: int, steps: int) -> DataFrame:
    """Every distinct vector once, in stored blocks of many vectors, with the smallest integers that hold them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"packed": [row.tobytes() for row in _grid(batch.column(0), dims, steps)]})

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("packed").to_pylist()
            for start in range(0, len(packed), _BLOCK_ROWS):
                rows = np.frombuffer(b"".join(packed[start:start + _BLOCK_ROWS]), np.int64)
                width = next(w for w in (2, 4, 8) if w == 8 or abs(rows.astype(np.float64)).max() < 2.0 ** (8 * w - 1))
                yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "vectors": [rows.astype(f"i{width}").tobytes()]})

    path = f"{shared_dir(vectors.sparkSession)}/vectors-{uuid.uuid4().hex}"
    vectors.select(vector).mapInArrow(pack, "packed binary").distinct().mapInArrow(block, "width int, vectors binary").write.parquet(path)
    return vectors.sparkSession.read.schema("width int, vectors binary").parquet(path)


def _sum_over(blocks: DataFrame, work: Callable[[np.ndarray], np.ndarray], dims: int, exact: bool = False) -> np.ndarray:
    """Sum of the small array that ``work`` makes of each block's vectors, added up in tasks first."""
    number, numpy_type = (pa.decimal128(38, 0), object) if exact else (pa.float64(), np.float64)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for width, data in zip(batch.column("width").to_pylist(), batch.column("vectors"), strict=True):
                part = work(np.frombuffer(data.as_buffer(), f"i{width}").reshape(-1, dims)).astype(numpy_type)
                total = part if total is None else total + part
        if total is not None:
            values = [int(v) for v in total.ravel()] if exact else total.ravel()
            yield pa.RecordBatch.from_pydict({"cell": pa.array(range(total.size), pa.int32()), "value": pa.array(values).cast(number)})

    cells = blocks.mapInArrow(add, f"cell int, value {'decimal(38, 0)' if exact else 'double'}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sorted(cells.collect())], numpy_type)


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dims: int, count: int, degree: int = 8,
                       tolerance: float = 1e-13, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite matrix, and their unit eigenvectors as columns.

    The matrix is only known by ``product``, which multiplies it with a few columns. A pair is certified when its
    residual is at most ``tolerance`` of the largest eigenvalue, or so near to it that rounding stops all progress.
    """
    wide = min(dims, 4 * count + 8)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, wide)))[0]
    image, best = product(basis), np.inf
    for _ in range(rounds):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        top = values[0]
        residual = np.linalg.norm(image - basis * values, axis=0)[:count].max()
        if residual <= tolerance * top or wide == dims or best / 2 < residual <= 100 * tolerance * top:
            return np.maximum(values[:count], 0), basis[:, :count]
        best = min(best, residual)
        # The polynomial stays small between 0 and the least value of the subspace, and grows fast above it.
        half = max(values[-1], 1e-10 * top) / 2
        first = scale = half / (top - half)
        before, now = basis, (image - half * basis) * (scale / half)
        for _ in range(degree - 1):
            following = 1 / (2 / first - scale)
            before, now = now, (2 * following / half) * (product(now) - half * now) - scale * following * before
            scale = following
        basis = np.linalg.qr(now)[0]
        image = product(basis)
    raise ArithmeticError(f"the eigenvectors' residual is still {residual / top:.1e} of the largest eigenvalue")


def fit_whitening(vectors: DataFrame, vector: str = "embedding", count: int = 4, steps: int = 256) -> Whitening:
    """Learn up to ``count`` components from the distinct vectors of a column of number arrays.

    Vectors that are null or hold a null, NaN or infinite entry are left out. Entries are rounded down to multiples of
    1 / ``steps`` and held as 64-bit integers, the outermost standing for all beyond. Shorter vectors are read as if zeros
    followed. Repeated vectors count once. Without any vector the result has no component; equal eigenvalues leave it
    open which directions of their common space are returned.

    Only sums over the vectors reach the driver: one for each dimension and direction of the subspace.
    """
    usable = vectors.where(_usable(vector))
    dims = usable.agg(F.max(F.size(vector))).first()[0] or 0
    if dims == 0:
        return Whitening(steps, 0, (), np.zeros((0, 0)), np.zeros(0), 0.0, None)
    blocks = _distinct_blocks(usable, vector, dims, steps)
    exact = lambda rows: np.append(rows.sum(0, dtype=np.int64) if rows.itemsize < 8 else rows.astype(object).sum(0), len(rows))
    *sums, n = (int(v) for v in _sum_over(blocks, exact, dims, exact=True))
    means = np.array([total / n for total in sums])
    trace = float(_sum_over(blocks, lambda rows: np.square(rows - means).sum(keepdims=True), dims)[0]) / n
    count = min(count, dims)
    if trace == 0:
        return Whitening(steps, n, tuple(sums), np.eye(dims)[:, :count], np.zeros(count), 0.0, None)

    def covariance_times(directions: np.ndarray) -> np.ndarray:
        def work(rows: np.ndarray) -> np.ndarray:
            centred = rows - means
            return centred.T @ (centred @ directions)
        return _sum_over(blocks, work, dims).reshape(directions.shape) / n

    variances, components = leading_eigenpairs(covariance_times, dims, count)
    fitted = Whitening(steps, n, tuple(sums), components, variances, trace, None)
    used = ~np.isnan(fitted.scales)
    onto = components[:, used] / fitted.scales[used]

    def squares(rows: np.ndarray) -> np.ndarray:
        white = (rows - means) @ onto
        return white.T @ white

    error = np.abs(_sum_over(blocks, squares, dims).reshape(onto.shape[1], -1) / n - np.eye(onto.shape[1])).max()
    return Whitening(steps, n, tuple(sums), components, variances, trace, float(error))


def whiten(vectors: DataFrame, fitted: Whitening, vector: str = "embedding") -> DataFrame:
    """Add to each usable row its ``whitened`` vector and its exact ``deviation`` from the mean.

    Rows that ``fit_whitening`` leaves out are absent, all others are kept, repeated ones too. ``whitened`` has one entry for
    each component, null where the component has no variance. ``deviation`` is the sum over dimensions of
    (n * x - sum of all x) squared, for x in grid steps; null if it exceeds a long. Input columns of these names are replaced.
    """
    vectors = vectors.drop("whitened", "deviation")
    dims, means, scales, sums = len(fitted.sums), fitted.means, fitted.scales, np.array(fitted.sums, object)
    count, n, steps = fitted.components.shape[1], fitted.n, fitted.steps
    onto = fitted.components / np.where(np.isnan(scales), 1, scales)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _grid(batch.column(batch.schema.get_field_index(vector)), dims, steps)
            white = (rows - means) @ onto
            entries = pa.array(white.ravel(), pa.float64(), mask=np.broadcast_to(np.isnan(scales), white.shape).ravel())
            reach = n * float(np.abs(rows.astype(np.float64)).max(initial=0)) + max(abs(float(total)) for total in sums)
            whole = rows * n - sums.astype(np.int64) if dims * reach * reach < 2.0**62 else rows.astype(object) * n - sums
            deviations = [int(d) if d <= _LONG.max else None for d in (whole * whole).sum(1)]
            whitened = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * count, pa.int32()), entries)
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened, pa.array(deviations, pa.int64())],
                                             names=[*batch.schema.names, "whitened", "deviation"])

    schema = vectors.withColumns({"whitened": F.lit(None).cast("array<double>"), "deviation": F.lit(None).cast("long")}).schema
    return vectors.where(_usable(vector) & F.lit(dims > 0)).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four whitened components of every usable embedding, with the share of all variance that each explains."""
    embeddings = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    fitted = fit_whitening(embeddings)
    explained = F.array(*(F.lit(float(v / fitted.trace) if fitted.trace else None).cast("double") for v in fitted.variances))
    return whiten(embeddings, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(fitted.identity_error).cast("double").alias("identity_error"))
