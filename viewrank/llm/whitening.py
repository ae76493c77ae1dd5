"""Whiten embeddings by the leading eigenvectors of their covariance.

Entries are read on a grid: c becomes floor(GRID * c) + OFFSET. Every different vector on
the grid counts once in the covariance, however many copies it has, and values are centred
before they are multiplied, so a large common offset costs no precision.

Eigenvalues are found by slicing the spectrum. An LDL^T factorization of the covariance
minus a shift has as many positive pivots as there are eigenvalues above the shift.
Bisecting with such counts isolates each leading eigenvalue, Rayleigh quotient iteration
then converges within the slice, and two more counts certify its number.

Rows whose vector is null, or has null or non-finite entries, or another length than most
different vectors, are left out. Repeated rows each get their result. Directions without variance cannot be
whitened and are left out too, so an empty table, or copies of one vector, give no rows.
Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.graph import stored

GRID = 64
OFFSET = 1_000_000
COMPONENTS = 16

_PIVOT = (1 + 17**0.5) / 8  # bounds the growth of entries while factorizing


@dataclass
class Whitening:
    """What the different vectors of a table have in common: their number, sums and leading components."""

    n: int
    sums: np.ndarray  # of each dimension
    axes: np.ndarray  # one component a column: its unit vector over the root of its eigenvalue
    explained: np.ndarray  # share of each component in the variance
    identity_error: float = 0.0

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """n times the deviation from the mean, exactly."""
        return self.n * x - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) / self.n @ self.axes


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed the shift: positive pivots of LDL^T, with pivots of one or two rows."""
    a = matrix - shift * np.eye(len(matrix))
    above = at = 0
    while at < len(a):
        column = np.abs(a[at:, at])
        row = at + 1 + int(column[1:].argmax()) if len(column) > 1 else at
        most, pair = column[row - at] if row > at else 0.0, False
        if column[0] < _PIVOT * most:
            beside = np.abs(a[at:, row])
            beside[row - at] = 0
            if column[0] * beside.max() < _PIVOT * most**2:
                pair = abs(a[row, row]) < _PIVOT * beside.max()
                other = at + 1 if pair else at
                a[[other, row]] = a[[row, other]]
                a[:, [other, row]] = a[:, [row, other]]
        size = 2 if pair else 1
        pivot, rest = a[at : at + size, at : at + size], a[at + size :, at : at + size]
        above += 1 if pair else int(pivot[0, 0] > 0)  # a pair has one eigenvalue of each sign
        if rest.any():
            a[at + size :, at + size :] -= rest @ np.linalg.solve(pivot, rest.T)
        at += size
    return above


def rayleigh_iteration(matrix: np.ndarray, shift: float, found: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """An eigenvalue near the shift and its unit vector, at right angles to the rows of `found`."""
    size, unit = len(matrix), np.eye(len(matrix))
    scale = np.abs(matrix).sum(0).max()
    vector, value, best = rng.normal(size=size), shift, (np.inf, shift, np.zeros(size))
    for turn in range(30):
        try:
            vector = np.linalg.solve(matrix - value * unit, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + scale * 1e-15) * unit, vector)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        if turn < 2:
            continue  # stay at the shift until the vector leans to the nearest eigenvalue
        value = float(vector @ matrix @ vector)
        error = np.linalg.norm(matrix @ vector - value * vector)
        if error >= best[0] / 2 and best[0] < 1e-9 * scale:
            break
        best = min(best, (error, value, vector), key=lambda b: b[0])
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric positive matrix, falling, and their unit vectors as rows.

    Eigenvalues of zero, as far as doubles tell, are left out.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(0).max()) if size else 0.0
    close = 8 * size * np.finfo(float).eps * bound
    rng = np.random.default_rng(5)
    counts = {bound * 1.01: 0}
    values, vectors = [], np.zeros((0, size))

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(matrix, shift)
        return counts[shift]

    for number in range(1, min(count, size) + 1):
        if not bound or above(close) < number:
            break
        while True:
            low = max(s for s, c in counts.items() if c >= number)
            high = min(s for s, c in counts.items() if c < number)
            alone = above(low) - above(high) == 1
            if alone or high - low <= close:
                value, vector = rayleigh_iteration(matrix, (low + high) / 2, vectors, rng)
                if above(value + close) < number <= above(value - close):
                    break
                if high - low <= close:
                    raise ArithmeticError(f"eigenvalue {number} is not certain")
            above((low + high) / 2)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def on_grid(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and the whole numbers x of each usable vector."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["vector"]
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(float)
            bad = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
            starts = np.concatenate(([0], ends[:-1]))
            keep = (ends > starts) & (bad[ends] == bad[starts])
            x = np.floor(GRID * values[np.repeat(keep, ends - starts)]).astype(np.int64) + OFFSET
            sizes = np.concatenate(([0], np.cumsum((ends - starts)[keep])))
            vectors = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(x))
            yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(pa.array(keep)), vectors], ["vec_id", "x"])

    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col(column).cast("array<double>").alias("vector"))
    return vectors.mapInArrow(run, "vec_id long, x array<long>")


def matrices(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch's vectors of `size` entries, as rows of a matrix."""
    for batch in batches:
        batch = batch.filter(pc.equal(pc.list_value_length(batch["x"]), size))
        if batch.num_rows:
            yield batch, batch["x"].flatten().to_numpy().reshape(-1, size)


def products(vectors: DataFrame, size: int, values: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all vectors of the outer product of their `values` (of which there are `width`) with themselves.

    Each task passes on one matrix, and Spark adds them up entry by entry.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, x in matrices(batches, size):
            y = values(x)
            total += y.T @ y
        places = pa.array(np.arange(width**2, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([places, pa.array(total.ravel())], ["place", "part"])

    sums = vectors.mapInArrow(run, "place int, part double").groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    matrix = np.zeros(width**2)
    matrix[sums["place"].to_numpy()] = sums["total"].to_numpy()
    return matrix.reshape(width, width)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on each different vector `x` once. Only sums and one matrix of the dimensions reach the driver."""
    different = stored(vectors.select("x").distinct(), "different-vectors")
    entries = different.select(F.size("x").alias("size"), F.posexplode("x").alias("at", "entry"))
    sums = entries.groupBy("size", "at").agg(F.count("*").alias("n"), F.sum("entry").alias("total")).collect()
    if not sums:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    n, size = max((row["n"], row["size"]) for row in sums)
    totals = np.array([row["total"] for row in sorted(sums, key=lambda r: r["at"]) if row["size"] == size], np.int64)
    model = Whitening(n, totals, np.eye(size), np.zeros(0))
    covariance = products(different, size, lambda x: model.scaled(x) / n, size) / n
    values, units = leading_eigenpairs(covariance, components)
    model = Whitening(n, totals, units.T / np.sqrt(values), values / max(np.trace(covariance), 1e-300))
    if len(values):
        left = products(different, size, model.whitened, len(values)) / n - np.eye(len(values))
        model.identity_error = float(np.abs(left).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, deviation and whitened of each vector.

    whitened has one number for each component. deviation is the exact sum of squares of n times the distance from the mean;
    it stops with an error where it leaves the range of a long.
    """
    size = len(model.sums)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in matrices(batches, size):
            scaled = model.scaled(x)
            if float(np.abs(scaled).max()) ** 2 * size >= 2.0**62:
                scaled = scaled.astype(object)
            white = model.whitened(x)
            ends = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))
            deviation = pa.array((scaled**2).sum(1).tolist(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], deviation, lists], ["vec_id", "deviation", "whitened"])

    if not len(model.explained):
        vectors = vectors.limit(0)
    return vectors.mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def embedding_components(spark: SparkSession, base: str) -> DataFrame:
    """The leading whitened components of all embeddings under `base`, one row for each vector and component."""
    vectors = on_grid(spark.read.parquet(f"{base}/embeddings.parquet"))
    model = fit_whitening(vectors)
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(share)) for share in model.explained]) if len(model.explained) else F.array(F.lit(0.0))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
