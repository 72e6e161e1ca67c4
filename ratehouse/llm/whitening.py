"""Whitening of embeddings along their leading components, found by spectrum slicing.

Spark sums the covariance of the distinct vectors; the rest of the fit works on
that small matrix.  An LDLᵀ factorisation of the covariance minus a shift has as
many positive pivots as there are eigenvalues above the shift.  Such counts
enclose each leading eigenvalue in an interval of its own, Rayleigh quotient
iteration then converges within a few steps, and two more counts certify that
the result has the number it was looked for under.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratehouse.llm.frames import column, staged

BLOCK = 64
EPS = float(np.finfo(float).eps)


def quantised(vector: Column, steps: int) -> Column:
    """A vector of fractions as whole numbers of 1/``steps``, rounded down.

    Null if the vector is null, holds a null or non-finite entry, or one too
    large to be told from its neighbours (2**52 steps).
    """
    scaled = F.transform(vector, lambda c: c.cast("double") * steps)
    fits = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < 2.0**52, F.lit(False)))
    return F.when(fits, F.transform(scaled, lambda c: F.floor(F.when(F.abs(c) < 2.0**52, c)).cast("long")))


def _positive_pivots(a: np.ndarray) -> int:
    """Positive eigenvalues of a symmetric matrix, by LDLᵀ with full pivoting (1x1 and 2x2 pivots)."""
    positive = 0
    while len(a):
        size = np.abs(a)
        own = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        i, (j, k) = int(own.argmax()), divmod(int(size.argmax()), len(a))
        if own[i] == 0 and size[j, k] == 0:
            break
        if own[i] >= 0.64 * size[j, k]:
            pivot = [i]
            positive += int(a[i, i] > 0)
        else:
            # Such a 2x2 pivot has one positive and one negative eigenvalue.
            pivot = [j, k]
            positive += 1
        rest = np.delete(np.arange(len(a)), pivot)
        across = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - across @ np.linalg.solve(a[np.ix_(pivot, pivot)], across.T)
    return positive


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    Large matrices are factorised block by block.  If the shift happens to be an
    eigenvalue of a leading block, it is moved by a hair.
    """
    scale = float(np.abs(matrix).max()) or 1.0
    for nudge in range(20):
        a, above = matrix - (shift + nudge * 16 * EPS * scale) * np.eye(len(matrix)), 0
        while len(a) > BLOCK:
            head, side = a[:BLOCK, :BLOCK], a[BLOCK:, :BLOCK]
            above += _positive_pivots(head)
            try:
                a = a[BLOCK:, BLOCK:] - side @ np.linalg.solve(head, side.T)
            except np.linalg.LinAlgError:
                break
            if not np.abs(a).max() < 1e8 * scale:
                break
        else:
            return above + _positive_pivots(a)
    raise ArithmeticError("no shift near this one gives a stable factorisation")


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, tiny: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to the columns of ``found``."""
    x = np.random.Generator(np.random.PCG64(found.shape[1])).standard_normal(len(matrix))
    value, best = shift, (np.inf, shift, x)
    for step in range(40):
        try:
            x = np.linalg.solve(matrix - value * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:
            value += tiny
            continue
        for _ in range(2):
            x = x / np.linalg.norm(x)
            x = x - found @ (found.T @ x)
        x = x / np.linalg.norm(x)
        quotient = float(x @ matrix @ x)
        rest = float(np.linalg.norm(matrix @ x - quotient * x))
        if rest >= best[0] and best[0] <= tiny:
            break
        best = min(best, (rest, quotient, x), key=lambda b: b[0])
        # The first steps keep the shift, so that the vector turns to the wanted eigenvalue.
        value = quotient if step >= 2 else shift
    return best[1], best[2]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a covariance, falling, and their unit vectors as columns.

    Eigenvalues that rounding can't tell from 0 are left out.  A vector's largest
    entry is positive.
    """
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    tiny = 8 * EPS * scale * max(len(matrix), 1)
    if not scale:
        return np.empty(0), np.empty((len(matrix), 0))
    known = {tiny: eigenvalues_above(matrix, tiny), scale * 1.001: 0}
    values, vectors = [], np.empty((len(matrix), 0))
    for number in range(1, min(count, known[tiny]) + 1):
        low = max(s for s, n in known.items() if n >= number)
        high = min(s for s, n in known.items() if n < number)
        while True:
            apart = known[low] == number and known[high] == number - 1
            if apart or high - low <= tiny:
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors, tiny)
                if low - tiny <= value <= high + tiny and (
                        eigenvalues_above(matrix, value - 4 * tiny) >= number > eigenvalues_above(matrix, value + 4 * tiny)):
                    break
                if high - low <= tiny / 64:
                    raise ArithmeticError(f"component {number} did not converge")
            middle = (low + high) / 2
            known[middle] = eigenvalues_above(matrix, middle)
            low, high = (middle, high) if known[middle] >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack((vectors, vector * np.sign(vector[np.abs(vector).argmax()])))
    return np.array(values), vectors


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _summed(vectors: DataFrame, kind: str, compute: Callable[[np.ndarray], np.ndarray], shape: tuple) -> np.ndarray:
    """The sum over all ``vectors`` of the arrays that ``compute`` makes of each batch of them.

    Every task adds up its own batches, so the driver gets one number per entry.
    """

    def run(batches):
        total = 0
        for batch in batches:
            if len(batch):
                total = total + compute(_matrix(batch.column(0)))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "part"])

    parts = vectors.mapInArrow(run, f"place long, part {kind}").groupBy("place").agg(F.sum("part").alias("part")).collect()
    out = np.zeros(shape, dtype=np.int64 if kind == "long" else np.float64)
    for place, part in parts:
        out.flat[place] = part
    return out


def whiten_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "vector", components: int = 16) -> DataFrame:
    """Whitened coordinates of vectors of whole numbers, one row per vector and component.

    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors, on which alone the model is fitted), ``deviation`` (squared distance
    from the mean times ``n`` squared, exact; null if it doesn't fit into a long),
    ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of the whitened vectors is from
    the identity, at most).

    Null vectors, those with null entries and those of another length than most
    give no rows.  Directions without variance are no components, so a table
    whose vectors are all equal gives no rows either.
    """
    usable = rows.select(column(vec_id).alias("vec_id"), column(vector).cast("array<bigint>").alias("vector")).where(
        "size(vector) > 0 and forall(vector, x -> x is not null)")
    kinds = staged(usable.select("vector").distinct(), "whitening-kinds")
    lengths = kinds.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "length").first()
    schema = (f"vec_id {rows.schema[vec_id].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if lengths is None:
        return rows.sparkSession.createDataFrame([], schema)
    size, n = lengths
    fit = kinds.where(F.size("vector") == size)
    sums = _summed(fit, "long", lambda x: x.sum(axis=0), (size,))
    # Centred on whole numbers next to the means, products stay exact; the rest of the way is less than one.
    centre = np.array([round(int(s) / n) for s in sums], dtype=np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        z = (x - centre).astype(np.float64)
        return z.T @ z

    rest = (sums - n * centre) / n
    covariance = _summed(fit, "double", products, (size, size)) / n - np.outer(rest, rest)
    values, vectors = leading_components((covariance + covariance.T) / 2, components)
    axes, count = vectors / np.sqrt(values), len(values)

    def whitened(x: np.ndarray) -> np.ndarray:
        return ((n * x - sums) / n) @ axes

    def spread(x: np.ndarray) -> np.ndarray:
        w = whitened(x)
        return w.T @ w

    error = float(np.abs(_summed(fit, "double", spread, (count, count)) / n - np.eye(count)).max(initial=0))
    explained = values / np.trace(covariance)

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(1))
            away = n * x - sums
            # Whole numbers wrap around, so the sum is exact wherever it fits.
            deviation = pa.array((away * away).sum(axis=1), mask=(away.astype(np.float64) ** 2).sum(axis=1) > 9.2e18)
            at = np.repeat(np.arange(len(x)), count)
            each = lambda a: pa.array(np.tile(a, len(x)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(at)), each(np.arange(1, count + 1, dtype=np.int32)), pa.array(np.full(len(at), n)),
                deviation.take(pa.array(at)), pa.array(whitened(x).ravel()), each(explained), pa.array(np.full(len(at), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.where(F.size("vector") == size).mapInArrow(run, schema)
