"""Whitening of embeddings with eigenvectors found by spectrum slicing.

Vectors are rounded to whole numbers and each distinct one counts once. Tasks add
up sums and centred products; only the mean and the covariance matrix, whose size
depends on the vectors' length alone, reach the driver. There the LDL' factors of
the covariance minus a shift tell how many eigenvalues lie below the shift. Halving
intervals by these counts isolates each leading eigenvalue, Rayleigh quotient
iteration closes in on it, and two more counts confirm its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealbook.sources.store import materialize

_LARGEST = 2.0 ** 40
_WIDTHS = (np.int8, np.int16, np.int32, np.int64)


# ---------------------------------------------------------------- eigenpairs

def negative_eigenvalues(matrix: np.ndarray) -> int:
    """Number of negative eigenvalues of a symmetric matrix: the negative pivots
    of its LDL' factors, the largest entry left being the next pivot."""
    rest, negative = np.array(matrix, float), 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal().copy()
        np.fill_diagonal(size, 0)
        p, (i, j) = int(diagonal.argmax()), np.unravel_index(size.argmax(), size.shape)
        if diagonal[p] == size[i, j] == 0:
            break
        # A pair of rows is the pivot where no diagonal entry is large enough;
        # such a pair has one negative and one positive eigenvalue.
        pivots = [p] if diagonal[p] >= 0.64 * size[i, j] else [i, j]
        block = rest[np.ix_(pivots, pivots)]
        negative += int(len(pivots) == 2 or block[0, 0] < 0)
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return negative


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from `shift`, at
    right angles to the vectors already found."""
    n = len(matrix)

    def unit(x):
        for _ in range(2):
            x = x - found @ (found.T @ x)
        return x / np.linalg.norm(x)

    x = unit(np.random.default_rng(found.shape[1]).standard_normal(n))
    value, tiny = shift, np.finfo(float).eps * scale
    for step in range(40):
        try:
            x = unit(np.linalg.solve(matrix - value * np.eye(n), x))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = unit(np.linalg.solve(matrix - (value + tiny) * np.eye(n), x))
        quotient = float(x @ matrix @ x)
        if np.linalg.norm(matrix @ x - quotient * x) <= 4 * tiny:
            return quotient, x
        if step >= 2:  # the first steps keep the shift, so as to stay in its interval
            value = quotient
    return quotient, x


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a symmetric matrix, falling, and their unit
    eigenvectors as columns, the largest entry of each positive."""
    n = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    if scale == 0:
        return np.zeros(k), np.eye(n)[:, :k]
    slack = 8 * n * np.finfo(float).eps * scale
    above = {2 * scale: 0, -2 * scale: n}  # eigenvalues over each shift tried

    def count(shift: float) -> int:
        if shift not in above:
            above[shift] = n - negative_eigenvalues(matrix - shift * np.eye(n))
        return above[shift]

    values, vectors = [], np.zeros((n, 0))
    for number in range(1, k + 1):
        while True:
            low = max(s for s, c in above.items() if c >= number)
            high = min(s for s, c in above.items() if c < number)
            narrow = high - low <= slack
            if narrow or above[low] - above[high] == 1:
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors, scale)
                if narrow or (count(value - slack) >= number > count(value + slack)):
                    break
            count((low + high) / 2)
        values.append(value)
        vectors = np.column_stack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


# ---------------------------------------------------------------- vectors

def _whole(column: pa.Array, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a list column and their entries times `scale`, rounded down, one
    matrix for each length. Rows with a missing or infinite entry are left out."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    ends = np.cumsum(lengths)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    good = (lengths > 0) & (bad[ends] == bad[ends - lengths])
    for length in np.unique(lengths[good]).tolist():
        rows = np.flatnonzero(good & (lengths == length))
        entries = values[(ends - lengths)[rows][:, None] + np.arange(length)] * scale
        yield rows, np.floor(np.clip(entries, -_LARGEST, _LARGEST)).astype(np.int64)


def _packed(row: np.ndarray, peak: int) -> bytes:
    """A vector in the narrowest whole numbers that hold all of its entries."""
    return row.astype(next(t for t in _WIDTHS if peak <= np.iinfo(t).max)).tobytes()


def _unpacked(column: pa.Array, length: int) -> np.ndarray:
    groups = {}
    for packed in column.to_pylist():
        groups.setdefault(len(packed) // length, []).append(packed)
    return np.concatenate([np.frombuffer(b"".join(rows), f"i{width}").reshape(-1, length).astype(np.int64)
                           for width, rows in groups.items()])


def _summed(fit: DataFrame, length: int, of: callable) -> np.ndarray:
    """Sum over the fit list of a matrix that `of` makes from each batch."""
    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(_unpacked(batch.column("packed"), length))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])
    cells = fit.mapInArrow(run, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    rows = sorted((r.cell, r.value) for r in cells.collect())  # as many as the matrix has cells
    side = round(len(rows) ** 0.5)
    return np.array([v for _, v in rows]).reshape(side, side)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16,
           scale: float = 64.0, offset: int = 1_000_000) -> DataFrame:
    """Project vectors on their leading principal components, each scaled to
    variance 1.

    A vector counts as the whole numbers x = floor(scale * entry) + offset; the
    covariance is that of the distinct x, n of them with sums S.

    Returns one row per vector and component: vec_id, component (from 1, by
    falling variance), n, deviation (the exact sum of (n * x - S) squared, null if
    a long cannot hold it), whitened, explained (the component's share of all
    variance) and identity_error (how far the covariance of the whitened distinct
    vectors is from the identity, at most). Left out are null vectors, those with
    a null or non-finite entry, and those not as long as most distinct ones.
    Repeated rows are all kept. Where a component has no variance, whitened is
    null and explained 0. Entries beyond 2**40 / scale count as that."""
    source = vectors.select(F.col(f"`{id_col}`").alias("vec_id"), F.col(f"`{vector_col}`").alias("vector"))

    def pack(batches):
        for batch in batches:
            for _, whole in _whole(batch.column("vector"), scale):
                peaks = np.maximum(whole.max(axis=1), -whole.min(axis=1)).tolist()
                yield pa.record_batch([pa.array(np.full(len(whole), whole.shape[1])),
                                       pa.array(list(map(_packed, whole, peaks)), pa.binary())],
                                      names=["length", "packed"])
    distinct = materialize(source.select("vector").mapInArrow(pack, "length bigint, packed binary").distinct())
    usual = distinct.groupBy("length").count().orderBy(F.col("count").desc(), F.col("length").desc()).first()
    length, n = (usual["length"], usual["count"]) if usual else (0, 0)
    components = min(components, length)
    fit = distinct.where(F.col("length") == length)

    def add_up(batches):
        for batch in batches:
            if batch.num_rows:
                sums = _unpacked(batch.column("packed"), length).sum(axis=0)
                yield pa.record_batch([pa.array(np.arange(length)), pa.array(sums)], names=["place", "value"])
    sums = [0] * length
    if n:
        for r in fit.mapInArrow(add_up, "place bigint, value bigint").groupBy("place").agg(
                F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():  # one row per dimension
            sums[r.place] = int(r.value)
    mean = np.array([float(Decimal(s) / n) for s in sums])

    def products(x):
        centred = x - mean
        return centred.T @ centred
    basis, explained, error = np.zeros((length, 0)), np.zeros(0), 0.0
    if n:
        covariance = _summed(fit, length, products) / n
        values, basis = leading_eigenpairs(covariance, components)
        trace = float(np.trace(covariance))
        flat = values <= length * np.finfo(float).eps * trace
        explained = np.where(flat, 0.0, values / (trace or 1.0))
        basis = basis / np.where(flat, np.nan, np.sqrt(np.where(flat, 1.0, values)))
        if not flat.all():
            steep = basis[:, ~flat]

            def whitened_products(x):
                projected = (x - mean) @ steep
                return projected.T @ projected
            error = float(np.abs(_summed(fit, length, whitened_products) / n - np.eye(steep.shape[1])).max())

    def project(batches):
        for batch in batches:
            for rows, whole in _whole(batch.column("vector"), scale):
                if whole.shape[1] != length:
                    continue
                m = len(rows)
                far = n * max(int(np.abs(whole).max()), max(map(abs, sums)) // n + 1) * 2
                exact = np.int64 if far * far * length < 1 << 63 else object
                deviations = ((whole.astype(exact) * n - np.array(sums, exact)) ** 2).sum(axis=1)
                if exact is object:
                    deviations = [d if d < 1 << 63 else None for d in deviations]
                each = np.repeat(np.arange(m), components)
                yield pa.record_batch([
                    batch.column("vec_id").take(pa.array(rows[each])),
                    pa.array(np.tile(np.arange(1, components + 1, dtype=np.int32), m)),
                    pa.array(np.full(m * components, n)), pa.array(deviations, pa.int64()).take(pa.array(each)),
                    pa.array(((whole - mean) @ basis).ravel(), from_pandas=True),
                    pa.array(np.tile(explained, m)), pa.array(np.full(m * components, error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    kind = source.schema["vec_id"].dataType.simpleString()
    return source.mapInArrow(project, f"vec_id {kind}, component int, n bigint, deviation bigint, whitened double, "
                                      "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixteen whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
