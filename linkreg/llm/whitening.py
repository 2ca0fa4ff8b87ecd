"""Whitening embeddings: projections on the principal components, scaled to unit variance.

The components come from a QR factorisation of the centred vectors, which keeps more digits than an
eigenvalue routine on their covariance. Shifted CholeskyQR needs only Gram matrices, which tasks sum over
their own rows: the Cholesky factor of the Gram matrix, slightly shifted so that it exists, makes
the columns nearly orthogonal by a triangular solve; two more passes finish the work. The product of the factors
is R, and its singular value decomposition gives components and variances.

Vectors stay with their tasks. The driver holds matrices of dimension times dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkreg.session import materialize, new_work_dir

SCALE, OFFSET = 1024, 100_000
LARGEST = 1 << 40
PASSES = 3


def _usable(batch: pa.RecordBatch, length: int | None = None) -> tuple[pa.Array, pa.Array]:
    """The rows whose vector has finite entries only and the given length: ids and vectors."""
    vectors = batch["embedding"]
    entries, owner = pc.list_flatten(vectors), pc.list_parent_indices(vectors).to_numpy()
    finite = pc.fill_null(pc.is_finite(entries), False).to_numpy(zero_copy_only=False)
    good = pc.is_valid(vectors).to_numpy(zero_copy_only=False) & (np.bincount(owner[~finite], minlength=len(vectors)) == 0)
    if length is not None:
        good &= pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False) == length
    return batch["vec_id"].filter(pa.array(good)), vectors.filter(pa.array(good))


def _whole_numbers(vectors: pa.Array, length: int) -> np.ndarray:
    """``floor(1024 c) + 100000`` of every entry ``c``, one row per vector; extreme entries are cut at 2^40."""
    entries = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)
    return np.clip(np.floor(SCALE * entries), -LARGEST, LARGEST).astype(np.int64) + OFFSET


def column_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """The number of usable vectors and the exact sum of each dimension; of several lengths, the largest counts."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            _, usable = _usable(batch)
            lengths = pc.list_value_length(usable).to_numpy()
            for length in np.unique(lengths[lengths > 0]).tolist():
                x = _whole_numbers(usable.filter(pa.array(lengths == length)), length)
                totals[length] = totals.get(length, 0) + np.r_[len(x), x.sum(axis=0)]
        for length, total in totals.items():
            columns = [np.full(length + 1, length), np.arange(length + 1), total]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["length", "place", "total"])

    parts = vectors.select("vec_id", "embedding").mapInArrow(sums, "length long, place long, total long")
    rows = parts.groupBy("length", "place").agg(F.sum("total")).collect()
    largest = max((length for length, _, _ in rows), default=0)
    found = np.zeros(largest + 1, np.int64)
    for length, place, total in rows:
        if length == largest:
            found[place] = total
    return int(found[0]), found[1:]


def _solve(x: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``x factor^-1`` for an upper triangular factor, column by column."""
    out = np.empty_like(x)
    for column in range(len(factor)):
        out[:, column] = (x[:, column] - out[:, :column] @ factor[:column, column]) / factor[column, column]
    return out


def gram_matrix(rows: DataFrame, width: int, values: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """``X^T X`` of the matrix whose rows ``values`` makes of each batch; every task sums its own share."""
    upper = np.triu_indices(width)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = values(batch)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["place", "total"])

    gram = np.zeros((width, width))
    for place, total in rows.mapInArrow(products, "place long, total double").groupBy("place").agg(F.sum("total")).collect():
        gram[upper[0][place], upper[1][place]] = total
    return np.triu(gram) + np.triu(gram, 1).T


def _cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper factor of ``gram`` plus a shift on the diagonal, raised until the factor exists."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(gram))


def principal_components(vectors: DataFrame, count: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances, falling, and unit components (as columns) of the usable vectors around their mean."""
    length, mean = len(sums), sums / count
    factors: list[np.ndarray] = []

    def orthogonal(batch: pa.RecordBatch) -> np.ndarray:
        x = _whole_numbers(_usable(batch, length)[1], length) - mean
        for factor in factors:
            x = _solve(x, factor)
        return x

    rows, product = vectors.select("vec_id", "embedding"), np.eye(length)
    for number in range(PASSES):
        gram = gram_matrix(rows, length, orthogonal)
        if not gram.any():
            return np.zeros(length), np.eye(length)
        size = count * length + length * (length + 1)
        factors.append(_cholesky(gram, 0 if number else 11 * size * np.finfo(float).eps / 2 * np.trace(gram)))
        product = factors[-1] @ product
    _, scales, components = np.linalg.svd(product)
    return scales**2 / count, components.T


def whiten_embeddings(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project every vector of ``vectors`` (vec_id, embedding) on the first principal components.

    Entries are whole numbers first: ``floor(1024 c) + 100000``. Returns one row per vector and component:
    ``vec_id, component`` (from 1), ``n`` (number of vectors), ``deviation`` (the squared distance from the mean times
    n squared, exact, null if it exceeds a long), ``whitened, explained`` (the component's share of the variance)
    and ``identity_error``, the largest entry by which the covariance of ``whitened`` differs from the identity.

    Vectors that are null, or shorter than the longest, or hold a null or a value that is not finite have no rows. Repeated
    rows and null ids count like others. A component without variance has a null ``whitened``. An
    empty table gives no rows.
    """
    spark = vectors.sparkSession
    schema = "vec_id long, deviation long, whitened array<double>"
    count, sums = column_sums(vectors)
    if not count:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    variances, axes = principal_components(vectors, count, sums)
    length, mean = len(sums), sums / count
    kept = int(np.count_nonzero(variances[:components] > variances.sum() * length * np.finfo(float).eps))
    projection = axes[:, :kept] / np.sqrt(variances[:kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, usable = _usable(batch, length)
            x = _whole_numbers(usable, length)
            # Whole numbers wrap round, so a sum that fits is exact whatever its parts are.
            deviation = ((count * x - sums) ** 2).sum(axis=1)
            fits = float(count) ** 2 * ((x - mean) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            whitened = ((x - mean) @ projection).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * kept, pa.int32()), pa.array(whitened))
            yield pa.RecordBatch.from_arrays(
                [ids.cast(pa.int64()), pa.array(deviation, mask=~fits), lists], ["vec_id", "deviation", "whitened"]
            )

    rows = materialize(vectors.select("vec_id", "embedding").mapInArrow(project, schema), new_work_dir(spark, "whitened"))
    error = 0.0
    if kept:
        covariance = gram_matrix(rows.select("whitened"), kept, lambda b: pc.list_flatten(b["whitened"]).to_numpy().reshape(-1, kept)) / count
        error = float(np.abs(covariance - np.eye(kept)).max())
    shares = [float(v) for v in variances[:components] / max(variances.sum(), np.finfo(float).tiny)]
    numbered = F.explode(F.array(*[F.struct(F.lit(k + 1).alias("component"), F.lit(share).alias("explained")) for k, share in enumerate(shares)]))
    return rows.withColumn("c", numbered).select(
        "vec_id", "c.component", F.lit(count).cast("long").alias("n"), "deviation",
        F.get("whitened", F.col("c.component") - 1).alias("whitened"), "c.explained", F.lit(error).alias("identity_error"),
    )
