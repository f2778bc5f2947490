"""Whitening embeddings with exact sums of products.

Entries become whole numbers first.  Less the least of its dimension, each needs a
few bits only; the bits of one place in all rows are packed into words.  Counting the
bits that two such planes share, times the worth of both places, gives the sum of
products of two dimensions exactly, in any order of rows and for any partitioning.
The sums are centred as whole numbers too, so nothing is lost before the one division
that gives the covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.llm.storage import stored

_ROWS = 65_536
_SAFE = 1 << 62
_RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
           "explained double, identity_error double")


def whole_entries(vectors: DataFrame, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """``vec_id`` and ``x``, the entries as ``floor(scale * entry) + shift``.

    Rows without an id or vector, or with a null or non-finite entry, are left out.
    """
    entries = F.col("embedding").cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(entries, lambda c: F.floor(c * scale) + shift).alias("x")))


def _matrices(batches: Iterator[pa.RecordBatch], size: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of ``x`` as matrices, one for each length of vector, or for the length ``size`` alone."""
    for batch in batches:
        lengths = batch.column("x").value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths).tolist() if size is None else [size]:
            own = batch.filter(pa.array(lengths == length))
            for at in range(0, own.num_rows, _ROWS):
                part = own.slice(at, _ROWS)
                yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, length)


def _ranges(fit: DataFrame) -> tuple[int, list[int], list[int], list[int]]:
    """Number of vectors and, by dimension, sum, least and largest entry.

    Vectors of another length than most of them (the longer, if equally many) are not counted.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in _matrices(batches):
            rows, size = x.shape
            if size:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, size)), pa.array(np.arange(size)), pa.array(np.full(size, rows)),
                     pa.array(x.sum(axis=0)), pa.array(x.min(axis=0)), pa.array(x.max(axis=0))],
                    ["size", "place", "n", "total", "least", "most"])

    # One row for each dimension comes back.
    found = (fit.mapInArrow(measure, "size long, place long, n long, total long, least long, most long")
             .groupBy("size", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"),
                                           F.min("least").alias("least"), F.max("most").alias("most")).collect())
    if not found:
        return 0, [], [], []
    size = max((row.n, row.size) for row in found)[1]
    own = sorted((row for row in found if row.size == size), key=lambda row: row.place)
    return own[0].n, [int(row.total) for row in own], [row.least for row in own], [row.most for row in own]


def bit_planes(x: np.ndarray, least: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """A row of 64-bit words for each bit of each dimension, lowest bit first, a bit per vector."""
    rest = (x - least).astype(np.uint64).T
    owner = np.repeat(np.arange(len(widths)), widths)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(widths) - widths, widths)
    words = -(-len(x) // 64)
    planes = np.zeros((len(owner), words * 8), np.uint8)
    for at, (dimension, bit) in enumerate(zip(owner.tolist(), place.tolist())):
        bits = np.packbits((rest[dimension] >> np.uint64(bit)).astype(np.uint8) & 1)
        planes[at, :len(bits)] = bits
    return planes.view(np.uint64)


def shared_bits(planes: np.ndarray) -> np.ndarray:
    """How many bits each two planes share."""
    counts = np.zeros((len(planes), len(planes)), np.int64)
    for at in range(len(planes)):
        counts[at, at:] = np.bitwise_count(planes[at] & planes[at:]).sum(axis=1, dtype=np.int64)
    return np.maximum(counts, counts.T)


def products(counts: np.ndarray, widths: np.ndarray, rows: int) -> np.ndarray:
    """Sums of products of each two dimensions from the bits that their planes share."""
    exact = np.int64 if rows << (2 * int(widths.max(initial=0))) < _SAFE else object
    worth = np.zeros((len(counts), len(widths)), exact)
    first = np.cumsum(widths) - widths
    for dimension, (start, width) in enumerate(zip(first.tolist(), widths.tolist())):
        worth[start:start + width, dimension] = [1 << bit for bit in range(width)]
    return worth.T @ counts.astype(exact) @ worth


def _products(fit: DataFrame, least: list[int], most: list[int]) -> dict[tuple[int, int], int]:
    """Sums of products of entries less the least of their dimension, over the fit list."""
    low = np.array(least, np.int64)
    widths = np.array([(b - a).bit_length() for a, b in zip(least, most)], np.int64)
    upper = np.triu_indices(len(low))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, rows = np.zeros((int(widths.sum()),) * 2, np.int64), 0
        for _, x in _matrices(batches, len(low)):
            shared += shared_bits(bit_planes(x, low, widths))
            rows += len(x)
        if rows:
            sums = products(shared, widths, rows)[upper].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()),
                 pa.array([str(one) for one in sums]).cast(pa.decimal128(38, 0))], ["i", "j", "total"])

    found = (fit.mapInArrow(count, "i int, j int, total decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    return {(row.i, row.j): int(row.total) for row in found}


@dataclass(frozen=True)
class Whitening:
    """What turns whole entries into whitened components.

    ``axes`` has a unit eigenvector of the covariance per column, by falling
    ``variances``; ``explained`` is each one's share of the whole variance.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(entries: DataFrame, components: int = 16) -> Whitening:
    """Learns from the distinct vectors among ``entries.x``.

    There are fewer components where the vectors span fewer dimensions.
    """
    fit = stored(entries.select("x").distinct(), "whitening-fit")
    n, sums, least, most = _ranges(fit)
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    totals = _products(fit, least, most)
    rest = [total - n * low for total, low in zip(sums, least)]
    covariance = np.zeros((len(sums), len(sums)))
    for (i, j), total in totals.items():
        covariance[i, j] = covariance[j, i] = (n * total - rest[i] * rest[j]) / (n * n)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    spanned = values > 1e-12 * trace
    values, vectors = values[spanned], vectors[:, spanned]
    spread = vectors / np.sqrt(values)
    error = np.abs(spread.T @ covariance @ spread - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, vectors, values, values / trace if len(values) else values, float(error))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """``x`` less its mean, and the exact sum of squares of ``n`` times that."""
    most = max((abs(n * int(edge) - total) for edges in (x.min(axis=0), x.max(axis=0))
                for edge, total in zip(edges.tolist(), sums)), default=0)
    exact = np.int64 if most ** 2 * len(sums) < _SAFE and n * int(np.abs(x).max()) < _SAFE else object
    apart = x.astype(exact) * n - np.array(sums, exact)
    return (apart / n).astype(np.float64), (apart * apart).sum(axis=1)


def whitened(vectors: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """The leading whitened components of every usable vector, a row for each.

    Columns: ``vec_id``, ``component`` from 1, ``n`` (distinct vectors that the
    whitening was learnt from), ``deviation`` (sum of squares of ``n`` times the
    distance from the mean), ``whitened``, ``explained`` (share of the variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).

    Vectors that are null, or hold null or non-finite entries, are left out, as are those
    of another length than most and rows without an id.  Repeated rows stay, but count
    once for the fit.  Components without variance are left out: no rows come back if
    all vectors are equal.
    """
    entries = whole_entries(vectors, scale, shift)
    model = fit_whitening(entries, components)
    spread = model.axes / np.sqrt(model.variances)
    count = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _matrices(batches, len(model.sums)) if count else ():
            if not len(x):
                continue
            apart, deviation = _deviations(x, model.n, model.sums)
            rows = np.repeat(np.arange(len(x)), count)
            squares = pa.array([str(one) for one in deviation.tolist()]).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1), len(x)), pa.int32()),
                 pa.array(np.full(len(rows), model.n)), squares.take(pa.array(rows)), pa.array((apart @ spread).ravel()),
                 pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(rows), model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return entries.mapInArrow(project, _RESULT)
