"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full pieces and one rest.  The
rests are packed by the sum-of-squares rule, the longest first: a piece goes to
the open sequence for which the squared numbers of open sequences per remaining
gap add up to the least afterwards, and to a new one if none has room.  That
keeps gaps of every size in stock, so later pieces find one that they fill.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.llm.storage import broadcast_up_to, id_and_text, stored
from pairtrend.llm.tokens import encoder
from pairtrend.llm.words import slices

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
_PLACES = "sequence_id long, offset long"


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset there of each piece, longest pieces first."""
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    open_count = np.zeros(capacity + 1, np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    created = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Moving a sequence from gap g to g - size changes the sum by this, halved.
        change = open_count[:capacity + 1 - size] - open_count[size:]
        if size < capacity:
            change[0] = -open_count[size]
        change = np.where(open_count[size:] > 0, change, np.iinfo(np.int64).max)
        gap = size + int(np.argmin(change))
        if not open_count[gap]:
            chosen, gap = created, capacity
            created += 1
        else:
            chosen = by_gap[gap].pop()
            open_count[gap] -= 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > size:
            by_gap[gap - size].append(chosen)
            open_count[gap - size] += 1
    return sequence, offset


def pieces(documents: DataFrame, tokenizer: str, length: int = 2048, end: int = 0) -> DataFrame:
    """Token ids of each document with ``end`` behind them, cut at ``length``.

    A row per piece: ``doc_id``, ``piece`` from 0, ``start`` in its document,
    ``length``, ``ids_crc32`` and ``ids``, the last as little-endian unsigned
    32-bit numbers.  An empty text is one piece holding ``end`` alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, starts = encoder(tokenizer).encode(batch.column("text"), end)
            sizes = np.diff(starts)
            counts = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = piece * length
            size = np.minimum(sizes[row] - begin, length)
            at = starts[row] + begin
            data = [ids[a:a + n].astype("<u4").tobytes() for a, n in zip(at.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                 pa.array(begin), pa.array(size), pa.array(list(map(zlib.crc32, data)), pa.int64()),
                 pa.array(data, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return id_and_text(documents).mapInArrow(cut, _PIECES)


def pack(parts: DataFrame, length: int = 2048, group_rows: int = 100_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` column.

    Rows are dealt by the hash of all their columns into groups of about ``group_rows``,
    each packed by one task, so that work and memory of a task stay the same for any
    input.  Every row is placed; a group leaves only its last few sequences unfilled.
    Columns named ``sequence_id`` or ``offset`` before are replaced.  Columns travel with
    their rows, so leave large ones out and join them later, as ``packed`` does.
    """
    parts = parts.drop("sequence_id", "offset")
    groups = max(1, -(-parts.count() // group_rows))
    names = parts.columns

    def place(table: pa.Table) -> pa.Table:
        group = table.column(len(names))[0].as_py()
        sequence, offset = sum_of_squares(table.column("length").to_numpy(), length)
        return (table.select(range(len(names)))
                .append_column("sequence_id", pa.array(sequence + (group << 40)))
                .append_column("offset", pa.array(offset)))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema)
    return (parts.withColumn("_packing_group", F.pmod(F.xxhash64(*[F.col(f"`{name}`") for name in names]), F.lit(groups)))
            .groupBy("_packing_group").applyInArrow(place, f"{schema}, {_PLACES}"))


def packed(documents: DataFrame, tokenizer: str, length: int = 2048, end: int = 0) -> DataFrame:
    """The ``pieces`` of all documents, token ids included, and their places in sequences.

    Only lengths are dealt out for packing; the ids stay where they were written.
    """
    parts = stored(pieces(documents, tokenizer, length, end).withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = stored(pack(parts.select("row", "length"), length).drop("length"), "places")
    return parts.join(broadcast_up_to(places), "row").drop("row")
