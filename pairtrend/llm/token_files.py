"""Files of token ids in patched frame-of-reference blocks.

A file is a Parquet table whose rows are segments of about a million ids.  The
``data`` of a segment holds blocks of 256 ids (little-endian numbers):

* header: number of ids, of blocks and of exceptions (3 x uint32);
* per block: smallest id (uint32), bit width (uint8), first byte of the block's
  packed ids (uint32) and first exception (uint32), so any block can be read alone;
* packed ids: each id less the block's smallest, in ``width`` bits, where the
  width suits 90 % of the block; of larger ones only the low bits are here;
* exceptions: place in the block (uint8) and the bits above the width (uint32).

Next to ``data`` stand the ids and sizes of the segment's documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairtrend.llm.storage import id_and_text
from pairtrend.llm.tokens import encoder
from pairtrend.llm.words import slices

BLOCK = 256
_FITTING = 0.9
_SEGMENT = ("part int, segment long, n_ids long, doc_ids array<long>, sizes array<long>, data binary")


def encode_ids(ids: np.ndarray) -> bytes:
    """The blocks of unsigned 32-bit ids, as the module text describes them."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK, np.uint32)
    padded[:len(ids)] = ids
    padded[len(ids):] = ids[-1] if len(ids) else 0
    rows = padded.reshape(blocks, BLOCK)
    least = rows.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = rows - least[:, None]
    at = int(_FITTING * (BLOCK - 1))
    common = np.partition(rest, at, axis=1)[:, at] if blocks else least
    width = np.frexp(common.astype(np.float64))[1].astype(np.uint8)
    sizes = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for bits in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == bits)
        flags = (rest[own][:, :, None] >> np.arange(bits, dtype=np.uint32)) & np.uint32(1)
        data = np.packbits(flags.reshape(len(own), -1).astype(np.uint8), axis=1, bitorder="little")
        packed[starts[own][:, None] + np.arange(data.shape[1])] = data
    high = (rest.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype(np.uint32)
    block, place = np.nonzero(high)
    first = np.searchsorted(block, np.arange(blocks))
    return b"".join([
        np.array([len(ids), blocks, len(block)], "<u4").tobytes(), least.astype("<u4").tobytes(),
        width.tobytes(), starts.astype("<u4").tobytes(), first.astype("<u4").tobytes(),
        packed.tobytes(), place.astype(np.uint8).tobytes(), high[block, place].astype("<u4").tobytes()])


def decode_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids ``start`` to ``stop`` of a segment, from their own blocks alone."""
    count, blocks, exceptions = np.frombuffer(data, "<u4", 3).tolist()
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.zeros(0, np.uint32)
    at = 12
    least = np.frombuffer(data, "<u4", blocks, at)
    width = np.frombuffer(data, np.uint8, blocks, at := at + 4 * blocks)
    starts = np.frombuffer(data, "<u4", blocks, at := at + blocks)
    first = np.append(np.frombuffer(data, "<u4", blocks, at := at + 4 * blocks), exceptions)
    packed = at + 4 * blocks
    place_at = len(data) - 5 * exceptions
    body = np.frombuffer(data, np.uint8, place_at - packed, packed)
    a, b = start // BLOCK, -(-stop // BLOCK)
    out = np.zeros((b - a, BLOCK), np.uint32)
    for bits in np.unique(width[a:b][width[a:b] > 0]).tolist():
        own = np.flatnonzero(width[a:b] == bits)
        rows = body[starts[a:b][own].astype(np.int64)[:, None] + np.arange(bits * BLOCK // 8)]
        flags = np.unpackbits(rows, axis=1, bitorder="little").reshape(len(own), BLOCK, bits)
        out[own] = flags @ (np.uint32(1) << np.arange(bits, dtype=np.uint32))
    x, y = int(first[a]), int(first[b])
    place = np.frombuffer(data, np.uint8, exceptions, place_at)[x:y]
    high = np.frombuffer(data, "<u4", exceptions, place_at + exceptions)[x:y]
    block = np.repeat(np.arange(b - a), np.diff(first[a:b + 1].astype(np.int64)))
    out[block, place] |= high << width[a:b][block].astype(np.uint32)
    out += least[a:b, None]
    return out.reshape(-1)[start - a * BLOCK:stop - a * BLOCK]


def write_token_file(documents: DataFrame, tokenizer: str, path: str, end: int) -> None:
    """Writes the ids of all documents, in the order of ``doc_id``, to ``path``.

    ``end`` follows each document.  The texts are put in order first and encoded
    where they arrive, so ids are never shuffled.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for segment, batch in enumerate(slices(batches)):
            ids, starts = encoder(tokenizer).encode(batch.column("text"), end)
            row = {"part": part, "segment": segment, "n_ids": len(ids),
                   "doc_ids": batch.column("doc_id").to_pylist(), "sizes": np.diff(starts),
                   "data": encode_ids(ids)}
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[name]], kind) for name, kind in zip(
                    row, (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
                          pa.list_(pa.int64()), pa.binary()))], list(row))

    (id_and_text(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _SEGMENT)
     .write.option("compression", "none").parquet(path))


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """A row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the file, then one per segment; the data stay out of both.
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(before), F.lit(0)).alias("part_start"))
    starts = (segments.select("part", "segment", "n_ids").join(parts, "part")
              .select("part", "segment", (F.coalesce(F.sum("n_ids").over(inside), F.lit(0))
                                          + F.col("part_start")).alias("segment_start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = decode_ids(one["data"].as_py()).astype("<u4")
                sizes = one["sizes"].values.to_numpy()
                ends = np.cumsum(sizes)
                data = [ids[a:b].tobytes() for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [one["doc_ids"].values, pa.array(ends - sizes + one["segment_start"].as_py()),
                     pa.array(sizes), pa.array(data, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return (segments.join(F.broadcast(starts) if starts.count() <= 1_000_000 else starts, ["part", "segment"])
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
