"""Documents with equal texts, found through an extendible-hash index.

Texts are equal if they agree byte for byte once white space (space and the
control characters 9 to 13) is deleted.  A directory over the leading bits of the
texts' hashes starts with one bucket and doubles whenever a bucket that holds too
many bytes has to be split.  Each bucket belongs to one task, which reads its
texts in the order of their hashes and compares those with equal hashes byte by
byte, chaining different ones.  The index itself, written to the shared folder,
holds ids and hashes but no texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.llm.storage import id_and_text, stored
from pairtrend.llm.words import slices

_DEPTH = 16
_WHITE = bytes([32, *range(9, 14)])
_MEMBERS = "doc_ids array<long>, chars array<long>"


def bucket_directory(cell_bytes: dict[int, int], bucket_bytes: int) -> list[int]:
    """The bucket of each cell, a cell being the first ``_DEPTH`` bits of a hash.

    Buckets over ``bucket_bytes`` are split by their next bit until they fit or
    hold a single cell.
    """
    sums = np.zeros((1 << _DEPTH) + 1, np.int64)
    for cell, size in cell_bytes.items():
        sums[cell + 1] = size
    sums = np.cumsum(sums)
    directory, depth = [(0, 0)], 0
    while depth < _DEPTH:
        width = 1 << (_DEPTH - depth)
        full = {bucket for i, bucket in enumerate(directory)
                if bucket[1] == depth and sums[(i + 1) * width] - sums[i * width] > bucket_bytes}
        if not full:
            break
        depth += 1
        directory = [(i, depth) if directory[i // 2] in full else directory[i // 2]
                     for i in range(2 * len(directory))]
    number = {bucket: n for n, bucket in enumerate(dict.fromkeys(directory))}
    return [number[bucket] for bucket in directory for _ in range(1 << (_DEPTH - depth))]


def _normalised(batch: pa.RecordBatch) -> list[bytes]:
    texts = pc.fill_null(batch.column("text"), "").cast(pa.binary()).to_pylist()
    return [text.translate(None, _WHITE) for text in texts]


def _cell(digest: bytes) -> int:
    return int.from_bytes(digest[:4], "big") >> (32 - _DEPTH)


def equal_texts(documents: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """The index: entries of documents with equal texts.

    Returns ``doc_ids``, ``chars`` (code points of each one's text), ``digest``
    (SHA-256 of the normalised text) and ``chain``; equal texts agree in the last
    two.  A text has an entry for every batch that holds it, so however many
    documents share a text, it has few entries.
    Null texts are empty, and empty texts equal one another.  Rows without an id
    are left out; rows that repeat an id stay separate.
    """
    texts = id_and_text(documents)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes: dict[int, int] = {}
            for text in set(_normalised(batch)):
                cell = _cell(hashlib.sha256(text).digest())
                sizes[cell] = sizes.get(cell, 0) + len(text)
            yield pa.RecordBatch.from_pydict({"cell": pa.array(list(sizes), pa.int32()),
                                              "size": pa.array(list(sizes.values()), pa.int64())})

    cells = texts.mapInArrow(measure, "cell int, size long").groupBy("cell").agg(F.sum("size"))
    # At most 2 ** _DEPTH rows.
    directory = bucket_directory({cell: size for cell, size in cells.collect()}, bucket_bytes)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per different text of a slice, with the documents that have it."""
        for batch in slices(batches):
            found: dict[bytes, tuple[list[int], list[int]]] = {}
            chars = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
            for text, doc_id, length in zip(_normalised(batch), batch.column("doc_id").to_pylist(), chars):
                ids, lengths = found.setdefault(text, ([], []))
                ids.append(doc_id)
                lengths.append(length)
            digests = [hashlib.sha256(text).digest() for text in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([directory[_cell(digest)] for digest in digests], pa.int32()),
                 pa.array(digests, pa.binary()), pa.array(list(found), pa.binary()),
                 pa.array([ids for ids, _ in found.values()], pa.list_(pa.int64())),
                 pa.array([lengths for _, lengths in found.values()], pa.list_(pa.int64()))],
                ["bucket", "digest", "data", "doc_ids", "chars"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, different = None, []
        for batch in batches:
            chains = []
            for key, text in zip(batch.column("digest").to_pylist(), batch.column("data").to_pylist()):
                if key != digest:
                    digest, different = key, []
                if text not in different:
                    different.append(text)
                chains.append(different.index(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(chains, pa.int32()), batch.column("doc_ids"),
                 batch.column("chars")], ["digest", "chain", "doc_ids", "chars"])

    index = (texts.mapInArrow(entries, f"bucket int, digest binary, data binary, {_MEMBERS}")
             .repartition(max(directory) + 1, "bucket").sortWithinPartitions("bucket", "digest")
             .mapInArrow(chain, f"digest binary, chain int, {_MEMBERS}"))
    return stored(index, "text-index")


def exact_copies(documents: DataFrame) -> DataFrame:
    """Which document of each class of equal texts stays: the longest original
    text in code points, then the smallest id.

    A row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text in lower-case hexadecimal.
    """
    index = equal_texts(documents)
    members = F.zip_with("chars", "doc_ids", lambda chars, doc_id: F.struct(chars.alias("chars"), (-doc_id).alias("id")))
    classes = index.groupBy("digest", "chain").agg(
        F.max(F.array_max(members)).alias("best"), F.sum(F.size("doc_ids")).alias("group_size"))
    return (index.join(classes, ["digest", "chain"])
            .select(F.explode("doc_ids").alias("doc_id"), (-F.col("best.id")).alias("keep_id"), "group_size", "digest")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
