"""How quality filters act on a corpus in every order they could be applied in.

Files of documents are read as a stream.  Each document becomes a mask of the filters
that it fails, and only counts of masks are kept: every order of the filters follows
from them.  Whether a text repeats one with a smaller id can change when that one
arrives later, so a keyed state holds the smallest id of every text and its mask; a
smaller id takes the earlier mask out of the counts again and puts it back as that of
a repeated text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pairtrend.llm.storage import new_path, stored
from pairtrend.llm.words import slices, split_words

#: The filters by letter: what a document that fails one is like.
FILTERS = {
    "A": "has too few words",
    "B": "has too few distinct words for its length",
    "C": "has too many capital letters A-Z for its length",
    "D": "has a mark that belongs to markup or code",
    "E": "has the same text as a document with a smaller id",
}
_BIT = {name: 1 << place for place, name in enumerate(FILTERS)}
_GOOD, _TOXIC = 32, 64
_MARKS = b"#$%&*|"
_TOGETHER = 1_000_000
_TEXT = ("high", "low")
_KEPT = (*_TEXT, "doc_id", "part", "mask", "n")


def failed_filters(texts: pa.Array, least_words: int = 200, distinct_percent: int = 50,
                   capital_percent: int = 3) -> np.ndarray:
    """Bits of the filters A to D that each text fails; null counts as empty."""
    texts = pc.fill_null(texts, "")
    rows = len(texts)
    codes, vocabulary, starts = split_words(texts)
    words = np.diff(starts)
    owner = np.repeat(np.arange(rows), words)
    pairs = np.sort(owner * (len(vocabulary) + 1) + codes)
    distinct = np.bincount(pairs[np.diff(pairs, prepend=-1) > 0] // (len(vocabulary) + 1), minlength=rows)
    data = texts.cast(pa.large_binary())
    edges = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + rows + 1]
    content = np.frombuffer(data.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    filled = np.flatnonzero(np.diff(edges))

    def count(chosen: np.ndarray) -> np.ndarray:
        out = np.zeros(rows, np.int64)
        if len(filled):
            out[filled] = np.add.reduceat(chosen, (edges[:-1] - edges[0])[filled], dtype=np.int64)
        return out

    marked = np.zeros(256, bool)
    marked[list(_MARKS)] = True
    size = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    capitals = count((content >= ord("A")) & (content <= ord("Z")))
    fails = {"A": words < least_words, "B": 100 * distinct < distinct_percent * words,
             "C": 100 * capitals > capital_percent * size, "D": count(marked[content]) > 0}
    return sum(_BIT[name] * failed.astype(np.int64) for name, failed in fails.items())


def _masks(documents: DataFrame, settings: dict[str, int]) -> DataFrame:
    """``doc_id``, ``part``, ``mask`` and the 128-bit hash of the text, in two numbers."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = pc.fill_null(batch.column("text"), "")
            digests = b"".join(map(xxhash.xxh3_128_digest, text.cast(pa.binary()).to_pylist()))
            high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(failed_filters(text, **settings)),
                 pa.array(high), pa.array(low)], ["doc_id", "part", "mask", *_TEXT])

    return documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part")
    ).mapInArrow(measure, "doc_id long, part string, mask long, high long, low long")


def least_ids(high: np.ndarray, low: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Whether each row has the smallest id of its text."""
    order = np.lexsort((doc_id, low, high))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    out = np.empty(len(order), bool)
    out[order] = doc_id[order] == doc_id[order][new][np.cumsum(new) - 1]
    return out


def _combined(rows: DataFrame, buckets: int) -> DataFrame:
    """Settles what a task can by itself, so that a very common text sends on few rows.

    Adds ``bucket``, by the hash of the text, ``n``, the number of equal rows, and
    ``settled``, true for rows whose text is known to have a smaller id.
    """
    def combine(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []

        def settled() -> pd.DataFrame:
            every = pd.concat(held)
            first = least_ids(*[every[name].to_numpy() for name in (*_TEXT, "doc_id")])
            least = every[first].groupby([*_TEXT, "doc_id", "part", "mask"], as_index=False).size()
            others = every[~first].assign(mask=lambda rows: rows["mask"] | _BIT["E"]).groupby(["part", "mask"], as_index=False).agg(
                size=("mask", "size"), high=("high", "first"), low=("low", "first"), doc_id=("doc_id", "first"))
            out = pd.concat([least.assign(settled=False), others.assign(settled=True)]).rename(columns={"size": "n"})
            return out.assign(bucket=out["high"] % buckets)

        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= _TOGETHER:
                yield settled()
                held.clear()
        if held:
            yield settled()

    return rows.mapInPandas(combine, "bucket long, high long, low long, doc_id long, part string, mask long, n long, settled boolean")


def _update(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds rows to the state of a bucket of texts and gives the changes of the counts."""
    kept = pa.ipc.open_stream(state.get[0]).read_all() if state.exists else None
    kept = {name: kept[name].to_numpy() for name in _KEPT} if kept else {name: np.zeros(0, np.int64) for name in _KEPT}
    for frame in frames:
        done = frame["settled"].to_numpy()
        rows = {name: frame[name].to_numpy() for name in _KEPT}
        every = {name: np.concatenate([kept[name], rows[name][~done]]) for name in _KEPT}
        first, old = least_ids(*[every[name] for name in (*_TEXT, "doc_id")]), len(kept["n"])
        # Earlier rows leave the counts if a smaller id came; new ones enter as what they are.
        lost = np.flatnonzero(~first[:old])
        into = every["mask"] | np.where(first, 0, _BIT["E"])
        yield pd.DataFrame({
            "part": np.concatenate([rows["part"][done], every["part"][lost], every["part"][lost], every["part"][old:]]),
            "mask": np.concatenate([rows["mask"][done], every["mask"][lost], into[lost], into[old:]]),
            "n": np.concatenate([rows["n"][done], -every["n"][lost], every["n"][lost], every["n"][old:]])})
        kept = {name: column[first] for name, column in every.items()}
    sink = pa.BufferOutputStream()
    table = pa.table(kept)
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))


def _added_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Changes of the counts, added up by part and mask within some thousand rows."""
    for frame in frames:
        out = frame.groupby(["part", "mask"], as_index=False)["n"].sum()
        yield out[out["n"] != 0]


def marked_labels(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``mark``, the bits of good and toxic documents, for those that have any.

    An id that is labelled twice has what any of its labels says.
    """
    bits = [F.max(F.when(F.col(name) == 1, bit).otherwise(0)) for name, bit in (("quality", _GOOD), ("toxic", _TOXIC))]
    return (labels.where("doc_id IS NOT NULL AND (quality = 1 OR toxic = 1)")
            .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg((bits[0] + bits[1]).cast("long").alias("mark")))


def count_masks(documents: DataFrame, labels: DataFrame, work: str, buckets: int = 1024, **settings: int) -> DataFrame:
    """Counts of documents by ``part`` and ``mask``, over all files that have landed.

    ``documents`` is a streaming table with ``doc_id``, ``text`` and ``lang``.  ``work``
    keeps the state and the counts: a later call with the same folder reads new files only.
    Each of the ``buckets`` of texts is one value of the state, about 40 bytes a text;
    take one for every 50,000 texts or so.  Their number must stay the same for a folder.
    """
    spark = documents.sparkSession
    masks = _masks(documents, settings).join(marked_labels(labels), "doc_id", "left").select(
        *_TEXT, "doc_id", "part", (F.col("mask") + F.coalesce("mark", F.lit(0))).alias("mask"))
    schema = "part string, mask long, n long"
    changes = _combined(masks, buckets).groupBy("bucket").applyInPandasWithState(
        _update, schema, "texts binary", "append", GroupStateTimeout.NoTimeout
    ).mapInPandas(_added_up, schema)
    (changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{work}/progress")
     .trigger(availableNow=True).start(f"{work}/changes").awaitTermination())
    return (spark.read.schema(schema).parquet(f"{work}/changes")
            .groupBy("part", "mask").agg(F.sum("n").alias("n")).where("n > 0"))


def filter_orders(counts: DataFrame) -> DataFrame:
    """What each filter does at each place of each order of all filters.

    A row per ``part``, ``filter_order`` and ``step`` from 1, with numbers of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail the filter but are gone
    already), ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (of
    the removed) and ``shapley``, what the filter removes in all orders together.
    """
    orders = ["".join(order) for order in permutations(FILTERS)]
    fails = F.col("mask").bitwiseAND(sum(_BIT.values()))

    def bits(letters: Column) -> Column:
        return sum(F.when(F.contains(letters, F.lit(name)), bit).otherwise(0) for name, bit in _BIT.items())

    # Of the filters that a document fails, each comes first in an equal share of the orders.
    rows = (counts.withColumn("fails", fails)
            .withColumn("share", F.when(fails > 0, F.lit(len(orders)) / F.bit_count(fails)).cast("long"))
            .withColumn("filter_order", F.explode(F.lit(orders)))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
            .withColumn("own", bits(F.substring("filter_order", F.col("step"), F.lit(1))))
            .withColumn("before", bits(F.left("filter_order", F.col("step") - 1))))
    failing = F.col("fails").bitwiseAND(F.col("own")) > 0
    gone = F.col("fails").bitwiseAND(F.col("before")) > 0

    def documents(chosen: Column, value: Column = F.col("n")) -> Column:
        return F.sum(F.when(chosen, value).otherwise(0)).cast("long")

    removed = failing & ~gone
    return rows.groupBy("part", "filter_order", "step").agg(
        documents(~failing & ~gone).alias("kept"), documents(removed).alias("removed"),
        documents(failing & gone).alias("redundant"), documents(F.col("fails") == F.col("own")).alias("unique_fails"),
        documents(removed & (F.col("mask").bitwiseAND(_GOOD) > 0)).alias("good_lost"),
        documents(removed & (F.col("mask").bitwiseAND(_TOXIC) > 0)).alias("toxic_lost"),
        documents(failing, F.col("n") * F.col("share")).alias("shapley"))


def audit(documents: DataFrame, labels: DataFrame, work: str | None = None, **settings: int) -> DataFrame:
    """The rows of ``filter_orders`` for a stream of documents, by language.

    Null texts are empty, null languages are the part with the empty name, and rows
    without an id are left out.  Rows that repeat an id count each; equal texts of one id
    do not fail the last filter for each other.  Without documents no rows come back.
    ``settings`` go to ``count_masks`` and ``failed_filters``.
    """
    work = work or new_path(documents.sparkSession, "filter-audit")
    return filter_orders(stored(count_masks(documents, labels, work, **settings), "mask-counts"))
