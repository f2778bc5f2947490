"""Documents linked by the Jaccard similarity of their word n-grams, exactly.

The join works on sets of distinct hashes of ``width`` consecutive words.

1. A set can only be linked if enough of its n-grams occur in another set.  The
   n-grams whose hash is below one limit for all sets, about a third, already rule
   out most sets: one that is found in no other sample is in no other set.
2. The others are ordered by how many sets hold each n-gram, the rarest first.
   Linked sets share an n-gram among the first of each, so sets that meet there,
   directly or through others, form a region; no link leaves a region.
3. Inside a region an index lists, for each n-gram, the sets that hold it by the
   position it has there.  A set reads only the first block of each list, up to
   the last position that still allows enough common n-grams.  Before it is
   compared, answers are derived from those of the most similar set seen so far:
   what that set shares with a third one bounds what this one can share with it.

Large regions are cut into blocks, and tasks take pairs of blocks.  A task returns
the links that join its sets into groups, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairtrend.llm.components import components
from pairtrend.llm.storage import broadcast_up_to, id_and_text, stored
from pairtrend.llm.words import hashes, mixed, sequence_hashes, slices, split_words

_SAMPLED = np.uint64(int(0.35 * 2**64))
_BLOCK_ITEMS = 2_000_000


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, A-Z in lower case."""
    codes, vocabulary, starts = split_words(texts, lower=True)
    words = hashes(vocabulary)[codes]
    grams = sequence_hashes(words, width)
    for start, end in zip(starts.tolist(), starts[1:].tolist()):
        if end - start >= width:
            yield np.unique(grams[start:end - width + 1])
        elif end > start:  # fewer words: the whole sequence, told apart by its length
            yield sequence_hashes(words[start:end], end - start) + np.uint64(end - start)
        else:
            yield np.zeros(0, np.uint64)


def _fingerprint(items: np.ndarray) -> tuple[int, int]:
    """Two 64-bit numbers that equal sets share."""
    if not len(items):
        return 0, 0
    return (int(np.bitwise_xor.reduce(mixed(items)).view(np.int64)),
            int(mixed(items ^ np.uint64(0x5DEECE66D)).sum().view(np.int64)))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _required(a, b, percent: int):
    """Common items that sets of ``a`` and ``b`` items need for ``percent`` similarity."""
    return -(-percent * (a + b) // (100 + percent))


def region_links(sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the given sets into groups of linked ones, as places in the list.

    Sets are compared if their ``sides`` differ or all sides are the same.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    sides = np.asarray(sides)[order]
    one_side = len(np.unique(sides)) < 2
    items, codes, counts = np.unique(np.concatenate([sets[i] for i in order]),
                                     return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(order)), sizes)
    by_rarity = np.lexsort((codes, counts[codes], owner))
    codes = codes[by_rarity]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    position = np.arange(len(codes)) - starts[owner]
    needed = -(-percent * sizes // 100)
    front = position <= (sizes - needed)[owner]
    listed = np.lexsort((position[front], codes[front]))
    list_set, list_position = owner[front][listed], position[front][listed]
    list_start = np.searchsorted(codes[front][listed], np.arange(len(items) + 1))
    group = list(range(len(order)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    marked = np.zeros(len(items), bool)
    answers: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    links = []
    for i in range(1, len(order)):
        last = int(sizes[i] - needed[i])
        own = codes[starts[i]:starts[i + 1]]
        found = []
        for code in own[:last + 1].tolist():
            a, b = int(list_start[code]), int(list_start[code + 1])
            if b - a > 1:  # positions rise within a list: what follows the block is skipped
                found.append(list_set[a:a + int(np.searchsorted(list_position[a:b], last, "right"))])
        if not found:
            continue
        seen, votes = np.unique(np.concatenate(found), return_counts=True)
        fits = (seen < i) & (sizes[seen] >= needed[i])
        if not one_side:
            fits &= sides[seen] != sides[i]
        seen, votes = seen[fits], votes[fits]
        if not len(seen):
            continue
        marked[own] = True

        def common(others: np.ndarray) -> np.ndarray:
            return np.array([np.count_nonzero(marked[codes[starts[j]:starts[j + 1]]]) for j in others.tolist()], np.int64)

        nearest = int(seen[np.argmax(votes)])
        shared = common(np.array([nearest]))
        checked, counts_checked = [np.array([nearest])], [shared]
        if shared[0] >= _required(sizes[i], sizes[nearest], percent) and root(i) != root(nearest):
            group[root(i)] = root(nearest)
            links.append((order[i], order[nearest]))
        rest = seen[seen != nearest]
        if nearest in answers and len(rest):
            known, overlap = answers[nearest]
            place = np.minimum(np.searchsorted(known, rest), len(known) - 1)
            bound = np.where(known[place] == rest, overlap[place] + sizes[i] - shared[0], sizes[i])
            rest = rest[bound >= _required(sizes[rest], sizes[i], percent)]
        mine = root(i)
        rest = rest[np.fromiter((root(j) != mine for j in rest.tolist()), bool, len(rest))]
        overlap = common(rest)
        for j in rest[overlap >= _required(sizes[rest], sizes[i], percent)].tolist():
            if root(j) != root(i):
                group[root(i)] = root(j)
                links.append((order[i], order[j]))
        checked, counts_checked = np.concatenate([*checked, rest]), np.concatenate([*counts_checked, overlap])
        by_place = np.argsort(checked)
        answers[i] = checked[by_place], counts_checked[by_place]
        marked[own] = False
    return links


def shingle_sets(documents: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and the fingerprint ``high``, ``low`` of each set."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(len(items), *_fingerprint(items)) for items in _sets(batch.column("text"), width)]
            sizes, highs, lows = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, highs, lows))],
                ["doc_id", "n_shingles", "high", "low"])

    return id_and_text(documents).mapInArrow(measure, "doc_id long, n_shingles long, high long, low long")


def _alone(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Sets (``low``) and how many of their hashes below the limit no other set holds."""
    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            different = {}
            for items in _sets(batch.column("text"), width):
                if len(items):
                    different[_fingerprint(items)[1]] = items[:np.searchsorted(items, _SAMPLED)]
            parts = list(different.values())
            lows = np.repeat(np.array(list(different), np.int64), [len(part) for part in parts])
            items = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(lows)], ["item", "low"])

    return (id_and_text(documents).mapInArrow(sampled, "item long, low long")
            .groupBy("item").agg(F.min("low").alias("low"), F.max("low").alias("other")).where("low = other")
            .groupBy("low").agg(F.count("*").alias("alone")))


def linked_documents(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """The group of documents that each document is linked with.

    Documents are linked if their sets of ``width``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100.  Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id reachable by links.  Fewer than ``width``
    words count as one n-gram; null texts and texts without words are linked with
    nothing.  Rows without an id are left out; rows that repeat an id are judged
    each by its own text.
    """
    sets = stored(shingle_sets(documents, width), "shingle-sets")
    classes = (sets.where("n_shingles > 0").groupBy("low")
               .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")))
    spare = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    likely = stored(classes.join(_alone(documents, width, percent), "low", "left")
                    .where(F.coalesce("alone", F.lit(0)) <= spare).select("low", "doc_id"), "likely-sets")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = {}
            for items, low in zip(_sets(batch.column("text"), width), batch.column("low").to_pylist()):
                if _fingerprint(items)[1] == low:  # else another row with the same id
                    found[low] = items
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), _lists(list(found.values()))], ["low", "items"])

    items = stored(id_and_text(documents).join(broadcast_up_to(likely), "doc_id").select("low", "text")
                   .mapInArrow(whole, "low long, items array<long>").dropDuplicates(["low"]), "likely-items")
    # The first n-grams of each set, rarest first, that another set holds too.
    entries = items.select("low", F.size("items").alias("n"), F.explode("items").alias("item"))
    entries = entries.withColumn("holders", F.count("*").over(Window.partitionBy("item")))
    rank = F.row_number().over(Window.partitionBy("low").orderBy("holders", "item"))
    front = entries.withColumn("rank", rank).where(
        (F.col("rank") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1) & (F.col("holders") > 1))
    meeting = front.select("low", F.min("low").over(Window.partitionBy("item")).alias("first"))
    regions = stored(components(meeting.distinct()), "regions").withColumnRenamed("item", "low")

    members = regions.join(items, "low")
    blocks = (regions.join(items.select("low", F.size("items").alias("n")), "low").groupBy("component")
              .agg(F.ceil(F.sum("n") / _BLOCK_ITEMS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("low"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b")))

    def compare(table: pa.Table) -> pa.Table:
        lows = table.column("low").to_pylist()
        found = region_links([one.values.to_numpy().view(np.uint64) for one in table.column("items")],
                             table.column("block").to_numpy(), percent)
        return pa.table({"a": pa.array([lows[i] for i, _ in found], pa.int64()),
                         "b": pa.array([lows[j] for _, j in found], pa.int64())})

    links = (members.join(blocks, "component").withColumn("block", block)
             .select("component", "low", "items", "block", F.explode(pairs).alias("pair"))
             .repartition("component", "pair").groupBy("component", "pair").applyInArrow(compare, "a long, b long"))
    groups = stored(components(links), "set-groups").withColumnRenamed("item", "low")
    named = (groups.join(classes, "low").withColumn("component_id", F.min("doc_id").over(Window.partitionBy("component")))
             .select("low", "component_id"))
    alone = classes.join(groups, "low", "left_anti").select("low", F.col("doc_id").alias("component_id"))
    return (sets.join(named.union(alone), "low", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
