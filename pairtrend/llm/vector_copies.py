"""Near copies among embeddings, by neighbour descent.

Equal vectors are taken together first.  Vectors of one label that fall on the
same side of random planes meet in a task, several times over, so that close ones
hardly ever miss each other.  There each vector starts with the neighbours it
shares a small cell with, and then keeps looking among its neighbours' neighbours.
Vectors whose list is full of close ones are compared with all others.
A few others that have close ones are compared too, to see whether enough was found;
if not, the search goes on with longer lists.

Links at the threshold form groups.  The number of links of each vector is then
counted exactly within its group, in blocks, so no list limits it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.llm.components import components
from pairtrend.llm.storage import sized, stored

_TASK_VECTORS = 4096


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(np.float64)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _better(units: np.ndarray, near: np.ndarray, others: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` closest different vectors among known and further neighbours."""
    out = np.empty((len(units), size), np.int64)
    for start in range(0, len(units), 256):
        rows = np.arange(start, min(start + 256, len(units)))
        both = np.sort(np.concatenate([near[rows], others[rows]], axis=1), axis=1)
        value = np.einsum("nd,ncd->nc", units[rows], units[both])
        value[:, 1:][both[:, 1:] == both[:, :-1]] = -2
        value[both == rows[:, None]] = -3
        best = np.argpartition(-value, size - 1, axis=1)[:, :size]
        out[rows] = np.take_along_axis(both, best, axis=1)
    return out


def _all_links(units: np.ndarray, chosen: np.ndarray, cosine: float) -> np.ndarray:
    """Pairs that join the chosen vectors with every vector close to them."""
    group, pairs = np.arange(len(units)), [np.zeros((0, 2), np.int64)]
    for start in range(0, len(chosen), 256):
        rows = chosen[start:start + 256]
        for i, close in zip(rows.tolist(), units[rows] @ units.T >= cosine):
            others = np.flatnonzero(close & (group != group[i]))
            if len(others):
                apart, first = np.unique(group[others], return_index=True)
                pairs.append(np.column_stack([np.full(len(first), i), others[first]]))
                joined = np.zeros(len(units), bool)
                joined[apart] = True
                group[joined[group]] = group[i]
    return np.concatenate(pairs)


def _recall(units: np.ndarray, near: np.ndarray, chosen: np.ndarray, cosine: float) -> float:
    """The share of close vectors that the lists hold, over about 64 chosen vectors that have any."""
    shares: list[float] = []
    for start in range(0, len(chosen), 256):
        rows = chosen[start:start + 256]
        close = units[rows] @ units.T >= cosine
        close[np.arange(len(rows)), rows] = False
        shares += [np.isin(np.flatnonzero(row), near[i]).mean() for i, row in zip(rows, close) if row.any()]
        if len(shares) >= 64:
            break
    return float(np.mean(shares)) if shares else 1.0


def close_pairs(units: np.ndarray, cosine: float, seed: int = 1) -> np.ndarray:
    """Pairs of unit vectors with at least the given cosine, enough to join groups."""
    count, search = len(units), units.astype(np.float32)
    if count <= 512:
        a, b = np.nonzero(np.triu(units @ units.T >= cosine, 1))
        return np.column_stack([a, b])
    rng = np.random.default_rng(seed)
    size, near = 12, rng.integers(0, count, (count, 12))
    while True:
        for _ in range(8):  # cells of about 64 vectors on the same side of random planes
            planes = rng.standard_normal((units.shape[1], max(1, round(math.log2(count / 64)))))
            side = (search @ planes.astype(np.float32) > 0) @ (1 << np.arange(planes.shape[1]))
            order = np.lexsort((search @ rng.standard_normal(units.shape[1]).astype(np.float32), side))
            edges = np.unique(np.concatenate([np.flatnonzero(np.diff(side[order], prepend=-1)), np.arange(0, count, 256), [count]]))
            met = np.empty((count, 8), np.int64)
            for a, b in zip(edges.tolist(), edges[1:].tolist()):
                own = order[a:b]
                value = search[own] @ search[own].T
                np.fill_diagonal(value, -2)
                met[own] = own[np.argsort(-value, axis=1)[:, np.arange(8) % len(own)]]
            near = _better(search, near, met, size)
        for _ in range(6):  # neighbours of neighbours
            new = _better(search, near, near[near[:, :8]].reshape(count, -1), size)
            changed = np.mean(np.sort(new, axis=1) != np.sort(near, axis=1))
            near = new
            if changed < 0.001:
                break
        pairs = np.column_stack([np.repeat(np.arange(count), size), near.ravel()])
        value = np.einsum("nd,nd->n", units[pairs[:, 0]], units[pairs[:, 1]])
        close = (value >= cosine).reshape(count, size)
        full = close.all(axis=1)
        if _recall(units, near, rng.permutation(np.flatnonzero(~full)), cosine) >= 0.98:
            return np.concatenate([pairs[(close & ~full[:, None]).ravel()], _all_links(units, np.flatnonzero(full), cosine)])
        if size < 48:
            near, size = np.concatenate([near, rng.integers(0, count, (count, size))], axis=1), 2 * size


def _forest(pairs: np.ndarray, count: int) -> list[tuple[int, int]]:
    group = list(range(count))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    kept = []
    for a, b in pairs.tolist():
        if (x := root(a)) != (y := root(b)):
            group[x] = y
            kept.append((a, b))
    return kept


def near_copies(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Groups of vectors of equal labels linked by their cosine, in double precision.

    Needs ``vec_id``, ``embedding`` and ``label``.  Returns ``vec_id``, ``n_links``,
    ``component_id`` (smallest id reachable by links) and ``kept`` (the two ids are
    equal).  Vectors without a label, null, empty or zero ones and those with null
    or non-finite parts are linked with nothing, as are vectors of different
    lengths.  Rows without an id are left out; ids are expected to be unique.
    """
    usable = (F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    every = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("embedding")).withColumn(
        # Null where the vector is linked with nothing; lengths never mix.
        "label", F.when(usable, F.concat(F.size("embedding").cast("string"), F.lit(" "), F.col("label"))))
    classes = stored(every.where("label IS NOT NULL").groupBy("label", "embedding")
                     .agg(F.min("vec_id").alias("item"), F.count("*").alias("copies")), "vector-classes")
    angle = math.acos(cosine) / math.pi
    planes = F.greatest(F.lit(0), F.ceil(F.log2(F.col("size") / _TASK_VECTORS))).cast("int")
    rounds = F.when(F.col("planes") == 0, 1).otherwise(
        F.ceil(F.lit(math.log(0.002)) / F.log(1 - F.pow(F.lit(1 - angle), F.col("planes"))))).cast("int")
    plan = (classes.groupBy("label").agg(F.count("*").alias("size"))
            .withColumn("planes", planes).withColumn("rounds", rounds).drop("size"))

    def place(batches):
        for batch in batches:
            sizes, bits, repeats = (column.to_numpy() for column in (
                batch.column("embedding").value_lengths(), batch.column("planes"), batch.column("rounds")))
            alike, which = np.unique(np.column_stack([sizes, bits, repeats]), axis=0, return_inverse=True)
            for kind, (length, planes, rounds) in enumerate(alike.tolist()):
                every = np.flatnonzero(which.ravel() == kind)
                normal = np.random.default_rng(11).standard_normal((rounds * planes, length))
                for start in range(0, len(every), 1024):
                    rows = every[start:start + 1024]
                    some = batch.take(pa.array(rows))
                    values = some.column("embedding").flatten().to_numpy().reshape(len(rows), length)
                    cells = (values @ normal.T > 0).reshape(len(rows), rounds, planes) @ (1 << np.arange(planes, dtype=np.int64))
                    again = pa.array(np.repeat(np.arange(len(rows)), rounds))
                    yield pa.RecordBatch.from_arrays(
                        [some.column("label").take(again), some.column("item").take(again),
                         pa.array(np.tile(np.arange(rounds, dtype=np.int32), len(rows))), pa.array(cells.ravel().astype(np.int64))],
                        ["label", "item", "round", "cell"])

    cells = classes.join(plan, "label").mapInArrow(place, "label string, item long, round int, cell long")
    cells = stored(cells, "vector-cells")
    # A large cell is cut into blocks, and each task takes two of them.
    size = F.count("*")
    blocks = F.when(size <= 2 * _TASK_VECTORS, 1).otherwise(F.ceil(size / _TASK_VECTORS)).cast("int").alias("blocks")
    tasks = F.greatest(F.lit(1), F.col("blocks").cast("long") * (F.col("blocks") - 1) / 2)
    # Planes hardly divide vectors of similar directions: such a label is searched once as a whole.
    whole = (classes.groupBy("label").agg(blocks).select("label", tasks.alias("once"))
             .join(cells.groupBy("label", "round", "cell").agg(blocks).groupBy("label").agg(F.sum(tasks).alias("often")), "label")
             .select("label", (F.col("once") <= F.col("often")).alias("whole")))
    cells = (cells.join(sized(stored(whole, "vector-labels")), "label").where("round = 0 OR NOT whole")
             .withColumn("cell", F.when(F.col("whole"), 0).otherwise(F.col("cell"))))
    block = F.pmod(F.xxhash64("item", "round"), F.col("blocks")).cast("int")
    parts = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))).otherwise(
        F.transform(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block),
                    lambda other: F.struct(F.least(block, other).alias("a"), F.greatest(block, other).alias("b"))))

    def search(table: pa.Table) -> pa.Table:
        items = table.column("item").to_numpy()
        units = _units(_matrix(table.column("embedding")))
        found = np.array(_forest(close_pairs(units, cosine), len(items)), np.int64).reshape(-1, 2)
        return pa.table({"a": pa.array(items[found[:, 0]]), "b": pa.array(items[found[:, 1]])})

    keys = ["label", "round", "cell", "part"]
    sizes = sized(stored(cells.groupBy("label", "round", "cell").agg(blocks), "vector-cell-sizes"))
    links = (cells.join(sizes, ["label", "round", "cell"])
             .withColumn("part", F.explode(parts))
             .join(classes.select("item", "embedding"), "item").select(*keys, "item", "embedding")
             .repartition(*keys).groupBy(*keys).applyInArrow(search, "a long, b long"))
    groups = sized(stored(components(links), "vector-groups"))

    members = groups.join(classes, "item")
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / _TASK_VECTORS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least("block", other).alias("a"), F.greatest("block", other).alias("b")))

    def count(table: pa.Table) -> pa.Table:
        units, copies = _units(_matrix(table.column("embedding"))), table.column("copies").to_numpy()
        side = table.column("block").to_numpy()
        sums = np.zeros(len(units), np.int64)
        for own in np.unique(side):
            mine = np.flatnonzero(side == own)
            other = np.flatnonzero(side != own) if len(np.unique(side)) > 1 else mine
            for rows in np.array_split(mine, len(mine) // 512 + 1):
                close = units[rows] @ units[other].T >= cosine
                close &= rows[:, None] != other
                sums[rows] += close @ copies[other]
        return pa.table({"item": table.column("item"), "others": pa.array(sums)})

    others = (members.join(blocks, "component").withColumn("block", block)
              .select("component", "item", "embedding", "copies", "block", F.explode(pairs).alias("pair"))
              .repartition("component", "pair").groupBy("component", "pair").applyInArrow(count, "item long, others long")
              .groupBy("item").agg(F.sum("others").alias("others")))
    named = (classes.select("item", "label", "embedding", "copies").join(groups, "item", "left").join(others, "item", "left")
             .select("label", "embedding", F.coalesce("component", "item").alias("component"),
                     (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (every.join(named, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
