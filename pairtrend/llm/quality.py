"""Scoring the quality of texts with a generalised additive model.

A text is described by a few plain measures.  The model adds up one looked-up value
for each measure and one for some pairs of measures, so every score can be taken apart.
The tables are learnt by boosting: shallow trees, each over a single measure, take
turns at the error that is left; then the pairs that explain most of the rest get
trees over both measures.

The model is learnt from at most ``sample`` labelled texts; that bound does not depend
on the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.llm.words import slices, split_words

MEASURES = ("words", "word length", "distinct words", "distinct word pairs", "words that repeat the last one",
            "most frequent word", "lines", "capitals", "digits", "marks of sentences", "other marks", "non-ASCII",
            "words with marks inside or repeated")
_BINS = 32
_PAIR_BINS = 8
_RATE = 0.1
_LEAST_WEIGHT = 1.0
_CLASSES = {"capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "small": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
            "line": b"\n", "sentence": b".,;:'\"()-?", "mark": b"!#$%&*+/<=>@[\\]^_`{|}~"}


def _shares(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def _distinct(owner: np.ndarray, codes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct codes of each text, and how often its most frequent one occurs."""
    values, counts = np.unique(owner << 40 | codes, return_counts=True)
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, values >> 40, counts)
    return np.bincount(values >> 40, minlength=texts), most


def measures(texts: pa.Array) -> np.ndarray:
    """A row of ``MEASURES`` for each text; null counts as empty."""
    texts = pc.fill_null(texts, "")
    rows = len(texts)
    codes, vocabulary, starts = split_words(texts, lower=True)
    codes = codes.astype(np.int64)
    words = np.diff(starts)
    owner = np.repeat(np.arange(rows), words)
    distinct, most = _distinct(owner, codes, rows)
    follows = np.flatnonzero(owner[1:] == owner[:-1])
    _, pairs = np.unique(codes[follows] * (len(vocabulary) + 1) + codes[follows + 1], return_inverse=True)
    distinct_pairs, _ = _distinct(owner[follows], pairs, rows)
    again = np.bincount(owner[follows][codes[follows] == codes[follows + 1]], minlength=rows)
    odd = pc.match_substring_regex(vocabulary, r"[!#$%&*+/<=>@\\^_|~]{2,}|^[|]|[a-z][!#$%&*+<=>@\\^|~][a-z]")
    odd = np.bincount(owner, odd.to_numpy(zero_copy_only=False)[codes], rows) if len(codes) else np.zeros(rows)

    data = texts.cast(pa.large_binary())
    edges = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + rows + 1]
    content = np.frombuffer(data.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    size = np.diff(edges)
    filled = np.flatnonzero(size)

    def count(chosen: np.ndarray) -> np.ndarray:
        out = np.zeros(rows)
        if len(filled):
            out[filled] = np.add.reduceat(chosen, (edges[:-1] - edges[0])[filled], dtype=np.int64)
        return out

    kind = np.zeros(256, np.uint8)
    for number, letters in enumerate(_CLASSES.values(), 1):
        kind[list(letters)] = number
    kinds = kind[content]
    found = {name: count(kinds == number) for number, name in enumerate(_CLASSES, 1)}
    other = count(content >= 0x80)
    letters = found["capital"] + found["small"] + other
    return np.column_stack([
        np.log1p(words), _shares(letters, words), _shares(distinct, words), _shares(distinct_pairs, words - 1),
        _shares(again, words), _shares(most, words), _shares(found["line"], words), _shares(found["capital"], letters),
        _shares(found["digit"], size), _shares(found["sentence"], size), _shares(found["mark"], size),
        _shares(other, size), _shares(odd, words)])


def _best_cuts(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gain of the best cut of each row of bins, and the values of both sides at every bin."""
    left_g, left_w = np.cumsum(gradient, axis=-1), np.cumsum(weight, axis=-1)
    all_g, all_w = left_g[..., -1:], left_w[..., -1:]
    right_g, right_w = all_g - left_g, all_w - left_w
    gain = left_g ** 2 / (left_w + 1) + right_g ** 2 / (right_w + 1)
    gain = np.where((left_w >= _LEAST_WEIGHT) & (right_w >= _LEAST_WEIGHT), gain, all_g ** 2 / (all_w + 1))
    at = gain.argmax(axis=-1)[..., None]
    cut = np.take_along_axis((left_w >= _LEAST_WEIGHT) & (right_w >= _LEAST_WEIGHT), at, axis=-1)
    left = np.arange(gradient.shape[-1]) <= at
    sides = [np.take_along_axis(g, at, axis=-1) / (np.take_along_axis(w, at, axis=-1) + 1)
             for g, w in ((left_g, left_w), (right_g, right_w))]
    return np.take_along_axis(gain, at, axis=-1)[..., 0], np.where(cut, np.where(left, *sides), all_g / (all_w + 1))


def tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A value for every bin from a tree of two levels: one cut, and one more on each side."""
    bins = np.arange(len(gradient))
    left = bins <= bins[:, None]
    gains, values = _best_cuts(np.stack([np.where(left, gradient, 0), np.where(left, 0, gradient)]),
                               np.stack([np.where(left, weight, 0), np.where(left, 0, weight)]))
    at = int(gains.sum(axis=0).argmax())
    return np.where(left[at], values[0, at], values[1, at])


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts one measure and then the other on each side."""
    best, table = -np.inf, np.zeros(gradient.shape)
    for turned in (False, True):
        g, w = (gradient.T, weight.T) if turned else (gradient, weight)
        upper = [np.cumsum(x, axis=0) for x in (g, w)]
        lower = [x[-1] - x for x in upper]
        (gain_a, value_a), (gain_b, value_b) = _best_cuts(*upper), _best_cuts(*lower)
        at = int((gain_a + gain_b).argmax())
        if gain_a[at] + gain_b[at] > best:
            best = float(gain_a[at] + gain_b[at])
            table = np.where((np.arange(len(g)) <= at)[:, None], value_a[at], value_b[at])
            table = table.T if turned else table
    return best, table


@dataclass
class AdditiveModel:
    """Lookup tables over the bins of single measures and of pairs of them.

    ``edges[i]`` has the upper edges of measure i's bins; bins of pairs join
    ``_BINS // _PAIR_BINS`` of these.
    """

    edges: list[np.ndarray]
    base: float = 0.0
    tables: np.ndarray = field(default_factory=lambda: np.zeros((0, _BINS)))
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        """The bin of every measure of every row."""
        return np.column_stack([np.searchsorted(edges, column) for edges, column in zip(self.edges, values.T)])

    def margin(self, bins: np.ndarray) -> np.ndarray:
        """The sum of all looked-up values of each row: log odds of good quality."""
        out = np.full(len(bins), self.base)
        for table, column in zip(self.tables, bins.T):
            out += table[column]
        wide = bins * _PAIR_BINS // _BINS
        for (i, j), table in self.pairs.items():
            out += table[wide[:, i], wide[:, j]]
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        return 1 / (1 + np.exp(-self.margin(self.bins(measures(texts)))))


def fit(values: np.ndarray, good: np.ndarray, rounds: int = 150, pairs: int = 8) -> AdditiveModel:
    """Boosts the tables of all measures in turn, then those of the ``pairs`` best pairs."""
    model = AdditiveModel([np.unique(np.quantile(column, np.arange(1, _BINS) / _BINS)) for column in values.T])
    bins = model.bins(values)
    share = (good.sum() + 0.5) / (len(good) + 1)
    model.base = float(np.log(share / (1 - share)))
    model.tables = np.zeros((values.shape[1], _BINS))
    margin = np.full(len(good), model.base)

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-margin))
        return np.bincount(cells, good - chance, size), np.bincount(cells, chance * (1 - chance), size)

    for _ in range(rounds):
        for i in range(values.shape[1]):
            step = _RATE * tree(*slopes(bins[:, i], _BINS))
            model.tables[i] += step
            margin += step[bins[:, i]]
    wide = bins * _PAIR_BINS // _BINS
    cells = {(i, j): wide[:, i] * _PAIR_BINS + wide[:, j] for i, j in combinations(range(values.shape[1]), 2)}

    def grown(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return pair_tree(*[part.reshape(_PAIR_BINS, _PAIR_BINS) for part in slopes(cells[pair], _PAIR_BINS ** 2)])

    gains = {pair: grown(pair)[0] for pair in cells}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:pairs]
    model.pairs = {pair: np.zeros((_PAIR_BINS, _PAIR_BINS)) for pair in chosen}
    for _ in range(rounds // 3):
        for pair in chosen:
            step = _RATE * grown(pair)[1]
            model.pairs[pair] += step
            margin += step.ravel()[cells[pair]]
    return model


def train(documents: DataFrame, labels: DataFrame, sample: int = 20_000) -> AdditiveModel:
    """Learns from the texts whose ``labels.quality`` is 0 or 1, at most ``sample`` of them.

    An id that is labelled twice counts as good if one label says so.  Without labelled
    texts, or with one kind alone, every text scores alike.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").cast(pa.int32()),
                 pa.array(list(measures(batch.column("text"))), pa.list_(pa.float64()))], ["quality", "found"])

    # At most ``sample`` short rows.
    known = texts.mapInArrow(measure, "quality int, found array<double>").limit(sample).toPandas()
    good = known["quality"].to_numpy() == 1
    if not good.any() or good.all():
        share = (good.sum() + 0.5) / (len(good) + 1)
        return AdditiveModel([np.zeros(0)] * len(MEASURES), float(np.log(share / (1 - share))))
    found = np.stack(known["found"].to_numpy())
    order = np.lexsort(found.T)
    return fit(found[order], good[order].astype(np.float64))


def scored(documents: DataFrame, model: AdditiveModel, column: str = "score") -> DataFrame:
    """``documents`` with the probability that each text is of good quality.

    Null texts count as empty; every row and all other columns stay, but for one that
    is named ``column`` already.
    """
    kept = documents.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column("text")))],
                                             [*batch.schema.names, column])

    return kept.mapInArrow(score, kept.withColumn(column, F.lit(0.0)).schema)
