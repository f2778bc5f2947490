"""Scoring texts for toxicity with a subsequence string kernel.

The kernel compares words by the three-letter subsequences they share, gaps
costing a factor each, so "idxiot" or an unseen ending stays close to the insult
it hides.  Marks inside a word are ignored, and letters written apart are joined.
A text is described by its largest similarity to each of a few landmark words
(Nystroem's approximation), and a linear support vector machine decides.

Landmarks and machine are learnt from at most ``sample`` labelled texts; that
bound does not depend on the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairtrend.llm.storage import stored
from pairtrend.llm.words import slices, split_words

_LENGTH = 20
_STEP = 4
_GAP = 0.6
_PARTS = 3


def letters(words: pa.Array, chosen: np.ndarray | slice = slice(None), skipped: np.ndarray | int = 0) -> np.ndarray:
    """The first bytes of each chosen word after the skipped ones as rows of numbers, zeros behind."""
    data = words.cast(pa.binary())
    starts = np.frombuffer(data.buffers()[1], np.int32)[data.offset:data.offset + len(data) + 1].astype(np.int64)
    content = np.frombuffer(data.buffers()[2] or b"", np.uint8)
    at = (starts[:-1][chosen] + skipped)[:, None] + np.arange(_LENGTH)
    inside = at < starts[1:][chosen][:, None]
    return np.where(inside, np.append(content, np.uint8(0))[np.where(inside, at, len(content))], 0).astype(np.uint8)


def _parts(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows of some words at a time with their three-letter subsequences, and the weights of these."""
    sizes = np.count_nonzero(words, axis=1)
    for size in np.unique(sizes[sizes >= _PARTS]).tolist():
        first, second, third = np.array(list(combinations(range(size), _PARTS))).T
        rows = np.flatnonzero(sizes == size)
        for part in np.array_split(rows, len(rows) * len(first) // 500_000 + 1):
            own = words[part].astype(np.int32)
            yield part, own[:, first] << 16 | own[:, second] << 8 | own[:, third], _GAP ** (third - first + 1.0)


def _norms(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The kernel of each word with itself."""
    order = np.argsort(codes, axis=1)
    codes = np.take_along_axis(codes, order, axis=1)
    new = np.ones(codes.shape, bool)
    new[:, 1:] = codes[:, 1:] != codes[:, :-1]
    first = np.flatnonzero(new)
    return np.bincount(first // codes.shape[1], np.add.reduceat(weights[order].ravel(), first) ** 2, len(codes))


def to_landmarks(words: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Squared normalised kernel of each word with each landmark."""
    place, held = np.zeros(1 << 24, np.int32), [np.zeros(0, np.int32)]
    marks = list(_parts(landmarks))
    known = np.unique(np.concatenate(held + [codes.ravel() for _, codes, _ in marks]))
    place[known] = np.arange(1, len(known) + 1)
    table, norms = np.zeros((len(known) + 1, len(landmarks))), np.ones(len(landmarks))
    for rows, codes, weights in marks:
        np.add.at(table, (place[codes], rows[:, None]), weights)
        norms[rows] = _norms(codes, weights)
    table = (table / np.sqrt(norms)).astype(np.float32)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for rows, codes, weights in _parts(words):
        at = place[codes]
        row, column = np.nonzero(at)
        hits = np.bincount(row, minlength=len(rows))
        first = np.cumsum(hits) - hits
        weight = weights[column] / np.sqrt(_norms(codes, weights))[row]
        held, weight = np.append(at[row, column], 0), np.append(weight, 0).astype(np.float32)
        # Words with about as many common subsequences go together; short ones are filled up with row 0.
        order = np.argsort(-hits, kind="stable")
        start = 0
        while start < len(order) and hits[order[start]]:
            most = hits[order[start]]
            own = order[start:start + max(1, 16_384 // most)]
            spots = np.where(np.arange(most) < hits[own, None], first[own, None] + np.arange(most), len(row))
            out[rows[own]] = np.matmul(weight[spots][:, None], table[held[spots]])[:, 0]
            start += len(own)
    out *= out
    return out


def plain_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Codes, vocabulary and text of all words of three letters or more, in lower
    case and without marks and digits; single letters in a row form one word."""
    codes, vocabulary, starts = split_words(texts, lower=True)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    clean = pc.replace_substring_regex(vocabulary, r"[\x00-\x60\x7B-\x7F]+", "")
    size = pc.binary_length(clean).to_numpy(zero_copy_only=False)
    single = size[codes] == 1
    edge = np.flatnonzero(single & ~np.concatenate([[False], single[:-1] & (text[1:] == text[:-1])])[:len(single)])
    joined, owner = [], []
    if len(edge):
        letter = clean.to_pylist()
        for at in edge.tolist():
            end = at
            while end < len(codes) and single[end] and text[end] == text[at]:
                end += 1
            if end - at >= 3:
                joined.append("".join(letter[code] for code in codes[at:end].tolist()))
                owner.append(text[at])
    long = size[codes] >= 3
    merged = pa.concat_arrays([clean, pa.array(joined, clean.type)]).dictionary_encode()
    renamed = merged.indices.to_numpy(zero_copy_only=False)
    codes = np.concatenate([renamed[codes[long]], renamed[len(clean):]])
    text = np.concatenate([text[long], np.array(owner, np.int64)])
    order = np.argsort(text, kind="stable")
    return codes[order], merged.dictionary, text[order]


def word_values(words: pa.Array, landmarks: np.ndarray) -> np.ndarray:
    """The similarity of each word to each landmark, for long words the largest of any window."""
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    values = to_landmarks(letters(words), landmarks)
    long = np.flatnonzero(sizes > _LENGTH)
    if len(long):
        windows = -(-(sizes[long] - _LENGTH) // _STEP)
        first = np.cumsum(windows) - windows
        skipped = _STEP * (np.arange(windows.sum()) - np.repeat(first, windows) + 1)
        later = to_landmarks(letters(words, np.repeat(long, windows), skipped), landmarks)
        values[long] = np.maximum(values[long], np.maximum.reduceat(later, first, axis=0))
    return values


def describe(texts: pa.Array, landmarks: np.ndarray) -> np.ndarray:
    """The largest similarity of any word of each text to each landmark."""
    codes, vocabulary, text = plain_words(texts)
    values = word_values(vocabulary, landmarks)
    out = np.zeros((len(texts), len(landmarks)), np.float32)
    similar = values.any(axis=1)[codes]
    codes, text = codes[similar], text[similar]
    for part in range(0, len(codes), 65_536):
        own = text[part:part + 65_536]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        most = np.maximum.reduceat(values[codes[part:part + 65_536]], first, axis=0)
        out[own[first]] = np.maximum(out[own[first]], most)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words with the weights of their similarities, and a logistic scale."""

    landmarks: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        margin = describe(texts, self.landmarks) @ self.weights
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500)))


def _machine(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights, the last one constant, of a linear SVM with squared hinge loss."""
    inputs = np.column_stack([features, np.ones(len(features))])
    sign = np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, len(toxic) / max(1, 2 * toxic.sum()), len(toxic) / max(1, 2 * (~toxic).sum()))
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        inside = sign * (inputs @ weights) < 1
        part = inputs[inside] * cost[inside, None]
        new = np.linalg.solve(part.T @ inputs[inside] + np.eye(len(weights)), part.T @ sign[inside])
        if np.allclose(new, weights, atol=1e-9):
            break
        weights = new
    return weights


def _scale(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to probabilities."""
    inputs = np.column_stack([margin, np.ones(len(margin))])
    wanted = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        slope = inputs.T @ (wanted - p) - 1e-3 * fit
        fit = fit + np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2), slope)
    return float(fit[0]), float(fit[1])


def train(documents: DataFrame, labels: DataFrame, landmarks: int = 96, sample: int = 20_000) -> ToxicityModel:
    """Learns from the texts whose ``labels.toxic`` is 0 or 1.

    Without labelled texts, or with one kind alone, every text scores alike.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .join(F.broadcast(chosen), "doc_id"), "labelled-texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, vocabulary, text = plain_words(batch.column("text"))
            once = np.unique(np.column_stack([text, codes]), axis=0)
            toxic = batch.column("toxic").to_numpy()[once[:, 0]] == 1
            sums = [np.bincount(once[side, 1], minlength=len(vocabulary)) for side in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([vocabulary.cast(pa.string()), *map(pa.array, sums)], ["word", "toxic", "clean"])

    counts = (texts.mapInArrow(count, "word string, toxic long, clean long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    weight = F.col("toxic") * F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5))
    best = counts.where("toxic > clean").orderBy(weight.desc(), "word").limit(8 * landmarks).collect()
    rows = letters(pa.array([row.word for row in best], pa.string()))
    picked: list[int] = []
    near = to_landmarks(rows, rows)
    for i in range(len(rows)):
        if len(picked) < landmarks and (near[i, picked] < 0.7).all():
            picked.append(i)
    marks = rows[picked]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = describe(batch.column("text"), marks)
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array(list(found), pa.list_(pa.float32()))],
                                             ["toxic", "found"])

    # At most ``sample`` short rows.
    known = texts.mapInArrow(measure, "toxic int, found array<float>").toPandas()
    toxic = known["toxic"].to_numpy() == 1
    if not len(picked) or not toxic.any() or toxic.all():
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(marks, np.zeros(len(marks)), 0.0, float(np.log(share / (1 - share))))
    found = np.stack(known["found"].to_numpy()).astype(np.float64)
    values, vectors = np.linalg.eigh((near[np.ix_(picked, picked)] + near[np.ix_(picked, picked)].T) / 2.0)
    root = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    fit = _machine(found @ root, toxic)
    weights = root @ fit[:-1]
    slope, offset = _scale(found @ weights + fit[-1], toxic)
    return ToxicityModel(marks, weights, slope, slope * fit[-1] + offset)


def scored(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``documents`` with the probability that each text is toxic.

    Null texts count as empty; every row and all other columns stay.
    """
    kept = documents.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch.column("text")).astype(np.float64))],
                                             [*batch.schema.names, column])

    return kept.mapInArrow(score, kept.withColumn(column, F.lit(0.0)).schema)
