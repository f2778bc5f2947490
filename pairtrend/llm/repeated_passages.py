"""Removing passages that occur more than once in a corpus.

A window is ``length`` consecutive words of one document.  Each window has a
minimiser, the smallest hash of the shorter word sequences in it, and consecutive
windows mostly share it.  Such a run of windows travels as one string of words to
the task that its minimiser belongs to, where all equal windows meet and sorting
counts them.  Runs whose minimiser occurs nowhere else cannot repeat and stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairtrend.llm.storage import id_and_text
from pairtrend.llm.words import hashes, sequence_hashes, slices, split_words


def window_runs(words: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: the text each lies in, its first window
    (as a place in ``words``), its number of windows, the minimiser and at how many
    places of the run that is found."""
    short = max(1, length // 2 - 1)
    least = sequence_hashes(words, short)
    place = np.arange(len(least))
    span, wanted = 1, length - short + 1
    while span < wanted:  # smallest of the next ``span`` hashes, the last of equal ones
        step = min(span, wanted - span)
        right = least[step:] <= least[:len(least) - step]
        least = np.where(right, least[step:], least[:len(least) - step])
        place = np.where(right, place[step:], place[:len(place) - step])
        span += step
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    count = max(0, len(words) - length + 1)
    inside = np.flatnonzero(text[:count] == text[length - 1:length - 1 + count])
    text, least, place = text[inside], least[inside], place[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    moved = np.ones(len(inside), np.int64)
    moved[1:] = new[1:] | (place[1:] != place[:-1])
    places = np.add.reduceat(moved, first) if len(first) else moved
    return text[first], inside[first], np.diff(np.append(first, len(inside))), least[first].view(np.int64), places


def repeated_windows(documents: DataFrame, length: int = 35) -> DataFrame:
    """``doc_id`` and ``windows``: the places of first words of repeated windows."""
    texts = id_and_text(documents)

    def minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, vocabulary, starts = split_words(batch.column("text"))
            text, _, _, least, places = window_runs(hashes(vocabulary)[codes], starts, length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(least), pa.array(places)],
                ["doc_id", "minimiser", "places"])

    shared = (texts.mapInArrow(minimisers, "doc_id long, minimiser long, places long")
              .withColumn("places", F.sum("places").over(Window.partitionBy("minimiser")))
              .where("places > 1").groupBy("doc_id").agg(F.collect_set("minimiser").alias("shared")))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, vocabulary, starts = split_words(batch.column("text"))
            text, first, count, least, _ = window_runs(hashes(vocabulary)[codes], starts, length)
            offsets = np.concatenate([[0], np.cumsum(batch.column("shared").value_lengths().to_numpy())])
            flat = batch.column("shared").flatten().to_numpy()
            wanted = np.zeros(len(text), bool)
            edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
            for i in range(batch.num_rows):
                own = slice(edges[i], edges[i + 1])
                wanted[own] = np.isin(least[own], flat[offsets[i]:offsets[i + 1]])
            text, first, count, least = text[wanted], first[wanted], count[wanted], least[wanted]
            words = vocabulary.to_pylist()
            packed = [" ".join([words[code] for code in codes[a:a + n + length - 1].tolist()])
                      for a, n in zip(first.tolist(), count.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(least), batch.column("doc_id").take(pa.array(text)), pa.array(first - starts[text]),
                 pa.array(packed, pa.string())], ["minimiser", "doc_id", "start", "words"])

    travelling = (texts.join(shared, "doc_id")
                  .mapInArrow(runs, "minimiser long, doc_id long, start long, words string")
                  .repartition("minimiser").withColumn("words", F.split("words", " ")))
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - (length - 1)),
                          lambda place: F.xxhash64(F.slice("words", place, length)))
    return (travelling.select("minimiser", "doc_id", "start", F.posexplode(windows).alias("place", "window"))
            .withColumn("found", F.count("*").over(Window.partitionBy("minimiser", "window")))
            .where("found > 1")
            .groupBy("doc_id").agg(F.collect_set((F.col("start") + F.col("place")).cast("int")).alias("windows")))


def without_repeated_passages(documents: DataFrame, length: int = 35) -> DataFrame:
    """Each document without the words that a repeated window covers.

    Returns ``doc_id``, ``text`` (kept words, one space between them), ``n_words``
    and ``n_removed``.  Windows are judged on the texts as given.  Null texts have
    no words.  Rows without an id are left out; ids are expected to be unique, and
    rows that repeat one lose the windows found in any of them.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, before, after = [], [], []
            for text, windows in zip(batch.column("text").cast(pa.binary()), batch.column("windows")):
                words = (text.as_py() or b"").split()
                before.append(len(words))
                if windows.is_valid:
                    change = np.zeros(len(words) + length + 1, np.int64)
                    first = windows.values.to_numpy()
                    first = first[first < len(words)]
                    change[first] += 1
                    change[first + length] -= 1
                    words = list(compress(words, (np.cumsum(change)[:len(words)] == 0).tolist()))
                after.append(len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()),
                 pa.array(np.subtract(before, after), pa.int64())], ["doc_id", "text", "n_words", "n_removed"])

    return (id_and_text(documents).join(repeated_windows(documents, length), "doc_id", "left")
            .mapInArrow(keep, "doc_id long, text string, n_words long, n_removed long"))
