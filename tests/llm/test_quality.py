"""Quality scores on held-out texts, and the parts of the additive model."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from pairtrend.llm import quality


def made_up_texts(count=700, seed=4):
    """Made-up prose; shouted, repeated or marked-up texts are of poor quality."""
    rng = random.Random(seed)
    syllables = ["ta", "ren", "sho", "li", "mun", "ke", "vor", "ast", "ing", "ö"]
    out = []
    for i in range(count):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(8, 200))]
        poor = i % 5 == 0
        if poor:
            kind = rng.randrange(3)
            words = ([word.upper() + "!!" for word in words] if kind == 0 else words[:4] * 20 if kind == 1
                     else [word + rng.choice(["***", " |", "$$$"]) for word in words])
        out.append((i, " ".join(words) + ".", int(not poor)))
    return out


def test_poor_texts_are_told_from_good_ones_that_were_never_seen(spark):
    data = made_up_texts()
    documents = spark.createDataFrame([(i, text, "x", 1) for i, text, _ in data] + [(-1, None, None, 1), (-2, "", None, 1)],
                                      "doc_id long, text string, score string, quality int")
    labels = spark.createDataFrame([(i, good) for i, _, good in data[:450]] + [(None, 1), (5000, None), (3, 1)],
                                   "doc_id long, quality int")
    model = quality.train(documents, labels)
    scores = {row.doc_id: row.score for row in quality.scored(documents, model).collect()}
    assert len(scores) == len(data) + 2 and 0 <= scores[-1] == scores[-2] <= 1
    assert np.mean([(scores[i] >= 0.3) == bool(good) for i, _, good in data[450:]]) >= 0.97
    blank = quality.train(documents, labels.limit(0))
    assert {row.score for row in quality.scored(documents, blank).collect()} == {0.5}
    assert quality.scored(documents.limit(0), model).count() == 0


def test_measures_follow_their_definitions():
    texts = pa.array(["A a b, c1\nA a", None, "", "  \n", "Über über !!"])
    found = {name: column for name, column in zip(quality.MEASURES, quality.measures(texts).T)}
    assert found["words"] == pytest.approx(np.log1p([6, 0, 0, 0, 3]))
    assert found["distinct words"] == pytest.approx([3 / 6, 0, 0, 0, 1])
    assert found["distinct word pairs"] == pytest.approx([4 / 5, 0, 0, 0, 1])
    assert found["words that repeat the last one"] == pytest.approx([2 / 6, 0, 0, 0, 0])
    assert found["most frequent word"] == pytest.approx([4 / 6, 0, 0, 0, 1 / 3])
    assert found["capitals"] == pytest.approx([2 / 6, 0, 0, 0, 0])
    assert found["digits"] == pytest.approx([1 / 13, 0, 0, 0, 0])
    assert (quality.measures(texts.slice(4)) == quality.measures(texts)[4:]).all()


def test_pairs_explain_what_single_measures_cannot():
    rng = np.random.default_rng(1)
    values = rng.uniform(-1, 1, (4000, 4))
    good = (values[:, 0] * values[:, 2] > 0).astype(float)
    right = {pairs: np.mean((quality.fit(values[:3000], good[:3000], pairs=pairs).margin(
        quality.fit(values[:3000], good[:3000], pairs=pairs).bins(values[3000:])) > 0) == good[3000:]) for pairs in (0, 2)}
    assert right[0] < 0.6 and right[2] > 0.9


def test_tree_finds_the_best_cuts_by_trying_all():
    rng = np.random.default_rng(2)
    gradient, weight = rng.standard_normal(9), rng.uniform(1, 2, 9)

    def gain(parts):
        return sum(gradient[part].sum() ** 2 / (weight[part].sum() + 1) for part in parts)

    tried = []
    for middle in range(1, 9):
        for left in range(1, middle + 1):
            for right in range(middle + 1, 10):
                edges = sorted({0, left, middle, right, 9})
                tried.append(gain([slice(a, b) for a, b in zip(edges, edges[1:])]))
    values = quality.tree(gradient, weight)
    edges = [0, *(np.flatnonzero(np.diff(values)) + 1), 9]
    assert gain([slice(a, b) for a, b in zip(edges, edges[1:])]) == pytest.approx(max(tried))
