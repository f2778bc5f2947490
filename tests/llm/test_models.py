"""Toxicity scores on held-out texts, and near copies of vectors."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from pairtrend.llm import toxicity, vector_copies
from tests.llm.test_similar import grouped


def insulting_texts(count=900, seed=2):
    """Made-up prose in which made-up insults, some with letters or marks put in, mark toxic texts."""
    rng = random.Random(seed)
    syllables = ["ta", "ren", "sho", "li", "mun", "ke", "vor", "ast", "ing", "ole"]
    insults = ["blagwit", "zumpfel", "drockhead"]
    out = []
    for i in range(count):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        toxic = i % 5 == 0
        for _ in range(rng.randint(1, 3) if toxic else 0):
            word = rng.choice(insults)
            if rng.random() < 0.4:
                at = rng.randrange(2, len(word) - 1)
                word = word[:at] + rng.choice(["*", "x", ".", "-"]) + word[at:]
            words.insert(rng.randrange(len(words)), rng.choice([word, word.upper(), word + "!", " ".join(word)]))
        out.append((i, " ".join(words), int(toxic)))
    return out


def test_toxic_texts_are_told_from_clean_ones_that_were_never_seen(spark):
    data = insulting_texts()
    documents = spark.createDataFrame([(i, text, "x") for i, text, _ in data] + [(-1, None, None), (-2, "", None)],
                                      "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in data[:600]] + [(None, 1), (5000, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(documents, labels, landmarks=24)
    scores = {row.doc_id: row.score for row in toxicity.scored(documents, model).collect()}
    assert len(scores) == len(documents.collect()) and scores[-1] == scores[-2] < 0.3
    right = [(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in data[600:]]
    assert np.mean(right) >= 0.97
    blank = toxicity.train(documents, labels.limit(0))
    assert toxicity.scored(documents, blank).where("score BETWEEN 0 AND 1").count() == len(scores)


def test_kernel_counts_common_subsequences_with_their_gaps():
    def plain(s, t):
        found = {}
        for name, word in (("s", s), ("t", t)):
            found[name] = {}
            for i in range(len(word)):
                for j in range(i + 1, len(word)):
                    for k in range(j + 1, len(word)):
                        key = word[i] + word[j] + word[k]
                        found[name][key] = found[name].get(key, 0) + 0.6 ** (k - i + 1)
        shared = sum(value * found["t"].get(key, 0) for key, value in found["s"].items())
        return shared ** 2 / np.prod([sum(value ** 2 for value in side.values()) for side in found.values()])

    words = ["idiom", "abcabc", "stone", "aaaa", "zzz", "notesandstonesaretwo", "tonesandnotes", "cab"]
    landmarks = ["idxiom", "cab", "notes", "aaa", "twostones"]
    found = toxicity.to_landmarks(*[toxicity.letters(pa.array(side)) for side in ([*words, "ab", ""], landmarks)])
    assert np.allclose(found[:-2], [[plain(a, b) for b in landmarks] for a in words], atol=1e-5)
    assert not found[-2:].any()


def test_vector_groups_agree_with_all_cosines(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((900, 16))
    near = np.repeat(centres[:40], 20, axis=0)
    near = near + rng.uniform(0, 0.5, (len(near), 1)) * rng.standard_normal(near.shape)
    vectors = np.concatenate([centres, near, near[:30]]).astype(np.float32)
    data = [(i, row.tolist(), i % 3 if i < 900 else 1, "x") for i, row in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1.0, 2.0]]
    data += [(5000 + i, row, 1, "x") for i, row in enumerate(odd)] + [(6000, data[0][1], None, "x")]
    table = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, copies string")
    units = vectors.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([row[2] for row in data[:len(units)]])
    close = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(close, False)
    group = grouped(np.argwhere(close).tolist(), range(len(units)))
    found = {row.vec_id: row for row in vector_copies.near_copies(table).collect()}
    assert len(found) == len(data)
    right = [found[i].n_links == close[i].sum() and found[i].component_id == group[i] for i in range(len(units))]
    assert np.mean(right) >= 0.97 and close.sum() > 2000
    assert found[5006].component_id == found[5007].component_id == 5006 and found[5007].n_links == 1
    assert all(found[i].n_links == 0 and found[i].kept for i in (*range(5000, 5006), 6000))
    assert vector_copies.near_copies(table.limit(0)).count() == 0


def test_single_links_among_vectors_of_similar_directions_are_found(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "_TASK_VECTORS", 128)
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((1000, 32)) + 1.5
    other = vectors + 0.5 * rng.standard_normal(vectors.shape)
    units = np.concatenate([vectors, other])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    group = grouped(np.argwhere(np.triu(units @ units.T >= 0.93, 1)).tolist(), range(len(units)))
    assert 500 < len(set(group.values())) < 1500
    table = spark.createDataFrame([(i, row.tolist(), 1) for i, row in enumerate(units)],
                                  "vec_id long, embedding array<double>, label int")
    assert {row.vec_id: row.component_id for row in vector_copies.near_copies(table).collect()} == group


def test_dense_groups_that_touch_in_one_pair_are_joined():
    rng = np.random.default_rng(8)
    angle = np.repeat([0.0, 0.45], 400) + rng.uniform(-0.02, 0.02, 800)
    angle[[0, 400]] = 0.05, 0.40
    units = np.column_stack([np.cos(angle), np.sin(angle), 0.01 * rng.standard_normal((800, 6))])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    cosine = float(units[0] @ units[400]) - 1e-9
    across = units[:400] @ units[400:].T >= cosine
    assert across.sum() == 1
    assert len(vector_copies._forest(vector_copies.close_pairs(units, cosine), 800)) == 799


def test_kernel_keeps_words_that_lack_some_letters_of_a_landmark():
    # Insults with digits and marks in place of letters, made up for the test.
    _, words, _ = toxicity.plain_words(pa.array(["stup1d l0ser cl0wn"]))
    found = toxicity.to_landmarks(toxicity.letters(words), toxicity.letters(pa.array(["stupid", "loser", "clown"])))
    assert words.to_pylist() == ["stupd", "lser", "clwn"] and (found.diagonal() > 0.15).all()


def test_insults_late_in_long_words_are_seen():
    # A made-up insult behind more letters than are compared at once.
    words = pa.array(["whatanextraordinarilyblagwit", "nearby", "whatanextraordinarilykindone"])
    found = toxicity.word_values(words, toxicity.letters(pa.array(["blagwit"])))[:, 0]
    assert found[0] > 0.15 and found[1:].max() < 0.05


def test_recall_counts_only_vectors_that_have_near_copies():
    units = np.eye(300)
    units[1] = units[0]
    near = np.full((300, 2), 5)
    near[0, 0] = 1
    assert vector_copies._recall(units, near, np.arange(300), 0.93) == 0.5
