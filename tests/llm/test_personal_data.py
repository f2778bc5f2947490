"""Spans of personal data against plain Python patterns; all data are made up."""

from __future__ import annotations

import random
import re
import time

from pairtrend.llm import personal_data
from tests.llm.samples import frame

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return 13 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in values) % 10 == 0


def passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in value.split(".")), "card": luhn(digits),
            "phone": 9 <= len(digits) <= 15}[kind]


def test_strict_kinds_agree_with_python_patterns(spark):
    rng = random.Random(6)
    parts = ["a.b@mail.example.com", "x@y", "@", "a@b.c_d@e.f", "a@b.c@d.ef", "%", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1",
             "0007.1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111112", "7", "+1 (555) 555-0100", "+49 30 555",
             "+1 2 ( (", ".", " ", "ü", "日本", "\U0001F600", "word", "\n", "-", "+"]
    texts = [None, "", "1" * 30_000, "a" * 30_000, "1 " * 9_000, "a.b" * 5_000 + "@c.d"]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400)]
    texts += [f"my account {rng.randrange(10**9)} and password f{rng.randrange(10**17, 10**18)} in 2019." for _ in range(30)]
    data = [(i, text, None, None, None, None, None) for i, text in enumerate(texts)]
    found = {row.doc_id: row for row in personal_data.personal_data(frame(spark, data)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        taken = set()
        for kind, pattern in PATTERNS.items():
            if len(text or "") > 20_000 and kind == "email":  # quadratic in Python
                continue
            want = [m.span() for m in re.finditer(pattern, text or "") if passes(kind, m[0])]
            assert [tuple(span) for span in found[i][kind]] == want, (kind, text[:200])
            taken.update(x for span in want for x in range(*span))
        assert not any(taken.intersection(range(*span)) for span in found[i].other)
    assert sum(len(found[i].other) for i in range(len(texts) - 30, len(texts))) >= 30
    assert personal_data.personal_data(frame(spark, [])).count() == 0


def test_texts_with_very_many_numbers_take_seconds(spark):
    text = " ".join(f"10.0.{i % 256}.1 {i}" for i in range(50_000))
    began = time.monotonic()
    found = personal_data.personal_data(frame(spark, [(1, text, None, None, None, None, None)])).first()
    assert time.monotonic() - began < 90
    assert [tuple(span) for span in found.ip] == [m.span() for m in re.finditer(r"10\.0\S+", text)]


def test_names_and_places_are_found_by_lists_and_context(spark):
    """All persons and places are made up."""
    people = ["Anna Kowalke", "Peter Zandvoort", "María Quintero", "Thomas O'Fallon"]
    texts = [f"yesterday {people[i % 4]} wrote that nothing had changed, number {i}." for i in range(40)]
    texts += [f"my name is Xavor Blint and I live at Brunnenstraße, since {i} years." for i in range(20)]
    texts += ["nothing here. Nobody is named. The Annals of Parishes.", "", None, "Anna" * 3000, "A" * 30_000, "Anna " * 5000]
    data = [(i, text, None, None, None, None, None) for i, text in enumerate(texts)]
    found = {row.doc_id: [texts[row.doc_id][a:b] for a, b in row.name] for row in personal_data.personal_data(frame(spark, data)).collect()}
    assert all(found[i] == [people[i % 4]] for i in range(40))
    assert all(found[i] == ["Xavor Blint", "Brunnenstraße"] for i in range(40, 60))
    assert not any(found[i] for i in range(60, 65))
    listed = personal_data.personal_data(frame(spark, data[:1] + [(1, "then Zorblax Vim left", *[None] * 5)]), names=["Zorblax"]).collect()
    assert {row.doc_id: len(row.name) for row in listed} == {0: 0, 1: 1}


def test_votes_of_reliable_labelers_weigh_more():
    # The first two labelers agree; the third says yes and no at random.
    counts = {"111": 50, "110": 50, "001": 50, "000": 50, "1-1": 5, "-01": 5}
    _, weights = personal_data.labeler_weights(counts)
    assert weights[0]["1"] > 2 > abs(weights[2]["1"])
    assert personal_data.labeler_weights({})[1] == []


def test_silent_labelers_say_nothing_and_wrong_ones_lose_trust():
    # The second labeler contradicts the two others that agree.
    _, weights = personal_data.labeler_accuracies({"101": 40, "1-1": 40, "0-0": 30, "010": 30, "1--": 5})
    assert weights[0]["1"] > 2 > 0 > weights[1]["1"] and weights[0]["-"] == 0
    assert personal_data.labeler_accuracies({})[1] == []
