"""Operations that compare documents, against brute force."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pairtrend.llm import components, repeated_passages, shingle_join, storage
from tests.llm.samples import WORD, frame, rows


def shingles(text, width=5):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def grouped(links, items):
    group = {item: item for item in items}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_linked_documents_agree_with_comparing_all_pairs(spark):
    data = rows(200, seed=3)
    sets = {doc_id: shingles(text) for doc_id, text, *_ in data}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(links) > 10
    want = {(doc_id, len(sets[doc_id]), group) for doc_id, group in grouped(links, sets).items()}
    assert set(map(tuple, shingle_join.linked_documents(frame(spark, data)).collect())) == want
    assert shingle_join.linked_documents(frame(spark, [])).count() == 0


def test_short_documents_just_similar_enough_are_linked(spark):
    data, want = [], {}
    for a in range(1, 21):
        for b in range(a, 21):
            needed = -(-75 * (a + b) // 175)
            for common in {min(needed, a), needed - 1} - {0} if needed <= a else {a}:
                for _ in range(3):
                    first = len(data)
                    words = [f"w{first}.{i}" for i in range(a + b - common + 4)]
                    data += [(first, " ".join(words[:a + 4])), (first + 1, " ".join(words[a - common:]))]
                    want |= {first: first, first + 1: first if common >= needed else first + 1}
    documents = spark.createDataFrame(data, "doc_id long, text string")
    assert {row.doc_id: row.component_id for row in shingle_join.linked_documents(documents).collect()} == want


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=14), st.booleans())
def test_region_links_join_exactly_the_linked_sets(sets, two_sides):
    sides = [i % 2 if two_sides else 0 for i in range(len(sets))]
    arrays = [np.array(sorted(one), np.uint64) for one in sets]
    wanted = [(a, b) for a in range(len(sets)) for b in range(a)
              if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
              and (len(set(sides)) < 2 or sides[a] != sides[b])]
    found = shingle_join.region_links(arrays, np.array(sides), 75)
    assert {tuple(sorted(x)) for x in found} <= {tuple(sorted(x)) for x in wanted}
    assert grouped(found, range(len(sets))) == grouped(wanted, range(len(sets)))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200)]
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    want = grouped(links, {x for link in links for x in link})
    del want[200]
    assert dict(map(tuple, found.collect())) == want


def test_repeated_passages_agree_with_listing_all_windows(spark):
    data = rows(150, seed=5)
    data.append((5000, "tick tock " * 60 + "end", None, None, None, None, 1))
    words = {doc_id: WORD.findall(text or "") for doc_id, text, *_ in data}
    places = defaultdict(list)
    for doc_id, own in words.items():
        for i in range(len(own) - 34):
            places[tuple(own[i:i + 35])].append((doc_id, i))
    gone = defaultdict(set)
    for found in places.values():
        for doc_id, i in found if len(found) > 1 else ():
            gone[doc_id].update(range(i, i + 35))
    want = {(doc_id, " ".join(w for i, w in enumerate(own) if i not in gone[doc_id]), len(own), len(gone[doc_id]))
            for doc_id, own in words.items()}
    assert sum(map(len, gone.values())) > 1000
    assert set(map(tuple, repeated_passages.without_repeated_passages(frame(spark, data)).collect())) == want
    assert repeated_passages.without_repeated_passages(frame(spark, [])).count() == 0


def test_many_rows_in_small_files_are_joined_by_a_shuffle(spark):
    small, large = spark.range(1000), storage.stored(spark.range(1000).selectExpr("id % 2 AS id"), "repeated")
    for rows, kind in ((1000, "BroadcastHashJoin"), (999, "SortMergeJoin")):
        plan = small.join(storage.sized(large, rows), "id")._jdf.queryExecution().sparkPlan().toString()
        assert kind in plan
