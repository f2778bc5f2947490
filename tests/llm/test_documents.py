"""Corpus operations on single documents against plain Python versions."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pairtrend.llm import exact_copies, mixing, packing, repeated_lines, storage, token_files, tokens
from tests.llm.samples import WORD, frame, rows

WHITE = re.compile(r"[\x20\x09-\x0D]")


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.tokenizer_file("word_bpe_49k.json")


def expected_ids(path, text, end):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [end]


def test_exact_copies_agree_with_grouping_by_stripped_text(spark):
    data = rows()
    groups = defaultdict(list)
    for doc_id, text, *_ in data:
        groups[WHITE.sub("", text or "")].append((-len(text or ""), doc_id))
    want = {(doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
            for text, group in groups.items() for _, doc_id in group}
    assert set(map(tuple, exact_copies.exact_copies(frame(spark, data)).collect())) == want
    assert exact_copies.exact_copies(frame(spark, [])).count() == 0


def test_directory_splits_only_buckets_that_are_too_large():
    directory = exact_copies.bucket_directory({0: 60, 1: 60, 40_000: 10}, 100)
    assert len(set(directory)) > 2 and directory[0] != directory[1]
    assert directory[40_000] == directory[65_535]
    assert set(exact_copies.bucket_directory({}, 100)) == {0}


def test_rows_that_repeat_an_id_are_documents_of_their_own(spark):
    line = "this line stands in many documents"
    data = [(1, "a line that stands nowhere else\n" + line), (1, line + "\nanother one that is found once"), (2, line), (3, line)]
    found = repeated_lines.without_common_lines(spark.createDataFrame(data, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, "a line that stands nowhere else", 2, 1), (1, "another one that is found once", 2, 1), (2, "", 1, 1), (3, line, 1, 0)]
    words = spark.createDataFrame([(7, "one two three four five six seven eight nine ten", "s", 1, 2, 3),
                                   (7, "a b c d e f g h i j", "s", 1, 2, 3)],
                                  "doc_id long, text string, source string, copies int, part_words int, passes int")
    taken = mixing.mix(words, share=1.5).groupBy().sum("taken").first()[0]
    mixed = mixing.mixed_documents(words, share=1.5)
    assert mixed.columns == words.columns and taken == 30
    assert sum(len(row.text.split()) for row in mixed.collect()) == taken


def test_packing_keeps_columns_with_any_name(spark):
    parts = spark.createDataFrame([(i, 700 + i % 5, i, "x", 1.5) for i in range(40)],
                                  "doc_id long, length long, group int, sequence_id string, offset double")
    found = packing.pack(parts).collect()
    assert [row.group for row in sorted(found)] == list(range(40))
    places = sorted((row.sequence_id, row.offset, row.length) for row in found)
    assert len({row.sequence_id for row in found}) == 20 and all(b[1] in (0, a[2]) for a, b in zip(places, places[1:]))


def test_packing_follows_the_sum_of_squares_rule():
    rng = np.random.default_rng(9)
    for _ in range(20):
        lengths, gaps, want = rng.integers(1, 13, 30), [], []
        for size in sorted(lengths.tolist(), reverse=True):
            def total(change):
                after = [gap for gap in change if gap]
                return sum(after.count(gap) ** 2 for gap in set(after))
            options = [(total(gaps[:i] + [gap - size] + gaps[i + 1:]), gap, -i) for i, gap in enumerate(gaps) if gap >= size]
            at = -min(options)[2] if options else len(gaps)
            if not options:
                gaps.append(12)
            gaps[at] -= size
            want.append(gaps[at])
        sequence, offset = packing.sum_of_squares(lengths, 12)
        order = np.argsort(-lengths, kind="stable")
        assert (12 - offset - lengths)[order].tolist() == want and sequence.max() + 1 == len(gaps)


def test_common_lines_go_from_all_but_the_last_document(spark):
    data = rows()
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text, *_ in data:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    want = {}
    for doc_id, text, *_ in data:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and doc_id < max(holders[key(x)]))]
        want[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = repeated_lines.without_common_lines(frame(spark, data))
    assert found.columns[:-2] == frame(spark, data).columns
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()} == want
    assert sum(dropped for *_, dropped in want.values()) > 10
    assert repeated_lines.without_common_lines(frame(spark, [])).count() == 0


def test_mix_meets_every_budget_to_the_word(spark):
    data = rows()
    sizes = {doc_id: len(WORD.findall(text or "")) for doc_id, text, *_ in data}
    by_source = Counter()
    for doc_id, _, _, source, *_ in data:
        by_source[source] += sizes[doc_id]
    names = sorted((s for s in by_source if s is not None)) + [None]
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    left, open_names, targets = 1.5 * sum(by_source.values()), set(names), {}
    while open_names:
        level = left / sum(weights[n] for n in open_names)
        full = {n for n in open_names if weights[n] * level > 2 * by_source[n]}
        for name in full or open_names:
            targets[name] = 2.0 * by_source[name] if full else weights[name] * level
        left -= sum(targets[n] for n in full)
        open_names -= full or open_names
    found = mixing.mix(frame(spark, data)).collect()
    assert {r.doc_id: r["size"] for r in found} == sizes and len(found) == len(data)
    taken = Counter()
    for row in found:
        assert 0 <= row.taken <= 2 * row["size"]
        assert row.source_size == by_source[row.source]
        assert row.target == pytest.approx(targets[row.source])
        taken[row.source] += row.taken
    assert all(abs(taken[n] - targets[n]) < 1.001 for n in names)
    again = mixing.mix(frame(spark, data[::-1])).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    texts = mixing.mixed_documents(frame(spark, data))
    assert texts.columns == frame(spark, data).columns
    words = Counter()
    for row in texts.collect():
        words[row.doc_id] += len(WORD.findall(row.text or ""))
        assert row.text is None or row.n_chars == len(row.text)
    assert words == Counter({r.doc_id: r.taken for r in found if r.taken})
    assert mixing.mix(frame(spark, [])).count() == 0


def test_packing_places_every_piece_without_gaps_or_overlap(spark, tokenizer):
    data = rows()
    parts = packing.pieces(frame(spark, data), tokenizer, length=256)
    ids = defaultdict(list)
    for row in sorted(parts.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert row.start == 256 * row.piece and row.length == len(row.ids) // 4 <= 256
        assert row.ids_crc32 == zlib.crc32(row.ids)
        ids[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert ids == {doc_id: expected_ids(tokenizer, text, 0) for doc_id, text, *_ in data}
    packed = packing.pack(parts, 256).collect()
    assert len(packed) == parts.count()
    sequences = defaultdict(list)
    for row in packed:
        sequences[row.sequence_id].append((row.offset, row.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.05 * sum(map(len, ids.values())) / 256 + 1
    assert packing.pack(packing.pieces(frame(spark, []), tokenizer)).count() == 0


def test_token_file_gives_back_all_ids_in_order(spark, tokenizer):
    data = rows()
    path = storage.new_path(spark, "token-test")
    token_files.write_token_file(frame(spark, data), tokenizer, path, end=1)
    start = 0
    found = token_files.read_token_file(spark, path).orderBy("doc_id").collect()
    for row, (doc_id, text, *_) in zip(found, data, strict=True):
        ids = expected_ids(tokenizer, text, 1)
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    path = storage.new_path(spark, "token-test")
    token_files.write_token_file(frame(spark, []), tokenizer, path, end=1)
    assert token_files.read_token_file(spark, path).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=1200), st.integers(0, 1300), st.integers(0, 1300))
def test_blocks_give_back_any_ids_and_any_range(ids, start, stop):
    data = token_files.encode_ids(np.array(ids, np.uint32))
    assert token_files.decode_ids(data).tolist() == ids
    assert token_files.decode_ids(data, start, stop).tolist() == ids[start:stop]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=6))
def test_encoding_by_word_equals_encoding_whole_texts(texts):
    import pyarrow as pa
    name = "byte_bpe_50k.json" if len(texts) == 1 else "word_bpe_49k.json"
    encoder = ENCODERS.setdefault(name, tokens.TokenEncoder(tokens.tokenizer_file(name)))
    ids, starts = encoder.encode(pa.array(texts, pa.string()), 5)
    want = [encoder.tokenizer.encode(text, add_special_tokens=False).ids + [5] for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == want


ENCODERS: dict = {}
