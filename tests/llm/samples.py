"""Small made-up documents for the tests of the corpus operations."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, key int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rows(count: int = 120, seed: int = 7) -> list[tuple]:
    """Documents with copies, near copies, shared lines and passages, null, empty
    and long texts, null sources and columns whose names clash with inner ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "naïve", "ß", "a b", "x\u0085y", " ", "日本"]
    passage = " ".join(rng.choices(vocabulary, k=50))
    line = "All of these words stand in many documents."
    texts: list[str | None] = [None, "", " \n\t ", "one", "ONE", "a b c d e", "\x0b\x0c\r", "same same " * 60]
    while len(texts) < count:
        kind = rng.randrange(8)
        if kind == 0 and len(texts) > 20:
            texts.append(texts[rng.randrange(10, len(texts))])
        elif kind == 1 and len(texts) > 20:
            words = (texts[rng.randrange(10, len(texts))] or "").split(" ")
            for _ in range(1 + len(words) // 60):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            words = rng.choices(vocabulary, k=rng.choice([3, 40, 90, 200]))
            words[::9] = [word + "\n" for word in words[::9]]
            if kind in (2, 3):
                words.insert(rng.randrange(len(words)), passage)
            if kind in (4, 5):
                words.insert(0, rng.choice([line, line.upper(), f"\t{line} "]) + "\n")
            texts.append(" ".join(words))
    texts.append(" ".join(rng.choices(vocabulary, k=9000)))
    sources = ["s1", "s1", "s1", "s2", "é", None, ""]
    return [(i * 3, text, None if i % 5 == 0 else "en", rng.choice(sources), None, "clash", 1)
            for i, text in enumerate(texts)]


def frame(spark, data: list[tuple] | None = None):
    """The rows as a table, one partition for every 40 rows; one row has no id."""
    data = rows() if data is None else data
    extra = [(None, "no id", None, None, None, None, None)] if data else []
    return spark.createDataFrame(data + extra, SCHEMA).repartition(max(1, len(data) // 40))
