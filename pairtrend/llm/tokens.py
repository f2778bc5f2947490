"""Token ids of whole texts by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pairtrend.llm.words import split_words

_CACHED_WORDS = 200_000
#: Letters followed by marks that never join them in one token.
_LETTERS_MARKS = re.compile(r"([^\W\d_]+)([,.;:!?$%&*#|)\]}\"]+)")
_SAMPLES = ("a b", "Lower UPPER, mixed.", "straße Été; fin", "x1 y22!")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def encoder(path: str) -> TokenEncoder:
    """The encoder of a tokenizer file, shared by all tasks that a worker process runs."""
    return TokenEncoder(path)


class TokenEncoder:
    """Encodes texts; each distinct word only once where the tokenizer allows it.

    A tokenizer that drops white space gives a text the ids of its words, one
    after the other.  Most words repeat, so ids are reused, and those of words that
    occurred more than once are kept.  Other tokenizers encode every text as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.fresh: dict[str, bytes] = {}
        self.letters: dict[int, str] = {}
        whole = [self._whole(text) for text in _SAMPLES]
        self.by_word = whole == [sum(map(self._whole, text.split()), []) for text in _SAMPLES]
        if self.by_word:
            self.letters = self._letters()
            by_letter = [b"".join(map(self._word, text.split())) for text in _SAMPLES]
            if (by_letter != [array("I", ids).tobytes() for ids in whole]
                    or not self.letters.keys() >= set(map(ord, string.ascii_letters))):
                self.letters = {}
            self.fresh = {}

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self) -> dict[int, str]:
        """What the model reads for each Latin letter that stays one piece."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        found = {}
        for code in range(0x180) if normalizer and splitter else ():
            pieces = splitter.pre_tokenize_str(normalizer.normalize_str(chr(code)))
            if chr(code).isalpha() and len(pieces) == 1:
                found[code] = pieces[0][0]
        return found

    def _word(self, word: str) -> bytes:
        """The ids of one word as native unsigned 32-bit numbers."""
        if (ids := self.known.get(word) or self.fresh.get(word)) is not None:
            return ids
        if self.letters and word.isalpha() and (word.isascii() or self.letters.keys() >= set(map(ord, word))):
            letters = word.translate(self.letters)
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()
        elif self.letters and (parts := _LETTERS_MARKS.fullmatch(word)):
            ids = self._word(parts[1]) + self._word(parts[2])
        else:
            ids = array("I", self._whole(word)).tobytes()
        self.fresh[word] = ids
        return ids

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, with ``end`` after each text, and where each text starts."""
        if not self.by_word:
            texts = [text or "" for text in texts.to_pylist()]
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            lists = [np.array([*one.ids, end], np.uint32) for one in found]
            starts = np.concatenate([[0], np.cumsum([len(x) for x in lists], dtype=np.int64)])
            return np.concatenate([np.zeros(0, np.uint32), *lists]), starts.astype(np.int64)
        if len(self.known) > _CACHED_WORDS:
            self.known = {}
        codes, vocabulary, starts = split_words(texts)
        names = vocabulary.to_pylist()
        words = list(map(self._word, names))
        often = np.flatnonzero(np.bincount(codes, minlength=len(names)) > 1).tolist()
        self.known.update((names[at], words[at]) for at in often)
        self.fresh = {}
        words.append(array("I", [end]).tobytes())
        codes = np.insert(codes, starts[1:], len(words) - 1)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) // 4
        first = np.cumsum(lengths) - lengths
        counts = lengths[codes]
        ends = np.cumsum(counts)
        at = np.repeat(first[codes] - (ends - counts), counts) + np.arange(counts.sum())
        edges = starts + np.arange(len(starts))
        return np.frombuffer(b"".join(words), np.uint32)[at], np.concatenate([[0], ends])[edges]
