"""A bounded cache of encoded words, for encoders that treat the words of a text apart."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FIRST = "\udc00"  # No text contains it: it has no UTF-8 form.
#: A space with white space before it and white space or nothing behind it.
ODD_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
MARKS = frozenset(".,;:!?")


def split_words(text: str) -> list[str]:
    """Cut at each space that follows other than white space; byte-level BPE never joins across.

    The space is left out. It belongs to the word behind it; only the first word, marked ``FIRST``, has none.
    """
    parts = re.split(r"(?<=\S) ", text) if re.search(r"\s (?!\S)", text) else text.split(" ")
    parts[0] = FIRST + parts[0]
    return parts


def with_space(word: str) -> str:
    """The text of a word from ``split_words``, with its space."""
    return word[1:] if word[:1] == FIRST else f" {word}"


def split_mark(word: str) -> tuple[str, ...]:
    """The text of a word from ``split_words``, with its space; a mark behind letters alone is a part of its own."""
    text = with_space(word)
    return (text[:-1], text[-1]) if text[-1:] in MARKS and text[1:-1].isalpha() and (text[0] == " " or text[0].isalpha()) else (text,)


class _Places(dict):
    """Numbers words in the order in which they are first asked for, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place


class WordIds:
    """Encodes lists of words, each distinct word once until the cache is full and starts anew.

    ``encode`` maps words to their ids in a row and the number of ids of each word.
    """

    def __init__(self, encode: Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]], most_words: int = 500_000):
        self.encode, self.most_words = encode, most_words
        self._clear()

    def _clear(self) -> None:
        self.places = _Places()
        self.ids, self.starts, self.used = np.empty(0, np.int32), np.zeros(1, np.int64), 0

    def _places_of(self, words: Sequence[str]) -> np.ndarray:
        """Where the ids of each word are, all of them encoded by now."""
        if len(self.places) > self.most_words or self.used > 20 * self.most_words:
            self._clear()
        at = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        if new := self.places.new:
            ids, sizes = self.encode(new)
            new.clear()
            if self.used + len(ids) > len(self.ids):
                self.ids = np.resize(self.ids, 3 * (self.used + len(ids)) // 2)
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        return at

    def _ids_at(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self.starts[at]
        sizes = self.starts[at + 1] - starts
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))], sizes

    def __call__(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and the number of ids of each word."""
        return self._ids_at(self._places_of(words))

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text; ``split_words`` says what a word is.

        Arrow cuts the texts and numbers their distinct words, so that only these become Python strings.
        """
        if not len(texts):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        texts = pc.fill_null(texts, "")
        if pc.any(pc.match_substring_regex(texts, ODD_SPACE)).as_py():
            cut = [split_words(text) for text in texts.to_pylist()]
            firsts = np.cumsum([0, *map(len, cut[:-1])])
            at = self._places_of(list(chain.from_iterable(cut)))
        else:
            cut = pc.split_pattern(texts, " ")
            firsts, words = cut.offsets.to_numpy()[:-1], cut.flatten().dictionary_encode()
            names, order = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
            found = self._places_of(names + [FIRST + names[n] for n in order[firsts].tolist()])
            at = found[order]
            at[firsts] = found[len(names) :]
        ids, sizes = self._ids_at(at)
        return ids, np.add.reduceat(sizes, firsts)
