"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The vector of an n-gram binds (multiplies) its
letters' vectors, each permuted (rotated) by the letter's place. A text is the bundle (sum) of its
n-grams' vectors, and so is a language, over all its training texts. A text belongs to the
language whose vector has the largest cosine with its own.

Bundles are linear, so n-grams are counted first and only distinct ones are turned into vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LETTERS = 64
SEED = 42
TEXTS_AT_ONCE = 64


class LetterVectors:
    """Random vectors of ``size`` dimensions for letters, bound into vectors of ``n``-grams."""

    def __init__(self, size: int, n: int):
        random = np.random.default_rng(SEED).integers(0, 2, (LETTERS, size), dtype=np.int8) * 2 - 1
        self.size, self.n = size, n
        self.placed = [np.roll(random, place, axis=1) for place in range(n)]

    def ngrams(self, codes: np.ndarray) -> np.ndarray:
        """The number of the n-gram that starts at each place of ``codes``."""
        count = max(0, len(codes) - self.n + 1)
        found = np.zeros(count, np.int64)
        for place in range(self.n):
            found = found * LETTERS + codes[place : place + count]
        return found

    def bundle(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = np.zeros(self.size, np.float64)
        for at in range(0, len(ngrams), 4096):
            part = ngrams[at : at + 4096]
            bound = self.placed[0][part % LETTERS]
            for place in range(1, self.n):
                bound = bound * self.placed[place][part // LETTERS**place % LETTERS]
            total += counts[at : at + 4096].astype(np.float32) @ bound.astype(np.float32)
        return total


def letter_codes(texts: pa.Array) -> list[np.ndarray]:
    """Of each text, the codes of its letters in lower case, with one 0 for each run of all else.

    a to z are 1 to 26. Other letters share the remaining codes by their number in Unicode.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    found = []
    for text in lowered:
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        codes = np.where((points >= 97) & (points <= 122), points - 96, 0).astype(np.int64)
        others = np.flatnonzero(points > 127)
        if len(others):
            kinds, where = np.unique(points[others], return_inverse=True)
            own = [27 + int(p) % (LETTERS - 27) if chr(p).isalpha() else 0 for p in kinds.tolist()]
            codes[others] = np.array(own)[where]
        codes = np.r_[0, codes, 0]
        found.append(codes[np.r_[True, (codes[1:] > 0) | (codes[:-1] > 0)]])
    return found


def train_language_profiles(docs: DataFrame, size: int = 1024, n: int = 3) -> dict[str, np.ndarray]:
    """A unit vector for each value of ``lang``, from the texts of all rows of ``docs`` (text, lang).

    Rows without a language or a letter teach nothing. Tasks add up their texts before anything is
    shuffled. The result has ``size`` numbers per language: it grows with their number alone.
    """

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, counts = LetterVectors(size, n), {}
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for lang, codes in zip(part["lang"].to_pylist(), letter_codes(part["text"]), strict=True):
                    if lang not in counts:
                        counts[lang] = np.zeros(LETTERS**n, np.int64)
                    ngrams = vectors.ngrams(codes)
                    np.add.at(counts[lang], ngrams, 1)
        for lang, seen in counts.items():
            ngrams = np.flatnonzero(seen)
            total = vectors.bundle(ngrams, seen[ngrams])
            yield pa.RecordBatch.from_pydict({"lang": [lang] * size, "place": np.arange(size), "total": total})

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    parts = known.mapInArrow(bundles, "lang string, place long, total double")
    profiles: dict[str, np.ndarray] = {}
    for row in parts.groupBy("lang", "place").agg(F.sum("total").alias("total")).toLocalIterator():
        profiles.setdefault(row["lang"], np.zeros(size))[row["place"]] = row["total"]
    return {lang: v / length for lang, v in sorted(profiles.items()) if (length := np.linalg.norm(v)) > 0}


def language_of(profiles: dict[str, np.ndarray], text: Column, n: int = 3) -> Column:
    """``lang`` and ``score`` (the cosine, from 0 to 1) of each text.

    A null text, or one without a letter, is ``und`` with score 0, and so is every text if there are no
    profiles. Of languages with equal cosines, the first in alphabetical order holds.
    """
    names = list(profiles)
    size = len(next(iter(profiles.values()))) if names else 1
    matrix = np.stack(list(profiles.values())) if names else np.zeros((0, 1))

    @F.arrow_udf("struct<lang string, score double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vectors = LetterVectors(size, n)
        for batch in batches:
            langs, scores = [], []
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                for codes in letter_codes(batch.slice(at, TEXTS_AT_ONCE)):
                    lang, score = UNKNOWN, 0.0
                    if names and codes.any():
                        bundle = vectors.bundle(*np.unique(vectors.ngrams(codes), return_counts=True))
                        cosines = matrix @ bundle / max(1e-9, np.linalg.norm(bundle))
                        best = int(np.argmax(cosines))
                        lang, score = names[best], min(1.0, max(0.0, float(cosines[best])))
                    langs.append(lang)
                    scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return judge(text)


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (doc_id, text), from the whole text alone."""
    found = docs.select("doc_id", language_of(profiles, F.col("text")).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")
