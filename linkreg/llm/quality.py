"""Text quality without hand-made labels.

Several simple labellers look at a text and vote: ordinary prose, junk, or no opinion. They overlap
and none is always right. Expectation-maximisation estimates how often each of them votes what for
prose and for junk, from how they agree over the whole corpus. This gives each combination of votes
a probability of prose. These probabilities then train a linear scorer over hashed words and word
shapes, which judges a text by all of its words.

Only the number of texts per combination of votes reaches the driver, and a bounded sample of
hashed texts on which the scorer is fitted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreg.llm.workers import releasing
from linkreg.session import materialize, new_work_dir, remove_own_folder

JUNK, PROSE, NO_OPINION = 0, 1, 2
BUCKETS = 1 << 15
TEXTS_AT_ONCE = 256
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
ONLY_SYMBOLS = bytes(byte if byte in SYMBOLS else 32 for byte in range(256))


def _vote(value: float, prose_below: float, junk_above: float) -> int:
    return PROSE if value < prose_below else JUNK if value > junk_above else NO_OPINION


def shouting(data: bytes, words: list[bytes]) -> int:
    """Mostly capital letters are junk."""
    upper = len(data) - len(data.translate(None, UPPER))
    lower = len(data) - len(data.translate(None, LOWER))
    return _vote(upper / max(1, upper + lower), 0.2, 0.5)


def symbols(data: bytes, words: list[bytes]) -> int:
    """Many characters that prose hardly uses are junk."""
    return _vote((len(data) - len(data.translate(None, SYMBOLS))) / len(words), 0.05, 0.25)


def marked_words(data: bytes, words: list[bytes]) -> int:
    """Symbols at many places, in runs of any length, are junk."""
    return _vote(len(data.translate(ONLY_SYMBOLS).split()) / len(words), 0.05, 0.2)


def exclamations(data: bytes, words: list[bytes]) -> int:
    return _vote(data.count(b"!") / len(words), 0.05, 0.3)


def stuttering(data: bytes, words: list[bytes]) -> int:
    """Many words that repeat the one before are junk."""
    return _vote(sum(map(bytes.__eq__, words, words[1:])) / len(words), 0.05, 0.25)


def poverty(data: bytes, words: list[bytes]) -> int:
    """Few different words for the text's length are junk; their number grows with its square root."""
    return _vote(len(words) ** 0.5 / len(set(words)), 0.3, 0.6)


def sentences(data: bytes, words: list[bytes]) -> int:
    """Prose has an end of a sentence every few dozen words."""
    ends = data.count(b". ") + data.count(b".\n") + data.count(b"? ") + data.count(b"! ") + data.endswith((b".", b"?", b"!"))
    return PROSE if 0.01 < ends / len(words) < 0.3 else JUNK if ends == 0 else NO_OPINION


LABELLERS = (shouting, symbols, marked_words, exclamations, stuttering, poverty, sentences)


def votes(text: str, least_words: int = 8) -> int:
    """All labellers' votes as one number in base 3; nobody has an opinion of a very short text."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    number = 0
    for labeller in LABELLERS:
        number = number * 3 + (labeller(data, words) if len(words) >= least_words else NO_OPINION)
    return number


def prose_probabilities(counts: dict[int, int], rounds: int = 200) -> dict[int, float]:
    """The probability of prose for each combination of votes, from the number of texts with it.

    Expectation-maximisation over two kinds of text: each labeller that has an opinion votes for junk
    with one frequency on junk and another on prose. It starts from the guess that any vote for junk
    is right, as each labeller knows another sort of junk.
    """
    numbers = np.array(sorted(counts), np.int64)
    texts = np.array([counts[n] for n in numbers.tolist()], float)
    cast = np.stack([numbers // 3**place % 3 for place in reversed(range(len(LABELLERS)))], axis=1)
    prose = np.where((cast == JUNK).any(axis=1), 0.02, 0.98)
    for _ in range(rounds):
        kinds = np.stack([1 - prose, prose]) * texts
        log = np.log(kinds.sum(axis=1) + 0.1)[:, None] + np.zeros(len(numbers))
        for labeller in range(len(LABELLERS)):
            seen = np.stack([kinds[:, cast[:, labeller] == vote].sum(axis=1) for vote in (JUNK, PROSE)], axis=1) + 0.1
            chances = np.c_[np.log(seen / seen.sum(axis=1, keepdims=True)), [0, 0]]
            log += chances[:, cast[:, labeller]]
        before, prose = prose, 1 / (1 + np.exp(np.clip(log[JUNK] - log[PROSE], -500, 500)))
        if np.abs(before - prose).max(initial=0) < 1e-6:
            break
    return dict(zip(numbers.tolist(), prose.tolist(), strict=True))


def _case(letters: str) -> str:
    return "x" if letters.islower() else "X" if letters.isupper() else "Xx"


def _bucket(feature: str) -> int:
    return 1 + crc32(feature.encode("utf-8", "replace")) % (BUCKETS - 1)


def _buckets(word: str) -> tuple[int, int]:
    """The buckets of a word in lower case and of its shape, such as ``Xx.`` or ``x***``."""
    letters = word.rstrip(".,!*#$%&")
    if letters.isalpha():
        shape = _case(letters) + word[len(letters) :]
    else:
        shape = re.sub(r"[^\W\d_]+", lambda m: _case(m[0]), re.sub(r"\d+", "0", word))
    return _bucket(word.lower()), _bucket(f"shape {shape}")


def _repeats(words: list[str]) -> int:
    return sum(map(str.__eq__, words, words[1:]))


def hash_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's buckets and their shares of its words; bucket 0 stands for words that repeat the one before."""
    words = text.split()
    counts = np.bincount([bucket for word in words for bucket in _buckets(word)], minlength=BUCKETS)
    counts[0] = _repeats(words)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets] / max(1, len(words))


@dataclass
class QualityModel:
    """A linear scorer: weights of the hashed buckets and a bias."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, buckets: np.ndarray, shares: np.ndarray, owners: np.ndarray, prose: np.ndarray, rounds: int = 150) -> QualityModel:
        """Logistic regression on probabilities of prose, by gradient descent with a step size for each bucket.

        ``owners`` says which text each bucket and share belong to.
        """
        weights, squares, bias, bias_squares = np.zeros(BUCKETS), np.full(BUCKETS, 1e-12), 0.0, 1e-12
        for _ in range(rounds if len(prose) else 0):
            found = bias + np.bincount(owners, weights[buckets] * shares, len(prose))
            wrong = (_logistic(found) - prose) / len(prose)
            slope = np.bincount(buckets, wrong[owners] * shares, BUCKETS) + 1e-7 * weights
            squares += slope**2
            bias_squares += wrong.sum() ** 2
            weights -= 0.5 * slope / np.sqrt(squares)
            bias -= 0.5 * wrong.sum() / np.sqrt(bias_squares)
        return cls(weights, float(bias))


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


class TextScorer(dict):
    """Scores whole texts; keeps the weights of up to ``most_words`` words at hand."""

    def __init__(self, model: QualityModel, most_words: int = 750_000):
        self.model, self.most_words, self.weights = model, most_words, model.weights.tolist()

    def __missing__(self, word: str) -> float:
        own, shape = _buckets(word)
        self[word] = weight = self.weights[own] + self.weights[shape]
        return weight

    def __call__(self, texts: Sequence[str | None]) -> np.ndarray:
        if len(self) > self.most_words:
            self.clear()
        cut = [(text or "").split() for text in texts]
        again = self.weights[0]
        found = [(sum(map(self.__getitem__, words)) + again * _repeats(words)) / len(words) if words else -np.inf for words in cut]
        return _logistic(self.model.bias + np.array(found))


def train_quality_model(docs: DataFrame, sample: int = 2_000) -> QualityModel:
    """Fit a scorer to ``docs`` (doc_id, text), without any labels.

    The votes of all texts are counted. The scorer is then fitted on about ``sample`` texts, chosen by
    a hash of doc_id and text, and never on more than twice as many. Null texts teach nothing. From an empty table comes
    a model that scores every text 0.5.
    """
    work = new_work_dir(docs.sparkSession, "quality")
    known = docs.where("text is not null").select("text", F.xxhash64("doc_id", "text").alias("chance"))
    chosen_share = min(1.0, sample / max(1, docs.count()))
    highest = int(-(2**63) + chosen_share * (2**64 - 1))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch["text"].slice(at, TEXTS_AT_ONCE).to_pylist()
                chosen = batch["chance"].slice(at, TEXTS_AT_ONCE).to_numpy() <= highest
                buckets: list[np.ndarray | None] = [None] * len(texts)
                shares: list[np.ndarray | None] = [None] * len(texts)
                for number in np.flatnonzero(chosen).tolist():
                    buckets[number], shares[number] = hash_text(texts[number])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([votes(t) for t in texts], pa.int32()), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float64()))],
                    ["votes", "buckets", "shares"],
                )

    judged = materialize(known.mapInArrow(lambda batches: releasing(judge(batches)), "votes int, buckets array<int>, shares array<double>"), work)
    prose = prose_probabilities({row["votes"]: row["count"] for row in judged.groupBy("votes").count().collect()})
    rows = judged.where("buckets is not null").limit(2 * sample).toArrow()
    remove_own_folder(docs.sparkSession, work)
    parts, shares = rows["buckets"].combine_chunks(), rows["shares"].combine_chunks()
    owners = np.repeat(np.arange(len(rows)), parts.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    return QualityModel.fit(
        parts.flatten().to_numpy(), shares.flatten().to_numpy(), owners, np.array([prose[v] for v in rows["votes"].to_pylist()])
    )


def score_batches(model: QualityModel, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    scorer = TextScorer(model)
    for batch in batches:
        parts = [scorer(batch.slice(at, TEXTS_AT_ONCE).to_pylist()) for at in range(0, len(batch), TEXTS_AT_ONCE)]
        yield pa.array(np.concatenate([np.empty(0), *parts]))


def quality_of(model: QualityModel, text: Column) -> Column:
    """The score of each whole text from 0 (junk) to 1 (prose); a text without a word has 0."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return releasing(score_batches(model, batches))

    return score(text)


def judge_quality(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """``doc_id, score, kept`` for every row of ``docs`` (doc_id, text); ``kept`` if the score is ``least`` or more.

    Null, empty and blank texts score 0 and are not kept. Repeated rows are judged alike.
    """
    scored = docs.select("doc_id", quality_of(model, F.col("text")).alias("score"))
    return scored.withColumn("kept", F.col("score") >= least)


def drop_low_quality(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores ``least`` or more, with all their columns."""
    return docs.where(quality_of(model, F.col("text")) >= least)
