"""Finding test items inside training texts.

The test items form an inverted index whose terms are runs of three words. Each posting holds the
item's BM25 weight for the term as a share of the item's whole weight, so an item that a passage
contains completely scores 1. Postings are cut into blocks that know their highest weight.

Every training text is cut into overlapping passages, each long enough for the longest item, and
every passage queries the index by block-max WAND: an item is only scored if the highest weights of
the lists, and then of the blocks that may hold it, can reach the threshold together. All items above the
threshold are then compared with the passage word by word: question, answer and runs of five words.

In scripts without spaces, each character counts as a word. Items of one or two words have no such run
and are found as exact phrases.

A large set of items is dealt into several indexes, each of bounded size.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreg.llm.workers import releasing

TERM_WORDS, SHINGLE_WORDS = 3, 5
K1, B = 1.2, 0.75
BLOCK = 32
TEXTS_AT_ONCE = 256
CHARS_PER_INDEX = 20_000_000
LEAST_SCORE, LEAST_OVERLAP, LEAST_PART = 0.5, 0.8, 0.5
LEAK = "array<struct<item:long,score:double,overlap:double,question_overlap:double,answer_overlap:double>>"


#: Characters of scripts without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def cut_words(text: str) -> list[str]:
    """The words of a text as they stand in it."""
    return text.split() if text.isascii() else UNSPACED.sub(r" \g<0> ", text).split()


def plain_word(word: str) -> str:
    """A word in lower case without punctuation; empty if nothing else is in it."""
    return re.sub(r"[\W_]+", "", word.lower())


def plain_words(text: str) -> list[str]:
    return [plain for word in cut_words(text) if (plain := plain_word(word))]


def question_and_answer(text: str) -> tuple[str, str]:
    """Cut an item before ``Answer:``, else before its last sentence; a single sentence is both."""
    if marked := re.search(r"(?i)\banswer\s*:", text):
        return text[: marked.start()], text[marked.end() :]
    ends = [m.end() for m in re.finditer(r"[.?!]\s+(?=\S)", text)]
    return (text[: ends[-1]], text[ends[-1] :]) if ends else (text, text)


def _runs(words: Sequence, size: int) -> set:
    return set(zip(*(words[i:] for i in range(size)), strict=False))


class _Numbers(dict):
    """Numbers of words as they stand in a text: 0 for one that no item has, -1 for mere punctuation."""

    def __init__(self, known: dict[str, int]):
        self.known = known

    def __missing__(self, word: str) -> int:
        plain = plain_word(word)
        self[word] = number = self.known.get(plain, 0) if plain else -1
        return number


@dataclass
class ItemIndex:
    """An inverted index of test items, with what is needed to verify them."""

    ids: list[int | None]
    known: dict[str, int]
    terms: np.ndarray
    starts: list[int]
    items: list[int]
    weights: list[float]
    highest: np.ndarray
    parts: list[tuple[list[int], set[int], set[int]]]
    stride: int
    block_highest: list[list[float]] = field(default_factory=list)
    phrases: dict[tuple[int, ...], list[int]] = field(default_factory=dict)

    @classmethod
    def build(cls, rows: Sequence[tuple[int | None, str]], frequency: dict[str, int], total: int, mean_words: float) -> ItemIndex:
        """``frequency`` says how many of all ``total`` items have a term, joined by spaces."""
        known: dict[str, int] = {}
        postings, parts, phrases = [], [], {}
        for item, (_, text) in enumerate(rows):
            words = plain_words(text)
            numbers = [known.setdefault(w, len(known) + 1) for w in words]
            sides = tuple({known[w] for w in plain_words(side) if w in known} for side in question_and_answer(text))
            parts.append((numbers, *sides))
            if len(numbers) < TERM_WORDS:
                phrases.setdefault(tuple(numbers), []).append(item)
            weights = {}
            for term, times in Counter(zip(*(words[i:] for i in range(TERM_WORDS)), strict=False)).items():
                seen = frequency[" ".join(term)]
                rarity = np.log(1 + (total - seen + 0.5) / (seen + 0.5))
                weights[term] = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * len(words) / mean_words))
            whole = sum(weights.values())
            postings += [(tuple(known[w] for w in term), item, weight / whole) for term, weight in weights.items()]
        postings.sort()
        keys = _keys(np.array([p[0] for p in postings], np.int64).reshape(-1, TERM_WORDS).T, len(known) + 1)
        order = np.argsort(keys, kind="stable")
        terms, starts = np.unique(keys[order], return_index=True)
        items = [postings[i][1] for i in order.tolist()]
        weights = [postings[i][2] for i in order.tolist()]
        bounds = [*starts.tolist(), len(items)]
        blocks = [[max(weights[at : min(at + BLOCK, end)]) for at in range(start, end, BLOCK)] for start, end in zip(bounds, bounds[1:], strict=False)]
        return cls(
            [i for i, _ in rows], known, terms, bounds, items, weights, np.array([max(b) for b in blocks]), parts,
            max([64, *(len(numbers) for numbers, _, _ in parts)]), blocks, phrases,
        )

    def search(self, terms: Sequence[int], least: float) -> dict[int, float]:
        """All items that score ``least`` or more for the distinct ``terms``, by block-max WAND."""
        least -= 1e-9
        items, weights, highest, starts = self.items, self.weights, self.highest, self.starts
        lists = [[items[starts[t]], starts[t], t] for t in terms]
        found = {}

        def advance(entry: list, item: int) -> bool:
            entry[1] = bisect_left(items, item, entry[1], starts[entry[2] + 1])
            if entry[1] == starts[entry[2] + 1]:
                return False
            entry[0] = items[entry[1]]
            return True

        while lists:
            lists.sort()
            bound, pivot = 0.0, -1
            for place, (_, _, term) in enumerate(lists):
                bound += highest[term]
                if bound >= least:
                    pivot = place
                    break
            if pivot < 0:
                break
            item = lists[pivot][0]
            while pivot + 1 < len(lists) and lists[pivot + 1][0] == item:
                pivot += 1
            bound, until = 0.0, lists[pivot + 1][0] if pivot + 1 < len(lists) else len(self.ids)
            for _, at, term in lists[: pivot + 1]:
                at = bisect_left(items, item, at, starts[term + 1])
                if at < starts[term + 1]:
                    block = (at - starts[term]) // BLOCK
                    bound += self.block_highest[term][block]
                    until = min(until, items[min(starts[term] + (block + 1) * BLOCK, starts[term + 1]) - 1] + 1)
            if bound < least:
                target = max(until, item + 1)
            elif lists[0][0] == item:
                score = sum(weights[at] for _, at, _ in lists[: pivot + 1])
                if score >= least:
                    found[item] = score
                target = item + 1
            else:
                target = item
            lists = [entry for entry in lists if entry[0] >= target or advance(entry, target)]
        return found

    def verify(self, item: int, passage: list[int]) -> tuple[float, float, float]:
        """Shares of the item's runs of five words, question words and answer words in ``passage``."""
        words, question, answer = self.parts[item]
        runs, present = _runs(words, min(SHINGLE_WORDS, len(words))), set(passage)
        shares = (len(runs & _runs(passage, min(SHINGLE_WORDS, len(words)))) / len(runs),)
        return shares + tuple(len(side & present) / len(side) if side else 1.0 for side in (question, answer))


def _keys(numbers: Sequence[np.ndarray], base: int) -> np.ndarray:
    key = numbers[0].astype(np.int64)
    for following in numbers[1:]:
        key = key * base + following
    return key


class LeakFinder:
    """Finds the items of an index in texts."""

    def __init__(self, index: ItemIndex):
        self.index, self.numbers = index, _Numbers(index.known)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[index.terms % len(self.maybe)] = True
        self.phrases = {
            size: np.array(sorted(self._phrase_key(np.array(phrase)) for phrase in index.phrases if len(phrase) == size), np.int64)
            for size in range(1, TERM_WORDS)
        }

    def _phrase_key(self, numbers: Sequence[np.ndarray]) -> np.ndarray:
        return _keys(numbers, len(self.index.known) + 1)

    def _find_phrases(self, words: np.ndarray, owner: np.ndarray, found: list[dict[int, dict]]) -> None:
        """Add the items of one or two words that stand in the texts."""
        for size, phrases in self.phrases.items():
            if not len(phrases) or len(words) < size:
                continue
            runs = [words[i : len(words) - size + 1 + i] for i in range(size)]
            whole = np.all([run > 0 for run in runs], axis=0) & (owner[: len(runs[0])] == owner[size - 1 :])
            at = np.flatnonzero(whole)
            at = at[np.isin(self._phrase_key([run[at] for run in runs]), phrases)]
            for text, *phrase in np.unique(np.stack([owner[at], *(run[at] for run in runs)]), axis=1).T.tolist():
                for item in self.index.phrases[tuple(phrase)]:
                    found[text][item] = {"item": self.index.ids[item], "score": 1.0, "overlap": 1.0, "question_overlap": 1.0, "answer_overlap": 1.0}

    def __call__(self, texts: Sequence[str | None]) -> list[list[dict]]:
        index, stride = self.index, self.index.stride
        if len(self.numbers) > 750_000:
            self.numbers.clear()
        found: list[dict[int, dict]] = [{} for _ in texts]
        cut = [cut_words(text) if text else [] for text in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        words = np.fromiter(map(self.numbers.__getitem__, (w for part in cut for w in part)), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(cut)), sizes)[words >= 0]
        words = words[words >= 0]
        self._find_phrases(words, owner, found)
        if len(words) < TERM_WORDS or not len(index.terms):
            return [list(leaks.values()) for leaks in found]
        known = (words[:-2] > 0) & (words[1:-1] > 0) & (words[2:] > 0) & (owner[:-2] == owner[2:])
        at = np.flatnonzero(known)
        keys = _keys([words[at], words[at + 1], words[at + 2]], len(index.known) + 1)
        likely = self.maybe[keys % len(self.maybe)]
        at, keys = at[likely], keys[likely]
        terms = np.minimum(np.searchsorted(index.terms, keys), len(index.terms) - 1)
        hit = index.terms[terms] == keys
        at, terms = at[hit], terms[hit]
        if not len(at):
            return [list(leaks.values()) for leaks in found]
        ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
        begins = np.r_[0, ends[:-1]]
        passage = (at - begins[owner[at]]) // stride
        # A passage is two strides long, so each word lies in the one that begins here and the one before.
        spots = np.concatenate([np.stack([owner[at], passage, terms]), np.stack([owner[at], passage - 1, terms])[:, passage > 0]], axis=1)
        spots = np.unique(spots, axis=1)
        first = np.flatnonzero(np.r_[True, (np.diff(spots[:2], axis=1) != 0).any(axis=0)])
        bounds = np.add.reduceat(index.highest[spots[2]], first)
        last = np.r_[first[1:], spots.shape[1]]
        for place in np.flatnonzero(bounds >= LEAST_SCORE - 1e-9).tolist():
            text, number = spots[:2, first[place]].tolist()
            scores = index.search(spots[2, first[place] : last[place]].tolist(), LEAST_SCORE)
            if scores:
                start = begins[text] + number * stride
                inside = words[start : min(start + 2 * stride, ends[text])].tolist()
                for item, score in scores.items():
                    overlap, question, answer = index.verify(item, inside)
                    if overlap >= LEAST_OVERLAP and min(question, answer) >= LEAST_PART and score > found[text].get(item, {"score": 0})["score"]:
                        found[text][item] = {
                            "item": index.ids[item], "score": score, "overlap": overlap, "question_overlap": question, "answer_overlap": answer,
                        }
        return [list(leaks.values()) for leaks in found]


def item_indexes(items: DataFrame, chars: int = CHARS_PER_INDEX) -> Iterator[ItemIndex]:
    """Index ``items`` (item_id, text), about ``chars`` characters at a time.

    Repeated rows count once. Null texts and those without a word are left out. Term frequencies are those
    among all items of three words or more.
    """

    @F.arrow_udf("array<string>")
    def words_of(texts: pa.Array) -> pa.Array:
        return pa.array([plain_words(text) for text in texts.to_pylist()], pa.list_(pa.string()))

    worded = (
        items.where("text is not null").select("item_id", "text").distinct()
        .withColumn("words", words_of("text")).where(F.size("words") > 0)
    )
    long = worded.where(F.size("words") >= TERM_WORDS)
    words = F.when(F.size("words") >= TERM_WORDS, F.size("words"))
    total = worded.agg(F.count("*").alias("all"), F.count(words).alias("items"), F.avg(words).alias("words"), F.sum(F.length("text")).alias("chars")).first()
    if not total["all"]:
        return
    shards = -(-total["chars"] // chars)
    terms = long.select(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)).alias("shard"),
        F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.size("words") - TERM_WORDS + 1), lambda i: F.array_join(F.slice("words", i, TERM_WORDS), " ")))).alias("term"),
    )
    frequency = terms.groupBy("term").agg(F.count("*").alias("items"), F.collect_set("shard").alias("shards"))
    for shard in range(shards):
        rows = worded.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).select("item_id", "text").collect()
        seen = {r["term"]: r["items"] for r in frequency.where(F.array_contains("shards", F.lit(shard).cast("long"))).select("term", "items").toLocalIterator()}
        yield ItemIndex.build(sorted(((r["item_id"], r["text"]) for r in rows), key=lambda r: (r[0] is None, r)), seen, total["items"], total["words"])


def leaks_of(index: ItemIndex, spark, text: Column) -> Column:
    """The items of ``index`` that each whole text contains, with their scores."""
    shared = spark.sparkContext.broadcast(index)

    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = LeakFinder(shared.value)
        kind = pa.list_(pa.struct([("item", pa.int64()), *((name, pa.float64()) for name in ("score", "overlap", "question_overlap", "answer_overlap"))]))
        for batch in batches:
            leaks = []
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                leaks += finder(batch.slice(at, TEXTS_AT_ONCE).to_pylist())
            yield pa.array(leaks, kind)

    @F.arrow_udf(LEAK)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return releasing(found(batches))

    return find(text)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Each test item of ``items`` (item_id, text) found in a text of ``docs`` (doc_id, text).

    Returns ``doc_id, item_id, score, overlap, question_overlap, answer_overlap``, one row for each row of
    ``docs`` and item in it. Null and empty texts contain nothing. Repeated documents are all reported.
    """
    found = None
    for index in item_indexes(items):
        leaks = docs.select("doc_id", F.explode(leaks_of(index, docs.sparkSession, F.col("text"))).alias("leak"))
        part = leaks.select("doc_id", F.col("leak.item").alias("item_id"), "leak.score", "leak.overlap", "leak.question_overlap", "leak.answer_overlap")
        found = part if found is None else found.unionByName(part)
    empty = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, overlap double, question_overlap double, answer_overlap double")
    return empty if found is None else found


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains none of ``items``, with all their columns."""
    for index in item_indexes(items):
        docs = docs.where(F.size(leaks_of(index, docs.sparkSession, F.col("text"))) == 0)
    return docs
