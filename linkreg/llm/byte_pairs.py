"""Byte-level BPE from a rank file: encoding whole texts as ids, and decoding them.

A split pattern cuts a text into pre-tokens. Inside each, the neighbouring parts that form the token of
lowest rank are joined first, the leftmost first among equals, until no two neighbours form a token.

Short pre-tokens are the columns of a table, and each round joins one pair in every column at once.

For long ones, the next pair comes from a queue with one bucket per rank. A bucket holds the positions at which such a
pair began when it was queued. A bitmap of two levels marks the buckets in use, so the lowest rank is
found by two searches for the first set bit, however long the pre-token is. Parts form a linked
list. A join makes up to three queued pairs stale; these are skipped when their turn comes.

Many pre-tokens share one list and one queue. Joins in one say nothing about another, so each is
joined in the same order as it would be alone.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkreg.llm.word_ids import WordIds, split_mark

#: The split pattern that the rank files were made with.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
TEXTS_AT_ONCE = 256
BYTES_AT_ONCE = 100_000
SHORT = 62
COLUMNS = 2048
NEVER = np.iinfo(np.int64).max
MOST_WORDS = 200_000


@dataclass
class BytePairs:
    """A byte-level vocabulary: every token's bytes with its rank, which is also its id."""

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, rank_file: str) -> BytePairs:
        """Read a file with one token a line: its bytes in base 64, a space and its rank."""
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(f"{rank_file} has no token for the bytes {missing}")
        return cls(ranks)

    def __post_init__(self) -> None:
        pairs = (bytes(divmod(code, 256)) for code in range(1 << 16))
        self.byte_pairs = np.fromiter((self.ranks.get(pair, -1) for pair in pairs), np.int32, 1 << 16)
        self.byte_ids = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        # Every two tokens that form a third: ``left * (edge + 1) + right``, sorted, and the rank of the third.
        self.edge, find = max(self.ranks.values()) + 1, self.ranks.get
        joins = [
            (find(token[:cut]) * (self.edge + 1) + find(token[cut:]), rank)
            for token, rank in self.ranks.items() for cut in range(1, len(token)) if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        self.joins, self.joined = np.array([*sorted(joins), (NEVER, 0)]).T.copy()

    def encode(self, pre_tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pre-tokens in a row, and the number of ids of each."""
        parts = [part.encode() for part in pre_tokens]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        whole = np.fromiter(map(self.ranks.get, parts, repeat(-1)), np.int32, len(parts))
        known = np.flatnonzero(whole >= 0)  # a pre-token that is a token needs no joins
        order, found = [known], [(whole[known], np.ones(len(known), np.int64))]
        short = np.flatnonzero((whole < 0) & (sizes <= SHORT))
        short = short[np.argsort(sizes[short], kind="stable")]
        for first in range(0, len(short), COLUMNS):
            order.append(short[first : first + COLUMNS])
            found.append(self._join_columns([parts[at] for at in order[-1].tolist()], sizes[order[-1]]))
        long = np.flatnonzero((whole < 0) & (sizes > SHORT))
        ends, first = np.cumsum(sizes[long]), 0
        while first < len(long):
            after = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[long[first]] + BYTES_AT_ONCE, "right")))
            order.append(long[first:after])
            found.append(self._join([parts[at] for at in order[-1].tolist()], sizes[order[-1]]))
            first = after
        ids, counts = (np.concatenate(side) for side in zip(*found, strict=True))
        back = np.argsort(np.concatenate(order))
        starts, counts = (np.cumsum(counts) - counts)[back], counts[back]
        return ids[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(len(ids))], counts

    def _ranks_of(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For tokens side by side, the rank of what they form and the place of the left one in one number, or ``NEVER``."""
        pairs = left * (self.edge + 1) + right
        at = np.searchsorted(self.joins, pairs)
        return np.where(self.joins[at] == pairs, self.joined[at] << 6 | places, NEVER)

    def _join_columns(self, parts: Sequence[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join pre-tokens of up to ``SHORT`` bytes, one column each, with an edge above and below."""
        count, rows = len(parts), int(sizes.max()) + 2
        values = np.frombuffer(b"".join(part.ljust(rows - 2, b"\0") for part in parts), np.uint8).reshape(count, rows - 2).T
        ids = np.full((rows, count), self.edge)
        ids[1:-1] = np.where(np.arange(rows - 2)[:, None] < sizes, self.byte_ids[values], self.edge)
        queue = np.full((rows, count), NEVER)
        ranks = self.byte_pairs[values[:-1].astype(np.int32) << 8 | values[1:]].astype(np.int64)
        fit = (ranks >= 0) & (np.arange(1, rows - 2)[:, None] < sizes)
        queue[1:-2] = np.where(fit, ranks << 6 | np.arange(1, rows - 2)[:, None], NEVER)
        below = np.arange(count, (rows + 1) * count)
        above = below - 2 * count
        token, next_join = ids.ravel(), queue.ravel()
        while True:
            lowest = queue.min(axis=0)
            columns = np.flatnonzero(lowest < NEVER)
            if not len(columns):
                break
            lowest = lowest[columns]
            new, places = lowest >> 6, lowest & 63
            at = places * count + columns
            gone, before = below[at], above[at]
            end = below[gone]
            token[at], token[gone], next_join[gone] = new, -1, NEVER
            below[at], above[end] = end, at
            next_join[at] = self._ranks_of(new, token[end], places)
            next_join[before] = self._ranks_of(token[before], new, before // count)
        left = ids.T
        kept = (left >= 0) & (left < self.edge)
        return left[kept].astype(np.int32), kept.sum(axis=1)

    def _join(self, parts: Sequence[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data, find = b"".join(parts), self.ranks.get
        begins = np.cumsum(sizes) - sizes
        values = np.frombuffer(data, np.uint8).astype(np.int32)
        # The rank of the pair that begins at a position, or -1; a queued position with another rank is stale.
        first_pairs = np.full(len(data), -1, np.int32)
        first_pairs[:-1] = self.byte_pairs[values[:-1] << 8 | values[1:]]
        first_pairs[begins[1:] - 1] = -1
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data))
        before[begins] = before[-1] = -1  # nothing is joined across the begin of a pre-token
        order = np.argsort(first_pairs, kind="stable")[np.count_nonzero(first_pairs < 0) :]
        ranks, at = np.unique(first_pairs[order], return_index=True)
        buckets = defaultdict(list, zip(ranks.tolist(), (b.tolist() for b in np.split(order, at[1:])), strict=False))
        groups: defaultdict[int, int] = defaultdict(int)  # 64 neighbouring buckets each, one bit per bucket in use
        for rank in buckets:
            groups[rank >> 6] |= 1 << (rank & 63)
        top = sum(1 << group for group in groups)
        pair, after, before = first_pairs.tolist(), after.tolist(), before.tolist()
        opened: list[int] = []
        while top:
            group = (top & -top).bit_length() - 1
            rank = group << 6 | (groups[group] & -groups[group]).bit_length() - 1
            bucket, lower = buckets[rank], False
            while bucket and not lower:
                at = heappop(bucket)
                if pair[at] != rank:
                    continue
                joined, left = after[at], before[at]
                end = after[at] = after[joined]
                pair[joined] = pair[at] = -1
                if before[end] >= 0:
                    before[end] = at
                    pair[at] = new = find(data[at : after[end]], -1)
                    if new >= 0:
                        if not buckets[new]:
                            opened.append(new)
                        heappush(buckets[new], at)
                if left >= 0:
                    pair[left] = new = find(data[left:end], -1)
                    if new >= 0:
                        if not buckets[new]:
                            opened.append(new)
                        heappush(buckets[new], left)
                if opened:
                    for new in opened:
                        groups[new >> 6] |= 1 << (new & 63)
                        top |= 1 << (new >> 6)
                        lower |= new < rank
                    opened.clear()
            if not bucket:
                groups[group] &= ~(1 << (rank & 63))
                if not groups[group]:
                    top ^= 1 << group
        ids, starts, at = [], [], 0
        while at < len(data):
            starts.append(at)
            ids.append(find(data[at : after[at]]))
            at = after[at]
        bounds = np.searchsorted(starts, np.r_[begins, len(data)])
        return np.array(ids, np.int32), np.diff(bounds)


class ByteEncoder:
    """Encodes many texts at once, and remembers the ids of words."""

    def __init__(self, vocabulary: BytePairs):
        self.words, self.vocabulary = WordIds(self._encode_words, MOST_WORDS), vocabulary

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        # The split pattern leaves letters alone, and a mark behind them apart.
        cut = [parts if len(parts := split_mark(word)) > 1 or parts[0][1:].isalpha() and parts[0][0] == " " else PATTERN.findall(parts[0]) for word in words]
        ids, sizes = self.vocabulary.encode(list(chain.from_iterable(cut)))
        bounds = np.cumsum([0, *map(len, cut)])
        return ids, np.diff(np.r_[0, np.cumsum(sizes)][bounds])

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text."""
        ids, counts = self.words.of_texts(texts)
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(ids, pa.int32()))


def encode_texts(docs: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """``doc_id, ids``: the ids of every whole text of ``docs`` (doc_id, text), without special tokens.

    A null or empty text has no ids. Strings that look like special tokens are plain text. Rows stay as
    they are: null and repeated doc_ids too. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteEncoder(vocabulary))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared.value
        for batch in batches:
            parts = [pa.array([], pa.list_(pa.int32()))]
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                parts.append(encoder.encode(batch.slice(at, TEXTS_AT_ONCE)))
            yield pa.concat_arrays(parts)

    return docs.select("doc_id", encode("text").alias("ids"))


def decode_ids(encoded: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to ``encoded``; null ids give null.

    The ids of a whole text give its UTF-8 form; some of them alone may cut through a character.
    """
    written = [b""] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        written[rank] = token
    shared = encoded.sparkSession.sparkContext.broadcast(written)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_of = shared.value.__getitem__
        for batch in batches:
            yield pa.array((b"".join(map(token_of, ids.values.to_numpy().tolist())) if ids.is_valid else None for ids in batch), pa.binary())

    return encoded.withColumn("decoded", decode("ids"))


def encoding_digests(decoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens`` and SHA-256 digests: of the decimal ids with commas between, and of the decoded bytes."""
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
