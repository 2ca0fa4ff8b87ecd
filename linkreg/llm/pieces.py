"""Encoding texts as SentencePiece ids by a unigram model, and decoding them.

The best cut of a word is the path of pieces with the highest sum of log scores (Viterbi). Pieces
are found with a double-array trie over their UTF-8 bytes: from state ``s``, byte ``c`` leads to
``base[s] + c`` if ``check`` names ``s`` there. All words of a batch walk the trie together.

A piece's white-space marker is a plain space in the trie, so texts need no replacement and a
marker character in a text stays itself. Characters without a piece become byte pieces. Decoding
therefore returns every text exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkreg.llm.word_ids import WordIds
from linkreg.llm.workers import releasing

MARKER = "▁"
FALLBACK = -10.0
TEXTS_AT_ONCE = 256


@dataclass
class PieceModel:
    """A vocabulary with log scores as a double-array trie; its size is that of the vocabulary."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    byte_ids: np.ndarray
    written: list[bytes]

    @classmethod
    def build(cls, pieces: Sequence[tuple[bytes, float]], byte_ids: Sequence[int]) -> PieceModel:
        """``pieces`` have their id as position, with a space as marker; an empty one is never used.

        ``byte_ids`` are the 256 ids that stand for single bytes.
        """
        root: dict = {}
        for number, (text, _) in enumerate(pieces):
            if text:
                node = root
                for byte in text:
                    node = node.setdefault(byte, {})
                node[-1] = number
        used, base, check, piece, free = bytearray(1 << 16), {0: 0}, {}, {}, 1
        used[0] = 1
        todo = [(0, root)]
        for state, node in todo:
            piece[state] = node.pop(-1, -1)
            if not node:
                continue
            codes = sorted(node)
            free = at = used.find(0, free)
            while at < codes[0] or any(used[at - codes[0] + c] for c in codes):
                at = used.find(0, at + 1)
            base[state] = at - codes[0]
            for c in codes:
                used[base[state] + c] = 1
                check[base[state] + c] = state
                todo.append((base[state] + c, node[c]))
            if max(check) + 1024 > len(used) if len(todo) % 512 == 0 else at + 1024 > len(used):
                used.extend(bytes(len(used)))
        size = max(piece) + 257
        arrays = [np.full(size, fill, np.int32) for fill in (0, -1, -1)]
        for array, entries in zip(arrays, (base, check, piece), strict=True):
            array[list(entries)] = list(entries.values())
        written = [text for text, _ in pieces]
        for byte, number in enumerate(byte_ids):
            written[number] = bytes([byte])
        return cls(*arrays, np.array([s for _, s in pieces]), np.array(byte_ids, np.int32), written)

    @classmethod
    def read(cls, model_file: str) -> PieceModel:
        """Read a SentencePiece model with byte pieces.

        Models of merges score a piece by its rank, 0, -1, -2 and so on. Its log score is then that of
        the usual falling frequency of words: ``-log(rank + 2)``.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        numbers = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in numbers]
        scores = np.array([0.0 if s else model.get_score(i) for i, s in zip(numbers, special, strict=True)])
        if (scores == np.round(scores)).all():
            scores = -np.log(2 - scores)
        bytes_at = {model.id_to_piece(i): i for i in numbers if model.is_byte(i)}
        texts = [b"" if s else model.id_to_piece(i).replace(MARKER, " ").encode() for i, s in zip(numbers, special, strict=True)]
        if any(b" " in text.lstrip(b" ") for text in texts):
            raise ValueError("a piece has a white-space marker behind other characters")
        return cls.build(list(zip(texts, scores.tolist(), strict=True)), [bytes_at[f"<0x{b:02X}>"] for b in range(256)])

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` in a row, and the number of ids of each word."""
        parts = [w.encode() for w in words]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        data = np.frombuffer(b"".join(parts), np.uint8)
        starts = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(parts)), sizes)
        first, length, number = self._pieces_at(data, (starts + sizes)[word])
        order = np.argsort((first - starts[word[first]]) * 256 + length, kind="stable")
        first, length, number = first[order], length[order], number[order]
        lowest = float(self.score.min()) + FALLBACK
        score = np.where(number >= 0, self.score[number], length * lowest)
        # Each word has one place more than bytes: the one behind its end.
        begin = starts + np.arange(len(parts))
        place = first + word[first]
        back = _best_paths(begin, len(data) + len(parts), place, length, score, (place - begin[word[first]]) * 256 + length)
        owner, path = np.flatnonzero(sizes), []
        at = (begin + sizes)[owner]
        while len(owner):
            edge = back[at]
            path.append((owner, edge))
            at = place[edge]
            unfinished = at > begin[owner]
            at, owner = at[unfinished], owner[unfinished]
        if not path:
            return np.empty(0, np.int32), np.zeros(len(parts), np.int64)
        owner, edge = (np.concatenate(side)[::-1] for side in zip(*path, strict=True))
        in_order = np.argsort(owner, kind="stable")
        owner, edge = owner[in_order], edge[in_order]
        times = np.where(number[edge] >= 0, 1, length[edge])
        within = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        edge = np.repeat(edge, times)
        ids = np.where(number[edge] >= 0, number[edge], self.byte_ids[data[first[edge] + within]])
        return ids.astype(np.int32), np.bincount(owner, times, len(parts)).astype(np.int64)

    def _pieces_at(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece in ``data``: its first byte, length and id, or -1 for a character without one."""
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        width = np.diff(np.r_[begins, len(data)])
        alone = np.ones(len(begins), bool)
        found = []
        which, state, depth = np.arange(len(begins)), np.zeros(len(begins), np.int32), 0
        while len(which):
            following = self.base[state] + data[begins[which] + depth]
            on = self.check[following] == state
            which, state, depth = which[on], following[on], depth + 1
            hit = self.piece[state] >= 0
            found.append((begins[which[hit]], np.full(int(hit.sum()), depth), self.piece[state[hit]]))
            alone[which[hit][width[which[hit]] == depth]] = False
            more = begins[which] + depth < stop[begins[which]]
            which, state = which[more], state[more]
        found.append((begins[alone], width[alone], np.full(int(alone.sum()), -1)))
        return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _best_paths(begin, places, first, length, score, step) -> np.ndarray:
    """For each place, the edge by which the best path from its word's begin arrives.

    Edges are sorted by ``step``, their distance from the begin and their length; those of one step never
    end at the same place, so they are tried together. Single edges follow one another if most
    steps have few, as in a long text without spaces.
    """
    last = first + length
    bounds = np.r_[0, np.flatnonzero(np.diff(step)) + 1, len(step)]
    if len(bounds) * 50 < len(step):
        best, back = np.full(places, -np.inf), np.zeros(places, np.int64)
        best[begin] = 0
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            total, end = best[first[low:high]] + score[low:high], last[low:high]
            better = np.flatnonzero(total > best[end])
            best[end[better]], back[end[better]] = total[better], better + low
        return back
    best, back = [-np.inf] * places, [0] * places
    for start in begin.tolist():
        best[start] = 0.0
    for edge, (a, b, s) in enumerate(zip(first.tolist(), last.tolist(), score.tolist(), strict=True)):
        if best[a] + s > best[b]:
            best[b], back[b] = best[a] + s, edge
    return np.array(back, np.int64)


def cut_words(text: str) -> list[str]:
    """Cut a text, with the leading space that the encoding adds, before each run of spaces."""
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return re.findall(r" *[^ ]+| +", " " + text)
    return [" " + word for word in text.split(" ")]


class PieceEncoder:
    """Encodes and decodes many texts at once."""

    def __init__(self, model: PieceModel):
        self.written, self.words = model.written, WordIds(model.encode, 300_000)

    def encode(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text's ids."""
        cut = [cut_words(text) if text else [] for text in texts]
        ids, sizes = self.words(list(chain.from_iterable(cut)))
        return ids, np.r_[0, np.cumsum(sizes)][np.cumsum([0, *map(len, cut)])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of one text's ids, without the leading space that the encoding added."""
        return b"".join(map(self.written.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, ids, n_ids, restored``: the ids of every whole text of ``docs`` (doc_id, text).

    ``restored`` is true if decoding the ids gives the text again. A null or empty text has no ids.
    Rows stay as they are: null and repeated doc_ids too. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encoded_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PieceEncoder(shared.value)
        for batch in batches:
            parts, restored = [pa.array([], pa.list_(pa.int32()))], []
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                texts = batch.slice(at, TEXTS_AT_ONCE).to_pylist()
                ids, bounds = encoder.encode(texts)
                restored += [encoder.decode(ids[a:b]) == (t or "") for t, a, b in zip(texts, bounds, bounds[1:], strict=False)]
                parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())))
            yield pa.StructArray.from_arrays([pa.concat_arrays(parts), pa.array(restored, pa.bool_())], ["ids", "restored"])

    @F.arrow_udf("struct<ids:array<int>,restored:boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return releasing(encoded_batches(batches))

    encoded = docs.select("doc_id", encode("text").alias("found"))
    return encoded.select("doc_id", "found.ids", F.size("found.ids").cast("long").alias("n_ids"), "found.restored")


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``doc_id, text`` of every row of ``encoded`` (doc_id, ids); null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = PieceEncoder(shared.value)
        for batch in batches:
            yield pa.array((decoder.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch), pa.string())

    return encoded.select("doc_id", decode("ids").alias("text"))
