"""Token-id files: one array of ids per file, with document boundaries in an Elias-Fano index.

Documents are sorted by id over the whole table; each task encodes its range and writes it to the
output folder as two files:

* ``<name>.ids`` - the token ids of all its documents in a row, little-endian, 2 or 4 bytes each;
* ``<name>.idx`` - two non-decreasing sequences, each Elias-Fano coded: where each document ends in
  the ids, and the documents' own ids, less the smallest one.

Elias-Fano coding keeps the low bits of each number as they are and the high bits in unary. That
takes about ``2 + log2(largest / count)`` bits a document instead of 64. A sample of every 256th
one-bit lets ``select`` find a document's boundary without reading the index from its start.

A lost task leaves files that no manifest names; its next attempt writes new ones.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkreg.llm.word_ids import WordIds, with_space
from linkreg.session import materialize

SAMPLE = 256
TEXTS_AT_ONCE = 1024
IDS_AT_ONCE = 4_000_000
MOST_WORDS = 600_000
#: The letter that byte-level BPE writes for each byte: printable ones stand for themselves.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = np.zeros(256, "<u4")
BYTE_LETTERS[PRINTABLE] = PRINTABLE
BYTE_LETTERS[BYTE_LETTERS == 0] = np.arange(256, 512 - len(PRINTABLE))
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[]^_{|}~"
LINE_END = chr(BYTE_LETTERS[10])


@dataclass
class EliasFano:
    """A non-decreasing sequence of numbers from zero on, with constant-time access by position."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        count, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // max(1, count)).bit_length() - 1)
        places = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> places) & np.uint64(1)).astype(np.uint8), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(count, low_bits, low, np.packbits(bits, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def select(self, position: int) -> int:
        """The number at ``position``, reading only the bits around it."""
        one, left = int(self.samples[position // SAMPLE]), position % SAMPLE
        byte, chunk = one // 8, SAMPLE // 4
        skip = one % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + chunk], bitorder="little")[skip:]) + skip
            if left < len(ones):
                high = byte * 8 + int(ones[left]) - position
                break
            left, byte, skip = left - len(ones), byte + chunk, 0
        first = position * self.low_bits
        part = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return high << self.low_bits | part >> first % 8 & (1 << self.low_bits) - 1

    def decode(self) -> np.ndarray:
        """All numbers at once."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count] - np.arange(self.count)
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low

    def write(self, out) -> None:
        out.write(struct.pack("<QQQQ", self.count, self.low_bits, len(self.low), len(self.high)))
        for part in (self.low, self.high, self.samples):
            out.write(part.tobytes())

    @classmethod
    def read(cls, source) -> EliasFano:
        count, low_bits, low, high = struct.unpack("<QQQQ", source.read(32))
        parts = (source.read(low), source.read(high), source.read(4 * -(-count // SAMPLE)))
        return cls(count, low_bits, *(np.frombuffer(p, t) for p, t in zip(parts, ("u1", "u1", "<u4"), strict=True)))


def byte_letters(text: str) -> str:
    """``text`` with a letter for each byte of its UTF-8 form, as in the vocabulary of a byte-level BPE."""
    return BYTE_LETTERS[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-32-le")


def letters_and_marks(word: str) -> tuple[str, ...]:
    """A word from ``split_words`` as letters and what is behind them, in turns; nothing if it has other parts.

    Behind letters are punctuation marks, a line end, both or neither.
    """
    text = with_space(word)
    letters = text.rstrip(PUNCTUATION)
    if letters[1:].isalpha() and (letters[0] == " " or letters[0].isalpha()):
        return letters, text[len(letters) :]
    if "\n" not in text:
        return ()
    parts, lines = [], text.split("\n")
    for line in lines:
        letters = line.rstrip(PUNCTUATION)
        if not letters.removeprefix(" ").isalpha():
            return ()
        parts += letters, line[len(letters) :] + "\n"
    parts[-1] = parts[-1][:-1]
    return tuple(parts)


@lru_cache(maxsize=1)
def _word_ids(tokenizer_file: str) -> tuple[WordIds, int]:
    """The word cache of this worker process, and the number of ids of the tokenizer."""
    from tokenizers import Tokenizer

    # A Spark task has one core. The library's own threads would spend much of their time waiting for work.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True

    tokenize = tokenizer.model.tokenize

    @lru_cache(maxsize=10_000)
    def ids_behind(letters: str) -> list[int]:
        return tokenizer.encode(letters, add_special_tokens=False).ids

    def encode(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        # Letters, with the space before them, are one pre-token. They go straight to the library's
        # model, which wants a letter for each byte.
        parts = [letters_and_marks(word) for word in words]
        plain = np.fromiter(map(bool, parts), bool, len(parts))
        cut = list(chain.from_iterable(parts))
        ids, ends = [], [0]
        for letters, behind in zip(byte_letters("\n".join(cut[::2])).split(LINE_END), cut[1::2], strict=False):
            ids += [token.id for token in tokenize(letters)]
            if behind:
                ids += ids_behind(behind)
            ends.append(len(ids))
        others = tokenizer.encode_batch_fast([with_space(word) for word in compress(words, ~plain)], add_special_tokens=False)
        sizes = np.empty(len(parts), np.int64)
        lasts = np.cumsum([len(part) // 2 for part in compress(parts, plain)], dtype=np.int64)
        sizes[plain], sizes[~plain] = np.diff(np.array(ends)[lasts], prepend=0), [len(other) for other in others]
        found, from_plain = np.empty(int(sizes.sum()), np.int32), np.repeat(plain, sizes)
        found[from_plain], found[~from_plain] = ids, list(chain.from_iterable(other.ids for other in others))
        return found, sizes

    return WordIds(encode, MOST_WORDS), tokenizer.get_vocab_size()


def _encode(texts: pa.Array, words: WordIds, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, each closed by ``end_id``, and the number of ids of each."""
    ids, counts = words.of_texts(texts)
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write them to ``folder`` in ascending doc_id order.

    Returns the manifest, one row per pair of files: ``part`` (their order), ``folder, ids_file,
    idx_file, id_bytes, start`` (ids in all earlier files) ``, n_docs, n_nulls, n_tokens``. It is also written to
    ``folder/manifest``. ``end_id`` closes every document. ``tokenizer_file`` is a byte-level BPE of the
    tokenizers library, at the same path on every machine.

    A null text is empty. Rows with a null doc_id come first. Repeated ids keep all their rows. An
    empty table gives an empty manifest.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, vocabulary = _word_ids(tokenizer_file)
        kind = np.dtype("<u2" if max(end_id + 1, vocabulary) <= 1 << 16 else "<u4")
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        name, out, doc_ids, lengths = f"{root}/{uuid.uuid4().hex}", None, [], []
        for batch in batches:
            if out is None:
                store.create_dir(root)
                out = store.open_output_stream(f"{name}.ids")
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, counts = _encode(batch["text"].slice(at, TEXTS_AT_ONCE), words, end_id)
                out.write(ids.astype(kind).tobytes())
                lengths.append(counts)
            doc_ids.append(batch["doc_id"].drop_null().to_numpy())
        if out is None:
            return
        out.close()
        known, sizes = np.concatenate(doc_ids), np.concatenate(lengths)
        base = int(known[0]) if len(known) else 0
        with store.open_output_stream(f"{name}.idx") as index:
            index.write(struct.pack("<q", base))
            EliasFano.encode(np.cumsum(sizes)).write(index)
            EliasFano.encode((known - base).view(np.uint64)).write(index)
        row = {
            "part": TaskContext.get().partitionId(), "folder": folder, "ids_file": f"{name}.ids", "idx_file": f"{name}.idx",
            "id_bytes": kind.itemsize, "n_docs": len(sizes), "n_nulls": len(sizes) - len(known), "n_tokens": int(sizes.sum()),
        }
        yield pa.RecordBatch.from_pylist([row])

    files = "part long, folder string, ids_file string, idx_file string, id_bytes long, n_docs long, n_nulls long, n_tokens long"
    in_order = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", F.hash("text"))
    written = materialize(in_order.sortWithinPartitions("doc_id").mapInArrow(write, files), f"{folder}/parts")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(
        written.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))), f"{folder}/manifest"
    )


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read the documents that ``manifest`` names: ``doc_id, start, ids`` (binary) and ``id_bytes``.

    ``start`` is the number of ids of all documents before this one.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            store, _ = pyarrow.fs.FileSystem.from_uri(file["folder"])
            with store.open_input_stream(file["idx_file"]) as index:
                (base,) = struct.unpack("<q", index.read(8))
                ends, names = EliasFano.read(index).decode().astype(np.int64), EliasFano.read(index).decode()
            doc_ids = pa.concat_arrays([pa.nulls(file["n_nulls"], pa.int64()), pa.array(names.view(np.int64) + base)])
            starts = np.r_[0, ends[:-1]]
            with store.open_input_stream(file["ids_file"]) as ids:
                first = 0
                while first < len(ends):
                    after = max(first + 1, int(np.searchsorted(ends, starts[first] + IDS_AT_ONCE, "right")))
                    offsets = np.r_[starts[first], ends[first:after]] - starts[first]
                    data = pa.py_buffer(ids.read(int(offsets[-1]) * file["id_bytes"]))
                    bounds = pa.py_buffer((offsets * file["id_bytes"]).astype(np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [
                            doc_ids.slice(first, after - first), pa.array(starts[first:after] + file["start"]),
                            pa.Array.from_buffers(pa.large_binary(), after - first, [None, bounds, data]).cast(pa.binary()),
                            pa.array(np.full(after - first, file["id_bytes"])),
                        ],
                        ["doc_id", "start", "ids", "id_bytes"],
                    )
                    first = after

    # With its number given, Spark does not merge the small partitions, so many tasks read the files.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartitionByRange(tasks, "part").mapInArrow(read, "doc_id long, start long, ids binary, id_bytes long")


def document_checksums(documents: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` and the CRC-32 of the ids as little-endian 32-bit numbers."""

    @F.pandas_udf("long")
    def crc32(ids: pd.Series, id_bytes: pd.Series) -> pd.Series:
        return pd.Series([
            zlib.crc32(np.frombuffer(data, f"<u{size}").astype("<u4").tobytes()) for data, size in zip(ids, id_bytes, strict=True)
        ], dtype="int64")

    return documents.select(
        "doc_id", "start", (F.length("ids") / F.col("id_bytes")).cast("long").alias("n_tokens"),
        crc32("ids", "id_bytes").alias("ids_crc32"),
    )
