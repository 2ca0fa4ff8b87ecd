"""Near-duplicates by SimHash, found with a popcount embedding.

A fingerprint is cut into 32 segments of two bits. The numbers of one-bits in them form a point
whose Manhattan distance to another point is at most the number of differing bits. Points are
joined on a grid: the segments are dealt into groups, and two points at distance ``max_bits`` or
less agree on all but ``max_bits`` groups. So they share a cell of the grid spanned by some
``groups - max_bits`` groups. Pairs in a cell are compared by Manhattan distance and then exactly.

Only distinct fingerprints are joined. In crowded cells, a search outwards from each fingerprint
takes every one it reaches out of the cell's rest, so that a large group of near copies yields a
tree of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkreg.operators.components import connected_components
from linkreg.session import materialize, new_work_dir

SEGMENTS, LOW_BITS = 32, 0x5555555555555555
CROWDED = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; a bit is one if it is in over half the hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    size = min(shingle_words, len(words))
    starts = [0, *ends[: len(words) - size].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[i : j - 1], SEED) for i, j in zip(starts, ends[size - 1 :].tolist(), strict=True)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = np.array(hashes[at : at + 65_536], dtype="<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def embed(prints: np.ndarray) -> np.ndarray:
    """The one-bits of each segment in unary (00, 01, 11): Manhattan distances are then bit counts."""
    low, half = np.uint64(LOW_BITS), prints >> np.uint64(1)
    return ((prints | half) & low) | (((prints & half) & low) << np.uint64(1))


def _cell_masks(max_bits: int, groups: int) -> np.ndarray:
    """For each choice of ``groups - max_bits`` groups of segments, the bits of their segments."""
    dealt = [sum(3 << (2 * s) for s in part.tolist()) for part in np.array_split(np.arange(SEGMENTS), groups)]
    return np.array([sum(c) for c in combinations(dealt, groups - max_bits)], dtype=np.uint64)


def _tree(prints: np.ndarray, points: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within ``max_bits`` in one cell, each fingerprint reached once."""
    rest = np.arange(len(prints))
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(points[rest] ^ points[at]) <= max_bits
            near[near] = np.bitwise_count(prints[rest[near]] ^ prints[at]) <= max_bits
            if near.any():
                new = rest[near].tolist()
                rest = rest[~near]
                reached += new
                yield from ((at, n) for n in new)


def _links(cell: np.ndarray, prints: np.ndarray, ids: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints of the same cell; ``cell`` is sorted."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    points, found = embed(prints), [(np.empty(0, int), np.empty(0, int))]
    for start, size in zip(starts[sizes > CROWDED].tolist(), sizes[sizes > CROWDED].tolist(), strict=True):
        part = slice(start, start + size)
        if pairs := list(_tree(prints[part], points[part], max_bits)):
            found.append(tuple(np.array(pairs).T + start))
    run = np.repeat(np.where(sizes > CROWDED, -1 - np.arange(len(sizes)), np.arange(len(sizes))), sizes)
    small = np.flatnonzero((run >= 0) & (np.repeat(sizes, sizes) > 1))
    for step in range(1, CROWDED):
        a, b = small[:-step], small[step:]
        same = run[a] == run[b]
        if not same.any():
            break
        a, b = a[same], b[same]
        near = np.bitwise_count(points[a] ^ points[b]) <= max_bits
        a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        found.append((a[near], b[near]))
    a, b = (np.concatenate(side) for side in zip(*found, strict=True))
    return ids[a], ids[b]


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, groups: int = 6) -> DataFrame:
    """Group ``docs`` (doc_id, text) by fingerprints that differ in ``max_bits`` bits or fewer.

    Returns one row per row of ``docs``: ``doc_id, fingerprint`` (16 hex digits) ``, component_id``, the
    smallest doc_id that can be reached over links. Texts are lower-cased in A-Z and split at ASCII
    white space; a text shorter than a shingle is one shingle. Null and blank texts have fingerprint
    zero and are linked like any other. A row without a doc_id links nothing; its component is that of
    rows with its fingerprint, or null. An empty table gives no rows.

    More ``groups`` make more, smaller cells: 6 suit up to some ten million distinct fingerprints.
    """
    found = _grouped(docs.select("doc_id", "text"), shingle_words, max_bits, groups)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, groups: int = 6) -> DataFrame:
    """``docs`` with ``print`` and ``component_id`` in place of the text."""
    work = new_work_dir(docs.sparkSession, "near-duplicates")

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    rows = materialize(docs.select(*(c for c in docs.columns if c != "text"), prints("text").alias("print")), f"{work}/prints")
    distinct = rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id"))
    masks = _cell_masks(max_bits, groups)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, ids = (c.to_numpy() for c in batch.columns)
            points = embed(prints.view(np.uint64))
            for number, mask in enumerate(masks):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), number, np.int32)), pa.array((points & mask).view(np.int64)), pa.array(prints), pa.array(ids)],
                    ["grid", "cell", "print", "id"],
                )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            grid, cell = held["grid"].to_numpy(), held["cell"].to_numpy()
            last = np.flatnonzero((grid != grid[-1]) | (cell != cell[-1]))
            whole = int(last[-1]) + 1 if len(last) else 0
            if whole:
                yield linked(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None:
            yield linked(held)

    def linked(table: pa.Table) -> pa.RecordBatch:
        grid, cell, prints, ids = (c.to_numpy() for c in table.columns)
        runs = np.cumsum(np.r_[False, (grid[1:] != grid[:-1]) | (cell[1:] != cell[:-1])])
        a, b = _links(runs, prints.view(np.uint64), ids, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    placed = distinct.mapInArrow(cells, "grid int, cell long, print long, id long")
    edges = placed.repartition("grid", "cell").sortWithinPartitions("grid", "cell").mapInArrow(links, "a long, b long")
    reached = connected_components(edges).withColumnRenamed("node", "id")
    groups_of = materialize(
        distinct.join(reached, "id", "left").select("print", F.coalesce("component", "id").alias("component_id")), f"{work}/groups"
    )
    return rows.join(groups_of, "print", "left")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of each group of near copies, with the smallest doc_id; rows without a doc_id stay.

    Texts that share a doc_id are told apart.
    """
    text_key = F.xxhash64("text").alias("text_key")
    found = _grouped(docs.select("doc_id", "text", text_key), shingle_words, max_bits).where("doc_id is not null")
    texts = found.groupBy("doc_id", "text_key").agg(F.min("component_id").alias("component_id"), F.count("*").alias("copies"))
    first = F.min(F.when(F.col("component_id") == F.col("doc_id"), F.col("text_key"))).over(Window.partitionBy("doc_id"))
    stays = (F.col("component_id") == F.col("doc_id")) & (F.col("text_key") == first)
    changed = materialize(
        texts.select("doc_id", "text_key", "copies", stays.alias("stays")).where("not stays or copies > 1"),
        f"{new_work_dir(docs.sparkSession, 'near-copies')}/changed",
    )
    keyed, key = docs.select("*", text_key), ["doc_id", "text_key"]
    repeated = keyed.join(changed.where("stays").select(key), key, "left_semi").dropDuplicates(key)
    return keyed.join(changed.select(key), key, "left_anti").unionByName(repeated).select(docs.columns)
