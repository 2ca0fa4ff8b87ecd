"""Exact de-duplication by an extendible-hash index on shared files.

The index maps a 64-bit key of a text to the texts that have it. A directory over the leading key
bits starts with one bucket; while a bucket holds too many rows, it is split by its next bit,
and the directory doubles when that bit is new to it. Each bucket is a range of keys with one owner
task. The owner groups the texts of its buckets and writes what it found to the shared folder. Texts with the
same key are a chain: they are told apart by comparing the texts themselves, never by the key alone.

Copies are combined in the task that reads them, before anything is shuffled. A text that makes up
a third of the table therefore reaches its owner only once per 2,000 rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreg.llm.workers import releasing
from linkreg.session import materialize, new_work_dir

ROWS_AT_ONCE = 2_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_directory(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Split overfull buckets until each holds at most ``capacity`` rows, or is one cell.

    ``counts`` are the rows in each of 2^n equal key ranges (cells). Returns each cell's bucket:
    the number of the first cell in it.
    """
    depth = int(math.log2(len(counts)))
    before = np.concatenate([[0], np.cumsum(counts)])
    directory, global_depth = [(0, 0)], 0  # of each directory slot: the bucket's first cell and local depth
    while True:
        cells = len(counts) >> global_depth
        full = {
            (first, local)
            for first, local in set(directory)
            if local < depth and before[first + (len(counts) >> local)] - before[first] > capacity
        }
        if not full:
            return np.repeat([first for first, _ in directory], cells)
        if any(local == global_depth for _, local in full):
            directory, global_depth = [slot for slot in directory for _ in (0, 1)], global_depth + 1
            cells //= 2
        for slot, (first, local) in enumerate(directory):
            if (first, local) in full:
                half = len(counts) >> (local + 1)
                directory[slot] = (first + half * (slot * cells >= first + half), local + 1)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct text of some rows once, with its largest doc_id and number of rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            groups = pa.Table.from_batches([batch.slice(at, ROWS_AT_ONCE)]).group_by("text", use_threads=False)
            found = groups.aggregate([("doc_id", "max"), ("doc_id", "count", pc.CountOptions(mode="all"))])
            yield from found.select(["text", "doc_id_max", "doc_id_count"]).rename_columns(["text", "keep_id", "group_size"]).to_batches()


def exact_duplicates(docs: DataFrame, capacity: int | None = None, key_bits: int = 64) -> DataFrame:
    """Group ``docs`` (doc_id, text) by text and say which row of each group stays.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are
    equal when they are identical after lower-casing A-Z only; null counts as empty. The largest
    doc_id of a group stays. Rows that repeat a doc_id and text all count and are all marked the same.
    A null doc_id never stays unless its whole group has none; then ``keep_id`` is null and ``kept``
    is true for the group. An empty table gives no rows.

    ``capacity`` is the number of rows in a bucket, by default such that every shuffle partition owns about
    four buckets. ``key_bits`` shortens the keys, which makes collisions; results stay the same.
    """
    spark = docs.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    rows = docs.select(F.col("doc_id").cast("long"), plain.alias("text"))

    def keyed(text: Column) -> Column:
        return F.shiftleft(F.xxhash64(text), 64 - key_bits)

    buckets = 4 * owners if capacity is None else max(2, docs.count() / capacity)
    bits = math.ceil(math.log2(buckets)) + 4
    cell = F.shiftrightunsigned(keyed(F.col("text")), 64 - bits)
    counts = np.zeros(1 << bits, dtype=np.int64)
    for row in rows.groupBy(cell.alias("cell")).count().toLocalIterator():
        counts[row["cell"]] = row["count"]
    directory = split_directory(counts, capacity or max(1, int(counts.sum()) // buckets))
    cells = spark.createDataFrame([(i, int(b)) for i, b in enumerate(directory)], "cell long, bucket long")
    owned = (
        rows.mapInArrow(lambda batches: releasing(_combine(batches)), "text string, keep_id long, group_size long")
        .withColumn("cell", cell)
        .join(F.broadcast(cells), "cell")
        .repartition(owners, "bucket")
    )
    # Rows are with their owner already, so this grouping moves nothing.
    chains = owned.groupBy("bucket", keyed(F.col("text")).alias("key"), "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    index = materialize(
        chains.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), new_work_dir(spark, "exact-duplicates")
    )
    asked = rows.select("doc_id", keyed(F.col("text")).alias("key"), F.sha2("text", 256).alias("text_sha256"))
    return asked.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; of repeated rows, one stays."""
    def row_key(digest: Column) -> Column:
        return F.concat_ws(":", digest, F.col("doc_id").cast("string"))

    kept = exact_duplicates(docs).where("kept").select(row_key(F.col("text_sha256")).alias("key")).distinct()
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), 256)
    keyed = docs.select(row_key(digest).alias("key"), F.struct("*").alias("row"))
    return keyed.join(kept, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row")).select("row.*")
