"""Choosing the documents that resemble a target collection, by importance resampling.

Every word, or run of words, of a text falls into one of a fixed number of buckets. A bucket's gain is
the log of how much more often the target texts fall into it than all documents. A document's
weight is the mean gain of its words. Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, with chances in proportion to the exponential of their weights.

The lowest drawn score is found by bisection: jobs over the saved scores count the documents above
several thresholds at once. Documents that tie at that score are cut by their id in the same way.
Only the drawn ones are then sorted, by range partitions, for their ranks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreg.session import materialize, new_work_dir

#: ASCII letters and digits, and all bytes of other characters, belong to words; the rest are spaces.
WORD_BYTES = bytes(c if c >= 128 or bytes([c]).isalnum() else 32 for c in range(256)).lower()
LAST_ID = (1 << 63) - 1
THRESHOLDS = 15
LONGEST_KEPT = 40


class _Hashes(dict):
    """The CRC-32 of words. Long words are seldom repeated and not kept."""

    def __missing__(self, word: bytes) -> int:
        value = zlib.crc32(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) > 500_000:
                self.clear()
            self[word] = value
        return value


def _features(text: str | None, buckets: int, run_words: int, hashes: _Hashes) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of each of its runs of one to ``run_words`` words."""
    words = (text or "").encode().translate(WORD_BYTES).split()
    run = np.fromiter(map(hashes.__getitem__, words), np.int64, len(words))
    runs = [run]
    for size in range(1, run_words):
        # The checksum of a run goes on from that of the run without its last word.
        longer = (zlib.crc32(b" " + word, start) for word, start in zip(words[size:], run.tolist(), strict=False))
        run = np.fromiter(longer, np.int64, max(0, len(words) - size))
        runs.append(run)
    return len(words), np.concatenate(runs) % buckets


def count_features(docs: DataFrame, buckets: int = 10_000, run_words: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket. The driver gets one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, hashes = np.zeros(buckets, np.int64), _Hashes()
        for batch in batches:
            for text in batch["text"].to_pylist():
                np.add.at(total, _features(text, buckets, run_words, hashes)[1], 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets)
    parts = docs.select("text").mapInArrow(count, "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, every: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of the smoothed bucket shares of ``target`` and ``every``, rounded down."""
    buckets = len(every)
    ratio = (target + 1) * (every.sum() + buckets) / ((every + 1) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, run_words: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight``; the weight is the mean gain, rounded down, or 0 without words."""

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = _Hashes()
        for batch in batches:
            found = []
            for text in batch.to_pylist():
                words, features = _features(text, len(gains), run_words, hashes)
                found.append((words, len(features), int(gains[features].sum()) // max(1, len(features))))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh("text").alias("w")).select("doc_id", "w.*")


def gumbel_noise(key: Column) -> Column:
    """1000 times a Gumbel-distributed number, rounded down, that depends on the text ``key`` alone."""
    number = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / F.lit(4294967296.0))))


def _bisect(rows: DataFrame, value: Column, low: int, high: int, wanted: int) -> int:
    """The smallest number that at least ``wanted`` values do not exceed; all lie between ``low`` and ``high``."""
    while low < high:
        tried = sorted({low + (high - low) * step // (THRESHOLDS + 1) for step in range(THRESHOLDS + 1)})
        counts = rows.agg(*[F.count_if(value <= F.lit(t)) for t in tried]).first()
        enough = [t for t, n in zip(tried, counts, strict=True) if n >= wanted]
        short = [t for t, n in zip(tried, counts, strict=True) if n < wanted]
        low, high = short[-1] + 1 if short else low, enough[0] if enough else high
    return low


def draw_highest(scored: DataFrame, wanted: int) -> DataFrame:
    """Add ``rank`` to a saved table: 1, 2, 3 ... for the ``wanted`` highest scores, null for the rest.

    Only rows with ``eligible`` are drawn. Ties go to the smaller doc_id; a null doc_id comes last. Of rows equal in both,
    any may be drawn.
    """
    spark, none = scored.sparkSession, F.lit(None).cast("long").alias("rank")
    if wanted < 1:
        return scored.select("*", none)
    eligible, doc_id = scored.where("eligible"), F.coalesce("doc_id", F.lit(LAST_ID))
    falling = -F.col("score")
    cut = -_bisect(eligible, falling, *eligible.agg(F.min(falling), F.max(falling)).first(), wanted)
    tied = eligible.where(F.col("score") == cut)
    above, first, last = (
        eligible.agg(F.count_if(F.col("score") > cut), *[f(F.when(F.col("score") == cut, doc_id)) for f in (F.min, F.max)]).first()
    )
    last_id = _bisect(tied, doc_id, first, last, wanted - above)
    drawn = F.col("eligible") & ((F.col("score") > cut) | ((F.col("score") == cut) & (doc_id <= last_id)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The upper bits of the place are the partition, the lower 33 the row in it.
    placed = scored.where(drawn).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = materialize(placed.withColumn("place", F.monotonically_increasing_id()), new_work_dir(spark, "drawn"))
    part, starts, before = F.shiftright("place", 33), [], 0
    for number, rows in sorted(placed.groupBy(part).count().collect()):
        starts.append((number, before - (number << 33) + 1))
        before += rows
    shifts = spark.createDataFrame(starts, "part long, shift long")
    rank = F.col("place") + F.col("shift")
    ranked = placed.join(F.broadcast(shifts), part == F.col("part")).select(*scored.columns, F.when(rank <= wanted, rank).alias("rank"))
    return scored.where(~drawn).select("*", none).unionByName(ranked)


def resample_documents(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, run_words: int = 1, seed: str = "2024"
) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` or more, those like ``target`` with better chances.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``docs`` (doc_id, text); undrawn rows have no
    rank. ``target`` needs a column ``text``. A null text has no words. The noise of a row depends on ``seed`` and
    its doc_id only, a null one counting as empty, so repeated rows have equal scores. An empty table gives no
    rows, and an empty target prefers rare words.
    """
    gains = bucket_gains(count_features(target, buckets, run_words), count_features(docs, buckets, run_words))
    noise = gumbel_noise(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))))
    scored = weigh_documents(docs, gains, run_words).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") >= least_words).alias("eligible")
    )
    scored = materialize(scored, new_work_dir(docs.sparkSession, "scores"))
    wanted = percent * scored.where("eligible").count() // 100
    return draw_highest(scored, wanted).drop("eligible")
