"""Reading the catalog export: line cleaning, record assembly and field extracts.

The export arrives as a line table ``(file, line_no, value)``: ``file`` is
``fold<k>/part-<n>``, ``line_no`` the 0-based line position in that file. A record is an
``Id:`` line plus the lines after it up to the next ``Id:`` line or the end of the file.

Record assembly is an ordered "last record start at or before this line" lookup. Doing it
with one window per file would put a whole file in one task, so each file is cut into
fixed-size line chunks: a per-chunk summary (one row per chunk) gives the record open at
each chunk's start, and a window bounded by the chunk finishes the job. The line table is
shuffled once, on ``(file, chunk)``, and no task ever holds more than one chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkreg.functions import fields as fx

CHUNK_LINES = 1 << 16
FIELD_PREFIXES = {
    "id": fx.ID_PREFIX,
    "title": fx.TITLE_PREFIX,
    "group": fx.GROUP_PREFIX,
    "salesrank": "  salesrank: ",
    "similar": fx.SIMILAR_PREFIX,
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw line table, with only the columns the parser needs."""
    return spark.read.parquet(path).select("file", "line_no", "value")


def read_text_folds(spark: SparkSession, folder: str) -> DataFrame:
    """The line table ``(file, line_no, value)`` of an export in text files ``<folder>/fold<k>/<part>``.

    A line ends with a line feed, a carriage return or both in this order. Spark may split a large file
    anywhere. Lines are counted per split first, so that each line gets its number in the whole file.
    """
    place = F.monotonically_increasing_id()
    lines = (
        spark.read.text(f"{folder.rstrip('/')}/fold*")
        .select(
            F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+)$", 1).alias("file"),
            F.col("_metadata.file_block_start").alias("split"), place.alias("place"), "value",
        )
    )
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return lines.join(starts, ["file", "split"]).select("file", (F.col("place") + F.col("shift")).alias("line_no"), "value")


def split_text_files(files: DataFrame) -> DataFrame:
    """The line table of a delivery that holds one whole text file per row: ``path, content``."""
    parts = F.split("content", "\r\n|\r|\n", -1)
    # Text that ends with a line end has an empty part behind it, which is no line.
    count = F.size(parts) - F.when(F.element_at(parts, -1) == "", 1).otherwise(0)
    lines = files.select(F.col("path").alias("file"), F.posexplode(F.slice(parts, 1, count)).alias("line_no", "value"))
    return lines.select("file", F.col("line_no").cast("bigint"), "value")


def write_text_folds(blocks: DataFrame, folder: str, folds: int) -> None:
    """Write records (``fold, block``) as text files ``<folder>/fold<k>/<part>``, each whole in one file."""
    for fold in range(folds):
        text = blocks.where(F.col("fold") == fold).select(F.concat("block", F.lit("\n")).alias("value"))
        text.write.mode("overwrite").text(f"{folder.rstrip('/')}/fold{fold}")


def clean_lines(lines: DataFrame) -> DataFrame:
    """``(file, line_no, text)`` with a trailing carriage return removed."""
    return lines.select("file", "line_no", fx.clean_text(F.col("value")).alias("text"))


def _chunk(chunk_lines: int) -> Column:
    return F.floor(F.col("line_no") / F.lit(chunk_lines)).cast("bigint")


def attach_records(lines: DataFrame, keep: Column | None = None, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Tag every line with ``rec_line``, the line number of its record's ``Id:`` line.

    ``lines`` has ``file, line_no, text``. Repeated ``(file, line_no)`` rows are kept once,
    lines before a file's first record are dropped. ``keep`` optionally narrows the lines
    before the shuffle; ``Id:`` lines are always kept since they delimit the records.
    """
    is_start = F.col("text").startswith(fx.ID_PREFIX)
    x = lines.where(is_start | keep) if keep is not None else lines
    x = x.withColumn("chunk", _chunk(chunk_lines)).withColumn(
        "start_here", F.when(is_start, F.col("line_no"))
    )
    chunks = x.groupBy("file", "chunk").agg(F.max("start_here").alias("last_start"))
    before = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("file", "chunk", F.max("last_start").over(before).alias("carry_start"))
    within = Window.partitionBy("file", "chunk").orderBy("line_no")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = (
        x.join(carry, ["file", "chunk"], "left")
        .withColumn("prev_line", F.lag("line_no").over(within))
        .withColumn("open_start", F.max("start_here").over(running))
        .where(F.col("prev_line").isNull() | (F.col("prev_line") != F.col("line_no")))
        .withColumn("rec_line", F.coalesce("open_start", "carry_start"))
        .where(F.col("rec_line").isNotNull())
    )
    return tagged.drop("chunk", "start_here", "prev_line", "open_start", "carry_start")


def read_blocks(lines: DataFrame) -> DataFrame:
    """One row per record: ``file, rec_line, fold, block``; the block is the record's text.

    Lines are joined by single newlines and trailing empty lines are dropped.
    """
    return blocks_of(attach_records(clean_lines(lines)))


def blocks_of(tagged: DataFrame) -> DataFrame:
    """Join the lines of each record (``attach_records`` output) into its text block."""
    blocks = tagged.groupBy("file", "rec_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts")
    )
    block = F.regexp_replace(F.array_join(F.transform("parts", lambda p: p["text"]), "\n"), "\n+$", "")
    return blocks.select("file", "rec_line", fx.fold_of_file(F.col("file")).alias("fold"), block.alias("block"))


def read_folds(lines: DataFrame) -> DataFrame:
    """One row per record of every fold: ``fold, block``."""
    return read_blocks(lines).select("fold", "block")


def index_field_lines(lines: DataFrame, prefix: str = "  salesrank: ", chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``fold, idx, line``: lines starting with ``prefix``, numbered from 0 per fold in (file, line_no) order."""
    return _number_fields(lines, {"field": prefix}, chunk_lines).select("fold", "idx", "line")


def _number_fields(lines: DataFrame, fields: dict[str, str], chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``field, fold, idx, line``: the lines of each field by its prefix, numbered per field and fold.

    The numbering is a chunked prefix sum: counts per chunk of a file are turned into offsets on that
    small table, then lines are numbered within their chunk. No prefix may begin with another one.
    """
    field = F.coalesce(*[F.when(F.col("text").startswith(prefix), name) for name, prefix in fields.items()])
    kept = (
        clean_lines(lines)
        .withColumn("field", field)
        .where(F.col("field").isNotNull())
        .dropDuplicates(["file", "line_no"])
        .withColumn("fold", fx.fold_of_file(F.col("file")))
        .withColumn("chunk", _chunk(chunk_lines))
    )
    keys = ["field", "fold", "file", "chunk"]
    counts = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("field", "fold").orderBy("file", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*keys).orderBy("line_no")
    return kept.join(offsets, keys).select(
        "field", "fold", (F.col("offset") + F.row_number().over(within) - 1).cast("bigint").alias("idx"), F.col("text").alias("line")
    )


def write_field_lines(lines: DataFrame, out_dir: str, fields: dict[str, str] | None = None) -> DataFrame:
    """Write the numbered lines of each field as parquet files, sharded by field and fold.

    Returns the written rows read back, as ``field, fold, idx, line``.
    """
    numbered = _number_fields(lines, fields or FIELD_PREFIXES)
    numbered.write.mode("overwrite").partitionBy("field", "fold").parquet(out_dir)
    return lines.sparkSession.read.schema(numbered.schema).parquet(out_dir).select("field", "fold", "idx", "line")
