"""Incremental jobs with Structured Streaming: catalog ingest, cold-start scoring and
checkpoint progress monitoring.

Every job reads a folder of parquet files as a file stream and handles each micro-batch
with ``foreachBatch``. What a batch writes lies under its own batch number, so a batch replayed
after a stop replaces its own output: together with the stream's checkpoint this gives each input
file exactly one effect, whatever the number of restarts. Catalog files must arrive whole (one
export file per arriving parquet file), since records never span export files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkreg import DIM
from linkreg.functions import vectors as vx
from linkreg.operators import catalog as cat
from linkreg.operators.graph import neighbor_mean
from linkreg.session import fs_and_path, path_exists, remove_own_folder

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("iteration", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("beta", T.ArrayType(T.DoubleType())),
        T.StructField("written_at", T.TimestampNTZType()),
    ]
)


def _write_batch(df: DataFrame, batch_id: int, table_dir: str) -> None:
    (
        df.withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(table_dir)
    )


def _run(stream: DataFrame, handler, checkpoint_dir: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _line_stream(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


# ---------------------------------------------------------------- catalog ingest


def ingest_catalog_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_batch: int = 1000
) -> None:
    """Parse whatever new export files are in ``source_dir`` and append them to the catalog table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(cat.parse_catalog(batch), batch_id, table_dir)

    _run(_line_stream(spark, source_dir, files_per_batch), handle, checkpoint_dir)


def read_catalog_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*cat.CATALOG_COLUMNS)


# ---------------------------------------------------------------- cold-start scoring

SCORE_COLUMNS = ["product_id", "record_id", "prediction", "n_neighbors", "has_model"]


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    """The batches whose table is complete, ascending."""
    fs, path = fs_and_path(spark, table_dir)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    numbers = [int(name.removeprefix("batch-")) for name in names if name.startswith("batch-")]
    return sorted(n for n in numbers if path_exists(spark, f"{table_dir}/batch-{n}/_SUCCESS"))


def score_cold_start_stream(
    spark: SparkSession,
    source_dir: str,
    model: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1000,
    dim: int = DIM,
) -> None:
    """Score arriving products that have no model from their linked products' models.

    A product's score depends only on its own record and the fixed model. ``table_dir`` holds one row per
    product: each batch merges its records into the table of the batch before, the larger record
    number winning, and writes the result as the next version.
    """
    table_dir = table_dir.rstrip("/")
    model_ids = model.select(F.col("id").alias("product_id"), F.lit(True).alias("has_model"))
    written: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        units = cat.current_records(cat.fill_discontinued(cat.parse_catalog(batch))).select(
            "product_id", "record_id", "similar_ids", cat.node_features().alias("features")
        )
        links = units.select(F.col("product_id").alias("src"), F.explode("similar_ids").alias("dst"))
        mean = neighbor_mean(model, links, units.select(F.col("product_id").alias("id")), dim)
        scored = (
            units.join(mean.withColumnRenamed("id", "product_id"), "product_id", "left")
            .join(model_ids, "product_id", "left")
            .withColumn("prediction", F.when(F.col("beta").isNotNull(), vx.dot("beta", "features", dim)))
            .withColumn("has_model", F.coalesce("has_model", F.lit(False)))
            .select(*SCORE_COLUMNS)
        )
        before = [n for n in _versions(spark, table_dir) if n < batch_id]
        if before:
            scored = scored.unionByName(spark.read.parquet(f"{table_dir}/batch-{before[-1]}"))
        latest = scored.groupBy("product_id").agg(F.max_by(F.struct(*SCORE_COLUMNS), "record_id").alias("r")).select("r.*")
        latest.write.mode("overwrite").parquet(f"{table_dir}/batch-{batch_id}")
        written.append(batch_id)
        if len(written) > 2:  # the version before stays for a replay of this batch
            remove_own_folder(spark, f"{table_dir}/batch-{written.pop(0)}")

    _run(_line_stream(spark, source_dir, files_per_batch), handle, checkpoint_dir)


def read_score_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest version of the table: one row per product, with a model of its own or not."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/batch-{_versions(spark, table_dir.rstrip('/'))[-1]}")


def read_cold_start_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """``id, prediction, n_neighbors`` of the products without a model that can be scored."""
    rows = read_score_table(spark, table_dir).where(~F.col("has_model") & F.col("prediction").isNotNull())
    return rows.select(F.col("product_id").alias("id"), "prediction", "n_neighbors")


# ---------------------------------------------------------------- checkpoint monitor


def monitor_checkpoint_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    watermark: str = "15 minutes",
    files_per_batch: int = 1000,
) -> None:
    """Count arriving checkpoint rows per run, iteration, product and quarter of an hour.

    Spark keeps the counts as the stream's state, drops rows behind the watermark and forgets windows
    that it has passed. Each batch writes the counts that it changed.
    """
    stream = spark.readStream.schema(CHECKPOINT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    counts = (
        stream.withColumn("event_time", F.col("written_at").cast("timestamp"))
        .withWatermark("event_time", watermark)
        .groupBy(F.window("event_time", "15 minutes"), "run_id", "iteration", "product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("written_at").alias("first_write"), F.max("written_at").alias("last_write"))
    )
    _run(counts, lambda batch, batch_id: _write_batch(batch, batch_id, table_dir), checkpoint_dir, "update")


def read_checkpoint_progress(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per (run, iteration): rows, distinct products, first and last write so far."""
    values = ["n", "first_write", "last_write"]
    newest = spark.read.parquet(table_dir).groupBy("window", "run_id", "iteration", "product_id").agg(
        F.max_by(F.struct(*values), "batch_id").alias("r")
    )
    return newest.groupBy("run_id", "iteration").agg(
        F.sum("r.n").cast("bigint").alias("n_rows"),
        F.count_distinct("product_id").alias("n_products"),
        F.min("r.first_write").alias("first_write"),
        F.max("r.last_write").alias("last_write"),
    )
