"""Checkpoint jobs over a table directory: cleaning, audits and model export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkreg.operators import checkpoints as ck
from linkreg.plans.common import checkpoints, derive, lines, output_dir, runs


def dedupe_checkpoints_from_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = output_dir(spark, "clean_checkpoints", tables_dir, out_dir)
    clean = ck.dedupe_checkpoints(checkpoints(spark, tables_dir))
    clean.write.mode("overwrite").partitionBy("run_id").parquet(target)
    # With its schema given, a run_id such as 0001 stays text.
    return spark.read.schema(clean.schema).parquet(target).select("run_id", "iteration", "product_id", "beta", "written_at", "n_copies")


def checkpoint_vector_validation_from_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = output_dir(spark, "checkpoint_quarantine", tables_dir, out_dir)
    ck.checkpoint_vector_validation(checkpoints(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def load_checkpoint_model_from_tables(
    spark: SparkSession, tables_dir: str, run_id: str = "run-0002", iteration: int = 5
) -> DataFrame:
    return ck.load_checkpoint_model(checkpoints(spark, tables_dir), run_id, iteration)


def latest_complete_checkpoint_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = derive(lines(spark, tables_dir)).nodes
    return ck.latest_complete_checkpoint(nodes, checkpoints(spark, tables_dir), runs(spark, tables_dir))


def checkpoint_orphans_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    nodes = derive(lines(spark, tables_dir)).nodes
    return ck.checkpoint_orphans(checkpoints(spark, tables_dir), nodes)


def coefficient_drift_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.coefficient_drift(ck.dedupe_checkpoints(checkpoints(spark, tables_dir)))


def coefficient_slot_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.coefficient_slot_summary(ck.dedupe_checkpoints(checkpoints(spark, tables_dir)))


def run_status_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ck.run_status_report(runs(spark, tables_dir), checkpoints(spark, tables_dir))


def late_checkpoint_rows_from_tables(spark: SparkSession, tables_dir: str, lag_s: float = 300.0) -> DataFrame:
    return ck.late_checkpoint_rows(checkpoints(spark, tables_dir), lag_s)


def export_run_model_from_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each run's model at its latest complete checkpoint, one folder per run.

    Runs with no complete checkpoint have nothing to publish. Only the exported runs'
    folders are replaced on rerun.
    """
    target = output_dir(spark, "run_models", tables_dir, out_dir)
    nodes = derive(lines(spark, tables_dir)).nodes
    run_table = runs(spark, tables_dir)
    model = ck.export_run_model(nodes, checkpoints(spark, tables_dir), run_table)
    (
        model.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(target)
    )
    exported = model.select("run_id").distinct()
    return spark.read.schema(model.schema).parquet(target).join(exported, "run_id", "left_semi").select("run_id", "iteration", "id", "beta")
