"""Loading the input tables and the shared derived tables of a table directory.

A table directory holds ``catalog_lines.parquet``, ``model_checkpoints.parquet`` and
``train_runs.parquet``. The derived tables (catalog, nodes, edges) are plain lazy
DataFrames; each job builds what it needs and Catalyst prunes the rest.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreg.operators import catalog as cat
from linkreg.operators.checkpoints import latest_complete_checkpoint, load_checkpoint_model
from linkreg.operators.graph import build_edges
from linkreg.operators.model import TrainParams
from linkreg.session import materialize, new_work_dir, work_root
from linkreg.sources.export_text import read_lines


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "catalog_lines"))


def checkpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "model_checkpoints")).select(
        "run_id", "iteration", "product_id", "beta", "written_at"
    )


def runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "train_runs"))


def output_dir(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None = None) -> str:
    """Where a job writes its tables: ``out_dir`` if given, else a folder of its own for each job and input.

    It is the same in every session, so a rerun replaces its earlier output, and lies under the configured
    ``spark.checkpoint.dir``, beside the sessions' own subfolders.
    """
    if out_dir:
        return out_dir.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or work_root(spark)
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/linkreg-output/{job}/{source}"


@dataclass
class Derived:
    """The derived tables of one export, built once per job."""

    catalog: DataFrame
    filled: DataFrame
    records: DataFrame
    nodes: DataFrame
    edges: DataFrame


def derive(line_table: DataFrame, save_at: str | None = None) -> Derived:
    """Derive all tables; with ``save_at``, the located catalog is written there, so that the text is parsed once."""
    catalog = materialize(cat.located_catalog(line_table), save_at) if save_at else cat.parse_catalog(line_table)
    filled = cat.fill_discontinued(catalog)
    records = cat.current_records(filled)
    nodes = cat.nodes_from_records(records)
    edges = build_edges(records)
    return Derived(catalog, filled, records, nodes, edges)


def run_row(spark: SparkSession, tables_dir: str, run_id: str):
    rows = runs(spark, tables_dir).where(F.col("run_id") == run_id).collect()
    if not rows:
        raise KeyError(f"no training run {run_id!r}")
    return rows[0]


def run_params(spark: SparkSession, tables_dir: str, run_id: str) -> tuple[TrainParams, int, object]:
    row = run_row(spark, tables_dir, run_id)
    return TrainParams.from_run(row), int(row["held_out_fold"]), row


def latest_complete_iteration(nodes: DataFrame, ckpt: DataFrame, run_table: DataFrame, run_id: str) -> int | None:
    rows = (
        latest_complete_checkpoint(nodes, ckpt, run_table.where(F.col("run_id") == run_id))
        .select("latest_iteration")
        .collect()
    )
    return None if not rows or rows[0][0] is None else int(rows[0][0])


def checkpoint_model(spark: SparkSession, tables_dir: str, run_id: str, iteration: int) -> DataFrame:
    """A saved model as a table of its own.

    Joins of links with it then exchange both sides, so that adaptive execution can split the links to
    a very popular product.
    """
    model = load_checkpoint_model(checkpoints(spark, tables_dir), run_id, iteration)
    return materialize(model, new_work_dir(spark, "model"))
