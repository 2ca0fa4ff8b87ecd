"""Saved training checkpoints: cleaning, loading, completeness and audits.

Checkpoint rows are ``(run_id, iteration, product_id, beta, written_at)``. Task retries
write identical rows twice, a stopped run leaves a partial last checkpoint, stragglers
write late and a few vectors are malformed; every reader here copes with all of that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkreg import DIM
from linkreg.functions import vectors as vx
from linkreg.functions.time import micros, seconds_between
from linkreg.operators.stats import lower_median_position, select_rank


def valid_rows(ckpt: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows whose beta has exactly ``dim`` non-null entries."""
    return ckpt.where(vx.is_valid("beta", dim))


def dedupe_checkpoints(ckpt: DataFrame, dim: int = DIM) -> DataFrame:
    """One clean row per (run, iteration, product): the latest valid write, with its copy count."""
    latest = F.max_by(F.struct("beta", "written_at"), F.col("written_at"))
    return (
        valid_rows(ckpt, dim)
        .groupBy("run_id", "iteration", "product_id")
        .agg(latest.alias("w"), F.count(F.lit(1)).alias("n_copies"))
        .select("run_id", "iteration", "product_id", "w.beta", "w.written_at", "n_copies")
    )


def checkpoint_vector_validation(ckpt: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows with a wrong length or a null or non-finite entry, each as often as it occurs."""
    bad_len = F.size("beta") != dim
    bad = bad_len | ~vx.is_finite("beta")
    return ckpt.where(bad).select(
        "run_id",
        "iteration",
        "product_id",
        F.size("beta").cast("int").alias("n_entries"),
        F.when(bad_len, F.lit("length")).otherwise(F.lit("value")).alias("reason"),
    )


def load_checkpoint_model(ckpt: DataFrame, run_id: str, iteration: int, dim: int = DIM) -> DataFrame:
    """``id, beta`` of one run at one saved iteration, latest valid write per product."""
    rows = valid_rows(
        ckpt.where((F.col("run_id") == run_id) & (F.col("iteration") == iteration)), dim
    )
    return rows.groupBy(F.col("product_id").alias("id")).agg(
        F.max_by("beta", "written_at").alias("beta")
    )


def training_rows(rows: DataFrame, nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """The ``rows`` (with ``run_id, id``) whose product is a node outside the run's held-out fold."""
    folds = nodes.select("id", "fold").join(rows, "id")
    return folds.join(runs.select("run_id", "held_out_fold"), "run_id").where(
        F.col("fold") != F.col("held_out_fold")
    ).select(rows.columns)


def complete_iterations(nodes: DataFrame, ckpt: DataFrame, runs: DataFrame, dim: int = DIM) -> DataFrame:
    """``run_id, iteration`` pairs where every training node of the run has a valid row."""
    # One row per fold and one per run meet here, never the nodes themselves.
    per_fold = nodes.groupBy("fold").agg(F.count_distinct("id").alias("n"))
    v_size = (
        runs.select("run_id", "held_out_fold")
        .join(per_fold, F.col("fold") != F.col("held_out_fold"))
        .groupBy("run_id")
        .agg(F.sum("n").alias("v_size"))
    )
    have = (
        training_rows(
            valid_rows(ckpt, dim).select("run_id", "iteration", F.col("product_id").alias("id")).distinct(), nodes, runs
        )
        .groupBy("run_id", "iteration")
        .agg(F.count(F.lit(1)).alias("have"))
    )
    return have.join(v_size, "run_id").where(F.col("have") == F.col("v_size")).select("run_id", "iteration")


def latest_complete_checkpoint(nodes: DataFrame, ckpt: DataFrame, runs: DataFrame, dim: int = DIM) -> DataFrame:
    """Per run: the latest complete iteration, how many iterations have rows, and partial leftovers."""
    complete = complete_iterations(nodes, ckpt, runs, dim).groupBy("run_id").agg(
        F.max("iteration").alias("latest_iteration")
    )
    its = ckpt.groupBy("run_id", "iteration").agg(F.count(F.lit(1)).alias("rows"))
    per_run = (
        runs.select("run_id")
        .join(complete, "run_id", "left")
        .join(its, "run_id", "left")
        .groupBy("run_id", "latest_iteration")
        .agg(
            F.count("iteration").alias("n_iterations"),
            F.max(
                F.when(F.col("iteration").isNotNull(), F.col("iteration") > F.coalesce("latest_iteration", F.lit(-1 << 31)))
            ).alias("partial_after"),
        )
    )
    return per_run.select(
        "run_id",
        F.col("latest_iteration").cast("int"),
        F.col("n_iterations").cast("bigint"),
        F.coalesce("partial_after", F.lit(False)).alias("partial_after"),
    )


def checkpoint_orphans(ckpt: DataFrame, nodes: DataFrame) -> DataFrame:
    """(run, product) pairs with saved rows but no catalog node, and their row counts."""
    return (
        ckpt.join(nodes.select(F.col("id").alias("product_id")), "product_id", "left_anti")
        .groupBy("run_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def coefficient_drift(deduped: DataFrame, dim: int = DIM) -> DataFrame:
    """Euclidean change of each product's beta since the run's previous saved iteration."""
    its = deduped.select("run_id", "iteration").distinct()
    prev = Window.partitionBy("run_id").orderBy("iteration")
    steps = its.select("run_id", "iteration", F.lag("iteration").over(prev).alias("prev_iteration")).where(
        F.col("prev_iteration").isNotNull()
    )
    cur = deduped.select("run_id", "product_id", "iteration", "beta").join(steps, ["run_id", "iteration"])
    before = deduped.select(
        "run_id", "product_id", F.col("iteration").alias("prev_iteration"), F.col("beta").alias("prev_beta")
    )
    return cur.join(before, ["run_id", "product_id", "prev_iteration"]).select(
        "run_id",
        "product_id",
        F.col("iteration").cast("int"),
        F.col("prev_iteration").cast("int"),
        vx.norm(vx.sub("beta", "prev_beta", dim), dim).alias("drift"),
    )


def coefficient_slot_summary(deduped: DataFrame, dim: int = DIM) -> DataFrame:
    """Per (run, iteration, slot): count, mean, min, max and non-zero count across products.

    The aggregation keeps one column group per slot, so rows are not multiplied by the
    vector width before the shuffle; the small result is unpivoted afterwards.
    """
    b = vx.slots("beta", dim)
    aggs = [F.count(F.lit(1)).alias("n")]
    for k, x in enumerate(b):
        aggs += [
            F.avg(x).alias(f"mean_{k}"),
            F.min(x).alias(f"min_{k}"),
            F.max(x).alias(f"max_{k}"),
            F.count(F.when(x != 0, 1)).alias(f"nz_{k}"),
        ]
    wide = deduped.groupBy("run_id", "iteration").agg(*aggs)
    per_slot = F.array(
        *[
            F.struct(
                F.lit(k).alias("slot"),
                F.col(f"mean_{k}").alias("mean"),
                F.col(f"min_{k}").alias("min_value"),
                F.col(f"max_{k}").alias("max_value"),
                F.col(f"nz_{k}").alias("n_nonzero"),
            )
            for k in range(dim)
        ]
    )
    return wide.select("run_id", "iteration", "n", F.explode(per_slot).alias("s")).select(
        "run_id",
        F.col("iteration").cast("int"),
        F.col("s.slot").cast("int").alias("slot"),
        F.col("n").cast("bigint"),
        "s.mean",
        "s.min_value",
        "s.max_value",
        F.col("s.n_nonzero").cast("bigint").alias("n_nonzero"),
    )


def run_status_report(runs: DataFrame, ckpt: DataFrame) -> DataFrame:
    per_run = ckpt.groupBy("run_id").agg(
        F.max("iteration").alias("last_iteration"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("written_at").alias("first_write"),
        F.max("written_at").alias("last_write"),
    )
    return runs.join(per_run, "run_id", "left").select(
        "run_id",
        "status",
        F.col("max_iter").cast("int"),
        F.col("last_iteration").cast("int"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        "first_write",
        "last_write",
        seconds_between("started_at", "last_write").alias("runtime_s"),
    )


def late_checkpoint_rows(ckpt: DataFrame, lag_s: float = 300.0) -> DataFrame:
    """Rows written more than ``lag_s`` seconds after their checkpoint's lower-median write time."""
    keys = ["run_id", "iteration"]
    timed = ckpt.withColumn("t", micros("written_at"))
    med = select_rank(timed, keys, "t", lower_median_position()).select(*keys, F.col("value").alias("m"))
    delay = (F.col("t") - F.col("m")) / F.lit(1e6)
    return (
        timed.join(med, keys)
        .where(delay > F.lit(float(lag_s)))
        .select("run_id", "iteration", "product_id", "written_at", delay.alias("delay_s"))
    )


def export_run_model(nodes: DataFrame, ckpt: DataFrame, runs: DataFrame, dim: int = DIM) -> DataFrame:
    """``run_id, iteration, id, beta`` at each run's latest complete checkpoint, for its training nodes."""
    latest = latest_complete_checkpoint(nodes, ckpt, runs, dim).where(F.col("latest_iteration").isNotNull())
    chosen = valid_rows(ckpt, dim).join(
        latest.select("run_id", F.col("latest_iteration").alias("iteration")), ["run_id", "iteration"]
    )
    model = chosen.groupBy("run_id", "iteration", F.col("product_id").alias("id")).agg(
        F.max_by("beta", "written_at").alias("beta")
    )
    return training_rows(model, nodes, runs).select(
        "run_id", F.col("iteration").cast("int"), "id", "beta"
    )
