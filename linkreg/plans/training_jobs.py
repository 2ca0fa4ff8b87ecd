"""Model jobs over a table directory: scoring, gradients, training, resuming and validation.

Defaults follow the saved runs: a job that needs a run's settings reads its row of
``train_runs``; a job that needs a model loads a saved checkpoint of that run.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreg import DIM
from linkreg.functions import vectors as vx
from linkreg.operators import checkpoints as ck
from linkreg.operators import graph
from linkreg.operators import model as mdl
from linkreg.operators import validation as val
from linkreg.operators.components import connected_components
from linkreg.operators.lasso import LassoParams, LassoResult, fit_lasso_tasks
from linkreg.plans.catalog_jobs import quarantine
from linkreg.plans.common import (
    checkpoint_model,
    checkpoints,
    derive,
    latest_complete_iteration,
    lines,
    output_dir,
    run_params,
    runs,
)
from linkreg.session import materialize, new_work_dir


def predict_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0001", iteration: int = 20) -> DataFrame:
    nodes = derive(lines(spark, tables_dir)).nodes
    return mdl.predict(nodes, checkpoint_model(spark, tables_dir, run_id, iteration))


def neighbor_mean_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0001", iteration: int = 20) -> DataFrame:
    d = derive(lines(spark, tables_dir))
    _, f, _ = run_params(spark, tables_dir, run_id)
    model = checkpoint_model(spark, tables_dir, run_id, iteration)
    return graph.neighbor_mean(model, d.edges, d.nodes.where(F.col("fold") == F.lit(f)))


def _run_state(spark: SparkSession, tables_dir: str, run_id: str, iteration: int):
    """Nodes of the run's training side that have a model row, the links among them, and params."""
    d = derive(lines(spark, tables_dir))
    params, f, _ = run_params(spark, tables_dir, run_id)
    model = checkpoint_model(spark, tables_dir, run_id, iteration)
    v = mdl.training_nodes(d.nodes, f)
    return v, d.edges, model, params


def objective_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0002", iteration: int = 5) -> DataFrame:
    v, edges, model, p = _run_state(spark, tables_dir, run_id, iteration)
    return mdl.objective(v, edges, model, p.mu, p.lam)


def gradient_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0002", iteration: int = 5) -> DataFrame:
    v, edges, model, p = _run_state(spark, tables_dir, run_id, iteration)
    return mdl.gradient(v, edges, model, p.mu, p.lam, p.mode)


def descent_step_from_tables(
    spark: SparkSession, tables_dir: str, run_id: str = "run-0002", iteration: int = 5, t: int | None = None
) -> DataFrame:
    v, edges, model, p = _run_state(spark, tables_dir, run_id, iteration)
    return mdl.descent_step(v, edges, model, p, iteration + 1 if t is None else t)


def network_gradient_gap_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0002", iteration: int = 5) -> DataFrame:
    v, edges, model, p = _run_state(spark, tables_dir, run_id, iteration)
    return network_gradient_gap(v, edges, model, p.lam)


def network_gradient_gap(nodes: DataFrame, edges: DataFrame, model: DataFrame, lam: float, dim: int = DIM) -> DataFrame:
    """Per node: norm of (outgoing minus exact) link gradient, with out- and in-link counts.

    ``4 lam L_out - 2 lam (L_out + L_in) = 2 lam (L_out - L_in)``, so one neighbour pass
    over both directions gives the gap.
    """
    v = nodes.join(model.select("id", "beta"), "id").withColumn("task", F.lit(0))
    e = graph.restrict_edges(edges, v).withColumn("task", F.lit(0))
    terms = mdl.neighbor_terms(v.select("task", "id", "beta"), e, True, dim)
    s = v.join(terms, ["task", "id"], "left")
    n_out = F.coalesce("n_out", F.lit(0))
    n_in = F.coalesce("n_in", F.lit(0))
    s = s.withColumn("lap_out", vx.sub(vx.scale("beta", n_out.cast("double"), dim), vx.coalesce_slots("s_out", dim), dim))
    s = s.withColumn("lap_in", vx.sub(vx.scale("beta", n_in.cast("double"), dim), vx.coalesce_slots("s_in", dim), dim))
    s = s.withColumn("gap_vec", vx.sub("lap_out", "lap_in", dim))
    gap = F.lit(2.0 * abs(lam)) * vx.norm("gap_vec", dim)
    return s.select("id", gap.alias("gap"), n_out.cast("bigint").alias("n_out"), n_in.cast("bigint").alias("n_in"))


def fit_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0001") -> DataFrame:
    p, f, _ = run_params(spark, tables_dir, run_id)
    _, nodes, edges = _prepared(spark, tables_dir, "fit")
    return mdl.fit(nodes, edges, p, f)


def training_history_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0001") -> DataFrame:
    p, f, _ = run_params(spark, tables_dir, run_id)
    _, nodes, edges = _prepared(spark, tables_dir, "fit")
    return mdl.training_history(nodes, edges, p, f)


def _checkpoint_writer(target: str, run_id: str, every: int):
    """An ``on_round`` hook writing the state after every ``every``-th round in checkpoint layout."""

    def write(t: int, state: DataFrame) -> None:
        if every > 0 and t % every == 0:
            rows = state.select(
                F.lit(run_id).alias("run_id"),
                F.lit(t).cast("int").alias("iteration"),
                F.col("id").alias("product_id"),
                "beta",
                F.current_timestamp().cast("timestamp_ntz").alias("written_at"),
            )
            rows.write.mode("overwrite").parquet(f"{target}/run_id={run_id}/iteration={t}")

    return write


def _prepared(spark: SparkSession, tables_dir: str, label: str):
    """Parse once and keep nodes and edges as written tables for the whole job."""
    work = new_work_dir(spark, label)
    d = derive(lines(spark, tables_dir), f"{work}/catalog")
    nodes = materialize(d.nodes, f"{work}/nodes")
    edges = materialize(d.edges, f"{work}/edges")
    return d, nodes, edges


def train_model_job(spark: SparkSession, tables_dir: str, run_id: str = "run-0001", out_dir: str | None = None) -> DataFrame:
    """Train a configured run: checkpoints every ``checkpoint_every`` rounds, final model and history."""
    base = output_dir(spark, "training", tables_dir, out_dir)
    p, f, row = run_params(spark, tables_dir, run_id)
    _, nodes, edges = _prepared(spark, tables_dir, "train")
    val.require_folds(val.node_folds(nodes))
    mdl.check_nodes(nodes)
    every = int(row["checkpoint_every"])
    hook = _checkpoint_writer(f"{base}/checkpoints", run_id, every) if every > 0 else None
    result = mdl.fit_one(nodes, edges, p, f, on_round=hook, hook_every=max(every, 1))
    model = result.model.select(F.lit(run_id).alias("run_id"), "id", "beta")
    model.write.mode("overwrite").parquet(f"{base}/models/run_id={run_id}")
    result.history.select(F.lit(run_id).alias("run_id"), "iteration", "elapsed_s", "max_sq_grad_norm", "objective").write.mode(
        "overwrite"
    ).parquet(f"{base}/history/run_id={run_id}")
    return spark.read.parquet(f"{base}/models/run_id={run_id}").select(F.lit(run_id).alias("run_id"), "id", "beta")


def resume_training_run(spark: SparkSession, tables_dir: str, run_id: str = "run-0002", out_dir: str | None = None) -> DataFrame:
    """Continue a stopped run from its latest complete checkpoint to its stop rule."""
    base = output_dir(spark, "training", tables_dir, out_dir)
    p, f, row = run_params(spark, tables_dir, run_id)
    _, nodes, edges = _prepared(spark, tables_dir, "resume")
    ckpt = checkpoints(spark, tables_dir)
    run_table = runs(spark, tables_dir)
    c = latest_complete_iteration(nodes, ckpt, run_table, run_id)
    v = mdl.training_nodes(nodes, f)
    mdl.check_nodes(v)
    if c is None:
        start, first = None, 1
    else:
        start = ck.load_checkpoint_model(ckpt, run_id, c).join(v.select("id"), "id", "left_semi").withColumn("task", F.lit(0))
        first = c + 1
    hook = _checkpoint_writer(f"{base}/checkpoints", run_id, int(row["checkpoint_every"]))
    e = graph.restrict_edges(edges, v)
    result = mdl.fit_tasks(
        v.withColumn("task", F.lit(0)), e.withColumn("task", F.lit(0)), {0: p}, start=start, first_round=first, on_round=hook
    )
    model = result.model.select(F.lit(run_id).alias("run_id"), "id", "beta")
    model.write.mode("overwrite").parquet(f"{base}/models/run_id={run_id}")
    status = run_table.where(F.col("run_id") == run_id).withColumn("status", F.lit("finished"))
    status.write.mode("overwrite").parquet(f"{base}/run_status/run_id={run_id}")
    return spark.read.parquet(f"{base}/models/run_id={run_id}").select("id", "beta")


def score_all_products_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0001", iteration: int = 20) -> DataFrame:
    d = derive(lines(spark, tables_dir))
    model = checkpoint_model(spark, tables_dir, run_id, iteration)
    return score_all_products(d.nodes, d.edges, model)


def score_all_products(nodes: DataFrame, edges: DataFrame, model: DataFrame, dim: int = DIM) -> DataFrame:
    """Every node scored with its own model, else its linked products' mean model, else not at all."""
    own = nodes.join(model.select("id", "beta"), "id").select("id", "beta", F.lit("own").alias("source"))
    missing = nodes.join(model.select("id"), "id", "left_anti")
    borrowed = graph.neighbor_mean(model, edges, missing, dim).select("id", "beta", F.lit("neighbors").alias("source"))
    chosen = own.unionByName(borrowed)
    tagged = nodes.join(chosen, "id", "left")
    return tagged.select(
        "id",
        "label",
        F.when(F.col("beta").isNotNull(), vx.dot("beta", "features", dim)).alias("prediction"),
        F.coalesce("source", F.lit("none")).alias("source"),
    )


def split_folds_from_tables(spark: SparkSession, tables_dir: str, f: int = 0) -> DataFrame:
    return val.split_folds(derive(lines(spark, tables_dir)).nodes, f)


def _saved_model(spark: SparkSession, tables_dir: str, run_id: str):
    """The parsed catalog, the run's held-out fold and its model at the latest complete checkpoint, if any."""
    work = new_work_dir(spark, "holdout")
    d = derive(lines(spark, tables_dir), f"{work}/catalog")
    _, f, _ = run_params(spark, tables_dir, run_id)
    ckpt = checkpoints(spark, tables_dir)
    c = latest_complete_iteration(d.nodes, ckpt, runs(spark, tables_dir), run_id)
    if c is None:
        model = ckpt.select(F.col("product_id").alias("id"), "beta").limit(0)
    else:
        model = checkpoint_model(spark, tables_dir, run_id, c)
    return d, f, model


def _holdout(spark: SparkSession, tables_dir: str, run_id: str):
    d, f, model = _saved_model(spark, tables_dir, run_id)
    return d, f, val.holdout_predictions(d.nodes, d.edges, model, f)


def baseline_comparison_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0001") -> DataFrame:
    """Compare a run's model with plain averages on the products that both can score."""
    d, f, model = _saved_model(spark, tables_dir, run_id)
    work = new_work_dir(spark, "baselines")
    nodes, edges = materialize(d.nodes, f"{work}/nodes"), materialize(d.edges, f"{work}/edges")
    return val.baseline_comparison(nodes, edges, model, f)


def holdout_predictions_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0001") -> DataFrame:
    return _holdout(spark, tables_dir, run_id)[2]


def holdout_error_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0001") -> DataFrame:
    d, f, preds = _holdout(spark, tables_dir, run_id)
    return val.holdout_error(d.nodes, preds, f)


def residual_by_group_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0001") -> DataFrame:
    d, _, preds = _holdout(spark, tables_dir, run_id)
    return val.residual_by_group(preds, d.records)


def holdout_rank_correlation_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0001") -> DataFrame:
    """Per product group, how well a run's model orders the held-out products by sales rank."""
    d, _, preds = _holdout(spark, tables_dir, run_id)
    return val.holdout_rank_correlation(preds, d.records)


def top_holdout_errors_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0001", k: int = 20) -> DataFrame:
    return val.top_holdout_errors(_holdout(spark, tables_dir, run_id)[2], k)


def cross_validate_from_tables(spark: SparkSession, tables_dir: str, params: mdl.TrainParams = mdl.TrainParams()) -> DataFrame:
    _, nodes, edges = _prepared(spark, tables_dir, "cv")
    return val.cross_validate(nodes, edges, params)


def cross_validation_job(
    spark: SparkSession, tables_dir: str, params: mdl.TrainParams = mdl.TrainParams(), out_dir: str | None = None
) -> DataFrame:
    """Parse once, set bad records aside, cross-validate and save per-fold results and histories."""
    base = output_dir(spark, "cross_validation", tables_dir, out_dir)
    d, nodes, edges = _prepared(spark, tables_dir, "cv")
    quarantine(lines(spark, tables_dir), d.catalog).write.mode("overwrite").parquet(f"{base}/quarantine")
    scores, result = val.cross_validate_grid(nodes, edges, [params])
    per_fold = val.with_cv_error(scores.select("fold", "sse", "n_scored", "n_test", "rmse"), [])
    per_fold.write.mode("overwrite").parquet(f"{base}/folds")
    folds = scores.select("task", "fold")
    result.history.join(folds, "task").select(
        "fold", "iteration", "elapsed_s", "max_sq_grad_norm", "objective"
    ).write.mode("overwrite").parquet(f"{base}/history")
    return spark.read.parquet(f"{base}/folds")


def neighbor_coverage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = derive(lines(spark, tables_dir))
    return val.neighbor_coverage(d.nodes, d.edges)


def _grid_search(spark: SparkSession, tables_dir: str, mu_values, lam_values, out_dir: str | None) -> str:
    """Run the grid search, write its errors and histories, and return their folder."""
    base = output_dir(spark, "grid_search", tables_dir, out_dir)
    _, nodes, edges = _prepared(spark, tables_dir, "grid")
    errors, history = val.hyperparameter_grid_search(nodes, edges, mu_values, lam_values)
    errors.write.mode("overwrite").parquet(f"{base}/errors")
    history.write.mode("overwrite").parquet(f"{base}/history")
    return base


def hyperparameter_grid_search_from_tables(
    spark: SparkSession, tables_dir: str, mu_values=(0.0, 0.1), lam_values=(0.0, 0.5), out_dir: str | None = None
) -> DataFrame:
    """Cross-validate every pair of penalty weights, and save the errors and the descent history."""
    return spark.read.parquet(f"{_grid_search(spark, tables_dir, mu_values, lam_values, out_dir)}/errors")


def grid_search_history_from_tables(
    spark: SparkSession, tables_dir: str, mu_values=(0.0, 0.1), lam_values=(0.0, 0.5), out_dir: str | None = None
) -> DataFrame:
    """The descent history that the grid search saves, per pair of weights, held-out fold and round."""
    return spark.read.parquet(f"{_grid_search(spark, tables_dir, mu_values, lam_values, out_dir)}/history")


def final_model_job(
    spark: SparkSession, tables_dir: str, mu_values=(0.0, 0.1), lam_values=(0.0, 0.5), params: mdl.TrainParams = mdl.TrainParams(), out_dir: str | None = None
) -> DataFrame:
    """Choose mu and lam by cross-validation, then train every product with them: ``id, mu, lam, beta``.

    Writes the errors of the grid search and the final model.
    """
    base = output_dir(spark, "final_model", tables_dir, out_dir)
    _, nodes, edges = _prepared(spark, tables_dir, "final")
    errors, _ = val.hyperparameter_grid_search(nodes, edges, mu_values, lam_values, params)
    best = materialize(errors, f"{base}/grid_search").where("best").first()
    result = mdl.fit_one(nodes, edges, replace(params, mu=best["mu"], lam=best["lam"]), held_out_fold=None)
    model = result.model.select("id", F.lit(best["mu"]).alias("mu"), F.lit(best["lam"]).alias("lam"), "beta")
    return materialize(model, f"{base}/model")


def _complete_models(spark: SparkSession, tables_dir: str, run_id: str):
    d = derive(lines(spark, tables_dir))
    p, f, _ = run_params(spark, tables_dir, run_id)
    ckpt = checkpoints(spark, tables_dir)
    run_table = runs(spark, tables_dir).where(F.col("run_id") == run_id)
    its = [int(r["iteration"]) for r in ck.complete_iterations(d.nodes, ckpt, run_table).collect()]
    clean = ck.valid_rows(ckpt.where(F.col("run_id") == run_id))
    models = (
        clean.where(F.col("iteration").isin(its) if its else F.lit(False))
        .groupBy("iteration", F.col("product_id").alias("id"))
        .agg(F.max_by("beta", "written_at").alias("beta"))
    )
    return d, p, f, sorted(its), materialize(models, new_work_dir(spark, "models"))


def checkpoint_objective_trace_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0002") -> DataFrame:
    d, p, f, its, models = _complete_models(spark, tables_dir, run_id)
    v = mdl.training_nodes(d.nodes, f)
    return mdl.objective_by_iteration(v, d.edges, models, p.mu, p.lam)


def checkpoint_holdout_trace_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0002") -> DataFrame:
    d, p, f, its, models = _complete_models(spark, tables_dir, run_id)
    train_ids = mdl.training_nodes(d.nodes, f).select("id")
    trained = models.join(train_ids, "id", "left_semi").withColumnRenamed("iteration", "task")
    scores = val.score_tasks(d.nodes, d.edges, trained, {it: f for it in its})
    return scores.select(F.col("task").cast("int").alias("iteration"), "sse", "n_scored", "n_test", "rmse")


# ---------------------------------------------------------------- network lasso


def _lasso_params(spark: SparkSession, tables_dir: str, run_id: str):
    p, f, _ = run_params(spark, tables_dir, run_id)
    lp = LassoParams(mu=p.mu, lam=p.lam)
    lp.check()
    return lp, f


def _lasso(spark: SparkSession, tables_dir: str, run_id: str) -> tuple[DataFrame, LassoResult]:
    """The training nodes of a run, and the unsquared-penalty model fitted on them with its mu and lam."""
    lp, f = _lasso_params(spark, tables_dir, run_id)
    _, nodes, edges = _prepared(spark, tables_dir, "lasso")
    v = mdl.training_nodes(nodes, f)
    mdl.check_nodes(v)
    e = graph.restrict_edges(edges, v)
    return v, fit_lasso_tasks(v.withColumn("task", F.lit(0)), e.withColumn("task", F.lit(0)), {0: lp})


def network_lasso_fit_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0002", out_dir: str | None = None) -> DataFrame:
    """Fit the unsquared-penalty model with a run's fold, mu and lam; write the model and the history of its rounds."""
    _, result = _lasso(spark, tables_dir, run_id)
    target = f"{output_dir(spark, 'lasso_models', tables_dir, out_dir)}/run_id={run_id}"
    result.history.write.mode("overwrite").parquet(f"{target}/history")
    return materialize(result.model.select("id", "beta"), f"{target}/model")


def lasso_history_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0002") -> DataFrame:
    """Per round of the network-lasso fit: primal and dual residuals, the unsquared objective and the duality gap."""
    return _lasso(spark, tables_dir, run_id)[1].history.drop("task")


def fused_model_clusters_from_tables(spark: SparkSession, tables_dir: str, run_id: str = "run-0002") -> DataFrame:
    """``id, cluster, size``: training products grouped by links whose lasso models fused."""
    v, result = _lasso(spark, tables_dir, run_id)
    labels = connected_components(result.pairs.where("fused").select("src", "dst")).withColumnRenamed("node", "id")
    comp = v.select("id").join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("cluster"))
    return graph.component_sizes(comp, "cluster").select("id", "cluster", "size")


def network_lasso_cross_validate_from_tables(
    spark: SparkSession, tables_dir: str, run_id: str = "run-0002", out_dir: str | None = None
) -> DataFrame:
    """K-fold cross-validation of the unsquared-penalty model with a run's mu and lam."""
    lp, _ = _lasso_params(spark, tables_dir, run_id)
    _, nodes, edges = _prepared(spark, tables_dir, "lasso-cv")
    folds = val.node_folds(nodes)
    val.require_folds(folds)
    mdl.check_nodes(nodes)
    nodes_t, edges_t, _, task_fold = val.fold_tasks(nodes, edges, folds, [mdl.TrainParams()])
    result = fit_lasso_tasks(nodes_t, edges_t, {k: lp for k in task_fold})
    scores = val.score_tasks(nodes, edges, result.model, task_fold)
    per_fold = val.with_cv_error(scores.select("fold", "sse", "n_scored", "n_test", "rmse"), [])
    target = output_dir(spark, "lasso_cv", tables_dir, out_dir)
    per_fold.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
