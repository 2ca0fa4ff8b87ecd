"""Held-out scoring and K-fold cross-validation.

A held-out product is scored with the mean model of its out-linked training products
(one hop); products with no such link are reported but left out of the error. Cross-
validation trains all folds in the same descent rounds (one ``task`` per fold, or per
fold and grid point), so K folds cost one loop rather than K.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkreg import DIM
from linkreg.functions import vectors as vx
from linkreg.functions.fields import RANK_SCALE
from linkreg.operators.graph import neighbor_mean
from linkreg.operators.model import TrainParams, check_nodes, fit_tasks
from linkreg.operators.stats import mean_positions
from linkreg.session import materialize, new_work_dir


def node_folds(nodes: DataFrame) -> list[int]:
    """The distinct folds of the node table (a handful of values)."""
    return sorted(int(r["fold"]) for r in nodes.select("fold").distinct().collect() if r["fold"] is not None)


def require_folds(folds: list[int]) -> None:
    if len(folds) < 2:
        raise ValueError(f"cross-validation needs at least two folds, found {len(folds)}")


def split_folds(nodes: DataFrame, f: int = 0) -> DataFrame:
    """``id, fold, side``: 'test' for fold ``f``, 'train' otherwise."""
    require_folds(node_folds(nodes))
    return nodes.select(
        "id", "fold", F.when(F.col("fold") == F.lit(f), F.lit("test")).otherwise(F.lit("train")).alias("side")
    )


def holdout_predictions(nodes: DataFrame, edges: DataFrame, model: DataFrame, f: int, dim: int = DIM) -> DataFrame:
    """``id, label, prediction, residual, n_neighbors`` for fold-``f`` nodes with a modelled link.

    Only model rows of nodes outside fold ``f`` are used.
    """
    train_ids = nodes.where(F.col("fold") != F.lit(f)).select("id")
    trained = model.join(train_ids, "id", "left_semi")
    test = nodes.where(F.col("fold") == F.lit(f))
    mean = neighbor_mean(trained, edges, test, dim)
    pred = vx.dot("beta", "features", dim)
    return test.join(mean, "id").select(
        "id", "label", pred.alias("prediction"), (F.col("label") - pred).alias("residual"), "n_neighbors"
    )


def holdout_error(nodes: DataFrame, predictions: DataFrame, f: int) -> DataFrame:
    """One row: ``sse, n_scored, n_test, rmse``; unscored test products are not errors."""
    scored = predictions.agg(
        F.sum(F.col("residual") * F.col("residual")).alias("sse"), F.count(F.lit(1)).alias("n_scored")
    )
    n_test = nodes.where(F.col("fold") == F.lit(f)).agg(F.count(F.lit(1)).alias("n_test"))
    both = scored.unionByName(
        n_test.select(F.lit(None).cast("double").alias("sse"), F.lit(0).cast("bigint").alias("n_scored"), "n_test"),
        allowMissingColumns=True,
    ).agg(F.sum("sse").alias("sse"), F.sum("n_scored").alias("n_scored"), F.sum("n_test").alias("n_test"))
    return both.select(
        "sse",
        F.col("n_scored").cast("bigint"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.sqrt(F.col("sse") / F.col("n_scored")).alias("rmse"),
    )


def fold_tasks(nodes: DataFrame, edges: DataFrame, folds: list[int], grid: list[TrainParams]):
    """Task tables for every (grid point, held-out fold): task = point * K + fold index."""
    k = len(folds)
    tasks = {(g, fi): g * k + fi for g in range(len(grid)) for fi in range(k)}
    task_fold = {t: folds[fi] for (g, fi), t in tasks.items()}
    held = F.array(*[F.struct(F.lit(t).alias("task"), F.lit(task_fold[t]).alias("held")) for t in sorted(task_fold)])
    nodes_t = (
        nodes.select("id", "features", "label", "fold", F.explode(held).alias("h"))
        .where(F.col("fold") != F.col("h.held"))
        .select(F.col("h.task").alias("task"), "id", "features", "label")
    )
    folds_of = nodes.select("id", "fold")
    ends = (
        edges.join(folds_of.select(F.col("id").alias("src"), F.col("fold").alias("fs")), "src")
        .join(folds_of.select(F.col("id").alias("dst"), F.col("fold").alias("fd")), "dst")
    )
    edges_t = (
        ends.select("src", "dst", "fs", "fd", F.explode(held).alias("h"))
        .where((F.col("fs") != F.col("h.held")) & (F.col("fd") != F.col("h.held")))
        .select(F.col("h.task").alias("task"), "src", "dst")
    )
    params = {t: grid[g] for (g, fi), t in tasks.items()}
    return nodes_t, edges_t, params, task_fold


def score_tasks(nodes: DataFrame, edges: DataFrame, model: DataFrame, task_fold: dict[int, int], dim: int = DIM) -> DataFrame:
    """Per task: sse, n_scored, n_test, rmse of the task's model on its held-out fold.

    ``model`` has ``task, id, beta`` and should hold training products only.
    """
    tf = nodes.sparkSession.createDataFrame(sorted(task_fold.items()), "task int, held int")
    test = nodes.join(F.broadcast(tf), F.col("fold") == F.col("held")).select("task", "id", "features", "label")
    out = edges.join(test.select("task", F.col("id").alias("src")), "src")
    means = (
        out.join(model.select("task", F.col("id").alias("dst"), F.col("beta").alias("b")), ["task", "dst"])
        .groupBy("task", "src")
        .agg(vx.avg_agg("b", dim).alias("beta"))
        .withColumnRenamed("src", "id")
    )
    res = test.join(means, ["task", "id"]).select("task", (F.col("label") - vx.dot("beta", "features", dim)).alias("r"))
    scored = res.groupBy("task").agg(F.sum(F.col("r") * F.col("r")).alias("sse"), F.count(F.lit(1)).alias("n_scored"))
    n_test = test.groupBy("task").agg(F.count(F.lit(1)).alias("n_test"))
    return tf.join(n_test, "task", "left").join(scored, "task", "left").select(
        "task",
        F.col("held").alias("fold"),
        "sse",
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.sqrt(F.col("sse") / F.col("n_scored")).alias("rmse"),
    )


def cross_validate_grid(nodes: DataFrame, edges: DataFrame, grid: list[TrainParams], dim: int = DIM, **fit_kw):
    """Per (grid point, fold): sse, n_scored, n_test, rmse; plus the fit result."""
    folds = node_folds(nodes)
    require_folds(folds)
    check_nodes(nodes, dim)
    nodes_t, edges_t, params, task_fold = fold_tasks(nodes, edges, folds, grid)
    result = fit_tasks(nodes_t, edges_t, params, dim=dim, **fit_kw)
    scores = score_tasks(nodes, edges, result.model, task_fold, dim)
    k = len(folds)
    scores = scores.withColumn("point", (F.col("task") / F.lit(k)).cast("int"))
    return scores, result


def with_cv_error(per_fold: DataFrame, by: list[str]) -> DataFrame:
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return per_fold.withColumn("cv_error", F.avg("sse").over(w))


def cross_validate(nodes: DataFrame, edges: DataFrame, params: TrainParams, dim: int = DIM) -> DataFrame:
    """One row per fold: sse, n_scored, n_test, rmse and the mean fold SSE ``cv_error``."""
    scores, _ = cross_validate_grid(nodes, edges, [params], dim)
    return with_cv_error(scores.select("fold", "sse", "n_scored", "n_test", "rmse"), [])


def hyperparameter_grid_search(
    nodes: DataFrame,
    edges: DataFrame,
    mu_values=(0.0, 0.1),
    lam_values=(0.0, 0.5),
    base: TrainParams = TrainParams(),
    dim: int = DIM,
) -> tuple[DataFrame, DataFrame]:
    """Cross-validated error of every (mu, lam) pair, ``best`` marking the smallest, and the descent history.

    The history has one row per pair, held-out fold and round. Values given twice count once.
    """
    pairs = sorted({(float(m), float(l)) for m in mu_values for l in lam_values})
    grid = [replace(base, mu=m, lam=l) for m, l in pairs]
    scores, result = cross_validate_grid(nodes, edges, grid, dim)
    spark = nodes.sparkSession
    pts = spark.createDataFrame([(i, m, l) for i, (m, l) in enumerate(pairs)], "point int, mu double, lam double")
    per = scores.groupBy("point").agg(F.avg("sse").alias("cv_error"), F.sum("n_scored").alias("n_scored"))
    out = pts.join(per, "point", "left")
    order = Window.orderBy(F.asc_nulls_last("cv_error"), "mu", "lam")
    errors = out.select(
        "mu", "lam", "cv_error", F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        (F.row_number().over(order) == 1).alias("best"),
    )
    history = result.history.join(F.broadcast(scores.select("task", "point", "fold")), "task").join(F.broadcast(pts), "point")
    return errors, history.select("mu", "lam", "fold", "iteration", "elapsed_s", "max_sq_grad_norm", "objective")


def baseline_comparison(nodes: DataFrame, edges: DataFrame, model: DataFrame, f: int, dim: int = DIM) -> DataFrame:
    """``method, sse, n_scored, rmse`` of the model and of three plain averages on the same held-out products.

    ``linked_mean`` is the mean label of the modelled training products that a product links to, ``group_mean`` that
    of the training products with the same group encoding, ``overall_mean`` that of all. A product without a peer in
    its group gets the overall mean.
    """
    train = nodes.where(F.col("fold") != F.lit(f))
    scored = holdout_predictions(nodes, edges, model, f, dim)
    group = F.slice("features", 1, dim - 1)
    labels = train.join(model.select("id"), "id", "left_semi").select(F.col("id").alias("dst"), F.col("label").alias("linked"))
    linked = (
        edges.join(scored.select(F.col("id").alias("src")), "src", "left_semi").join(labels, "dst")
        .groupBy(F.col("src").alias("id")).agg(F.avg("linked").alias("linked_mean"))
    )
    groups = train.groupBy(group.alias("group")).agg(F.avg("label").alias("peers"))
    overall = train.agg(F.avg("label").alias("overall_mean"))
    # There are at most as many groups as encodings, so both tables of means are small.
    rows = (
        scored.select("id", "label", F.col("prediction").alias("model"))
        .join(nodes.select("id", group.alias("group")), "id").join(linked, "id")
        .join(F.broadcast(groups), "group", "left").join(F.broadcast(overall))
        .withColumn("group_mean", F.coalesce("peers", "overall_mean"))
    )
    methods = ["model", "linked_mean", "group_mean", "overall_mean"]
    errors = rows.agg(
        F.count(F.lit(1)).alias("n_scored"), *[F.sum((F.col("label") - F.col(m)) * (F.col("label") - F.col(m))).alias(m) for m in methods]
    )
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("sse")) for m in methods])).alias("m")
    return errors.select("n_scored", each).select(
        "m.method", "m.sse", "n_scored", F.when(F.col("n_scored") > 0, F.sqrt(F.col("m.sse") / F.col("n_scored"))).alias("rmse")
    )


def neighbor_coverage(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per fold: test products, and how many can and cannot be scored from other folds."""
    folds_of = nodes.select("id", "fold")
    out = edges.join(folds_of.select(F.col("id").alias("src"), F.col("fold").alias("fs")), "src").join(
        folds_of.select(F.col("id").alias("dst"), F.col("fold").alias("fd")), "dst", "left"
    )
    per_src = out.groupBy("src").agg(
        F.count(F.lit(1)).alias("deg"),
        F.max(F.col("fd").isNotNull() & (F.col("fd") != F.col("fs"))).alias("scorable"),
    )
    tagged = nodes.select("id", "fold").join(per_src.withColumnRenamed("src", "id"), "id", "left")
    return tagged.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(F.col("scorable"), 1)).alias("n_scored"),
        F.count(F.when(F.col("deg").isNull(), 1)).alias("n_no_links"),
    ).select(
        "fold", "n_test", "n_scored", "n_no_links", (F.col("n_test") - F.col("n_scored")).alias("n_unscored")
    )


def residual_by_group(predictions: DataFrame, records: DataFrame) -> DataFrame:
    """Held-out error broken down by each node's product group."""
    groups = records.select(F.col("product_id").alias("id"), "product_group")
    return predictions.join(groups, "id").groupBy("product_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("residual") * F.col("residual")).alias("sse"),
        F.avg("residual").alias("mean_residual"),
    )


def holdout_rank_correlation(predictions: DataFrame, records: DataFrame, scale: float = RANK_SCALE) -> DataFrame:
    """``product_group, n, spearman``: whether the predicted ranks put each group's held-out products in their true order.

    Predicted ranks are rounded to whole numbers. The correlation is null if all true or all predicted ranks of a group are equal.
    """
    rows = predictions.join(records.select(F.col("product_id").alias("id"), "product_group", "sales_rank"), "id").select(
        "product_group", "sales_rank", F.round(F.col("prediction") * scale).cast("bigint").alias("predicted")
    )
    rows = materialize(rows, new_work_dir(predictions.sparkSession, "order"))
    true = mean_positions(rows, "product_group", "sales_rank").withColumnRenamed("position", "a")
    guessed = mean_positions(rows, "product_group", "predicted").withColumnRenamed("position", "b")
    placed = rows.join(true, ["product_group", "sales_rank"]).join(guessed, ["product_group", "predicted"])
    apart = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return placed.groupBy("product_group").agg(F.count(F.lit(1)).alias("n"), F.when(apart, correlation).alias("spearman"))


def top_holdout_errors(predictions: DataFrame, k: int = 20) -> DataFrame:
    order = [F.desc(F.abs("residual")), F.asc("id")]
    top = predictions.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "id", "label", "prediction", "residual",
    )
