"""Jobs for text exports and later deliveries: loading, fold folders, changes and retraining.

A delivery is the table ``update_files`` (``path, content``), one text file of the export's format per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreg.functions import fields as fx
from linkreg.functions import vectors as vx
from linkreg.operators import catalog as cat
from linkreg.operators import changes
from linkreg.operators import graph
from linkreg.operators import model as mdl
from linkreg.plans.catalog_jobs import quarantine
from linkreg.plans.common import checkpoint_model, derive, lines, output_dir, run_params, table_path
from linkreg.plans.training_jobs import score_all_products
from linkreg.session import materialize, new_work_dir
from linkreg.sources import export_text as src


def load_text_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Read an export folder of text files and write it as the line table that the other jobs read."""
    target = output_dir(spark, "catalog_lines", folder, out_dir)
    return materialize(src.read_text_folds(spark, folder), target)


def delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line table of the later delivery."""
    return src.split_text_files(spark.read.parquet(table_path(tables_dir, "update_files")))


def make_folds_job(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Deal the records of the export out to ``k`` folders of text files, all records of a product to one.

    Returns ``record_id, product_id, fold``. The same data and seed give the same folds. The folders can
    be read with ``load_text_export``.
    """
    if k < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {k}")
    base = output_dir(spark, "fold_folders", tables_dir, out_dir)
    blocks = src.read_blocks(lines(spark, tables_dir))
    # The key is on the first line that begins with its prefix, as in the parsed catalog.
    key_line = F.regexp_extract("block", rf"(?m)^{fx.KEY_PREFIX}.*$", 0)
    record_id, product_id = fx.record_number(F.col("block")), fx.key_token(key_line)
    dealt = blocks.select(
        record_id.alias("record_id"), product_id.alias("product_id"),
        changes.assigned_fold(product_id, record_id, k, seed).alias("fold"), "block",
    )
    dealt.write.mode("overwrite").partitionBy("fold").parquet(f"{base}/records")
    records = spark.read.parquet(f"{base}/records")
    src.write_text_folds(records, f"{base}/export", k)
    return records.select("record_id", "product_id", "fold")


def catalog_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the delivery's record of each product with the one in the catalog."""
    old, new = (cat.node_records(table) for table in (lines(spark, tables_dir), delivered_lines(spark, tables_dir)))
    return changes.catalog_changes(old, new)


def starting_models(nodes: DataFrame, edges: DataFrame, saved: DataFrame) -> DataFrame:
    """``id, start, beta``: where the training of each node begins.

    ``saved``: its own saved coefficients; ``neighbors``: the mean saved coefficients of the nodes it links to, repeated
    links counted; ``zero``: neither exists. ``edges`` have both ends among ``nodes``.
    """
    known = nodes.select("id").join(saved.select("id", F.col("beta").alias("own")), "id", "left")
    new = known.where(F.col("own").isNull()).select("id")
    near = graph.neighbor_mean(saved, edges, new).select("id", F.col("beta").alias("near"))
    start = F.when(F.col("own").isNotNull(), "saved").when(F.col("near").isNotNull(), "neighbors").otherwise("zero")
    return known.join(near, "id", "left").select("id", start.alias("start"), F.coalesce("own", "near", vx.zeros()).alias("beta"))


def model_refresh_job(
    spark: SparkSession, tables_dir: str, run_id: str = "run-0002", iteration: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Merge the delivery into the catalog and train a run's model again from its saved coefficients.

    Writes the merged catalog, the records with parse errors and the new model, and returns the
    model: ``id, start, beta`` (see ``starting_models``).
    """
    base = output_dir(spark, "model_refresh", tables_dir, out_dir)
    params, fold, _ = run_params(spark, tables_dir, run_id)
    line_table = materialize(
        lines(spark, tables_dir).unionByName(delivered_lines(spark, tables_dir)), f"{new_work_dir(spark, 'merged')}/lines"
    )
    merged = derive(line_table, f"{base}/catalog")
    quarantine(line_table, merged.catalog).write.mode("overwrite").parquet(f"{base}/quarantine")
    work = new_work_dir(spark, "refresh")
    nodes = materialize(mdl.training_nodes(merged.nodes, fold), f"{work}/nodes")
    mdl.check_nodes(nodes)
    edges = materialize(graph.restrict_edges(merged.edges, nodes), f"{work}/edges")
    saved = checkpoint_model(spark, tables_dir, run_id, iteration)
    start = materialize(starting_models(nodes, edges, saved), f"{work}/start")
    task = F.lit(0).alias("task")
    trained = mdl.fit_tasks(nodes.select("*", task), edges.select("*", task), {0: params}, start=start.select("*", task))
    model = start.select("id", "start").join(trained.model.select("id", "beta"), "id")
    return materialize(model, f"{base}/model")


def missing_rank_job(
    spark: SparkSession, tables_dir: str, run_id: str = "run-0001", iteration: int = 20, out_dir: str | None = None
) -> DataFrame:
    """Predict the rank of products whose latest record has everything but a rank.

    ``source`` says whether the product's own coefficients were used, the mean of its linked products' or none.
    """
    line_table = lines(spark, tables_dir).unionByName(delivered_lines(spark, tables_dir))
    catalog = cat.parse_catalog(line_table).where("product_id is not null")
    latest = catalog.groupBy("product_id").agg(F.max_by(F.struct(*catalog.columns), "record_id").alias("r")).select("r.*")
    unranked = latest.where("not discontinued and sales_rank is null").dropna(subset=["product_group", "similar_ids", "avg_rating"])
    unranked = materialize(unranked, f"{new_work_dir(spark, 'unranked')}/records")
    model = checkpoint_model(spark, tables_dir, run_id, iteration)
    scored = score_all_products(cat.nodes_from_records(unranked), graph.build_edges(unranked), model)
    found = unranked.select("product_id", "record_id").join(scored.withColumnRenamed("id", "product_id"), "product_id").select(
        "product_id", "record_id", "source", (F.col("prediction") * fx.RANK_SCALE).alias("predicted_rank")
    )
    return materialize(found, output_dir(spark, "missing_ranks", tables_dir, out_dir))


def model_monitoring_job(
    spark: SparkSession, tables_dir: str, run_id: str = "run-0001", iteration: int = 20, out_dir: str | None = None
) -> DataFrame:
    """Per product group, the error of a saved model on the products of a delivery before and after it.

    Discontinued products and records that are no newer than the catalog's are left out. Writes the delivery's
    predictions and its records with parse errors.
    """
    base, work = output_dir(spark, "model_monitoring", tables_dir, out_dir), new_work_dir(spark, "monitoring")
    model = checkpoint_model(spark, tables_dir, run_id, iteration)
    delivered = materialize(delivered_lines(spark, tables_dir), f"{work}/lines")
    quarantine(delivered).write.mode("overwrite").parquet(f"{base}/quarantine")

    def scored(line_table: DataFrame, target: str, *also: str) -> DataFrame:
        d = derive(line_table, f"{target}-catalog")
        facts = d.records.select(F.col("product_id").alias("id"), "record_id", "discontinued", *also)
        return materialize(facts.join(score_all_products(d.nodes, d.edges, model), "id"), f"{target}-scores")

    new = scored(delivered, f"{work}/new", "product_group")
    new.write.mode("overwrite").parquet(f"{base}/predictions")
    old = scored(lines(spark, tables_dir), f"{work}/old").select(
        "id", F.col("record_id").alias("old_record"), F.col("discontinued").alias("old_gone"), (F.col("label") - F.col("prediction")).alias("before")
    )
    both = new.withColumn("after", F.col("label") - F.col("prediction")).join(old, "id", "left")
    known = F.col("old_record").isNotNull()
    both = both.where(~F.col("discontinued") & (~known | (~F.col("old_gone") & (F.col("old_record") < F.col("record_id")))))
    compared, first = known & F.col("before").isNotNull() & F.col("after").isNotNull(), ~known & F.col("after").isNotNull()

    def rmse(error: str, of) -> Column:
        return F.sqrt(F.avg(F.when(of, F.col(error) * F.col(error))))

    return both.groupBy("product_group").agg(
        F.count_if(compared).alias("n_known"), rmse("before", compared).alias("rmse_before"), rmse("after", compared).alias("rmse_after"),
        F.count_if(first).alias("n_new"), rmse("after", first).alias("rmse_new"), F.count_if(~compared & ~first).alias("n_unscored"),
    )
