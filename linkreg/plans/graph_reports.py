"""Link-graph jobs over a table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreg.operators import graph
from linkreg.plans.common import checkpoint_model, derive, lines
from linkreg.session import materialize, new_work_dir


def neighbor_difference_from_tables(
    spark: SparkSession, tables_dir: str, run_id: str = "run-0002", iteration: int = 5
) -> DataFrame:
    d = derive(lines(spark, tables_dir))
    model = checkpoint_model(spark, tables_dir, run_id, iteration)
    return graph.neighbor_difference(model, graph.restrict_edges(d.edges, model))


def link_degree_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = derive(lines(spark, tables_dir))
    return graph.link_degree_stats(d.edges, d.nodes)


def dangling_links_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = derive(lines(spark, tables_dir))
    return graph.dangling_links(d.edges, d.catalog)


def reciprocal_links_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = derive(lines(spark, tables_dir))
    return graph.reciprocal_links(graph.restrict_edges(d.edges, d.nodes))


def top_linked_products_from_tables(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return graph.top_linked_products(derive(lines(spark, tables_dir)).edges, k)


def link_components_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the text once, and keep the products and their links as written tables."""
    work = new_work_dir(spark, "link-components")
    records = materialize(derive(lines(spark, tables_dir)).records.select("product_id", "similar_ids"), f"{work}/records")
    return graph.link_components(records.select(F.col("product_id").alias("id")), graph.build_edges(records))
