"""The co-purchase link graph: edges, neighbour aggregates and graph reports.

Links are directed (``src`` lists ``dst``) and form a bag: repeated entries are repeated
edges. A few products attract a large share of all links, so everything keyed by ``dst``
is an aggregation (with map-side partial sums) or a join whose big side is the edge table,
which adaptive execution splits when a key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkreg import DIM
from linkreg.functions import vectors as vx
from linkreg.operators.components import connected_components
from linkreg.session import materialize, new_work_dir


def build_edges(records: DataFrame, within: DataFrame | None = None) -> DataFrame:
    """One ``(src, dst)`` row per entry of each current record's link list.

    ``within`` (a table with an ``id`` column) keeps only edges with both ends in it.
    """
    edges = records.select(F.col("product_id").alias("src"), F.explode("similar_ids").alias("dst"))
    if within is not None:
        edges = restrict_edges(edges, within)
    return edges


def restrict_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges whose two ends are both ids of ``nodes``."""
    ids = nodes.select("id")
    return edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    ).select("src", "dst")


def _dst_sums(model: DataFrame, edges: DataFrame, dim: int = DIM) -> DataFrame:
    """Per ``src``: number of edges to a modelled ``dst`` and the slot-wise sum of their betas."""
    joined = edges.join(model.select(F.col("id").alias("dst"), F.col("beta").alias("b")), "dst")
    return joined.groupBy("src").agg(F.count(F.lit(1)).alias("n"), vx.sum_agg("b", dim).alias("s"))


def neighbor_difference(model: DataFrame, edges: DataFrame, dim: int = DIM) -> DataFrame:
    """``id, diff``: Σ over out-edges (i, j) with both ends modelled of ``beta_i - beta_j``."""
    sums = _dst_sums(model, edges, dim)
    own = model.select(F.col("id").alias("src"), F.col("beta").alias("b_i"))
    return sums.join(own, "src").select(
        F.col("src").alias("id"),
        vx.sub(vx.scale("b_i", F.col("n").cast("double"), dim), "s", dim).alias("diff"),
    )


def neighbor_mean(model: DataFrame, edges: DataFrame, targets: DataFrame, dim: int = DIM) -> DataFrame:
    """``id, beta, n_neighbors``: mean model over each target's out-edges to modelled products."""
    out = edges.join(targets.select(F.col("id").alias("src")), "src", "left_semi")
    joined = out.join(model.select(F.col("id").alias("dst"), F.col("beta").alias("b")), "dst")
    return joined.groupBy("src").agg(
        vx.avg_agg("b", dim).alias("beta"), F.count(F.lit(1)).alias("n_neighbors")
    ).withColumnRenamed("src", "id")


def link_degree_stats(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    out_deg = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))
    ids = nodes.select("id", F.lit(True).alias("has_node"))
    return (
        out_deg.join(in_deg, "id", "full_outer")
        .join(ids, "id", "full_outer")
        .select(
            "id",
            F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
            F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
            F.coalesce("has_node", F.lit(False)).alias("has_node"),
        )
    )


def dangling_links(edges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct links whose target key has no record at all, with their multiplicity."""
    known = catalog.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("dst")).distinct()
    return edges.join(known, "dst", "left_anti").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """One row: distinct non-self pairs, how many are returned, and the share."""
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("back"))
    flagged = pairs.join(back, ["src", "dst"], "left")
    return flagged.agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count("back").alias("n_reciprocated")
    ).select(
        "n_pairs",
        "n_reciprocated",
        F.when(F.col("n_pairs") > 0, F.col("n_reciprocated") / F.col("n_pairs")).alias("share"),
    )


def top_linked_products(edges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most linked-to keys (ties by key), numbered from 1."""
    deg = edges.groupBy(F.col("dst").alias("product_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    top = deg.orderBy(F.desc("in_degree"), F.asc("product_id")).limit(k)
    order = Window.orderBy(F.desc("in_degree"), F.asc("product_id"))
    return top.select(F.row_number().over(order).cast("int").alias("position"), "product_id", "in_degree")


def component_sizes(members: DataFrame, key: str) -> DataFrame:
    """Add ``size``, the number of rows with the same ``key``.

    The counts are written first. Both sides of the join then have an exchange of their own, so
    adaptive execution can split a component that holds most rows.
    """
    counts = members.groupBy(key).agg(F.count(F.lit(1)).alias("size"))
    work = new_work_dir(members.sparkSession, "component-sizes")
    return members.join(materialize(counts, work), key)


def link_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component, size`` for every node; links count as undirected."""
    within = restrict_edges(edges, nodes)
    labels = connected_components(within.select("src", "dst")).withColumnRenamed("node", "id")
    comp = nodes.select("id").join(labels, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
    return component_sizes(comp, "component").select("id", "component", "size")
