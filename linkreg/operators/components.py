"""Connected components of an edge table of any size.

Each round first contracts the edges inside every partition to stars (each node linked to the
smallest node it reaches there), so that a node has at most one edge per partition however many
neighbours it has. Then the parents of a node are linked to their smallest one, and every node
moves up to its parent's parent. Rounds end when only stars remain; their number grows with the
logarithm of the longest path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkreg.session import materialize, new_work_dir, remove_own_folder

EDGES_AT_ONCE = 2_000_000


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the edges ``a``-``b`` that isn't the smallest of its component, with the smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (up := root[root] != root).any():
            root[up] = root[root[up]]
    below = root != np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def stars() -> pa.RecordBatch:
        # The nodes' places in sorted order stand for them, since numbers compare faster than texts.
        ends = pa.chunked_array([batch.column(side) for side in (0, 1) for batch in held]).combine_chunks().dictionary_encode()
        order = pc.sort_indices(ends.dictionary).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        stars = _stars(*np.split(place[ends.indices.to_numpy()], 2))
        return pa.RecordBatch.from_arrays([ends.dictionary.take(pa.array(order[side])) for side in stars], ["node", "parent"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) > EDGES_AT_ONCE:
            yield stars()
            held.clear()
    if held:
        yield stars()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Map every node of ``edges`` (two columns of one type) to the smallest node it reaches.

    Returns ``node, component`` for all nodes but the smallest of each component. Edges with a null
    end and self-links say nothing and are ignored.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    kind = edges.schema[0].dataType.simpleString()
    links = edges.toDF("node", "parent").where("node <> parent")
    for number in range(max_rounds):
        stars = materialize(
            links.mapInArrow(_contract, f"node {kind}, parent {kind}"), f"{work}/{number}"
        )
        smallest = stars.groupBy("node").agg(F.min("parent").alias("least"), F.count("*").alias("parents"))
        several = stars.join(smallest.where("parents > 1"), "node").where("parent <> least").select("parent", "least")
        # Only parents that have a parent themselves are looked up. They are written first: the join with them then exchanges
        # both sides, so that adaptive execution can split the members of a large component.
        parents = stars.select(F.col("parent").alias("node")).distinct()
        upper = stars.join(parents, "node", "left_semi").groupBy(F.col("node").alias("parent")).agg(F.min("parent").alias("upper"))
        upper = materialize(upper, f"{work}/{number}-upper")
        if upper.isEmpty() and several.isEmpty():
            return stars.select("node", F.col("parent").alias("component")).distinct()
        moved = (
            smallest.select("node", F.col("least").alias("parent"))
            .join(upper, "parent", "left")
            .select("node", F.coalesce("upper", "parent").alias("parent"))
        )
        links = moved.union(several.toDF("node", "parent"))
        if number:
            remove_own_folder(spark, f"{work}/{number - 1}")
            remove_own_folder(spark, f"{work}/{number - 1}-upper")
    raise RuntimeError(f"the components did not settle in {max_rounds} rounds")
