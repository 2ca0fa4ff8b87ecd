"""Merging later deliveries of the catalog: what changed, and which fold a product belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``product_id, change, old_rank, new_rank`` of every product that ``new`` brings a later record of.

    Both tables hold one filled record per product. ``change`` is the first that applies of ``added``,
    ``discontinued``, ``changed`` (group, rank, rating or links) and ``same``. Links may come in another order,
    but each must occur as often as before. Products that ``new`` lacks give no row.
    """
    fields = {
        "record": F.col("record_id"),
        "gone": F.col("discontinued"),
        "rank": F.col("sales_rank"),
        "facts": F.struct("product_group", "sales_rank", "avg_rating", F.array_sort("similar_ids").alias("links")),
    }

    def side(records: DataFrame, name: str) -> DataFrame:
        return records.select("product_id", *[value.alias(f"{name}_{field}") for field, value in fields.items()])

    both = side(new, "new").join(side(old, "old"), "product_id", "left")
    known = F.col("old_record").isNotNull()
    change = (
        F.when(~known, "added")
        .when(F.col("new_gone") & ~F.col("old_gone"), "discontinued")
        .when(~F.col("new_facts").eqNullSafe(F.col("old_facts")), "changed")
        .otherwise("same")
    )
    later = both.where(~known | (F.col("new_record") > F.col("old_record")))
    return later.select("product_id", change.alias("change"), "old_rank", "new_rank")


def assigned_fold(product_id: Column, record_id: Column, folds: int, seed: int) -> Column:
    """A fold from 0 to ``folds - 1`` that depends on the product and the seed alone, or on the record without one."""
    key = F.coalesce(product_id, F.concat(F.lit("record "), record_id.cast("string")))
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(folds)).cast("int")
