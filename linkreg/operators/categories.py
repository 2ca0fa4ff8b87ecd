"""Category paths of the catalog records: parsing them and summing up sales per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkreg.operators.catalog import record_fields, typed_catalog
from linkreg.operators.stats import lower_median_position, select_rank
from linkreg.session import materialize
from linkreg.sources.export_text import attach_records, clean_lines

CATEGORY_PREFIX = "   |"
#: Behind each bar a name, which may be empty or hold brackets, and a number in square brackets.
CATEGORY_PATH = r"^   (?:\|[^|]*\[[+-]?\d+\])+$"


def category_paths(lines: DataFrame, work_dir: str) -> DataFrame:
    """``product_id, sales_rank, path, text`` of every category line of the live current records.

    ``path`` holds the names from the root down, or is null if the line is malformed. ``work_dir`` is a fresh folder.
    """
    catalog = typed_catalog(record_fields(lines), extra=["file", "rec_line"]).where("parse_error is null")
    facts = F.struct("record_id", "file", "rec_line", "sales_rank", "discontinued")
    current = catalog.groupBy("product_id").agg(F.max_by(facts, "record_id").alias("r")).where("not r.discontinued")
    current = materialize(current.select("product_id", "r.file", "r.rec_line", "r.sales_rank"), f"{work_dir}/records")
    text = F.col("text")
    found = attach_records(clean_lines(lines), keep=text.startswith(CATEGORY_PREFIX)).where(text.startswith(CATEGORY_PREFIX))
    entries = F.split(F.substr(text, F.lit(len(CATEGORY_PREFIX) + 1)), r"\|", -1)
    names = F.transform(entries, lambda entry: F.regexp_replace(entry, r"\[[+-]?\d+\]$", ""))
    return found.join(current, ["file", "rec_line"]).select(
        "product_id", "sales_rank", F.when(text.rlike(CATEGORY_PATH), names).alias("path"), "text"
    )


def category_report(paths: DataFrame) -> DataFrame:
    """``category, level, n_products, median_rank`` of every category; a product counts once in each it belongs to."""
    steps = F.transform(F.sequence(F.lit(1), F.size("path")), lambda k: F.struct(F.array_join(F.slice("path", 1, k), "|").alias("category"), k.alias("level")))
    held = paths.where("path is not null").select("product_id", "sales_rank", F.explode(steps).alias("c"))
    held = held.select("product_id", "sales_rank", "c.category", "c.level").distinct()
    found = select_rank(held, ["category", "level"], "sales_rank", lower_median_position())
    return found.select("category", F.col("level").cast("int"), F.col("n").alias("n_products"), F.col("value").alias("median_rank"))
