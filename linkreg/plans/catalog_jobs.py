"""Catalog jobs over a table directory: parsing, extracts, ingest, upsert and reports.

Each ``*_from_tables(spark, tables_dir)`` function reads the input tables of
``tables_dir`` and returns the job's result DataFrame.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreg.operators import catalog as cat
from linkreg.operators import stats
from linkreg.operators.categories import category_paths, category_report
from linkreg.operators.reviews import parse_reviews, review_features
from linkreg.plans.common import derive, lines, output_dir
from linkreg.session import materialize, new_work_dir, path_exists, remove_own_folder
from linkreg.sources import export_text as src


def parse_catalog_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.parse_catalog(lines(spark, tables_dir))


def read_folds_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_folds(lines(spark, tables_dir))


def index_field_lines_from_tables(spark: SparkSession, tables_dir: str, prefix: str = "  salesrank: ") -> DataFrame:
    return src.index_field_lines(lines(spark, tables_dir), prefix)


def write_field_lines_from_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return src.write_field_lines(lines(spark, tables_dir), output_dir(spark, "field_lines", tables_dir, out_dir))


def extract_product_id_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.extract_product_id(parse_catalog_from_tables(spark, tables_dir))


def extract_sales_rank_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.extract_sales_rank(parse_catalog_from_tables(spark, tables_dir))


def extract_similar_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.extract_similar(parse_catalog_from_tables(spark, tables_dir))


def extract_group_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.extract_group(parse_catalog_from_tables(spark, tables_dir))


def extract_avg_rating_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.extract_avg_rating(parse_catalog_from_tables(spark, tables_dir))


def extract_id_title_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.extract_id_title(parse_catalog_from_tables(spark, tables_dir))


def fill_discontinued_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.fill_discontinued(parse_catalog_from_tables(spark, tables_dir))


def encode_group_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.encode_group(fill_discontinued_from_tables(spark, tables_dir))


def build_nodes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive(lines(spark, tables_dir)).nodes


def build_edges_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive(lines(spark, tables_dir)).edges


def quarantine(line_table: DataFrame, located: DataFrame | None = None) -> DataFrame:
    """Records with a parse error, with their raw text block.

    ``located`` is the located catalog of these lines, if they are parsed already.
    """
    parsed = cat.located_catalog(line_table) if located is None else located
    bad = parsed.where(F.col("parse_error").isNotNull())
    tagged = src.attach_records(src.clean_lines(line_table))
    bad_lines = tagged.join(bad.select("file", "rec_line"), ["file", "rec_line"], "left_semi")
    blocks = src.blocks_of(bad_lines)
    return bad.join(blocks.select("file", "rec_line", "block"), ["file", "rec_line"]).select(
        "record_id", "fold", "product_id", "parse_error", "block"
    )


def quarantine_bad_records_from_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    target = output_dir(spark, "quarantine", tables_dir, out_dir)
    quarantine(lines(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def catalog_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every fold, write the clean catalog partitioned by fold and the bad records aside.

    Both tables are overwritten, so a rerun replaces the earlier output.
    """
    base = output_dir(spark, "catalog_ingest", tables_dir, out_dir)
    line_table = lines(spark, tables_dir)
    parsed = cat.parse_catalog(line_table)
    clean = parsed.where(F.col("parse_error").isNull()).drop("parse_error")
    clean.write.mode("overwrite").partitionBy("fold").parquet(f"{base}/catalog")
    quarantine(line_table).write.mode("overwrite").parquet(f"{base}/quarantine")
    out = spark.read.parquet(f"{base}/catalog")
    return out.select(*[c for c in cat.CATALOG_COLUMNS if c != "parse_error"])


def review_ingest_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every customer review into a typed table, and set malformed review lines aside with their text."""
    base = output_dir(spark, "reviews", tables_dir, out_dir)
    parsed = parse_reviews(lines(spark, tables_dir), new_work_dir(spark, "reviews"))
    good, bad = parsed.where("well_formed").drop("well_formed", "text"), parsed.where("not well_formed")
    bad.select("record_id", "review_no", "product_id", "text").write.mode("overwrite").parquet(f"{base}/malformed")
    return materialize(good, f"{base}/reviews")


def review_features_from_tables(
    spark: SparkSession, tables_dir: str, as_of: datetime.date | None = None, days: int = 365
) -> DataFrame:
    """What the reviews up to a date say about each product."""
    line_table = lines(spark, tables_dir)
    reviews = parse_reviews(line_table, new_work_dir(spark, "reviews")).where("well_formed")
    return review_features(derive(line_table).nodes, reviews, as_of, days)


def category_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the category paths by product and the malformed category lines, and report the sales of each category."""
    base = output_dir(spark, "categories", tables_dir, out_dir)
    paths = category_paths(lines(spark, tables_dir), new_work_dir(spark, "categories"))
    paths = materialize(paths, f"{base}/paths")
    paths.where("path is null").select("product_id", "text").write.mode("overwrite").parquet(f"{base}/malformed")
    return materialize(category_report(paths), f"{base}/report")


UPSERT_COLUMNS = [
    "product_id",
    "record_id",
    "product_group",
    "sales_rank",
    "similar_ids",
    "avg_rating",
    "discontinued",
    "fold",
]


def merge_batch(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keyed merge: per product key keep the row with the larger record number."""
    rows = batch.select(*UPSERT_COLUMNS)
    if target is not None:
        rows = target.select(*UPSERT_COLUMNS).unionByName(rows)
    latest = rows.groupBy("product_id").agg(F.max_by(F.struct(*UPSERT_COLUMNS), F.col("record_id")).alias("r"))
    return latest.select("r.*")


def catalog_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the clean records of each fold, in fold order, into a product table keyed by key.

    The text is parsed once, before the first merge.
    """
    base = output_dir(spark, "product_table", tables_dir, out_dir)
    parsed = cat.parse_catalog(lines(spark, tables_dir)).where(F.col("parse_error").isNull()).select(*UPSERT_COLUMNS)
    parsed = materialize(parsed, new_work_dir(spark, "upsert"))
    folds = sorted(r["fold"] for r in parsed.select("fold").distinct().collect() if r["fold"] is not None)
    current = None
    current_path = None
    for i, f in enumerate(folds):
        path = f"{base}/v{i}"
        merge_batch(current, parsed.where(F.col("fold") == F.lit(f))).write.mode("overwrite").parquet(path)
        if current_path is not None and path_exists(spark, current_path):
            remove_own_folder(spark, current_path)
        current, current_path = spark.read.parquet(path), path
    if current is None:
        return parsed.select(*UPSERT_COLUMNS).limit(0)
    return current


def duplicate_product_keys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.duplicate_product_keys(parse_catalog_from_tables(spark, tables_dir))


def declared_count_mismatch_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.declared_count_mismatch(cat.record_fields(lines(spark, tables_dir)))


def self_links_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.self_links(parse_catalog_from_tables(spark, tables_dir))


def group_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.group_counts(fill_discontinued_from_tables(spark, tables_dir))


def catalog_quality_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_quality_report(cat.record_fields(lines(spark, tables_dir)))


def rank_summary_by_group_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rank_summary_by_group(derive(lines(spark, tables_dir)).records)


def rank_quantiles_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.rank_quantiles_approx(derive(lines(spark, tables_dir)).records)


def fold_balance_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = derive(lines(spark, tables_dir))
    return cat.fold_balance(d.catalog, d.nodes)
