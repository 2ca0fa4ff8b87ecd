"""From export lines to the typed catalog, and from the catalog to training nodes.

``parse_catalog`` narrows the lines to the field lines before any shuffle, tags each with
its record (see ``sources.export_text``) and folds a record's lines together with one
hash aggregation, so the per-record parse is a single ``groupBy`` with no Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreg.functions import fields as fx
from linkreg.sources.export_text import attach_records, clean_lines

CATALOG_COLUMNS = [
    "record_id",
    "product_id",
    "title",
    "product_group",
    "sales_rank",
    "similar_ids",
    "avg_rating",
    "discontinued",
    "fold",
    "parse_error",
]


def _field_line(text: Column) -> Column:
    return (
        text.startswith(fx.KEY_PREFIX)
        | text.startswith(fx.TITLE_PREFIX)
        | text.startswith(fx.GROUP_PREFIX)
        | text.startswith(fx.RANK_PREFIX)
        | text.startswith(fx.SIMILAR_PREFIX)
        | text.startswith(fx.REVIEWS_PREFIX)
        | fx.is_discontinued_line(text)
    )


def _first(value: Column, where: Column) -> Column:
    """Value on the first line of the record that satisfies ``where``."""
    return F.min_by(F.when(where, value), F.when(where, F.col("line_no")))


def record_fields(lines: DataFrame) -> DataFrame:
    """One row per record with its raw field values, before the typed projection.

    Columns: file, rec_line, fold, record_id, product_id, title, product_group,
    rank_text_present, sales_rank, similar_tokens, has_similar, avg_rating, has_reviews,
    discontinued.
    """
    text = F.col("text")
    tagged = attach_records(clean_lines(lines), keep=_field_line(text))
    is_key = text.startswith(fx.KEY_PREFIX)
    is_title = text.startswith(fx.TITLE_PREFIX)
    is_group = text.startswith(fx.GROUP_PREFIX)
    is_rank = text.startswith(fx.RANK_PREFIX)
    is_similar = text.startswith(fx.SIMILAR_PREFIX)
    is_reviews = text.startswith(fx.REVIEWS_PREFIX)
    is_start = F.col("line_no") == F.col("rec_line")
    grouped = tagged.groupBy("file", "rec_line").agg(
        _first(fx.record_number(text), is_start).alias("record_id"),
        F.max(is_key).alias("has_key"),
        _first(fx.key_token(text), is_key).alias("product_id"),
        _first(fx.trimmed_value(text, fx.TITLE_PREFIX), is_title).alias("title"),
        _first(fx.trimmed_value(text, fx.GROUP_PREFIX), is_group).alias("product_group"),
        F.max(is_rank).alias("has_rank"),
        _first(fx.rank_value(text), is_rank).alias("sales_rank"),
        F.max(is_similar).alias("has_similar"),
        _first(fx.similar_tokens(text), is_similar).alias("similar_tokens"),
        F.max(is_reviews).alias("has_reviews"),
        _first(fx.rating_value(text), is_reviews).alias("avg_rating"),
        F.max(fx.is_discontinued_line(text)).alias("discontinued"),
    )
    return grouped.withColumn("fold", fx.fold_of_file(F.col("file")))


def _parse_error(r) -> Column:
    problems = [
        F.when(r.product_id.isNull(), F.lit("missing product_id")),
        F.when(r.product_group.isNull(), F.lit("missing group")),
        F.when(~r.has_rank, F.lit("missing salesrank")).when(r.sales_rank.isNull(), F.lit("bad salesrank")),
        F.when(~r.has_similar, F.lit("missing similar")),
        F.when(~r.has_reviews, F.lit("missing reviews")),
    ]
    joined = F.concat_ws("; ", *problems)
    return F.when(~r.discontinued & (joined != ""), joined)


def typed_catalog(records: DataFrame, extra: list | None = None) -> DataFrame:
    """Project ``record_fields`` rows to the catalog schema, flagging bad records."""
    r = records
    live = ~F.col("discontinued")
    return r.select(
        F.col("record_id").cast("bigint"),
        F.col("product_id"),
        F.when(live, r.title).alias("title"),
        F.when(live, r.product_group).alias("product_group"),
        F.when(live, r.sales_rank).cast("bigint").alias("sales_rank"),
        F.when(live, fx.listed_ids(r.similar_tokens)).alias("similar_ids"),
        F.when(live, r.avg_rating).cast("double").alias("avg_rating"),
        F.col("discontinued"),
        F.col("fold").cast("int"),
        _parse_error(r).alias("parse_error"),
        *(extra or []),
    )


def parse_catalog(lines: DataFrame) -> DataFrame:
    """One typed row per record of the export; bad records are flagged, never dropped."""
    return typed_catalog(record_fields(lines))


def located_catalog(lines: DataFrame) -> DataFrame:
    """``parse_catalog`` with the place of each record in the export, ``file`` and ``rec_line``."""
    return typed_catalog(record_fields(lines), extra=["file", "rec_line"])


def extract_product_id(catalog: DataFrame) -> DataFrame:
    return catalog.select("record_id", "product_id")


def extract_sales_rank(catalog: DataFrame) -> DataFrame:
    return catalog.select("record_id", "sales_rank")


def extract_similar(catalog: DataFrame) -> DataFrame:
    return catalog.select("record_id", "similar_ids")


def extract_group(catalog: DataFrame) -> DataFrame:
    return catalog.select("record_id", "product_group")


def extract_avg_rating(catalog: DataFrame) -> DataFrame:
    return catalog.select("record_id", "avg_rating")


def extract_id_title(catalog: DataFrame) -> DataFrame:
    return catalog.select("record_id", "title")


def fill_discontinued(catalog: DataFrame) -> DataFrame:
    """Discontinued products get rank 0, no links, group 'None' and rating 0 so they can train."""
    gone = F.col("discontinued")
    return catalog.select(
        "record_id",
        "product_id",
        "title",
        F.when(gone, F.lit("None")).otherwise(F.col("product_group")).alias("product_group"),
        F.when(gone, F.lit(0).cast("bigint")).otherwise(F.col("sales_rank")).alias("sales_rank"),
        F.when(gone, F.array().cast("array<string>")).otherwise(F.col("similar_ids")).alias("similar_ids"),
        F.when(gone, F.lit(0.0)).otherwise(F.col("avg_rating")).alias("avg_rating"),
        "discontinued",
        "fold",
        "parse_error",
    )


def encode_group(filled: DataFrame) -> DataFrame:
    """``record_id, group_vec``: 11 slots, 5.0 in the slot of the group's last word."""
    return filled.select("record_id", fx.group_vector(fx.group_slot(F.col("product_group"))).alias("group_vec"))


def current_records(filled: DataFrame) -> DataFrame:
    """Usable records, one per product key: the one with the largest record number."""
    ok = filled.where(F.col("parse_error").isNull())
    latest = ok.groupBy("product_id").agg(F.max_by(F.struct(*filled.columns), F.col("record_id")).alias("r"))
    return latest.select("r.*")


def node_features() -> Column:
    """The 12 features of a filled record: the group encoding followed by the rating."""
    group_vec = fx.group_vector(fx.group_slot(F.col("product_group")))
    return F.concat(group_vec, F.array(F.col("avg_rating").cast("double")))


def nodes_from_records(records: DataFrame) -> DataFrame:
    """``id, features, label, fold`` from current records (filled, one per key)."""
    return records.select(
        F.col("product_id").alias("id"),
        node_features().alias("features"),
        (F.col("sales_rank").cast("double") / F.lit(fx.RANK_SCALE)).alias("label"),
        F.col("fold"),
    )


def build_nodes(filled: DataFrame) -> DataFrame:
    """The training table: one row per product key, 12 features and the scaled rank."""
    return nodes_from_records(current_records(filled))


def node_records(lines: DataFrame) -> DataFrame:
    """The filled, current record of every node, parsed from the export lines."""
    return current_records(fill_discontinued(parse_catalog(lines)))


# ---------------------------------------------------------------- catalog reports


def duplicate_product_keys(catalog: DataFrame) -> DataFrame:
    """Keys with two or more records, their record numbers ascending and ranks in that order."""
    g = catalog.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.collect_list(F.struct("record_id", "sales_rank"))).alias("recs"),
    )
    return g.where(F.col("n_records") >= 2).select(
        "product_id",
        "n_records",
        F.transform("recs", lambda r: r["record_id"]).alias("record_ids"),
        F.transform("recs", lambda r: r["sales_rank"]).alias("ranks"),
    )


def declared_count_mismatch(records: DataFrame) -> DataFrame:
    """Records whose declared link count differs from the list that follows it."""
    r = records.where(F.col("has_similar"))
    declared = fx.declared_count(F.col("similar_tokens"))
    actual = F.size(fx.listed_ids(F.col("similar_tokens")))
    return r.select(
        F.col("record_id").cast("bigint"),
        "product_id",
        declared.alias("declared"),
        actual.cast("int").alias("actual"),
    ).where(~F.col("declared").eqNullSafe(F.col("actual")))


def self_links(catalog: DataFrame) -> DataFrame:
    n_self = F.size(F.filter("similar_ids", lambda x: x == F.col("product_id")))
    return (
        catalog.select("record_id", "product_id", n_self.cast("int").alias("n_self"))
        .where(F.col("n_self") > 0)
    )


def group_counts(filled: DataFrame) -> DataFrame:
    """Records per group as written, with the group's encoding slot (null for all zeros)."""
    return filled.groupBy("product_group").agg(F.count(F.lit(1)).alias("n_records")).select(
        "product_group", "n_records", fx.group_slot(F.col("product_group")).cast("int").alias("slot")
    )


def _null_safe_key(key: str, tiebreak: str) -> Column:
    """A join key where each null becomes its own value, so nulls never pile into one task."""
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.col(tiebreak).cast("string")))


def catalog_quality_report(records: DataFrame) -> DataFrame:
    """Per fold, counts of the kinds of dirt that affect training."""
    cat = typed_catalog(records, extra=[fx.declared_count(F.col("similar_tokens")).alias("declared"), "has_similar"])
    key = _null_safe_key("product_id", "record_id")
    newest = (
        cat.where(F.col("product_id").isNotNull())
        .groupBy(F.col("product_id").alias("k"))
        .agg(F.max("record_id").alias("max_rec"))
    )
    flagged = cat.join(newest, key == F.col("k"), "left")
    live = ~F.col("discontinued")
    return flagged.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("parse_error").alias("n_parse_error"),
        F.count(F.when(F.col("discontinued"), 1)).alias("n_discontinued"),
        F.count(F.when(live & (F.col("sales_rank") <= 0), 1)).alias("n_nonpositive_rank"),
        F.count(
            F.when(live & F.col("product_group").isNotNull() & fx.group_slot(F.col("product_group")).isNull(), 1)
        ).alias("n_unknown_group"),
        F.count(
            F.when(F.col("has_similar") & ~F.col("declared").eqNullSafe(F.size("similar_ids")), 1)
        ).alias("n_count_mismatch"),
        F.count(F.when(F.array_contains("similar_ids", F.col("product_id")), 1)).alias("n_self_link"),
        F.count(F.when(F.col("record_id") < F.col("max_rec"), 1)).alias("n_superseded"),
    )


def fold_balance(catalog: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per fold: records, discontinued, bad records, usable nodes and their mean label."""
    recs = catalog.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("discontinued"), 1)).alias("n_discontinued"),
        F.count("parse_error").alias("n_parse_error"),
    )
    nd = nodes.groupBy("fold").agg(F.count(F.lit(1)).alias("n_nodes"), F.avg("label").alias("mean_label"))
    return recs.join(nd, "fold", "left").select(
        "fold",
        "n_records",
        "n_discontinued",
        "n_parse_error",
        F.coalesce("n_nodes", F.lit(0)).cast("bigint").alias("n_nodes"),
        "mean_label",
    )
