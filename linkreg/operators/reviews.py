"""Customer reviews: the lines behind a record's ``reviews`` line, as typed rows.

A review is numbered within its record. A very popular product may have more reviews than one task
should hold, so lines are numbered per fixed chunk of their file first; of the records that go on from one
chunk to the next, at most one per chunk, a small table carries the count over.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkreg.functions import fields as fx
from linkreg.operators.catalog import record_fields
from linkreg.session import materialize
from linkreg.sources.export_text import CHUNK_LINES, attach_records, clean_lines

#: A review line: a date, then four labels, each with its value.
REVIEW = r"^ *(\d{4}-\d{1,2}-\d{1,2}) *customer: *([^ ]+) +rating: *([+-]?\d+) *votes: *([+-]?\d+) *helpful: *([+-]?\d+) *$"


def review_lines(lines: DataFrame, work_dir: str, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``file, rec_line, review_no, text``: all lines with ``customer:`` behind their record's ``reviews`` line.

    ``work_dir`` is a fresh folder for intermediate tables.
    """
    text, here = F.col("text"), ["file", "rec_line", "chunk"]
    opens, names_customer = text.startswith(fx.REVIEWS_PREFIX), text.contains("customer:")
    earlier = Window.partitionBy(*here).orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    tagged = attach_records(clean_lines(lines), keep=opens | names_customer, chunk_lines=chunk_lines)
    # Counts of one chunk: reviews if the record's reviews line came before it, and if it has to come within.
    counted = (
        tagged.withColumn("chunk", F.floor(F.col("line_no") / chunk_lines))
        .withColumn("open", F.coalesce(F.max(opens).over(earlier), F.lit(False)))
        .withColumn("all_before", F.count_if(names_customer).over(earlier))
        .withColumn("open_before", F.count_if(names_customer & F.col("open")).over(earlier))
    )
    counted = materialize(counted, f"{work_dir}/counted")
    parts = counted.groupBy(*here).agg(
        F.max(opens).alias("opens"), F.count_if(names_customer).alias("n_all"), F.count_if(names_customer & F.col("open")).alias("n_open")
    )
    so_far = Window.partitionBy("file", "rec_line").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        parts.withColumn("was_open", F.max("opens").over(so_far))
        .withColumn("carried", F.sum(F.when(F.col("was_open"), F.col("n_all")).otherwise(F.col("n_open"))).over(so_far))
        .where("was_open")
        .select(*here, "was_open", "carried")
    )
    number = F.when(F.col("was_open"), F.col("carried") + F.col("all_before")).otherwise(F.col("open_before"))
    found = counted.where(names_customer).join(carried, here, "left").where(F.col("open") | F.col("was_open"))
    return found.select("file", "rec_line", number.cast("int").alias("review_no"), "text")


def parse_reviews(lines: DataFrame, work_dir: str, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One row per review line: its record, number and text, and its values, which are null if it is malformed.

    A date that is not in the calendar and a number beyond 32 bits make a line malformed too.
    """
    parts = {
        "review_date": (1, "date"), "customer_id": (2, "string"), "rating": (3, "int"), "votes": (4, "int"), "helpful": (5, "int"),
    }
    values = F.struct(*[F.regexp_extract("text", REVIEW, n).try_cast(kind).alias(name) for name, (n, kind) in parts.items()])
    reviews = review_lines(lines, work_dir, chunk_lines).withColumn("v", values)
    good = F.lit(True)
    for name in parts:
        good &= F.col(f"v.{name}").isNotNull() & (F.col(f"v.{name}").cast("string") != "")
    reviews = materialize(reviews.withColumn("v", F.when(good, F.col("v"))), f"{work_dir}/reviews")
    # Both sides are tables, so the join can split a record that holds many of the reviews.
    records = materialize(record_fields(lines).select("file", "rec_line", "record_id", "product_id"), f"{work_dir}/records")
    return reviews.join(records, ["file", "rec_line"]).select(
        "record_id", "review_no", "product_id", F.col("v").isNotNull().alias("well_formed"), "v.*", "text"
    )


def review_features(nodes: DataFrame, reviews: DataFrame, as_of: datetime.date | None = None, days: int = 365) -> DataFrame:
    """Per node: its reviews up to ``as_of``, by default the latest date, and how many fall in the last ``days`` days.

    Returns ``id, n_reviews, n_customers, mean_rating, last_review, n_recent``. Later reviews count nowhere.
    """
    last = as_of or reviews.agg(F.max("review_date")).first()[0]
    known = reviews.where(F.col("product_id").isNotNull() & (F.col("review_date") <= F.lit(last)))
    recent = F.date_diff(F.lit(last), "review_date") < days
    # Reviews of one customer are summed first, so a product with most of the reviews is spread over many tasks.
    per_customer = known.groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("rating"), F.max("review_date").alias("last"), F.count_if(recent).alias("recent")
    )
    per_product = per_customer.groupBy(F.col("product_id").alias("id")).agg(
        F.sum("n").alias("n_reviews"), F.count(F.lit(1)).alias("n_customers"), (F.sum("rating") / F.sum("n")).alias("mean_rating"),
        F.max("last").alias("last_review"), F.sum("recent").alias("n_recent"),
    )
    zero = F.lit(0).cast("bigint")
    return nodes.select("id").join(per_product, "id", "left").select(
        "id", F.coalesce("n_reviews", zero).alias("n_reviews"), F.coalesce("n_customers", zero).alias("n_customers"),
        "mean_rating", "last_review", F.coalesce("n_recent", zero).alias("n_recent"),
    )
