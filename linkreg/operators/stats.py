"""Exact and approximate order statistics per group, without gathering a group in one task.

``select_rank`` finds, for every group, the value at a given 1-based position in ascending
order. It narrows a per-group value interval with histogram passes: each pass is one scan
plus a hash aggregation of ``(group, bucket)`` counts, so a group holding a third of all
rows is still spread over every task. Once the rows left in a group's interval are few, the
remaining candidates are sorted in one small list per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkreg.session import materialize, new_work_dir

BUCKETS = 1024
FINAL_CANDIDATES = 4096


def select_rank(
    df: DataFrame,
    keys: list[str],
    value: str,
    position: Column,
    buckets: int = BUCKETS,
    final_candidates: int = FINAL_CANDIDATES,
) -> DataFrame:
    """Per group of ``keys``: the ``value`` (a bigint column) at 1-based ``position``.

    ``position`` is an expression over the column ``n`` (group size), for example
    ``ceil(n / 2)`` for the lower median. Rows with a null value are ignored; key
    columns must not be null.
    """
    work = new_work_dir(df.sparkSession, "select-rank")
    data = df.select(*keys, F.col(value).cast("bigint").alias("v")).where(F.col("v").isNotNull())
    data = materialize(data, f"{work}/values")  # read once for each pass
    state = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    state = state.withColumn("k", position.cast("bigint")).withColumn("m", F.col("n"))
    # k: rank still wanted inside [lo, hi]; m: rows inside [lo, hi]
    for number in range(8):
        pending = state.where((F.col("m") > final_candidates) & (F.col("lo") < F.col("hi")))
        if pending.limit(1).count() == 0:
            break
        width = (F.col("hi") - F.col("lo")) / F.lit(float(buckets))
        bucket = F.least(
            F.floor((F.col("v") - F.col("lo")) / width).cast("bigint"), F.lit(buckets - 1).cast("bigint")
        )
        counts = (
            data.join(pending.select(*keys, "lo", "hi"), keys)
            .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
            .withColumn("b", bucket)
            .groupBy(*keys, "b")
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("bmin"), F.max("v").alias("bmax"))
        )
        upto = Window.partitionBy(*keys).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hit = (
            counts.join(pending.select(*keys, "k"), keys)
            .withColumn("cum", F.sum("c").over(upto))
            .where((F.col("cum") >= F.col("k")) & (F.col("cum") - F.col("c") < F.col("k")))
            .select(
                *keys,
                F.col("bmin").alias("lo2"),
                F.col("bmax").alias("hi2"),
                (F.col("k") - (F.col("cum") - F.col("c"))).alias("k2"),
                F.col("c").alias("m2"),
            )
        )
        state = (
            state.join(hit, keys, "left")
            .select(
                *keys,
                "n",
                F.coalesce("lo2", "lo").alias("lo"),
                F.coalesce("hi2", "hi").alias("hi"),
                F.coalesce("k2", "k").alias("k"),
                F.coalesce("m2", "m").alias("m"),
            )
        )
        state = materialize(state, f"{work}/{number}")
    done = state.where(F.col("lo") == F.col("hi")).select(*keys, "n", F.col("lo").alias("value"))
    rest = state.where(F.col("lo") < F.col("hi"))
    cands = (
        data.join(rest.select(*keys, "lo", "hi", "k"), keys)
        .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        .groupBy(*keys, "k")
        .agg(F.sort_array(F.collect_list("v")).alias("vs"))
        .select(*keys, F.element_at("vs", F.col("k").cast("int")).alias("value"))
    )
    sizes = state.select(*keys, "n")
    return done.unionByName(cands.join(sizes, keys))


def lower_median_position() -> Column:
    return F.ceil(F.col("n") / F.lit(2.0))


def rank_summary_by_group(node_records: DataFrame) -> DataFrame:
    """Exact rank distribution per group of the live node records."""
    live = node_records.where(~F.col("discontinued")).select("product_group", "sales_rank")
    live = materialize(live, new_work_dir(node_records.sparkSession, "rank-summary"))
    basic = live.groupBy("product_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("sales_rank").alias("min_rank"),
        F.max("sales_rank").alias("max_rank"),
        F.avg("sales_rank").alias("mean_rank"),
    )
    med = select_rank(live, ["product_group"], "sales_rank", lower_median_position()).select(
        "product_group", F.col("value").alias("median_rank")
    )
    return basic.join(med, basic["product_group"].eqNullSafe(med["product_group"]), "left").select(
        basic["product_group"], "n", "min_rank", "max_rank", "mean_rank", "median_rank"
    )


def rank_quantiles_approx(node_records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate rank percentiles per group with mergeable sketches (rank error ≤ n / accuracy)."""
    live = node_records.where(~F.col("discontinued"))
    q = F.percentile_approx("sales_rank", [0.25, 0.5, 0.75, 0.99], accuracy)
    return live.groupBy("product_group").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "product_group",
        "n",
        *[F.col("q")[i].cast("bigint").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
    )


def mean_positions(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, value, position`` of every distinct pair: the place of the value in its key's ascending order, from 1.

    Equal values share the mean of their places. The distinct values are sorted by range partitions, so a key
    that holds most rows is spread over many tasks.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("n")).repartitionByRange(parts, key, value)
    counts = materialize(counts.withColumn("part", F.spark_partition_id()), new_work_dir(spark, "positions"))
    upto = Window.partitionBy("part", key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.groupBy("part", key).agg(F.sum("n").alias("total")).select(
        "part", F.col(key).alias("k"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")
    )
    placed = counts.withColumn("last", F.sum("n").over(upto)).withColumnRenamed("part", "p")
    placed = placed.join(before, (F.col("p") == F.col("part")) & F.col(key).eqNullSafe(F.col("k")))
    return placed.select(key, value, (F.col("before") + F.col("last") - (F.col("n") - 1) / 2).alias("position"))
