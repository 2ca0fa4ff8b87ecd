"""Host and path rules for URLs, applied by a sorted sweep over reversed host names.

``www.example.net`` becomes the key ``net.example.www.``, so that a rule's host and all of its
subdomains are one interval of keys. Rules open an interval at their own key and close it behind
their last subdomain. In key order, the last event before a host tells which rules are active
there: each event carries the stack of nested rules that holds from it on.

The sweep runs over distinct hosts, dealt by top-level domain and a spread number, so that neither
a host with most of the pages nor a domain with most of the hosts lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_ALL_SUBDOMAINS = "ff"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")).cast("binary")


def _events(rules: DataFrame) -> DataFrame:
    """Two events per rule host, each with the rules active from there on, best first."""
    host = F.translate("host", UPPER, LOWER)
    path = F.coalesce("path", F.lit(""))
    single = (
        rules.where(F.col("host").isNotNull() & F.col("verdict").isNotNull())
        .groupBy(host.alias("at"), path.alias("path"))
        .agg(F.max("verdict").alias("verdict"))
    )
    rule = F.concat("at", "path")
    own = single.groupBy("at").agg(
        F.collect_list(F.struct(F.length(rule).alias("size"), F.length("at").alias("host_size"), "path", rule.alias("rule"), "verdict")).alias("own")
    )
    labels = F.split("at", r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    nested = own.select(F.col("at").alias("host"), F.explode(parents).alias("at")).join(own, "at")
    stacks = nested.groupBy("host").agg(
        F.sort_array(F.flatten(F.collect_list("own")), asc=False).alias("inside"),
        F.sort_array(F.flatten(F.collect_list(F.when(F.col("at") != F.col("host"), F.col("own")))), asc=False).alias("outside"),
    )
    ends = F.array(
        F.struct(_key(F.col("host")).alias("key"), F.col("inside").alias("active")),
        F.struct(F.concat(_key(F.col("host")), F.unhex(F.lit(AFTER_ALL_SUBDOMAINS))).alias("key"), F.col("outside").alias("active")),
    )
    return stacks.select(F.substring_index("host", ".", -1).alias("domain"), F.explode(ends).alias("event")).select(
        "domain", "event.key", "event.active"
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", spread: int = 32) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    Returns ``page_id, url, host, path, rule, verdict``. A rule fits its host and all subdomains
    where the URL's path starts with the rule's. The longest fitting rule wins, at equal length the
    one with the longer host; of equal rules with different verdicts, the later in alphabetical
    order (``block`` beats ``allow``). Without a fitting rule, ``rule`` is null and ``default`` holds.

    A null URL or one without ``://`` has an empty host and path and fits no rule. Rules without a
    host or verdict fit nothing; a null rule path is empty. Repeated pages give repeated rows.
    ``spread`` is the number of parts in which each top-level domain is swept. All rules of a host
    and its parent domains travel together as one list.
    """
    urls = pages.select("page_id", "url").select(
        "page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    hosts = urls.where(F.col("host") != "").select("host").distinct()
    events = _events(rules).select(
        "domain", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("part"), "key", "active", F.lit(None).cast("string").alias("host")
    )
    points = hosts.select(
        F.substring_index("host", ".", -1).alias("domain"), F.pmod(F.hash("host"), F.lit(spread)).alias("part"),
        _key(F.col("host")).alias("key"), F.lit(None).cast(events.schema["active"].dataType).alias("active"), "host",
    )
    in_order = Window.partitionBy("domain", "part").orderBy("key", F.col("host").isNotNull())
    active = (
        events.unionByName(points)
        .withColumn("active", F.last("active", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("host").isNotNull() & (F.size("active") > 0))
        .select("host", "active")
    )
    fitting = F.try_element_at(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(1))
    return (
        urls.join(active, "host", "left")
        .withColumn("fitting", fitting)
        .select("page_id", "url", "host", "path", "fitting.rule", F.coalesce("fitting.verdict", F.lit(default)).alias("verdict"))
    )
