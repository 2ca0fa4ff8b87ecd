"""The pieces built for scale agree with brute-force versions on small, odd inputs."""

from __future__ import annotations

import gc
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkreg.operators import graph
from linkreg.operators import model as mdl
from linkreg.operators.catalog import parse_catalog
from linkreg.operators.stats import select_rank
from linkreg.plans.common import derive
from linkreg.session import new_work_dir
from linkreg.sources.export_text import attach_records, clean_lines, index_field_lines
from tests.sample_catalog import FOLD0, FOLD1, line_rows, sample_lines


def _crlf_and_repeats(spark):
    """Made up for the test: a CRLF copy of one fold, a header, stray lines and a repeated stretch."""
    header = "# export\nTotal items: 3\n\n"
    fold1 = (header + FOLD1).replace("\n", "\r\n")
    fold0 = header + FOLD0.replace("  group: Music", "  note: checked\n  group: Music")
    rows = line_rows({"fold0/part-00000": fold0, "fold1/part-00000": fold1})
    rows += [r for r in rows if r[0] == "fold1/part-00000" and 5 <= r[1] <= 9]
    return spark.createDataFrame(rows, "file string, line_no bigint, value string")


@pytest.mark.parametrize("chunk", [1, 2, 3, 7])
def test_record_assembly_is_independent_of_chunk_size(spark, chunk):
    lines = clean_lines(_crlf_and_repeats(spark))
    ref = sorted(tuple(r) for r in attach_records(lines).select("file", "line_no", "rec_line").collect())
    got = sorted(tuple(r) for r in attach_records(lines, chunk_lines=chunk).select("file", "line_no", "rec_line").collect())
    assert got == ref
    # brute force: last Id line at or before each line, per file
    starts = {}
    expect = []
    for f, n, t in sorted({(r[0], r[1], r[2]) for r in lines.collect()}):
        if t.startswith("Id:"):
            starts[f] = n
        if f in starts:
            expect.append((f, n, starts[f]))
    assert got == sorted(expect)


def test_parse_survives_crlf_headers_and_repeats(spark):
    plain = {r["record_id"]: r.asDict() for r in parse_catalog(sample_lines(spark)).collect()}
    dirty = {r["record_id"]: r.asDict() for r in parse_catalog(_crlf_and_repeats(spark)).collect()}
    assert plain == dirty
    assert plain[0]["title"] == "Notes on the Id: A Primer"
    assert plain[5]["discontinued"] and plain[5]["parse_error"] is None and plain[5]["title"] is None
    assert plain[2]["product_group"] == "Video Games"


@pytest.mark.parametrize("chunk", [1, 4, 1 << 16])
def test_field_numbering_is_independent_of_chunk_size(spark, chunk):
    lines = _crlf_and_repeats(spark)
    got = sorted(tuple(r) for r in index_field_lines(lines, "  similar: ", chunk).collect())
    assert [(f, i) for f, i, _ in got] == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert got[3][2] == "  similar: 3  A  B  E"


def test_select_rank_matches_sorting(spark):
    rng = random.Random(7)
    rows = []
    for g, n in [("hot", 5000), ("tied", 300), ("tiny", 3), ("one", 1)]:
        for _ in range(n):
            v = rng.choice([5, 5, 5, 9]) if g == "tied" else rng.randint(-10**9, 10**9)
            rows.append((g, v))
    df = spark.createDataFrame(rows, "g string, v bigint")
    pos = F.ceil(F.col("n") * F.lit(0.37))
    got = {r["g"]: r["value"] for r in select_rank(df, ["g"], "v", pos, buckets=8, final_candidates=16).collect()}
    for g in {"hot", "tied", "tiny", "one"}:
        vals = sorted(v for k, v in rows if k == g)
        assert got[g] == vals[int(np.ceil(len(vals) * 0.37)) - 1]


def test_components_match_union_find(spark):
    rng = random.Random(3)
    ids = [f"p{i:03d}" for i in range(120)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(90)] + [("p000", "p000"), ("p001", "p002"), ("p001", "p002")]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in ids:
        groups.setdefault(find(i), []).append(i)
    expect = {i: (min(groups[find(i)]), len(groups[find(i)])) for i in ids}
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: (r["component"], r["size"]) for r in graph.link_components(nodes, e).collect()}
    assert got == expect


@pytest.mark.parametrize("mode", ["outgoing", "exact"])
@pytest.mark.parametrize("popular", [0, 10_000])
def test_training_rounds_equal_single_steps(spark, monkeypatch, mode, popular):
    monkeypatch.setattr(mdl, "POPULAR", popular)
    d = derive(sample_lines(spark))
    params = mdl.TrainParams(mu=0.1, lam=0.5, mode=mode, max_iter=3)
    edges = graph.restrict_edges(d.edges, d.nodes)
    step = d.nodes.select("id", F.expr("array_repeat(0D, 12)").alias("beta"))
    objectives = []
    for t in (1, 2, 3):
        objectives.append(mdl.objective(d.nodes, edges, step, 0.1, 0.5).first()["objective"])
        rows = mdl.descent_step(d.nodes, edges, step, params, t).collect()
        step = spark.createDataFrame(rows, "id string, beta array<double>")
    found = mdl.fit_one(d.nodes, edges, params, None)
    beta = {r["id"]: r["beta"] for r in found.model.collect()}
    assert beta.keys() == {r["id"] for r in rows} and all(beta[r["id"]] == pytest.approx(r["beta"]) for r in rows)
    assert [r["objective"] for r in found.history.orderBy("iteration").collect()] == pytest.approx(objectives)


def test_a_training_round_moves_only_coefficients(spark):
    d = derive(sample_lines(spark))
    buckets = mdl._Buckets(spark, new_work_dir(spark, "fit"))
    numbered = d.nodes.select(F.lit(0).alias("task"), "id", F.col("features").alias("beta"), F.crc32("id").alias("node"))
    nodes = buckets.save(numbered, "nodes", "node")
    links = mdl._Links(d.edges.withColumn("task", F.lit(0)), nodes, {0: mdl.TrainParams(lam=0.5)}, buckets)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = nodes.join(links.sums(nodes, 12), "node", "left")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 1


def test_checkpoints_of_a_training_without_link_weight(spark):
    d = derive(sample_lines(spark))
    seen = {}

    def keep(t, state):
        seen[t] = {r["id"]: r["beta"] for r in state.collect()}

    mdl.fit_one(d.nodes, d.edges, mdl.TrainParams(mu=0.1, max_iter=5), None, on_round=keep, hook_every=2)
    assert sorted(seen) == [2, 4]
    for t, betas in seen.items():
        expected = mdl.fit(d.nodes, d.edges, mdl.TrainParams(mu=0.1, max_iter=t), None).collect()
        assert len(betas) == len(expected) and all(betas[r["id"]] == pytest.approx(r["beta"]) for r in expected)


def test_training_keeps_the_shuffle_files_of_few_rounds(spark):
    rows = [(0, str(n), [1.0] * 12, float(n % 7)) for n in range(200)]
    nodes = spark.createDataFrame(rows, "task int, id string, features array<double>, label double")
    edges = spark.createDataFrame([(0, str(n), str((n * 3 + 1) % 200)) for n in range(200)], "task int, src string, dst string")
    files: list[int] = []

    def count(t, state):
        jvm = spark.sparkContext._jvm
        if t == 1:  # What came before the rounds does not count.
            gc.collect()
            jvm.System.gc()
            time.sleep(1)
        files.append(jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size())

    mdl.fit_tasks(nodes, edges, {0: mdl.TrainParams(lam=0.1, max_iter=4)}, on_round=count)
    assert files[3] < 4 * files[0]
