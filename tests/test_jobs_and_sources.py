"""Text exports, checkpoint folders and descent without link weight."""

from __future__ import annotations

import datetime
import re

import pytest
from pyspark.sql import functions as F

from linkreg.functions import fields as fx
from linkreg.operators import checkpoints as ck
from linkreg.operators import graph
from linkreg.operators import model as mdl
from linkreg.operators import stats
from linkreg.plans.checkpoint_reports import dedupe_checkpoints_from_tables
from linkreg.plans.common import checkpoint_model, derive, output_dir
from linkreg.plans.training_jobs import resume_training_run, train_model_job
from linkreg.sources.export_text import read_text_folds, split_text_files, write_field_lines
from tests.sample_catalog import FOLD0, sample_lines


#: Made up for the test: every kind of line end, doubled and mixed, and characters that end no line.
LINE_ENDS = {
    "fold0/a": "one\r\ntwo\rthree\n\n\r\r\n four \r\n\n\rfive\u2028\x0b\x0c\x85",
    "fold0/b": "\r\n" * 7,
    "fold1/c": "x\r",
    "fold12/d": "Ünï\ttab\nlast",
    "fold2/empty": "",
}


def _lines(text: str) -> list[str]:
    parts = re.split("\r\n|\r|\n", text)
    return parts[:-1] if parts[-1] == "" else parts


@pytest.mark.parametrize("split", ["128m", "2b", "5b"])
def test_text_export_is_numbered_across_splits(spark, tmp_path, split):
    files = LINE_ENDS | ({"fold0/part-00000": FOLD0 * 3} if split == "128m" else {})
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for key in before:
        spark.conf.set(key, split)
    try:
        found = sorted(map(tuple, read_text_folds(spark, str(tmp_path)).collect()))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == sorted((name, n, line) for name, text in files.items() for n, line in enumerate(_lines(text)))


def test_files_in_rows_have_the_same_lines(spark):
    rows = spark.createDataFrame(list(LINE_ENDS.items()), "path string, content string")
    expected = sorted((name, n, line) for name, text in LINE_ENDS.items() for n, line in enumerate(_lines(text)))
    assert sorted(map(tuple, split_text_files(rows).collect())) == expected


def test_similar_line_without_a_count(spark):
    row = spark.createDataFrame([("  similar: ",)], "text string")
    assert row.select(fx.declared_count(fx.similar_tokens(row["text"]))).first()[0] is None


def test_run_ids_of_digits_stay_text(spark, tmp_path):
    day = datetime.datetime(2024, 1, 1)
    rows = [(run, 1, "A", [0.0] * 12, day) for run in ("0001", "0002")]
    schema = "run_id string, iteration int, product_id string, beta array<double>, written_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/model_checkpoints.parquet")
    found = dedupe_checkpoints_from_tables(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(r["run_id"] for r in found.collect()) == ["0001", "0002"]


def test_complete_iterations_count_only_training_nodes(spark):
    nodes = spark.createDataFrame([("A", 0), ("B", 0), ("C", 1)], "id string, fold int")
    runs = spark.createDataFrame([("r", 1), ("s", 0)], "run_id string, held_out_fold int")
    day = datetime.datetime(2024, 1, 1)
    saved = [("r", 1, "A"), ("r", 1, "B"), ("r", 2, "A"), ("r", 2, "C"), ("s", 4, "C"), ("s", 5, "A")]
    ckpt = spark.createDataFrame(
        [(*s, [0.0] * 12, day) for s in saved], "run_id string, iteration int, product_id string, beta array<double>, written_at timestamp"
    )
    assert sorted(map(tuple, ck.complete_iterations(nodes, ckpt, runs).collect())) == [("r", 1), ("s", 4)]


def test_links_are_not_read_when_they_have_no_weight(spark):
    d = derive(sample_lines(spark))
    state, edges = mdl._single_task(d.nodes, d.edges, d.nodes.selectExpr("id", "array_repeat(0.5D, 12) as beta"))
    params = mdl._params_table(spark, {0: mdl.TrainParams(lam=0.0)})
    with_links, without = (mdl.with_gradient(state, edges, params, True, linked=linked).select("id", "grad", "loss_i", "net_i") for linked in (True, False))
    assert sorted(map(tuple, with_links.collect())) == sorted(map(tuple, without.collect()))
    assert "dst" not in without._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("at_once", [2, 32])
def test_rounds_without_links_equal_single_rounds(spark, monkeypatch, at_once):
    monkeypatch.setattr(mdl, "ROUNDS_AT_ONCE", at_once)
    d = derive(sample_lines(spark))
    tasks = F.explode(F.array(*[F.lit(k) for k in range(5)])).alias("task")
    nodes, edges = d.nodes.select("*", tasks), graph.restrict_edges(d.edges, d.nodes).select("*", tasks)
    params = {
        0: mdl.TrainParams(max_iter=5), 1: mdl.TrainParams(mu=0.3, max_iter=7, gain=0.002), 2: mdl.TrainParams(max_iter=0),
        3: mdl.TrainParams(epsilon=6000.0, max_iter=9, gain=0.004), 4: mdl.TrainParams(lam=0.1, max_iter=3),
    }
    zeros = nodes.select("task", "id", F.expr("array_repeat(0D, 12)").alias("beta"))
    found, expected = mdl.fit_tasks(nodes, edges, params), mdl.fit_tasks(nodes, edges, params, start=zeros)
    assert found.rounds == expected.rounds and found.rounds[3] < 9
    for table, columns in (("model", ["task", "id", "beta"]), ("history", ["task", "iteration", "max_sq_grad_norm", "objective"])):
        a, b = (getattr(result, table).orderBy(*columns[:2]).select(*columns).collect() for result in (found, expected))
        assert [r[:2] for r in a] == [r[:2] for r in b]
        assert all(x == pytest.approx(y, rel=1e-9, abs=1e-12) for r, q in zip(a, b, strict=True) for x, y in zip(r[2:], q[2:], strict=True))


def test_joins_with_a_saved_model_exchange_both_sides(spark, tmp_path):
    """Only then can adaptive execution split the links to a very popular product."""
    day = datetime.datetime(2024, 1, 1)
    schema = "run_id string, iteration int, product_id string, beta array<double>, written_at timestamp_ntz"
    spark.createDataFrame([("r", 1, "A", [0.0] * 12, day)], schema).write.parquet(f"{tmp_path}/model_checkpoints.parquet")
    d, model = derive(sample_lines(spark)), checkpoint_model(spark, str(tmp_path), "r", 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = graph.neighbor_mean(model, d.edges, d.nodes)._jdf.queryExecution().sparkPlan().toString()
        executed = graph.neighbor_mean(model, d.edges, d.nodes)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and executed.count("Exchange hashpartitioning(dst#") == 2


def test_jobs_on_two_inputs_keep_both_results(spark, tmp_path):
    day = datetime.datetime(2024, 1, 1)
    schema = "run_id string, iteration int, product_id string, beta array<double>, written_at timestamp_ntz"
    for name, count in (("a", 1), ("b", 2)):
        rows = [("r", 1, f"{name}{n}", [0.0] * 12, day) for n in range(count)]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/model_checkpoints.parquet")
    jobs = [dedupe_checkpoints_from_tables(spark, f"{tmp_path}/{name}") for name in ("a", "b")]
    assert [sorted(r["product_id"] for r in job.collect()) for job in jobs] == [["a0"], ["b0", "b1"]]
    # A later session finds the same folder and replaces what is there.
    assert output_dir(spark.newSession(), "job", f"{tmp_path}/a/") == output_dir(spark, "job", f"{tmp_path}/a")


def test_stopping_and_resuming_equals_an_unbroken_run(spark, tmp_path):
    tables = str(tmp_path)
    sample_lines(spark).write.parquet(f"{tables}/catalog_lines.parquet")
    run = ("r1", 1, 0.1, 0.2, 0.002, 0.5, 0.0, 6, "exact", 3, None, "stopped")
    spark.createDataFrame(
        [run],
        "run_id string, held_out_fold int, mu double, lam double, gain double, power double, epsilon double, max_iter int, "
        "mode string, checkpoint_every int, started_at timestamp, status string",
    ).write.parquet(f"{tables}/train_runs.parquet")
    unbroken = {r["id"]: r["beta"] for r in train_model_job(spark, tables, "r1", f"{tables}/first").collect()}
    saved = spark.read.parquet(f"{tables}/first/checkpoints/run_id=r1/iteration=3")
    saved.selectExpr("'r1' as run_id", "3 as iteration", "product_id", "beta", "written_at").write.parquet(f"{tables}/model_checkpoints.parquet")
    resumed = {r["id"]: r["beta"] for r in resume_training_run(spark, tables, "r1", f"{tables}/second").collect()}
    assert unbroken.keys() == resumed.keys() and any(any(beta) for beta in resumed.values())
    for key, beta in unbroken.items():
        assert resumed[key] == pytest.approx(beta, rel=1e-9)


def test_field_lines_are_numbered_per_fold(spark, tmp_path):
    found = write_field_lines(sample_lines(spark), f"{tmp_path}/fields").where("field = 'salesrank' and fold = 1")
    assert sorted((r["idx"], r["line"]) for r in found.collect()) == [(0, "  salesrank: 300000"), (1, "  salesrank: -1")]


def test_approximate_percentiles_of_a_small_group_are_exact(spark):
    records = spark.range(1, 101).selectExpr("'Book' as product_group", "id as sales_rank", "false as discontinued")
    assert tuple(stats.rank_quantiles_approx(records).first()) == ("Book", 100, 25, 50, 75, 99)
