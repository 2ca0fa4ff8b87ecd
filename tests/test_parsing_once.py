"""Jobs that use the parsed catalog several times read the export's text for it only once."""

from __future__ import annotations

from linkreg.operators import catalog, graph
from linkreg.operators.model import TrainParams
from linkreg.plans import catalog_jobs, graph_reports, training_jobs
from tests.sample_catalog import FOLD0, FOLD1, sample_lines


def test_merging_folds_reads_parsed_records(spark, tmp_path, monkeypatch):
    sample_lines(spark).write.parquet(f"{tmp_path}/catalog_lines.parquet")
    read, merge = [], catalog_jobs.merge_batch
    monkeypatch.setattr(catalog_jobs, "merge_batch", lambda target, batch: read.extend(batch.inputFiles()) or merge(target, batch))
    table = catalog_jobs.catalog_upsert(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(r["product_id"] for r in table.collect()) == list("ABCDEF")
    assert read and not [file for file in read if "catalog_lines" in file]


def test_components_read_parsed_records(spark, tmp_path, monkeypatch):
    sample_lines(spark).write.parquet(f"{tmp_path}/catalog_lines.parquet")
    read, search = [], graph.link_components
    monkeypatch.setattr(graph, "link_components", lambda *tables: read.extend(f for t in tables for f in t.inputFiles()) or search(*tables))
    found = graph_reports.link_components_from_tables(spark, str(tmp_path)).collect()
    assert {r["id"]: (r["component"], r["size"]) for r in found} == {k: ("A", 5) for k in "ABCDE"} | {"F": ("F", 1)}
    assert read and not [file for file in read if "catalog_lines" in file]


def test_cross_validation_sets_bad_records_aside_from_the_same_parse(spark, tmp_path, monkeypatch):
    unranked = "Id:   6\nASIN: G\n  group: Book\n  similar: 0\n  reviews: total: 0  avg rating: 0"
    sample_lines(spark, {"fold0/a": FOLD0, "fold1/a": FOLD1, "fold1/b": unranked}).write.parquet(f"{tmp_path}/catalog_lines.parquet")
    parses, parse = [], catalog.record_fields
    monkeypatch.setattr(catalog, "record_fields", lambda lines: parses.append(lines) or parse(lines))
    errors = training_jobs.cross_validation_job(spark, str(tmp_path), TrainParams(max_iter=2), f"{tmp_path}/out")
    assert [r["n_test"] for r in errors.orderBy("fold").collect()] == [3, 3]
    aside = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert [tuple(r) for r in aside] == [(6, 1, "G", "missing salesrank", unranked)]
    assert len(parses) == 1
