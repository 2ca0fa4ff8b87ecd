"""Every job with a reference statement returns exactly the rows of that statement.

Runs on the smallest table set and on the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from linkreg.plans import catalog_jobs, checkpoint_reports, graph_reports, training_jobs
from linkreg.plans.reference_sql import reference_queries
from tests.compare import diff

JOBS = {
    "parse_catalog": catalog_jobs.parse_catalog_from_tables,
    "read_folds": catalog_jobs.read_folds_from_tables,
    "index_field_lines": catalog_jobs.index_field_lines_from_tables,
    "fill_discontinued": catalog_jobs.fill_discontinued_from_tables,
    "encode_group": catalog_jobs.encode_group_from_tables,
    "build_nodes": catalog_jobs.build_nodes_from_tables,
    "build_edges": catalog_jobs.build_edges_from_tables,
    "catalog_ingest_job": catalog_jobs.catalog_ingest_job,
    "quarantine_bad_records": catalog_jobs.quarantine_bad_records_from_tables,
    "catalog_quality_report": catalog_jobs.catalog_quality_report_from_tables,
    "catalog_upsert": catalog_jobs.catalog_upsert,
    "duplicate_product_keys": catalog_jobs.duplicate_product_keys_from_tables,
    "declared_count_mismatch": catalog_jobs.declared_count_mismatch_from_tables,
    "self_links": catalog_jobs.self_links_from_tables,
    "group_counts": catalog_jobs.group_counts_from_tables,
    "rank_summary_by_group": catalog_jobs.rank_summary_by_group_from_tables,
    "fold_balance": catalog_jobs.fold_balance_from_tables,
    "extract_product_id": catalog_jobs.extract_product_id_from_tables,
    "extract_sales_rank": catalog_jobs.extract_sales_rank_from_tables,
    "extract_similar": catalog_jobs.extract_similar_from_tables,
    "extract_group": catalog_jobs.extract_group_from_tables,
    "extract_avg_rating": catalog_jobs.extract_avg_rating_from_tables,
    "extract_id_title": catalog_jobs.extract_id_title_from_tables,
    "link_degree_stats": graph_reports.link_degree_stats_from_tables,
    "dangling_links": graph_reports.dangling_links_from_tables,
    "reciprocal_links": graph_reports.reciprocal_links_from_tables,
    "top_linked_products": graph_reports.top_linked_products_from_tables,
    "neighbor_difference": graph_reports.neighbor_difference_from_tables,
    "dedupe_checkpoints": checkpoint_reports.dedupe_checkpoints_from_tables,
    "checkpoint_vector_validation": checkpoint_reports.checkpoint_vector_validation_from_tables,
    "load_checkpoint_model": checkpoint_reports.load_checkpoint_model_from_tables,
    "latest_complete_checkpoint": checkpoint_reports.latest_complete_checkpoint_from_tables,
    "checkpoint_orphans": checkpoint_reports.checkpoint_orphans_from_tables,
    "coefficient_drift": checkpoint_reports.coefficient_drift_from_tables,
    "coefficient_slot_summary": checkpoint_reports.coefficient_slot_summary_from_tables,
    "run_status_report": checkpoint_reports.run_status_report_from_tables,
    "late_checkpoint_rows": checkpoint_reports.late_checkpoint_rows_from_tables,
    "export_run_model": checkpoint_reports.export_run_model_from_tables,
    "predict": training_jobs.predict_from_tables,
    "neighbor_mean": training_jobs.neighbor_mean_from_tables,
    "objective": training_jobs.objective_from_tables,
    "gradient": training_jobs.gradient_from_tables,
    "descent_step": training_jobs.descent_step_from_tables,
    "network_gradient_gap": training_jobs.network_gradient_gap_from_tables,
    "score_all_products": training_jobs.score_all_products_from_tables,
    "split_folds": training_jobs.split_folds_from_tables,
    "neighbor_coverage": training_jobs.neighbor_coverage_from_tables,
    "holdout_predictions": training_jobs.holdout_predictions_from_tables,
    "holdout_error": training_jobs.holdout_error_from_tables,
    "residual_by_group": training_jobs.residual_by_group_from_tables,
    "top_holdout_errors": training_jobs.top_holdout_errors_from_tables,
}


def test_every_statement_has_a_job():
    assert set(reference_queries()) == set(JOBS)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, data_root, tables, name):
    tables_dir = os.path.join(data_root, tables)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), tables)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no table set {tables}")
    extra, missing = diff(JOBS[name](spark, tables_dir), tables_dir, reference_queries()[name])
    assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
