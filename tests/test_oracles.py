"""Every job that has a DuckDB reference query returns the same rows as it."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duck
from patronage.plans import ingest, lifetime, profile, sales, segment_reports, segmentation

CASES = [
    (segmentation, "rfm_segmentation"),
    (segmentation, "rfm_metrics"),
    (segmentation, "frequency_rank"),
    (segmentation, "spend_deciles"),
    (segmentation, "rfm_segment_stats"),
    (segmentation, "segment_members"),
    (segmentation, "clean_invoice_lines"),
    (segment_reports, "segment_describe"),
    (segment_reports, "rfm_code_grid"),
    (segment_reports, "segment_migration"),
    (segment_reports, "loyal_customer_export"),
    (segment_reports, "segment_exports"),
    (segment_reports, "segment_top_products"),
    (lifetime, "outlier_fences"),
    (lifetime, "capped_lines"),
    (lifetime, "lifetime_summary"),
    (lifetime, "expected_order_value"),
    (lifetime, "alive_probability"),
    (ingest, "customer_metrics_upsert"),
] + [
    (sales, name)
    for name in [
        "net_customer_spend", "product_affinity", "cross_sell_recommendations", "cohort_retention",
        "discount_against_usual_price", "product_catalogue",
    ]
] + [
    (profile, name)
    for name in [
        "table_shape", "null_counts", "column_quantiles", "describe_numeric", "distinct_products",
        "description_line_counts", "top_products", "product_column_counts", "latest_invoice_time",
        "first_rows", "last_rows", "line_validation_report", "duplicate_line_audit", "late_line_audit",
    ]
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, module, name):
    data_dir = os.path.join(data_root, folder)
    got = getattr(module, f"{name}_job")(spark, data_dir)
    expected = duck(data_dir, getattr(module, f"{name.upper()}_SQL"))
    assert_same_rows(got, expected)
