"""The fused profile report agrees with the separate shape and missing-value operators."""

from __future__ import annotations

import os

from patronage.operators.profiling import null_counts, profile, table_shape
from patronage.plans.profile import LOAD_ORDER
from patronage.sources.tables import read_invoice_lines


def test_profile_sections_match_operators(spark, data_root):
    df = read_invoice_lines(spark, os.path.join(data_root, "odd"))
    report = profile(df, LOAD_ORDER, 5).collect()
    missing = {r["column_name"]: int(r["value"]) for r in report if r["section"] == "missing"}
    assert missing == {r["column_name"]: r["missing"] for r in null_counts(df).collect()}
    shape = {(r["column_name"], r["metric"]): r["value"] for r in report if r["section"] == "shape"}
    for r in table_shape(df).collect():
        assert shape[(r["column_name"], "data_type")] == r["data_type"]
        assert shape[(r["column_name"], "row_count")] == str(r["row_count"])
        assert shape[(r["column_name"], "non_missing")] == str(r["non_missing"])
    assert sorted({r["position"] for r in report if r["section"] == "first_rows"}) == [1, 2, 3, 4, 5]
