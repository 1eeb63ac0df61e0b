"""Drift of the scoring export, and backtests that see no later term."""

from __future__ import annotations

import pytest

from oracle import assert_same, run_sql
from visitlens.plans import drift as DR


@pytest.mark.parametrize("folder", ["mid", "odd"])
def test_drift_equals_sql(spark, mid_dir, odd_dir, folder):
    path = mid_dir if folder == "mid" else odd_dir
    assert_same(DR.scoring_drift_report(spark, path), run_sql(path, DR.SCORING_DRIFT_REPORT_SQL), ["column_name"])


def test_drift_without_rows_or_values(spark):
    rows = spark.createDataFrame([("a", None), ("b", None)], "kind string, size double")
    got = {r["column_name"]: tuple(r)[1:] for r in DR.drift(rows, rows.where("kind = 'b'"), rows.schema.fields).collect()}
    assert got == {"kind": (0.0, 0.0, 0.0, 0.5), "size": (1.0, 1.0, None, None)}
    got = DR.drift(rows, rows.where("false"), rows.schema.fields).where("column_name = 'kind'").first()
    assert tuple(got)[1:] == (0.0, None, None, None)
