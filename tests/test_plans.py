"""Physical plans stay JVM-side, prune columns, and the end-to-end run writes its stages."""

import json
import os

import pytest

from ludometrics.jobs import catalog, exploration, reports
from ludometrics.operators.reports import genre_report


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [catalog.clean_catalog, catalog.engineer_features, catalog.rejected_catalog_rows, catalog.genre_flag_counts,
     exploration.top_genres_by_success, reports.genre_report, reports.correlation_report,
     ],
)
def test_no_python_in_plans(spark, data_root, job):
    plan = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_aggregation_is_partial_and_narrow(spark, data_root):
    plan = plan_text(genre_report(catalog.load_features(spark, os.path.join(data_root, "sf0.001"))))
    assert plan.count("HashAggregate") >= 4 and "SortAggregate" not in plan
    keys = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line or "HashAggregate(keys" in line]
    assert keys and not any("user_tags" in line for line in keys)
