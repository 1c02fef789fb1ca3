"""Physical-plan checks: the jobs stay in the JVM, push work to the scan and
never gather a whole table into one task."""

from __future__ import annotations

import re

import pytest

from ecolens.plans import ecosystems as EP
from ecolens.plans import ranking as RP

RANKINGS = ["repo_rank_log", "repo_rank_saturation", "repo_rank_minmax", "repo_rank_zscore",
            "repo_rank_quantile", "repo_rank_quantile_data_bounds", "rank_within_ecosystem"]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RANKINGS)
def test_ranking_plans(spark, sf001, name):
    plan = _plan(getattr(RP, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, op
    # Every window is partitioned by ecosystem and limited before its shuffle.
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert not re.search(r"Window \[[^\]]*\], \[\]", plan)


def test_scan_pushdown_and_pruning(spark, sf001):
    df = RP.repo_metrics(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "repo_events.parquet" in line]
    assert scans
    for line in scans:
        assert "created_at" in line and "PushedFilters" in line
        assert "GreaterThanOrEqual(created_at" in line
        read = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
        assert "body" not in read and "org_login" not in read and "payload" in read


@pytest.mark.parametrize("job", [EP.ecosystem_developer_counts, EP.event_type_counts,
                                 EP.approx_ecosystem_distinct_actors])
def test_aggregations_combine_map_side(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, op
    assert "partial_" in plan
