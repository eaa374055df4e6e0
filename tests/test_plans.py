"""Physical plans of the batch jobs: no Python row functions, no nested-loop
or cartesian joins, and scans that read only the columns a job needs."""

from __future__ import annotations

import pytest

from crewbrief import jobs

STREAMS = {"stream_master_sync", "stream_assignments", "stream_deadlines"}
BATCH_JOBS = sorted(name for name in dir(jobs)
                    if not name.startswith("_") and callable(getattr(jobs, name))
                    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
                    and name not in STREAMS)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plan_shape(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                      "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan, (name, forbidden)


def test_report_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.briefing_outcomes_by_plan_day(spark, f"{data_dir}/sf0.001"))
    read_schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "sdo_time_begin" not in read_schema and "personal_id" not in read_schema


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.pending_briefings(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(sdo_mmember_id), Not(EqualTo(sdo_mmember_id,0)), IsNull(sdo_evaluation)" in plan
