"""Report operators on hand-built tables (made up for the test)."""

from __future__ import annotations

from crewbrief.operators.reports import login_clashes, table_readiness
from crewbrief.sources.tables import SCHEMAS


def test_assignment_waits_for_an_empty_personnel_mirror(spark):
    staff = spark.createDataFrame([], SCHEMAS["staff_mirror"])
    plans = spark.createDataFrame([(1, "JP-1", "", "", None, None)], SCHEMAS["job_plans"])
    got = {r["table_name"]: (r["row_count"], r["is_empty"])
           for r in table_readiness({"staff_mirror": staff, "job_plans": plans}).collect()}
    assert got == {"staff_mirror": (0, True), "job_plans": (1, False), "assignment_ready": (0, True)}


def test_login_clashes(spark):
    rows = [(1, i, login) for i, login in enumerate(["Kim_A", "Kim_A", "kim_a", "Lee_B", "LEE_b", None, None])]
    staff = spark.createDataFrame(rows, "pred_id bigint, sotr_id bigint, login string")
    got = sorted(tuple(r) for r in login_clashes(staff).collect())
    assert got == [("case", "kim_a", 3), ("case", "lee_b", 2), ("exact", "Kim_A", 2)]
