"""Each job with check SQL returns exactly what the SQL states, at sf0.01."""

from __future__ import annotations

import pytest

from crewbrief import jobs
from crewbrief.functions import text_sql
from crewbrief.operators import assign_sql, grade_sql, history_sql, reports_sql
from crewbrief.sources import lms_sql, snapshots_sql
from tests.frames import assert_same, duckdb_rows

CHECKED = {
    "lms_person_decode": lms_sql.LMS_PERSON_DECODE_SQL,
    "lms_result_decode": lms_sql.LMS_RESULT_DECODE_SQL,
    "lms_ack_decode": lms_sql.LMS_ACK_DECODE_SQL,
    "pending_briefings": grade_sql.PENDING_BRIEFINGS_SQL,
    "attach_results": grade_sql.ATTACH_RESULTS_SQL,
    "expiry_flag": grade_sql.EXPIRY_FLAG_SQL,
    "grade_results": grade_sql.GRADE_RESULTS_SQL,
    "status_transitions": grade_sql.STATUS_TRANSITIONS_SQL,
    "grade_briefings": grade_sql.GRADE_BRIEFINGS_SQL,
    "append_status_history": grade_sql.APPEND_STATUS_HISTORY_SQL,
    "apply_results": grade_sql.APPLY_RESULTS_SQL,
    "transliterate": text_sql.TRANSLITERATE_SQL,
    "login_base": text_sql.LOGIN_BASE_SQL,
    "register_sessions": assign_sql.REGISTER_SESSIONS_SQL,
    "lms_person_match": assign_sql.LMS_PERSON_MATCH_SQL,
    "lms_lookup_requests": assign_sql.LMS_LOOKUP_REQUESTS_SQL,
    "contact_backfill": assign_sql.CONTACT_BACKFILL_SQL,
    "login_uniqueness_audit": reports_sql.LOGIN_UNIQUENESS_AUDIT_SQL,
    "table_readiness": reports_sql.TABLE_READINESS_SQL,
    "org_scope_filter": reports_sql.ORG_SCOPE_FILTER_SQL,
    "scoped_children": reports_sql.SCOPED_CHILDREN_SQL,
    "active_crews": assign_sql.ACTIVE_CREWS_SQL,
    "work_request_encode": assign_sql.WORK_REQUEST_ENCODE_SQL,
    "work_requests": assign_sql.WORK_REQUESTS_SQL,
    "initial_status": assign_sql.INITIAL_STATUS_SQL,
    "current_briefing_status": history_sql.CURRENT_BRIEFING_STATUS_SQL,
    "status_message_encode": history_sql.STATUS_MESSAGE_ENCODE_SQL,
    "briefing_outcomes_by_plan_day": reports_sql.BRIEFING_OUTCOMES_BY_PLAN_DAY_SQL,
    "crew_compliance_by_day": reports_sql.CREW_COMPLIANCE_BY_DAY_SQL,
    "undelivered_backlog": reports_sql.UNDELIVERED_BACKLOG_SQL,
    "stale_worker_crews": reports_sql.STALE_WORKER_CREWS_SQL,
    "snapshot_project": snapshots_sql.SNAPSHOT_PROJECT_SQL,
    "dedupe_by_arrival": snapshots_sql.DEDUPE_BY_ARRIVAL_SQL,
    "soft_delete_mark": snapshots_sql.SOFT_DELETE_MARK_SQL,
    "snapshot_diff": snapshots_sql.SNAPSHOT_DIFF_SQL,
    "upsert_soft_delete": snapshots_sql.UPSERT_SOFT_DELETE_SQL,
    "upsert_crews": snapshots_sql.UPSERT_CREWS_SQL,
    "upsert_plain": snapshots_sql.UPSERT_PLAIN_SQL,
    "merge_links": snapshots_sql.MERGE_LINKS_SQL,
    "snapshot_page_health": snapshots_sql.SNAPSHOT_PAGE_HEALTH_SQL,
    "master_sync": snapshots_sql.MASTER_SYNC_SQL,
    "allocate_logins": snapshots_sql.ALLOCATE_LOGINS_SQL,
    "upsert_personnel": snapshots_sql.UPSERT_PERSONNEL_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_sql(spark, data_dir, tables, name):
    root = f"{data_dir}/{tables}"
    columns, rows = duckdb_rows(root, CHECKED[name])
    assert_same(getattr(jobs, name)(spark, root), columns, rows)
