"""Jobs downstream of work-order decoding against DuckDB statements that read the
decoded orders (and receipts) next to the stored tables."""

from __future__ import annotations

import pytest

from crewbrief import jobs
from crewbrief.operators import assign_sql, history_sql
from crewbrief.sources.orders import delivery_receipts, work_orders_decode
from crewbrief.sources.tables import read_table
from tests.frames import assert_same, duckdb_rows

FROM_DECODED = {
    "resolve_orders": assign_sql.RESOLVE_ORDERS_FROM_DECODED_SQL,
    "orphan_orders": assign_sql.ORPHAN_ORDERS_FROM_DECODED_SQL,
    "session_plan": assign_sql.SESSION_PLAN_FROM_DECODED_SQL,
    "insert_assignments": assign_sql.INSERT_ASSIGNMENTS_FROM_DECODED_SQL,
    "enrolment_requests": assign_sql.ENROLMENT_REQUESTS_FROM_DECODED_SQL,
    "register_workers": assign_sql.REGISTER_WORKERS_FROM_DECODED_SQL,
    "allocate_keys": assign_sql.ALLOCATE_KEYS_FROM_DECODED_SQL,
    "poll_summary": assign_sql.POLL_SUMMARY_FROM_DECODED_SQL,
    "order_poll_overlap": assign_sql.ORDER_POLL_OVERLAP_FROM_DECODED_SQL,
}


def _decoded(spark, root):
    replies = read_table(spark, root, "order_replies")
    return {"orders_decoded": work_orders_decode(replies).toPandas(),
            "receipts_decoded": delivery_receipts(replies).toPandas()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(FROM_DECODED))
def test_order_job_matches_sql(spark, data_dir, tables, name):
    root = f"{data_dir}/{tables}"
    columns, rows = duckdb_rows(root, FROM_DECODED[name], _decoded(spark, root))
    assert_same(getattr(jobs, name)(spark, root), columns, rows)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_delivery_stamp_matches_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    columns, rows = duckdb_rows(root, history_sql.DELIVERY_STAMP_FROM_RECEIPTS_SQL, _decoded(spark, root))
    assert_same(jobs.delivery_stamp(spark, root), columns, rows)
