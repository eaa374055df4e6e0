"""Audits against DuckDB statements, over the tables and over rows with many overlaps."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from crewbrief import jobs
from crewbrief.functions.text import strict_long
from crewbrief.operators import audits, audits_sql
from crewbrief.operators.assign import lms_person_match
from crewbrief.sources.lms import lms_ack_decode, lms_person_decode
from crewbrief.sources.snapshots import field_text, snapshot_decode
from crewbrief.sources.tables import SCHEMAS, read_table
from crewbrief.specs import CREWS, ENTERPRISES, PERSONNEL
from tests.frames import assert_same, duckdb_rows

KEYS = {ENTERPRISES: ("Pred_id",), CREWS: ("Pred_id", "Podr_Id"), PERSONNEL: ("Pred_id", "Sotr_Id")}


def named_keys(spark, root):
    """The keys that snapshot records name, for the statement over decoded pages."""
    records = snapshot_decode(read_table(spark, root, "snapshot_pages").unionByName(read_table(spark, root, "late_pages")))
    parts = [records.filter(F.col("form_id") == spec.form_id).select(
        "form_id", "seq", "snapshot_day", strict_long(field_text(fields[0])).alias("id1"),
        (strict_long(field_text(fields[1])) if len(fields) > 1 else F.lit(None).cast("long")).alias("id2")) for spec, fields in KEYS.items()]
    return parts[0].union(parts[1]).union(parts[2]).toPandas().astype({"id1": "Int64", "id2": "Int64"})


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audits_match_sql(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    replies = read_table(spark, root, "lms_replies")
    matches = lms_person_match(read_table(spark, root, "worker_registry"), lms_person_decode(replies)).toPandas()
    extra = {"acks_decoded": lms_ack_decode(replies).toPandas().astype({c: "Int64" for c in ("jp_id", "lms_person_id", "new_id")}),
             "matches": matches.astype({"lms_person_id": "Int64"}), "named": named_keys(spark, root)}
    for job, sql in ((jobs.overlapping_briefings, audits_sql.OVERLAPPING_BRIEFINGS_SQL),
                     (jobs.enrolment_reconciliation, audits_sql.ENROLMENT_RECONCILIATION_FROM_DECODED_SQL),
                     (jobs.absent_from_source, audits_sql.ABSENT_FROM_SOURCE_FROM_DECODED_SQL)):
        assert_same(job(spark, root), *duckdb_rows(root, sql, extra))


def test_overlaps_like_all_pairs(spark):
    dice, start = random.Random(3), datetime(2024, 1, 29, 23)
    rows = []
    for i in range(150):
        begin = start + timedelta(minutes=5 * dice.randrange(40))
        end = dice.choice([None, begin, begin + timedelta(minutes=5 * dice.randrange(1, 50))])
        rows.append({"jp_instructions_id": i, "personal_id": dice.randrange(4), "sdo_time_begin": begin, "sdo_time_end": end})
    got = [tuple(r) for r in audits.overlapping_briefings(spark.createDataFrame(rows, SCHEMAS["briefings"])).collect()]
    timed = sorted((r["sdo_time_begin"], r["jp_instructions_id"], r["sdo_time_end"], r["personal_id"]) for r in rows
                   if r["sdo_time_end"] and r["sdo_time_end"] > r["sdo_time_begin"])
    want = [(p, i, j, b, min(a_end, b_end)) for k, (_, i, a_end, p) in enumerate(timed) for b, j, b_end, q in timed[k + 1:] if p == q and b < a_end]
    assert sorted(got) == sorted(want) and want
