"""Audits that compare what different sources say: the snapshots, the mirrors, the LMS and the stored briefings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbrief.functions.text import strict_long
from crewbrief.operators.dedupe import first_by_arrival
from crewbrief.sources.snapshots import field_text, snapshot_decode
from crewbrief.specs import CREWS, ENTERPRISES, MIRROR_TABLE, PERSONNEL

# Overlaps are looked for within slices of this many seconds, so that a worker's briefings only meet those near in time.
SLICE_SECONDS = 3600


def overlapping_briefings(briefings: DataFrame) -> DataFrame:
    """Pairs of briefings that one worker is recorded as taking at the same time.

    The pair's first briefing begins earlier (or has the smaller id); one that begins as the
    other ends does not overlap it. A pair is found in the slice in which its second one begins.
    """
    seconds = lambda c: F.unix_seconds(F.col(c).cast("timestamp"))
    timed = briefings.filter(F.col("sdo_time_end") > F.col("sdo_time_begin")).select(
        "personal_id", F.col("jp_instructions_id").alias("id"), F.col("sdo_time_begin").alias("begin"), F.col("sdo_time_end").alias("end"),
        F.floor(seconds("sdo_time_begin") / SLICE_SECONDS).alias("from_slice"), F.floor(seconds("sdo_time_end") / SLICE_SECONDS).alias("to_slice"))
    first = timed.select("personal_id", F.struct("begin", "id").alias("first"), F.col("end").alias("first_end"),
                         F.explode(F.sequence("from_slice", "to_slice")).alias("slice"))
    second = timed.select("personal_id", F.struct("begin", "id").alias("second"), F.col("end").alias("second_end"), F.col("from_slice").alias("slice"))
    met = first.join(second, ["personal_id", "slice"]).filter((F.col("first") < F.col("second")) & (F.col("second.begin") < F.col("first_end")))
    return met.select("personal_id", F.col("first.id").alias("first_id"), F.col("second.id").alias("second_id"),
                      F.col("second.begin").alias("overlap_from"), F.least("first_end", "second_end").alias("overlap_to"))


def enrolment_reconciliation(acks: DataFrame, briefings: DataFrame, matches: DataFrame) -> DataFrame:
    """Enrolments that the LMS and the stored briefings disagree on, with the first state that fits.

    'shared': several briefings hold it; 'unused': none does; 'mismatch': its briefing's plan, date
    or worker is not the one that the LMS enrolled.
    """
    member = acks.filter((F.col("kind") == "member") & F.col("ok")).select(
        F.col("new_id").alias("sdo_mmember_id"), "received_ts", "seq", "jp_id", "work_date", "lms_person_id")
    enrolled = first_by_arrival(member, ["sdo_mmember_id"], order=("received_ts", "seq")).select(
        "sdo_mmember_id", F.lit(True).alias("acked"), "jp_id", "work_date", "lms_person_id")
    # A single holder is compared with its acknowledgement; of several only the smallest id is told.
    held = briefings.filter("sdo_mmember_id <> 0").groupBy("sdo_mmember_id").agg(
        F.count("*").alias("holders"), F.min_by(F.struct("jp_instructions_id", "jp_id", "date", "personal_id"), "jp_instructions_id").alias("holder"))
    persons = matches.filter(F.col("lms_person_id").isNotNull()).groupBy("personal_id").agg(F.min("lms_person_id").alias("known"))
    both = (enrolled.join(held, "sdo_mmember_id", "full").withColumn("personal_id", F.col("holder.personal_id"))
            .join(persons, "personal_id", "left"))
    differs = lambda ack, own: F.coalesce(F.col(ack) != F.col(own), F.lit(False))
    wrong = (~F.col("holder.jp_id").eqNullSafe(F.col("jp_id")) | ~F.col("holder.date").eqNullSafe(F.col("work_date"))
             | differs("lms_person_id", "known"))
    state = (F.when(F.col("holders") > 1, "shared").when(F.col("holders").isNull(), "unused")
             .when(F.col("acked") & wrong, "mismatch"))
    return both.select("sdo_mmember_id", state.alias("state"), F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders"),
                       F.col("holder.jp_instructions_id").alias("jp_instructions_id"), "jp_id", "work_date", "lms_person_id").filter("state is not null")


def absent_from_source(pages: DataFrame, mirrors: dict[str, DataFrame]) -> DataFrame:
    """Live mirror rows (by table name) that the latest full snapshot of their entity does not name.

    ``last_named`` is the latest earlier day that named the row. ``complete`` tells whether every page
    of the latest day gave records, so that absence is certain. An entity without any record on its latest day is left out.
    """
    pages = pages.dropDuplicates(["seq", "form_id", "snapshot_day", "body"])
    latest = pages.groupBy("form_id").agg(F.max("snapshot_day").alias("latest"))
    found = []
    for spec in (ENTERPRISES, CREWS, PERSONNEL):
        own = pages.filter(F.col("form_id") == spec.form_id)
        sources = {column: source for source, column, _ in spec.int_fields}
        ids = [strict_long(field_text(sources[c])).alias(f"id{k}") for k, c in enumerate(spec.key, 1)]
        named = snapshot_decode(own, distinct=False).select("form_id", "seq", "snapshot_day", *ids).join(latest, "form_id")
        keys = [f"id{k}" for k in range(1, len(spec.key) + 1)]
        by_key = named.groupBy(*keys).agg(F.max("snapshot_day").alias("last_named"), F.max("latest").alias("latest"))
        today = F.col("snapshot_day") == F.col("latest")
        pages_today = own.join(latest, "form_id").filter(today).select("seq").distinct()
        giving = named.filter(today).select("seq").distinct().withColumn("gives", F.lit(1))
        health = pages_today.join(giving, "seq", "left").agg(F.count("*").alias("n"), F.count("gives").alias("giving"))
        live = mirrors[MIRROR_TABLE[spec.name]].filter(F.col("deleted").isNull()).select(*[F.col(c).alias(k) for c, k in zip(spec.key, keys)])
        absent = live.join(by_key, keys, "left").filter(F.col("latest").isNull() | (F.col("last_named") < F.col("latest")))
        found.append((spec, absent, health))
    rows = None
    for spec, absent, health in found:
        total, giving = health.first()  # two numbers for each entity
        id2 = F.col("id2") if len(spec.key) > 1 else F.lit(None).cast("bigint")
        part = absent.filter(F.lit(giving > 0)).select(F.lit(spec.name).alias("entity"), "id1", id2.alias("id2"), "last_named",
                                                       F.lit(total == giving).alias("complete"))
        rows = part if rows is None else rows.unionByName(part)
    return rows
