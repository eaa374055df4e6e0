"""The evening cycle: master sync, assignment, grading and delivery stamps.

A run reads the current tables and writes new files next to them. Only when all
its stages are done does it publish a new list of current files, so a run that
stops half-way leaves the tables as they were and can simply start again.

Replies are decoded once, by the first run after they landed; orders and receipts then
wait until their stage runs. Briefings and status history are kept in a folder for each
day, and a run writes only the days that it changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crewbrief.operators import assign as a
from crewbrief.operators import history as h
from crewbrief.plans.assignment import new_history_rows
from crewbrief.plans.grading import grade_briefings
from crewbrief.plans.master_sync import master_sync
from crewbrief.sources import lms, orders
from crewbrief.sources.outbox import status_message_encode
from crewbrief.sources.tables import SCHEMAS, complete_versions, empty_table, write_days, write_version
from crewbrief.specs import LMS_NOT_STARTED, MIRROR_TABLE

STAGES = ("master_sync", "catch_up_assignments", "register_sessions", "contact_backfill", "grade_briefings",
          "delivery_stamp")

# Tables that the cycle maintains, by the name they are reported under, with their keys.
KEPT_TABLES = {
    "railways": ("railway_mirror", ["dor_kod"]),
    "positions": ("position_mirror", ["dol_id"]),
    "links": ("link_mirror", ["pred_v_id", "pred_n_id"]),
    "enterprise_mirror": ("enterprise_mirror", ["pred_id"]),
    "crew_mirror": ("crew_mirror", ["pred_id", "podr_id"]),
    "staff_mirror": ("staff_mirror", ["pred_id", "sotr_id"]),
    "worker_registry": ("worker_registry", ["personal_id"]),
    "job_plans": ("job_plans", ["jp_id"]),
    "briefing_sessions": ("briefing_sessions", ["jp_id", "date"]),
    "briefings": ("briefings", ["jp_instructions_id"]),
}

# Tables kept in a folder for each day, by the day's column.
DAILY = {"briefings": "date", "status_history": "date_set"}

# Decoded replies by the landed table they come from. Waiting ones are let go when their stage has used them.
DECODERS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "waiting_orders": ("order_replies", orders.work_orders_decode),
    "waiting_receipts": ("order_replies", orders.delivery_receipts),
    "lms_persons": ("lms_replies", lms.lms_person_decode),
    "lms_acks": ("lms_replies", lms.lms_ack_decode),
    "lms_results": ("lms_replies", lms.lms_result_decode),
}

CURRENT_SCHEMA = "table_name string, paths array<string>, landed_until timestamp_ntz"
REPORT_COLUMNS = ["run_date", "table_name", "row_count", "added", "changed"]


class CurrentTables:
    """The files that make up each table now, and up to when landed replies were decoded."""

    def __init__(self, spark: SparkSession, store: str, initial: dict[str, str]):
        """``store`` keeps the published lists; until there is one, ``initial`` says where each table is."""
        self.spark, self.store, self.landed_until = spark, store, None
        self._listed: dict[tuple[str, ...], DataFrame] = {}
        versions = complete_versions(spark, f"{store}/current")
        self.version = max(versions, default=0)
        if versions:
            listed = spark.read.schema(CURRENT_SCHEMA).parquet(f"{store}/current/version={self.version}").collect()
            self.paths = {r["table_name"]: list(r["paths"]) for r in listed}
            self.landed_until = listed[0]["landed_until"]
        else:
            self.paths = {name: [path] for name, path in initial.items()}

    def copy(self, store: str) -> CurrentTables:
        """The same tables, to be changed and published in another store."""
        other = CurrentTables(self.spark, store, {})
        other.paths, other.landed_until = {name: list(paths) for name, paths in self.paths.items()}, self.landed_until
        return other

    def files(self, name: str, paths: Iterable[str]) -> DataFrame:
        """The rows of ``name`` in these files."""
        paths = tuple(paths)
        if not paths:
            return empty_table(self.spark, name)
        if (name, *paths) not in self._listed:
            # Files never change, so the folders are listed once.
            reader = self.spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else self.spark.read
            self._listed[name, *paths] = reader.parquet(*paths)
        return self._listed[name, *paths]

    def read(self, name: str) -> DataFrame:
        """The table as last left, empty if there is none yet."""
        return self.files(name, self.paths.get(name, []))

    def replace(self, name: str, df: DataFrame, path: str) -> None:
        """Write ``df`` as the whole table."""
        write_version(df, path)
        self.paths[name] = [path]

    def append(self, name: str, path: str) -> None:
        """Count rows already written at ``path`` as part of the table."""
        self.paths[name] = [*self.paths.get(name, []), path]

    def keep_daily(self, name: str, path: str) -> None:
        """Lay a table of DAILY out by day, each row once, unless that is done."""
        if not all("/day=" in p for p in self.paths.get(name, [])):
            self.paths[name] = list(write_days(self.read(name).dropDuplicates(), path, F.to_date(DAILY[name])).values())

    def on_days(self, name: str, days: list) -> DataFrame:
        """The rows of a daily table on these dates; no other day's files are read."""
        return self.files(name, [p for p in self.paths.get(name, []) if p.rsplit("/day=", 1)[1] in {str(d) for d in days}])

    def replace_days(self, name: str, folders: dict[str, str]) -> None:
        """Take these day folders for the days' rows from now on."""
        self.paths[name] = [p for p in self.paths.get(name, []) if p.rsplit("/", 1)[1] not in folders] + list(folders.values())

    def take_in(self, landed: dict[str, DataFrame], run_ts: datetime, out: str) -> None:
        """Decode the replies that landed since the last run, up to ``run_ts``."""
        arrived = F.col("received_ts") <= F.lit(run_ts).cast("timestamp_ntz")
        if self.landed_until is not None:
            arrived &= F.col("received_ts") > F.lit(self.landed_until).cast("timestamp_ntz")
        for name, (replies, decode) in DECODERS.items():
            write_version(decode(landed[replies].filter(arrived)), f"{out}/{name}")
            self.append(name, f"{out}/{name}")
        self.landed_until = max(run_ts, self.landed_until or run_ts)

    def publish(self) -> None:
        """Make the files current for later runs."""
        self.version += 1
        listed = self.spark.createDataFrame([(*t, self.landed_until) for t in self.paths.items()], CURRENT_SCHEMA)
        write_version(listed, f"{self.store}/current/version={self.version}")


@dataclass
class CatchUp:
    """Rows that assignment adds, and enrolment ids for briefings stored before."""

    workers: DataFrame
    plans: DataFrame
    briefings: DataFrame
    history: DataFrame
    enrolled: DataFrame


def catch_up_assignments(t: dict[str, DataFrame], decoded: DataFrame, acks: DataFrame, persons: DataFrame,
                         run_ts: datetime, out: str) -> CatchUp:
    """Assign every landed work order not yet stored, whatever its date, and find late enrolment ids.

    ``t`` holds worker_registry, job_plans, briefings and status_history; orders, acknowledgements and persons
    come decoded. All results are written below ``out``.
    """
    workers = write_version(a.register_workers(t["worker_registry"], decoded), f"{out}/worker_registry_added")
    plans = write_version(a.register_job_plans(t["job_plans"], decoded), f"{out}/job_plans_added")
    registry, all_plans = t["worker_registry"].unionByName(workers), t["job_plans"].unionByName(plans)
    matches = a.lms_person_match(registry, persons)
    known = a.attach_lookups(a.landed_orders(decoded), registry, all_plans)
    found = {"jp_instructions_id": F.col("jpinstructionsid"), "jp_id": F.col("jp_id"), "personal_id": F.col("personal_id"),
             "date": F.col("req_date"), "sdo_status_id": F.lit(LMS_NOT_STARTED)}
    new = (known.filter("personal_id is not null and jp_id is not null")
           .select(*[found.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in t["briefings"].schema])
           .join(t["briefings"].select("jp_instructions_id"), "jp_instructions_id", "left_anti"))
    new = write_version(a.with_enrolments(new, a.late_enrolments(new, all_plans, matches, acks)), f"{out}/briefings_added")
    late = write_version(a.late_enrolments(t["briefings"], all_plans, matches, acks), f"{out}/briefings_enrolled")
    history = write_version(new_history_rows(t["status_history"], new, run_ts), f"{out}/status_history_added")
    return CatchUp(workers, plans, new, history, late)


@dataclass
class StageResult:
    """Rows that a stage changed, status messages that it queued, and the history rows that it adds."""

    changed: int
    messages: int
    history: DataFrame


def assign_stage(current: CurrentTables, history: DataFrame, run_ts: datetime, out: str, asked: DataFrame | None = None,
                 send: bool = True) -> StageResult:
    """Assign the waiting orders (only those of the crews and dates in ``asked``, if given) and enrol stored briefings.

    A message with the first status of each new briefing is queued if ``send``.
    """
    waiting = current.read("waiting_orders")
    if asked is not None:
        waiting = waiting.join(asked, ["pred_id", "podr_id", "req_date"], "left_semi")
    t = {name: current.read(name) for name in ("worker_registry", "job_plans", "briefings")}
    added = catch_up_assignments(t | {"status_history": history}, waiting, current.read("lms_acks"), current.read("lms_persons"), run_ts, out)
    current.append("worker_registry", f"{out}/worker_registry_added")
    current.append("job_plans", f"{out}/job_plans_added")
    if asked is None:
        current.paths["waiting_orders"] = []
    enrolled = t["briefings"].join(added.enrolled, "jp_instructions_id", "left_semi")
    days = [r[0] for r in added.briefings.select("date").union(enrolled.select("date")).distinct().collect()]
    stored = a.with_enrolments(current.on_days("briefings", days), added.enrolled).unionByName(added.briefings)
    current.replace_days("briefings", write_days(stored, f"{out}/briefings", F.col("date")))
    if send:
        write_version(status_message_encode(added.history, run_ts), f"{out}/status_outbox")
    new = added.briefings.count()
    return StageResult(new + added.enrolled.count(), new if send else 0, added.history)


def grade_stage(current: CurrentTables, history: DataFrame, run_ts: datetime, out: str, send: bool = True) -> StageResult:
    """Grade the open briefings; messages are queued if ``send``."""
    graded = grade_briefings(current.read("briefings"), current.read("job_plans"), current.read("lms_results"), history, run_ts, out, send)
    current.replace_days("briefings", graded.days)
    current.append("audit_log", f"{out}/audit_log")
    stored, reported = graded.transitions.agg(F.count_if("store"), F.count_if("report")).first()
    return StageResult(stored, reported if send else 0, graded.new_history)


def stamp_history(current: CurrentTables, appended: DataFrame, stamp: bool, out: str) -> dict[str, int]:
    """Add history rows and store delivery stamps, on the days concerned; counts rows added and older rows stamped."""
    old = current.read("status_history")
    stamps = h.delivery_stamp(h.append_rows(old, appended), current.read("waiting_receipts")).filter("date_sent is not null")
    stamps = write_version(stamps.filter(F.lit(stamp)).withColumnRenamed("date_sent", "_sent"), f"{out}/stamps")
    if stamp:
        current.paths["waiting_receipts"] = []
    days = [r[0] for r in stamps.select(F.to_date("date_set")).union(appended.select(F.to_date("date_set"))).distinct().collect()]
    if not days:
        return {"added": 0, "changed": 0}
    rows = current.on_days("status_history", days).withColumn("_new", F.lit(False)).unionByName(appended.withColumn("_new", F.lit(True)))
    counts = Observation("status_history")
    stamped = F.col("date_sent").isNull() & F.col("_sent").isNotNull()
    rows = rows.join(stamps, ["jp_instructions_id", "index", "date_set"], "left").observe(
        counts, F.count_if("_new").alias("added"), F.count_if(stamped & ~F.col("_new")).alias("changed"))
    columns = [F.coalesce("date_sent", "_sent").alias(c) if c == "date_sent" else F.col(c) for c in old.columns]
    current.replace_days("status_history", write_days(rows.select(columns), f"{out}/status_history", F.to_date("date_set")))
    return counts.get


def run_once(current: CurrentTables, landed: dict[str, DataFrame], run_ts: datetime, out: str,
             switched_off: frozenset[str] = frozenset(), send: bool = True) -> DataFrame:
    """One evening run at ``run_ts``; reports row_count, added and changed rows of every kept table.

    ``landed`` holds snapshot_pages, order_replies and lms_replies. Replies that landed after ``run_ts`` are
    left for later runs. Stages named in ``switched_off`` are skipped, and assignment also waits while there
    is no personnel. Status messages are queued if ``send``. Running again at the same time adds and changes nothing.
    """
    spark, on = current.spark, [s for s in STAGES if s not in switched_off]
    for name in DAILY:
        current.keep_daily(name, f"{out}/daily/{name}")
    before = {name: list(paths) for name, paths in current.paths.items()}
    history, appended = current.read("status_history"), empty_table(spark, "status_history")
    current.take_in(landed, run_ts, f"{out}/landed")

    if "master_sync" in on:
        mirrors = {entity: current.read(table) for entity, table in MIRROR_TABLE.items()}
        master_sync(spark, landed["snapshot_pages"], mirrors, run_ts.date(), run_ts, out=f"{out}/master_sync")
        current.paths.update({table: [f"{out}/master_sync/{table}"] for table in MIRROR_TABLE.values()})
        current.append("audit_log", f"{out}/master_sync/audit_log")

    if "catch_up_assignments" in on and not current.read("staff_mirror").isEmpty():
        appended = h.append_rows(appended, assign_stage(current, history, run_ts, f"{out}/assignment", send=send).history)

    if "register_sessions" in on:
        sessions = a.register_sessions(current.read("briefing_sessions"), current.read("lms_acks"))
        write_version(sessions, f"{out}/briefing_sessions_added")
        current.append("briefing_sessions", f"{out}/briefing_sessions_added")

    if "contact_backfill" in on:
        staff, registry = current.read("staff_mirror"), current.read("worker_registry")
        matches = a.lms_person_match(registry, current.read("lms_persons"))
        backfill = a.contact_backfill(staff, registry, matches, run_ts)
        current.replace("staff_mirror", a.apply_contact_backfill(staff, backfill), f"{out}/contacts/staff_mirror")

    if "grade_briefings" in on:
        graded = grade_stage(current, h.append_rows(history, appended), run_ts, f"{out}/grading", send)
        appended = h.append_rows(appended, graded.history)

    counts = stamp_history(current, appended, "delivery_stamp" in on, out)
    report = current.read("status_history").agg(F.count("*").alias("row_count")).select(
        F.lit("status_history").alias("table_name"), "row_count", *[F.lit(n).cast("long").alias(c) for c, n in counts.items()])
    for name, (table, key) in KEPT_TABLES.items():
        # Files that both versions share hold no change.
        old, new = before.get(table, []), current.paths.get(table, [])
        changes = table_changes(current.files(table, [p for p in old if p not in new]), current.files(table, [p for p in new if p not in old]), key)
        total = current.read(table).agg(F.count("*").alias("row_count"))
        both = total.unionByName(changes, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in ("row_count", "added", "changed")])
        report = report.unionByName(both.withColumn("table_name", F.lit(name)))
    return write_version(report.withColumn("run_date", F.lit(run_ts.date())).select(REPORT_COLUMNS), f"{out}/report")


def table_changes(before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """One row: how many rows of ``after`` have a new key (added), and how many other values (changed; ``modified`` aside)."""
    values = [c for c in after.columns if c not in key and c != "modified"]
    sides = [df.select(*key, F.struct(F.lit(True), *values).alias(side)) for df, side in ((before, "old"), (after, "new"))]
    there = F.col("new").isNotNull()
    return sides[0].join(sides[1], key, "full").agg(
        F.count_if(there & F.col("old").isNull()).alias("added"),
        F.count_if(there & F.col("old").isNotNull() & (F.col("old") != F.col("new"))).alias("changed"))


def nightly_runs(spark: SparkSession, landed: dict[str, DataFrame], initial: dict[str, str],
                 nights: list[datetime], store: str) -> DataFrame:
    """Run the cycle at each time in turn, each from the tables that the last run published in ``store``."""
    reports = []
    for night in nights:
        current = CurrentTables(spark, store, initial)
        reports.append(run_once(current, landed, night, f"{store}/run={current.version + 1}"))
        current.publish()
    report = reports[0]
    for later in reports[1:]:
        report = report.unionByName(later)
    return report
