"""Declared schemas of the stored and landed tables, and versioned table IO.

Every table is read with its schema declared up front, so a scan never infers
types and Catalyst can prune columns and push filters into the Parquet reader.
Writes never replace a table in place: each run writes a new version folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    # Landed pages of the daily master-data snapshots (one JSON body per page).
    "snapshot_pages": "seq bigint, form_id int, snapshot_day date, received_ts timestamp_ntz, body string",
    # Further pages that landed when their day's evening run had begun.
    "late_pages": "seq bigint, form_id int, snapshot_day date, received_ts timestamp_ntz, body string",
    # Mirror tables kept in step with the master-data source.
    "enterprise_mirror": (
        "pred_id bigint, dor_kod bigint, vd_id int, name string, sname string, vname string, "
        "gr_id int, deleted timestamp_ntz, added timestamp_ntz, modified timestamp_ntz"
    ),
    "crew_mirror": (
        "pred_id bigint, podr_id bigint, podr_num int, name string, sname string, vname string, "
        "deleted timestamp_ntz, added timestamp_ntz, modified timestamp_ntz"
    ),
    "staff_mirror": (
        "pred_id bigint, sotr_id bigint, podr_id bigint, dol_id bigint, name string, "
        "first_name string, last_name string, personid string, login string, tpperson string, "
        "email string, deleted timestamp_ntz, added timestamp_ntz, modified timestamp_ntz"
    ),
    "position_mirror": (
        "dol_id bigint, name string, sname string, vname string, "
        "deleted timestamp_ntz, added timestamp_ntz, modified timestamp_ntz"
    ),
    "railway_mirror": "dor_kod bigint, name string, sname string",
    "link_mirror": "pred_v_id bigint, pred_n_id bigint",
    # Registries and workflow tables.
    "job_plans": (
        "jp_id bigint, jpnum string, name string, description string, "
        "sdo_content_id bigint, sdo_content_designer int"
    ),
    "worker_registry": (
        "personal_id bigint, pred_id bigint, podr_id bigint, fio string, person_id string, tpperson string"
    ),
    "briefings": (
        "jp_instructions_id bigint, jp_id bigint, personal_id bigint, sdo_mmember_id bigint, "
        "date date, sdo_status_id int, sdo_evaluation int, sdo_points int, sdo_duration int, "
        "sdo_time_begin timestamp_ntz, sdo_time_begin_server timestamp_ntz, sdo_time_end timestamp_ntz"
    ),
    "status_history": (
        "jp_instructions_id bigint, status int, date_set timestamp_ntz, date_sent timestamp_ntz, "
        "index int, lms_status int"
    ),
    "briefing_sessions": (
        "jp_id bigint, sdo_measure_id bigint, aos_schedule bigint, date_end timestamp_ntz, date date"
    ),
    # Landed replies of the work-order service and the learning-management system.
    "order_replies": (
        "seq bigint, received_ts timestamp_ntz, kind string, pred_id bigint, podr_id bigint, "
        "req_date date, jp_instructions_id bigint, body string"
    ),
    "lms_replies": "seq bigint, received_ts timestamp_ntz, kind string, ref string, body string",
    # Versioned XML settings documents.
    "settings_docs": "doc_id bigint, version int, body binary",
    # Versioned XML settings of each site, valid from a time on.
    "site_settings": "site_id bigint, version int, valid_from timestamp_ntz, body binary",
    # Append-only run log.
    "audit_log": "time timestamp_ntz, module_id int, code int, message string",
}

INPUT_TABLES = [
    "snapshot_pages", "enterprise_mirror", "crew_mirror", "staff_mirror", "job_plans",
    "worker_registry", "briefings", "status_history", "briefing_sessions", "order_replies",
    "lms_replies", "settings_docs",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over the cores when a batch input has fewer partitions.

    Payload tables are parsed row by row (JSON, XML), which is CPU-bound; a
    small file in one row group would otherwise be parsed by one task. Large
    inputs already arrive in many partitions and are left as they are.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def decoded(df: DataFrame) -> DataFrame:
    """Pass every row through a one-row generator, so that later filters on
    decoded columns stay above it.

    Spark pushes a filter below a projection by substituting the projected
    expression, which would run a JSON or XML parser once in the filter
    (possibly below an exchange, in fewer tasks) and again in the projection.
    Columns produced by a generator are not substituted that way.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def read_payloads(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed payload table, spread for parsing."""
    return spread(read_table(spark, root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty frame with the declared schema of ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])


def write_version(df: DataFrame, location: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table version at ``location`` and return it re-read.

    ``overwrite`` of a version folder named by run or batch id is idempotent, so
    a retried run or replayed micro-batch writes the same version again.
    Reading the written files back also cuts the lineage of the frame.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_days(df: DataFrame, location: str, day: Column) -> dict[str, str]:
    """Write ``df`` in one folder for each ``day``; returns each day's folder by its name, ``day=<date>``.

    The day's rows hold all columns of ``df``, so that folders can be read alone. Large days are
    written by several tasks.
    """
    df.withColumn("day", day).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(location)
    return {name: f"{location}/{name}" for name in _folders(df.sparkSession, location) if name.startswith("day=")}


def _folders(spark: SparkSession, location: str) -> list[str]:
    """Names of the entries of a folder, none if it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def complete_versions(spark: SparkSession, location: str) -> list[int]:
    """Numbers of the completely written version folders (``<name>=<number>``) at ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [s.getPath() for s in fs.listStatus(path)] if fs.exists(path) else []
    return [int(f.getName().split("=", 1)[1]) for f in folders if "=" in f.getName() and fs.exists(f.suffix("/_SUCCESS"))]


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read table ``table`` of a database as stored table ``name`` (declared schema).

    The read is split into ``num_partitions`` range queries on the integer
    ``partition_column`` between the bounds, so executors read in parallel;
    filters and column selections on the result are pushed into the queries.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", partition_column).option("lowerBound", lower_bound)
              .option("upperBound", upper_bound).option("numPartitions", num_partitions)
              .option("customSchema", SCHEMAS[name]))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append",
                     properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Write ``df`` to database table ``table`` in batched inserts, one connection per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
