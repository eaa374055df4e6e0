"""Decoding of landed LMS replies: person lookups, results and acknowledgements.

JSON bodies are parsed once into VARIANT, which tells an object from an array
or a scalar and keeps numbers and strings apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbrief.functions.text import strict_long
from crewbrief.sources.tables import decoded


def _variant_text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def lms_person_decode(replies: DataFrame) -> DataFrame:
    """Person lookups by payroll number: found, email and LMS person id.

    Found when the body is a JSON array with an element; the first element
    gives the email ('' reads as NULL) and the id (NULL unless a non-zero integer).
    """
    persons = replies.filter(F.col("kind") == "person").withColumn("v", F.try_parse_json("body"))
    elements = F.try_variant_get("v", "$", "array<variant>")
    found = F.coalesce(F.size(elements) > 0, F.lit(False))
    email = F.nullif(_variant_text(F.col("v"), "$[0].personemail"), F.lit(""))
    person_id = strict_long(_variant_text(F.col("v"), "$[0].personid"))
    return decoded(persons.select(
        "seq", "received_ts", F.col("ref").alias("tpperson"), found.alias("found"),
        F.when(found, email).alias("email"),
        F.when(found, F.nullif(person_id, F.lit(0))).alias("lms_person_id"),
    ))


def _lenient_number(v: Column, path: str, spark_type: str) -> Column:
    """A JSON number or numeric text rounded half away from zero; else 0."""
    text = F.trim(_variant_text(v, path))
    number = F.round(F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text).try_cast("double"))
    return F.coalesce(number.try_cast(spark_type), F.lit(0).cast(spark_type))


def _wire_timestamp(text: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss' or 'yyyy-MM-dd HH:mm:ss' as a local timestamp, else NULL."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z"), text.try_cast("timestamp_ntz"))


def lms_result_decode(replies: DataFrame) -> DataFrame:
    """LMS results per enrolment: status, points, percent, duration, start, finish.

    Any JSON object body counts as found ('{}' included). Numbers may be text or
    have decimals; missing or non-numeric ones give 0. Not found gives NULLs.
    """
    results = replies.filter(F.col("kind") == "result").withColumn("v", F.try_parse_json("body"))
    found = F.try_variant_get("v", "$", "map<string,variant>").isNotNull()
    v = F.col("v")

    def when_found(c: Column) -> Column:
        return F.when(F.col("found"), c)

    return decoded(results.withColumn("found", found).select(
        "seq", "received_ts", strict_long(F.col("ref")).alias("member_id"), "found",
        when_found(_lenient_number(v, "$.mmid", "bigint")).alias("mmid"),
        when_found(_lenient_number(v, "$.mrstatusid", "int")).alias("status"),
        when_found(_lenient_number(v, "$.mrscore", "int")).alias("points"),
        when_found(_lenient_number(v, "$.mrscoreinpercent", "int")).alias("percent"),
        when_found(_lenient_number(v, "$.mrduration", "int")).alias("duration"),
        when_found(_wire_timestamp(_variant_text(v, "$.mrstarttime"))).alias("start"),
        when_found(_wire_timestamp(_variant_text(v, "$.mrendtime"))).alias("finish"),
    ))


def lms_ack_decode(replies: DataFrame) -> DataFrame:
    """New session ids ('session') and enrolment ids ('member').

    The request key comes from ``ref``: '<jp_id>:<yyyy-MM-dd>' or
    '<jp_id>:<yyyy-MM-dd>:<lms person id>'. A session ack holds the integer
    member ``meid`` of a JSON object; a member ack is a bare integer. Ids that
    are missing, not integers, or not above 0 mean the request failed.
    """
    acks = replies.filter(F.col("kind").isin("session", "member"))
    parts = F.split(F.col("ref"), ":")
    v = F.try_parse_json("body")
    meid_is_integer = F.coalesce(
        F.schema_of_variant(F.try_variant_get(v, "$.meid", "variant")).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
        F.lit(False))
    session_id = F.when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull() & meid_is_integer,
                        F.try_variant_get(v, "$.meid", "bigint"))
    member_id = strict_long(F.col("body"))
    new_id = F.when(F.col("kind") == "session", session_id).otherwise(member_id)
    new_id = F.when(new_id > 0, new_id)
    return decoded(acks.select(
        "seq", "kind", "received_ts",
        strict_long(F.try_element_at(parts, F.lit(1))).alias("jp_id"),
        F.try_to_date(F.try_element_at(parts, F.lit(2)), "yyyy-MM-dd").alias("work_date"),
        F.when(F.col("kind") == "member", strict_long(F.try_element_at(parts, F.lit(3)))).alias("lms_person_id"),
        new_id.alias("new_id"),
    ).withColumn("ok", F.col("new_id").isNotNull()))
