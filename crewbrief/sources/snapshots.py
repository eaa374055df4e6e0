"""Decoding of landed master-data snapshot pages.

A page body is a JSON object; its member with the greatest name holds an array
of records, each an object or a string with JSON object text. Bodies are parsed
once into Spark's VARIANT type, which keeps JSON types apart (a string that
looks like an array is not an array) and runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crewbrief.functions.text import strict_long
from crewbrief.specs import DELETE_MARK, EntitySpec

# VARIANT values are limited to 128 MB and can take some three times their text. Larger pages are split as text.
LARGE_PAGE_BYTES = 32 * 2**20


def _fields_of(element: Column) -> Column:
    """Members of a record element as a text map, or NULL if it is no object.

    Strings stay as they are, numbers become decimal text, booleans true/false,
    and null members are dropped.
    """
    as_map = F.try_variant_get(element, "$", "map<string,string>")
    return F.map_filter(as_map, lambda k, v: v.isNotNull())


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with a costly ``value`` worked out once however often it is used."""
    return F.try_element_at(F.transform(F.array(value), use), F.lit(1))


def _page_records(body: Column) -> Column:
    """Elements of the array in a page's greatest-named member, as VARIANTs; NULL where there is none.

    The body is parsed as the only element of an array, so that text after its object is an error.
    """
    document = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    page = _with(document, lambda d: F.when(F.size(d) == 1, F.try_variant_get(F.try_element_at(d, F.lit(1)), "$", "map<string,variant>")))
    return _with(page, lambda members: F.try_variant_get(
        F.element_at(members, F.array_max(F.map_keys(members))), "$", "array<variant>"))


def _large_page_records(body: Column) -> Column:
    """The same for a page of any size: its array is cut into the texts of its elements, and each is parsed alone.

    Elements that are no objects, nor strings holding one, come out as NULL.
    """
    def last_member(members: Column) -> Column:
        name = F.array_max(F.map_keys(members))
        return F.element_at(F.filter(F.map_entries(members), lambda member: member["key"] == name), -1)

    def is_array(member: Column) -> Column:
        # A string member can look like an array; only a real one has elements to a path. Names with a quote fit in no path.
        elements = F.call_function("get_json_object", body, F.concat(F.lit("$['"), member["key"], F.lit("'][*]")))
        return member["value"].startswith("[") & (member["key"].contains("'") | elements.isNotNull())

    def record(element: Column) -> Column:
        return _with(F.try_parse_json(element), lambda v: F.when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), v))

    document = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>")
    page = _with(document, lambda d: F.when(F.size(d) == 1, last_member(F.try_element_at(d, F.lit(1)))))
    return _with(page, lambda member: F.when(is_array(member), F.transform(F.from_json(member["value"], "array<string>"), record)))


def snapshot_decode(pages: DataFrame, distinct: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of every page: seq, form_id, snapshot_day, pos, fields.

    A member name that an object repeats counts with its last value.
    Exactly repeated pages count once (pass ``distinct=False`` when the pages
    are already free of repeats). A body that is not a JSON object, or
    whose greatest-named member is not an array, gives no rows. A record that
    is neither an object nor a string holding object text gives an empty map.
    Pages may be of any size that fits a row. ``carry`` names further page columns
    to keep after ``snapshot_day``.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.col("body")
    records = F.when(F.octet_length(body) > LARGE_PAGE_BYTES, _large_page_records(body)).otherwise(_page_records(body))
    exploded = (pages.dropDuplicates() if distinct else pages).select(
        "seq", "form_id", "snapshot_day", *carry, F.posexplode(records).alias("pos", "record"))
    inner_text = F.try_variant_get("record", "$", "string")
    fields = F.coalesce(
        _fields_of(F.col("record")),
        _fields_of(F.try_parse_json(inner_text)),
        F.create_map().cast("map<string,string>"),
    )
    return exploded.select("seq", "form_id", "snapshot_day", *carry, F.col("pos").cast("int").alias("pos"),
                           fields.alias("fields"))


def field_text(name: str) -> Column:
    """Text of one record field; a missing field reads as ''."""
    return F.coalesce(F.try_element_at(F.col("fields"), F.lit(name)), F.lit(""))


def reject_reason(spec: EntitySpec) -> Column:
    """'bad <field>' for the first integer field that does not parse or fit its column, else NULL."""
    reason = F.lit(None).cast("string")
    for source, _, spark_type in reversed(spec.int_fields):
        reason = F.when(strict_long(field_text(source)).try_cast(spark_type).isNull(), F.lit(f"bad {source}")).otherwise(reason)
    return reason


def snapshot_project(records: DataFrame, spec: EntitySpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type the records of one entity into columns.

    Integer fields must be an optional minus sign and ASCII digits after
    trimming spaces; otherwise the record is kept with ``reject_reason``
    naming the first failing field, and its typed columns are NULL. Text
    fields are kept exactly; a missing field is ''. ``is_delete`` marks a
    change type of 'D' (entities with soft deletes only). ``carry`` names
    further record columns to keep after ``pos``.
    """
    with_reason = records.filter(F.col("form_id") == spec.form_id).withColumn("reject_reason", reject_reason(spec))
    ok = F.col("reject_reason").isNull()
    cols = [F.col("seq"), F.col("pos"), *[F.col(c) for c in carry]]
    for source, column, spark_type in spec.int_fields:
        cols.append(F.when(ok, strict_long(field_text(source)).try_cast(spark_type)).alias(column))
    for source, column in spec.text_fields:
        cols.append(field_text(source).alias(column))
    if spec.soft_delete:
        cols.append((field_text("Cor_Tip") == F.lit(DELETE_MARK)).alias("is_delete"))
    cols.append(F.col("reject_reason"))
    return with_reason.select(*cols)


def page_health(pages: DataFrame, specs: list[EntitySpec]) -> DataFrame:
    """Per form and snapshot day: pages, empty, late pages, records and rejects.

    A late page landed on or after the start of the day after its snapshot
    day; an empty page gives no records. Rejects count records failing the
    integer checks of their entity. Exactly repeated pages count once.
    """
    distinct = pages.dropDuplicates()
    records = snapshot_decode(distinct, distinct=False)
    rejected = F.lit(None).cast("string")
    for spec in specs:
        rejected = F.when(F.col("form_id") == spec.form_id, reject_reason(spec)).otherwise(rejected)
    per_page = (
        records.withColumn("rejected", rejected.isNotNull())
        .groupBy("seq", "form_id", "snapshot_day")
        .agg(F.count("*").alias("records"), F.count_if("rejected").alias("rejected"))
    )
    late = F.col("received_ts") >= F.date_add("snapshot_day", 1).cast("timestamp_ntz")
    per_page_full = (
        distinct.select("seq", "form_id", "snapshot_day", late.alias("late"))
        .join(per_page, ["seq", "form_id", "snapshot_day"], "left")
    )
    return (
        per_page_full.groupBy("form_id", "snapshot_day")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("records").isNull()).alias("empty_pages"),
            F.count_if("late").alias("late_pages"),
            F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
            F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        )
    )
