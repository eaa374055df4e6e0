"""Versioned XML settings documents: values by path, polling routes, section changes.

Documents are screened once by a strict check, so that path extraction only ever
sees well-formed XML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crewbrief.functions.text import strict_long
from crewbrief.sources.tables import decoded
from crewbrief.sources.xml import XML_OPTIONS, parse_document, well_formed, without_prolog

SECTIONS = ("assh2", "ekasui", "sdo")
_SECTION_SCHEMA = ", ".join(f"{s} array<string>" for s in SECTIONS)
# ``xs_any`` takes the inner XML of every child element, whatever its name.
_GROUPS_SCHEMA = "ekasui array<struct<groups: array<struct<xs_any: array<string>>>>>"
_GROUP_SCHEMA = "enabled array<string>, time_zone array<string>, dor array<struct<xs_any: array<string>>>"

# Paths read from every settings version.
SETTINGS_PATHS = ("assh2/enabled", "ekasui/enabled", "sdo/enabled", "sdo/server", "sdo/measure_group")


def screen(docs: DataFrame) -> DataFrame:
    """Documents as text with ``well_formed`` and the raw inner XML of each top-level section.

    A document that is not valid UTF-8 has no text and is not well-formed."""
    text = docs.select("doc_id", "version", F.try_validate_utf8(F.col("body").cast("string")).alias("xml")).dropDuplicates(
        ["doc_id", "version"])
    checked = decoded(text.select("doc_id", "version", without_prolog(F.col("xml")).alias("xml"),
                                  well_formed(parse_document(F.col("xml"))).alias("well_formed")))
    parsed = checked.withColumn("x", F.when(F.col("well_formed"), F.from_xml("xml", _SECTION_SCHEMA, XML_OPTIONS)))
    return decoded(parsed.select("doc_id", "version", "xml", "well_formed", *[F.element_at(f"x.{s}", 1).alias(s) for s in SECTIONS]))


def _first_child_path(path: str) -> str:
    """'a/b' -> '/*/a[1]/b[1]': the first matching child at each step below the root."""
    return "/*/" + "/".join(f"{step}[1]" for step in path.strip("/").split("/"))


def xml_extract(docs: DataFrame, paths=SETTINGS_PATHS) -> DataFrame:
    """One row per (doc_id, version, path) of well-formed documents: the text of
    the element reached by taking the first child of each name below the root,
    not trimmed; '' when a step is missing. Malformed documents give no rows
    (see :func:`malformed_documents`)."""
    good = screen(docs).filter("well_formed")
    values = F.array(*[F.struct(F.lit(p).alias("path"),
                                F.xpath_string(F.col("xml"), F.lit(_first_child_path(p))).alias("value"))
                       for p in paths])
    return good.select("doc_id", "version", F.inline(values))


def in_force(docs: DataFrame) -> DataFrame:
    """The newest well-formed version of each document: doc_id, version."""
    return screen(docs).filter("well_formed").groupBy("doc_id").agg(F.max("version").alias("version"))


def malformed_documents(docs: DataFrame) -> DataFrame:
    """Settings versions that are not well-formed XML, with reason 'malformed'."""
    return screen(docs).filter(~F.col("well_formed")).select(
        "doc_id", "version", F.lit("malformed").alias("reject_reason"))


def group_routes(docs: DataFrame) -> DataFrame:
    """Per version, each enabled work-order group's railway codes (integers above 0)
    with the group's time zone. Groups are the children of ekasui/groups and codes those of a
    group's dor, under any name; groups are numbered from 0 in document order."""
    text = screen(docs).filter("well_formed").select("doc_id", "version", "xml")
    parsed = text.select("doc_id", "version", F.from_xml("xml", _GROUPS_SCHEMA, XML_OPTIONS).alias("x"))
    first_groups = F.element_at(F.element_at("x.ekasui", 1).groups, 1)
    inner = parsed.select("doc_id", "version", F.posexplode(first_groups.xs_any).alias("group_pos", "inner"))
    whole = F.concat(F.lit("<group>"), F.col("inner"), F.lit("</group>"))
    groups = inner.select("doc_id", "version", "group_pos", F.from_xml(whole, _GROUP_SCHEMA, XML_OPTIONS).alias("g"))
    enabled = groups.filter(F.element_at("g.enabled", 1) == F.lit("true"))
    codes = enabled.select(
        "doc_id", "version", F.col("group_pos").cast("int").alias("group_pos"),
        strict_long(F.element_at("g.time_zone", 1)).try_cast("int").alias("time_zone"),
        F.explode(F.element_at("g.dor", 1).xs_any).alias("code"))
    return (codes.withColumn("dor_kod", strict_long(F.col("code")))
            .filter(F.col("dor_kod") > 0)
            .select("doc_id", "version", "group_pos", "dor_kod", "time_zone")
            .dropDuplicates(["doc_id", "version", "group_pos", "dor_kod"]))


def _normalised(section: F.Column) -> F.Column:
    """Section content without attributes or white space between tags."""
    no_attrs = F.regexp_replace(section, r"<([^\s/>!?]+)\s[^>]*?(/?)>", "<$1$2>")
    between_tags = F.regexp_replace(no_attrs, r">\s+<", "><")
    return F.regexp_replace(between_tags, r"^\s+|\s+$", "")


def section_changes(docs: DataFrame) -> DataFrame:
    """Per well-formed version after the first: whether each top-level section
    changed since the previous well-formed version, and its enabled text before
    and after ('' when missing)."""
    good = screen(docs).filter("well_formed")
    prev = Window.partitionBy("doc_id").orderBy("version")
    rows = []
    for s in SECTIONS:
        enabled = F.xpath_string(F.col("xml"), F.lit(f"/*/{s}[1]/enabled[1]"))
        rows.append(F.struct(F.lit(s).alias("section"), _normalised(F.col(s)).alias("content"),
                             enabled.alias("enabled")))
    per_version = good.select("doc_id", "version", F.array(*rows).alias("sections"))
    with_prev = per_version.withColumn("before", F.lag("sections").over(prev)).filter(
        F.col("before").isNotNull())
    exploded = with_prev.select("doc_id", "version",
                                F.inline(F.arrays_zip(F.col("before").alias("b"), F.col("sections").alias("a"))))
    return exploded.select(
        "doc_id", "version", F.col("a.section").alias("section"),
        (~F.col("a.content").eqNullSafe(F.col("b.content"))).alias("changed"),
        F.col("b.enabled").alias("enabled_before"), F.col("a.enabled").alias("enabled_after"))
