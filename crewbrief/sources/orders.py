"""Decoding of landed work-order service replies (SOAP XML bodies).

Bodies are parsed once against a declared schema with namespace prefixes
ignored; unknown elements are skipped by the schema and text keeps its
surrounding spaces. The same parse tells whether a body is well-formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewbrief.functions.text import strict_long
from crewbrief.sources.xml import parse_document, well_formed

JPI_FIELDS = ["jpinstructionsid", "targstartdate", "jpnum", "personid", "pred", "podr",
              "tpperson", "displayname", "comments"]
_JPI = "struct<" + ", ".join(f"{f}: string" for f in JPI_FIELDS) + ">"
# The content of a reply's root element, Envelope.
ENVELOPE = (
    f"struct<Body: struct<GetJpiResponse: struct<JPI: array<{_JPI}>, code: string, description: string>, "
    "SetJpiStatusResponse: struct<code: string, description: string>>>"
)

FAULT, MALFORMED = "fault", "malformed"

ORDER_COLUMNS = ["seq", "pos", "received_ts", "pred_id", "podr_id", "req_date", *JPI_FIELDS, "reject_reason"]


# What may hold markup that does not count as such, and a Fault element at any depth.
_UNPARSED = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>"
_FAULT_TAG = r"<([^\s<>/:]+:)?Fault[\s/>]"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replies with their parsed envelope in ``x`` and ``reject_reason`` for faults and bad XML."""
    parsed = replies.withColumn("_document", parse_document(F.col("body"), "Envelope", ENVELOPE, {"ignoreNamespace": "true"}))
    fault = F.contains("body", F.lit("Fault")) & F.regexp_replace("body", _UNPARSED, "").rlike(_FAULT_TAG)
    reason = F.when(~well_formed(F.col("_document"), "Envelope"), F.lit(MALFORMED)).when(fault, F.lit(FAULT))
    return parsed.withColumn("reject_reason", reason).withColumn("x", F.try_element_at("_document.Envelope", F.lit(1))).drop("_document")


def work_orders_decode(replies: DataFrame) -> DataFrame:
    """One row per work order (JPI element) of every 'orders' reply, plus one
    reject row per faulted or malformed reply.

    Missing children read as ''; ``jpinstructionsid`` is an integer or NULL.
    Reject rows carry the reply columns and NULL order columns and ``pos``.

    Each body is parsed once: a rejected reply explodes into a single element
    carrying only the reason, so orders and rejects - and the reason itself -
    come out of one generator, and later filters on them cannot make the
    optimizer run the parser again below it.
    """
    parsed = parse_replies(replies.filter(F.col("kind") == "orders"))
    reply_cols = ["seq", "received_ts", "pred_id", "podr_id", "req_date"]
    element = "struct<jpi: " + _JPI + ", reject_reason: string>"
    elements = F.when(
        F.col("reject_reason").isNull(),
        F.transform(F.col("x.Body.GetJpiResponse.JPI"),
                    lambda j: F.struct(j.alias("jpi"), F.lit(None).cast("string").alias("reject_reason"))),
    ).otherwise(F.array(F.struct(F.lit(None).cast(_JPI).alias("jpi"), F.col("reject_reason"))).cast(
        f"array<{element}>"))
    rows = parsed.select(*reply_cols, F.posexplode(elements).alias("pos", "e"))
    ok = F.col("e.reject_reason").isNull()
    order_cols = [strict_long(F.col("e.jpi.jpinstructionsid")).alias("jpinstructionsid")]
    order_cols += [F.when(ok, F.coalesce(F.col(f"e.jpi.{f}"), F.lit(""))).alias(f) for f in JPI_FIELDS[1:]]
    return rows.select(*reply_cols[:1], F.when(ok, F.col("pos")).cast("int").alias("pos"), *reply_cols[1:],
                       *order_cols, F.col("e.reject_reason").alias("reject_reason")).select(*ORDER_COLUMNS)


def accepted_orders(decoded: DataFrame) -> DataFrame:
    """Decoded work orders that are not reject rows."""
    return decoded.filter(F.col("reject_reason").isNull())


def delivery_receipts(replies: DataFrame) -> DataFrame:
    """Receipts of status messages: well-formed 'receipt' replies without a Fault,
    whatever their code. Columns: jp_instructions_id, received_ts, seq, code.

    Kept rows come out of a generator so that the parser runs once per body.
    """
    parsed = parse_replies(replies.filter(F.col("kind") == "receipt"))
    receipt = F.struct("jp_instructions_id", "received_ts", "seq",
                       F.col("x.Body.SetJpiStatusResponse.code").alias("code"))
    kept = F.when(F.col("reject_reason").isNull(), F.array(receipt)).otherwise(F.array().cast(
        "array<struct<jp_instructions_id: bigint, received_ts: timestamp_ntz, seq: bigint, code: string>>"))
    return parsed.select(F.explode(kept).alias("r")).select("r.*")
