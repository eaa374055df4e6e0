"""Damaged or unusual input that must neither be lost nor stop a job. All bodies are made up for the test."""

from __future__ import annotations

from datetime import date, datetime
from time import monotonic

from pyspark.sql import functions as F

from crewbrief.sources import snapshots
from crewbrief.sources.lms import lms_result_decode
from crewbrief.sources.orders import work_orders_decode
from crewbrief.sources.settings import group_routes, malformed_documents, section_changes, xml_extract
from crewbrief.sources.snapshots import snapshot_decode
from crewbrief.sources.tables import SCHEMAS, read_table
from crewbrief.streaming.sources import landed_stream

TS = datetime(2024, 1, 30, 12)


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    replies = read_table(spark, sf001, "order_replies")
    replies.repartition(3).write.parquet(f"{tmp_path}/in/order_replies.parquet")
    query = (landed_stream(spark, f"{tmp_path}/in", "order_replies").writeStream.format("parquet").trigger(availableNow=True)
             .option("checkpointLocation", f"{tmp_path}/state").start(f"{tmp_path}/out"))
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == replies.count()


def test_repeated_member_names_keep_their_page(spark):
    pages = spark.createDataFrame([(1, 21530903, date(2024, 1, 30), TS, '{"d": [{"a": "1", "a": "2"}, {"b": 3}]}')],
                                  SCHEMAS["snapshot_pages"])
    assert [r.fields for r in snapshot_decode(pages).orderBy("pos").collect()] == [{"a": "2"}, {"b": "3"}]


ODD_PAGES = ['{"d": [{"a": 1, "b": null, "c": true, "e": " x "}, "{\\"a\\": \\"2\\"}", null, 5, "text", [1], {"a": {"b": 1}}]}', '{"d": "[{}]"}',
             '{"a": 5, "d": [{"a": 1}], "b": {"x": 1}}', '{"z": 5, "d": [{"a": 1}]}', '{"d": [{"a": 1}]} rest', '{"d": [{"a": 1}]', '[{"a": 1}]',
             '{"d": [{"a": 1}]}, {"d": [{"a": 2}]}', '{"d": [{"a": 1}], "d": [{"a": 2}]}', '{"d\'s": [{"a": 1}]}', '{"d": []}', "", "null",
             '{"d": ["\\"{}\\"", 12345678901234567890, "{\\"a\\": 12345678901234567890}"]}', '{"Ж ключ": [{"имя": "Ким \\\\ А"}]}']


def pages_of(spark, bodies):
    return spark.createDataFrame([(i, 21530903, date(2024, 1, 30), TS, b) for i, b in enumerate(bodies)], SCHEMAS["snapshot_pages"])


def test_large_pages_are_decoded_like_small_ones(spark, sf001, monkeypatch):
    for pages in (pages_of(spark, ODD_PAGES), read_table(spark, sf001, "snapshot_pages")):
        found = []
        for limit in (snapshots.LARGE_PAGE_BYTES, -1):
            monkeypatch.setattr(snapshots, "LARGE_PAGE_BYTES", limit)
            found.append(sorted((r.seq, r.pos, sorted(r.fields.items())) for r in snapshot_decode(pages).collect()))
            monkeypatch.undo()
        assert found[0] and found[0] == found[1]
    small = {(r.seq, r.pos): r.fields for r in snapshot_decode(pages_of(spark, ODD_PAGES)).collect()}
    assert small[0, 0] == {"a": "1", "c": "true", "e": " x "} and small[0, 1] == {"a": "2"} and small[0, 2] == {}
    assert {seq for seq, _ in small} == {0, 2, 8, 9, 13, 14}


def test_a_page_beyond_the_variant_limit_gives_all_its_records(spark, tmp_path):
    record = '{"dor_kod": "7", "Name": "' + "x" * 100_000 + '"}'
    (tmp_path / "page.json").write_text('{"d": [' + ",".join([record] * 1400) + "]}")
    page = spark.read.text(str(tmp_path / "page.json"), wholetext=True).selectExpr(
        "1L AS seq", "21530903 AS form_id", "DATE'2024-01-30' AS snapshot_day", "value AS body")
    rows = snapshot_decode(page, distinct=False).select(F.count("*"), F.max("pos"), F.min(F.length(F.col("fields")["Name"])))
    assert tuple(rows.first()) == (1400, 1399, 100_000)


def test_text_and_elements_after_the_root_are_malformed(spark):
    good = "<settings><assh2><enabled>true</enabled></assh2></settings>"
    bodies = [good, good + " rest", good + good, good + "<!-- note -->\n", "rest " + good, "\ufeff<?xml version='1.0'?>" + good, " <?xml version='1.0'?>" + good,
              good[:-5], good.replace("true", "&none;"), "", good.replace("<assh2>", "<assh2 a=1>"), "<a/></landed-xml-document><landed-xml-document>"]
    docs = spark.createDataFrame([(1, i, b.encode()) for i, b in enumerate(bodies)], "doc_id long, version int, body binary")
    values = {(r.version, r.value) for r in xml_extract(docs).collect() if r.path == "assh2/enabled"}
    assert values == {(0, "true"), (3, "true"), (5, "true")}
    assert sorted(r.version for r in malformed_documents(docs).collect()) == [1, 2, 4, 6, 7, 8, 9, 10, 11]
    assert group_routes(docs).count() == 0 and {r.version for r in section_changes(docs).collect()} == {3, 5}


def test_assignment_survives_malformed_settings(spark, sf001):
    from crewbrief.plans.assignment import latest_routes, measure_group

    docs = read_table(spark, sf001, "settings_docs")
    bad = docs.selectExpr("doc_id", "version + 1000 AS version", "encode(concat(decode(body, 'utf-8'), '<more/>'), 'utf-8') AS body")
    assert sorted(latest_routes(docs.union(bad)).collect()) == sorted(latest_routes(docs).collect())
    assert measure_group(docs.union(bad)) == measure_group(docs)


def test_order_replies_with_faults_anywhere(spark):
    order = "<JPI><jpinstructionsid>5</jpinstructionsid><comments>a &lt;Fault&gt; b</comments></JPI>"
    envelope = "<s:Envelope xmlns:s='x'><s:Body>{}</s:Body></s:Envelope>".format
    bodies = [envelope(f"<GetJpiResponse>{order}</GetJpiResponse>"), envelope("<GetJpiResponse><Fault/></GetJpiResponse>"),
              "<s:Fault xmlns:s='x'><faultstring>no</faultstring></s:Fault>",
              envelope(f"<GetJpiResponse>{order}</GetJpiResponse>") + " rest", envelope(f"<GetJpiResponse>{order}</GetJpiResponse>") + "\n"]
    rows = [(i, TS, "orders", 1, 2, date(2024, 1, 30), None, body) for i, body in enumerate(bodies)]
    names = ["seq", "received_ts", "kind", "pred_id", "podr_id", "req_date", "jp_instructions_id", "body"]
    replies = spark.createDataFrame(rows, "seq bigint, received_ts timestamp_ntz, kind string, pred_id bigint, podr_id bigint, "
                                          "req_date date, jp_instructions_id bigint, body string").select(names)
    got = {r.seq: (r.jpinstructionsid, r.reject_reason) for r in work_orders_decode(replies).collect()}
    assert got == {0: (5, None), 1: (None, "fault"), 2: (None, "fault"), 3: (None, "malformed"), 4: (5, None)}


def test_a_long_comment_takes_time_in_proportion(spark):
    order = "<Envelope><Body><GetJpiResponse><JPI><comments>{}</comments></JPI></GetJpiResponse></Body></Envelope>"
    replies = spark.createDataFrame([(1, TS, "orders", 1, 2, date(2024, 1, 30), None, order.format("a b " * 250_000))], SCHEMAS["order_replies"])
    work_orders_decode(replies).collect()
    start = monotonic()
    assert [len(r.comments) for r in work_orders_decode(replies).collect()] == [1_000_000]
    assert monotonic() - start < 10


def test_settings_with_bad_bytes_and_other_names(spark):
    good = ("<settings><ekasui><groups><north a='1'><enabled>true</enabled><time_zone>3</time_zone>"
            "<dor><code>4</code><kod>5</kod></dor></north></groups></ekasui></settings>").encode()
    docs = spark.createDataFrame([(1, 1, good), (1, 2, b"<settings>\xff</settings>")], "doc_id bigint, version int, body binary")
    assert sorted(r.dor_kod for r in group_routes(docs).collect()) == [4, 5]
    assert [r.version for r in malformed_documents(docs).collect()] == [2]


def test_result_numbers_and_times_are_read_strictly(spark):
    body = '{"mmid": "12d", "mrscore": " 7.5 ", "mrscoreinpercent": "1e2", "mrstarttime": "2024-03-31T02:30:00"}'
    replies = spark.createDataFrame([(1, TS, "result", "9", body)], "seq bigint, received_ts timestamp_ntz, kind string, ref string, body string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = lms_result_decode(replies).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (row.mmid, row.points, row.percent, row.start) == (0, 8, 100, datetime(2024, 3, 31, 2, 30))


def test_late_acknowledgements_enrol_stored_briefings(spark, sf001):
    from crewbrief.operators.assign import with_enrolments
    from crewbrief.plans.assignment import assign_briefings
    from crewbrief.sources.tables import INPUT_TABLES

    run = datetime(2024, 1, 30, 20, 30)
    t = {name: read_table(spark, sf001, name) for name in INPUT_TABLES}
    # Registered workers and plans only gain rows, and the second run would number them anew.
    ids = lambda df: {r.jp_instructions_id: r.sdo_mmember_id for r in df.filter("sdo_mmember_id <> 0").collect()}
    new = assign_briefings(spark, t, run).new_briefings.checkpoint()
    at_once = ids(new)
    first = assign_briefings(spark, {**t, "lms_replies": t["lms_replies"].filter("kind <> 'member'")}, run).new_briefings.checkpoint()
    assert at_once and not ids(first)
    columns = [F.col(c) if c in first.columns else F.lit(None).alias(c) for c in t["briefings"].columns]
    second = assign_briefings(spark, {**t, "briefings": t["briefings"].unionByName(first.select(columns))}, run)
    late = second.tables["briefings_enrolled"]
    assert second.new_briefings.count() == 0
    assert set(ids(with_enrolments(first, late))) == set(at_once)
