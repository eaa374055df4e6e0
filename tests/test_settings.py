"""Settings documents: values by path, polling routes and section changes.

The documents are made up for the test.
"""

from __future__ import annotations

from crewbrief.sources.settings import group_routes, malformed_documents, section_changes, xml_extract

V1 = """<settings>
  <assh2 a="1"><enabled>true</enabled><server>m.example</server></assh2>
  <ekasui><enabled>true</enabled>
    <groups><group id="0"><enabled>true</enabled><time_zone>3</time_zone>
      <dor><kod>4</kod><kod>0</kod><kod>x</kod><kod>4</kod><kod>2</kod></dor></group>
      <group><enabled>false</enabled><time_zone>5</time_zone><dor><kod>9</kod></dor></group>
      <group><enabled>true</enabled><time_zone>z</time_zone><dor><kod>7</kod></dor><dor><kod>8</kod></dor></group>
    </groups></ekasui>
  <sdo><enabled>false</enabled></sdo>
</settings>"""
# Same content: only attributes and spacing between tags differ.
V2 = V1.replace('<assh2 a="1">', '<assh2 b="2">').replace("<enabled>true</enabled><server>", "<enabled>true</enabled>\n <server>")
# Codes reordered in a group, and sdo switched on.
V3 = V2.replace("<kod>4</kod><kod>0</kod>", "<kod>0</kod><kod>4</kod>").replace(
    "<sdo><enabled>false</enabled></sdo>", "<sdo><enabled>true</enabled></sdo>")
BROKEN = V3[:120]
# assh2 removed.
V5 = V3.replace('<assh2 b="2"><enabled>true</enabled>\n <server>m.example</server></assh2>', "")


def _docs(spark):
    rows = [(1, v, body.encode("utf-8")) for v, body in [(1, V1), (2, V2), (3, V3), (4, BROKEN), (5, V5)]]
    return spark.createDataFrame(rows, "doc_id bigint, version int, body binary")


def test_group_routes(spark):
    got = sorted((r["version"], r["group_pos"], r["dor_kod"], r["time_zone"]) for r in
                 group_routes(_docs(spark)).filter("version = 1").collect())
    assert got == [(1, 0, 2, 3), (1, 0, 4, 3), (1, 2, 7, None)]


def test_xml_extract(spark):
    rows = xml_extract(_docs(spark), paths=("assh2/server", "sdo/enabled", "sdo/missing")).collect()
    got = {(r["version"], r["path"]): r["value"] for r in rows}
    assert got[(1, "assh2/server")] == "m.example"
    assert got[(3, "sdo/enabled")] == "true"
    assert got[(1, "sdo/missing")] == ""
    assert got[(5, "assh2/server")] == ""
    assert {v for v, _ in got} == {1, 2, 3, 5}
    assert [(r["version"], r["reject_reason"]) for r in malformed_documents(_docs(spark)).collect()] == \
        [(4, "malformed")]


def test_section_changes(spark):
    got = {(r["version"], r["section"]): (r["changed"], r["enabled_before"], r["enabled_after"])
           for r in section_changes(_docs(spark)).collect()}
    assert got[(2, "assh2")] == (False, "true", "true")
    assert got[(2, "ekasui")] == (False, "true", "true")
    assert got[(3, "ekasui")][0] is True
    assert got[(3, "sdo")] == (True, "false", "true")
    assert got[(5, "assh2")] == (True, "true", "")      # the broken version 4 is skipped
    assert got[(5, "sdo")] == (False, "true", "true")
    assert (1, "assh2") not in got and (4, "sdo") not in got
