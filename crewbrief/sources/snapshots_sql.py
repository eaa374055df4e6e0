"""DuckDB statements of what the snapshot jobs return (day 2024-01-30, run at
20:30 that day), used to check them. The shared steps decode the pages the
same way as :mod:`crewbrief.sources.snapshots`."""

from __future__ import annotations

from crewbrief.functions.sql_fragments import RUN_TS_SQL, strict_long_sql
from crewbrief.specs import CREWS, ENTERPRISES, LINKS, PERSONNEL, POSITIONS, RAILWAYS, EntitySpec

DAY_SQL = "DATE '2024-01-30'"

SNAPSHOT_RECORDS_STEPS_SQL = """
WITH pages AS (SELECT DISTINCT * FROM snapshot_pages),
parsed AS (
    SELECT seq, form_id, snapshot_day, received_ts, body,
           CASE WHEN json_valid(body) THEN json_type(body) END AS body_type
    FROM pages),
members AS (
    SELECT seq, form_id, snapshot_day,
           json_extract(body, '$."' || list_max(json_keys(body)) || '"') AS arr
    FROM parsed WHERE body_type = 'OBJECT'),
arrays AS (SELECT * FROM members WHERE json_type(arr) = 'ARRAY'),
elements AS (
    SELECT seq, form_id, snapshot_day, CAST(i AS INTEGER) AS pos, json_extract(arr, '$[' || i || ']') AS element
    FROM (SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM arrays)),
records AS (
    SELECT seq, form_id, snapshot_day, pos,
           CASE WHEN json_type(element) = 'OBJECT' THEN element
                WHEN json_type(element) = 'VARCHAR' AND json_valid(element ->> '$')
                     AND json_type(element ->> '$') = 'OBJECT' THEN json(element ->> '$') END AS obj
    FROM elements)
"""


def _field(name: str) -> str:
    return f"""coalesce(json_extract_string(obj, '$."{name}"'), '')"""


def _reject(spec: EntitySpec) -> str:
    branches = " ".join(f"WHEN {strict_long_sql(_field(src))} IS NULL THEN 'bad {src}'" for src, _, _ in spec.int_fields)
    return f"CASE {branches} END"


def _typed(spec: EntitySpec) -> str:
    """Typed columns of one entity's records plus is_delete and reject_reason."""
    cols = [f"CAST(CASE WHEN {_reject(spec)} IS NULL THEN {strict_long_sql(_field(src))} END AS "
            f"{'INTEGER' if t == 'int' else 'BIGINT'}) AS {col}" for src, col, t in spec.int_fields]
    cols += [f"{_field(src)} AS {col}" for src, col in spec.text_fields]
    if spec.soft_delete:
        cols.append(f"{_field('Cor_Tip')} = 'D' AS is_delete")
    cols.append(f"{_reject(spec)} AS reject_reason")
    return ", ".join(cols)


def _entity_steps(spec: EntitySpec, day_filter: bool = True) -> str:
    day = f" AND snapshot_day = {DAY_SQL}" if day_filter else ""
    key = ", ".join(spec.key)
    return f""",
{spec.name}_typed AS (
    SELECT seq, pos, snapshot_day, {_typed(spec)} FROM records WHERE form_id = {spec.form_id}{day}),
{spec.name}_last AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY seq DESC, pos DESC) AS rn
        FROM {spec.name}_typed WHERE reject_reason IS NULL) WHERE rn = 1)"""


def _merge_select(spec: EntitySpec, target: str) -> str:
    """Merged rows of a soft-delete entity with ``action``."""
    key = list(spec.key)
    attrs = [c for c in spec.mirror_order if c not in key]
    same = " AND ".join([f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in spec.compared]
                        + ["(t.deleted IS NOT NULL) = s.is_delete"])
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    keys = ", ".join(f"coalesce(t.{k}, s.{k}) AS {k}" for k in key)
    takes = "m.action IN ('insert', 'update')"
    cols = [f"CASE WHEN {takes} THEN m.s_{c} ELSE m.t_{c} END AS {c}" for c in attrs]
    return f"""
merged AS (
    SELECT {keys},
           CASE WHEN t.{key[0]} IS NULL THEN 'insert' WHEN s.{key[0]} IS NULL THEN 'kept'
                WHEN {same} THEN 'unchanged' ELSE 'update' END AS action,
           {", ".join(f"t.{c} AS t_{c}, s.{c} AS s_{c}" for c in attrs)},
           s.is_delete, t.deleted AS t_deleted, t.added AS t_added, t.modified AS t_modified
    FROM {target} t FULL OUTER JOIN {spec.name}_last s ON {on}),
next_version AS (
    SELECT {", ".join(key)}, {", ".join(cols)},
           CASE WHEN {takes} THEN CASE WHEN m.is_delete THEN {RUN_TS_SQL} END ELSE m.t_deleted END AS deleted,
           CASE WHEN m.action = 'insert' THEN {RUN_TS_SQL} ELSE m.t_added END AS added,
           CASE WHEN m.action = 'insert' THEN NULL WHEN m.action = 'update' THEN {RUN_TS_SQL}
                ELSE m.t_modified END AS modified,
           m.action
    FROM merged m)"""


SNAPSHOT_PROJECT_SQL = SNAPSHOT_RECORDS_STEPS_SQL + _entity_steps(PERSONNEL) + """
SELECT seq, pos, pred_id, sotr_id, podr_id, dol_id, name, first_name, last_name, personid, is_delete, reject_reason
FROM personnel_typed
"""

DEDUPE_BY_ARRIVAL_SQL = SNAPSHOT_RECORDS_STEPS_SQL + _entity_steps(PERSONNEL) + """
SELECT pred_id, sotr_id, seq, pos, podr_id, dol_id, name, first_name, last_name, personid, is_delete
FROM personnel_last
"""

SOFT_DELETE_MARK_SQL = SNAPSHOT_RECORDS_STEPS_SQL + _entity_steps(PERSONNEL) + f"""
SELECT pred_id, sotr_id, CASE WHEN is_delete THEN {RUN_TS_SQL} END AS deleted FROM personnel_last
"""

SNAPSHOT_DIFF_SQL = SNAPSHOT_RECORDS_STEPS_SQL + _entity_steps(PERSONNEL) + "," + \
    _merge_select(PERSONNEL, "staff_mirror") + """
SELECT pred_id, sotr_id, action FROM next_version WHERE action <> 'kept'
"""

UPSERT_SOFT_DELETE_SQL = SNAPSHOT_RECORDS_STEPS_SQL + _entity_steps(ENTERPRISES) + "," + \
    _merge_select(ENTERPRISES, "enterprise_mirror") + """
SELECT pred_id, dor_kod, vd_id, name, sname, vname, gr_id, deleted, added, modified FROM next_version
"""

UPSERT_CREWS_SQL = SNAPSHOT_RECORDS_STEPS_SQL + _entity_steps(CREWS) + "," + \
    _merge_select(CREWS, "crew_mirror") + """
SELECT pred_id, podr_id, podr_num, name, sname, vname, deleted, added, modified FROM next_version
"""

UPSERT_PLAIN_SQL = SNAPSHOT_RECORDS_STEPS_SQL + _entity_steps(RAILWAYS, day_filter=False).replace(
    "ORDER BY seq DESC, pos DESC", "ORDER BY snapshot_day DESC, seq DESC, pos DESC") + """
SELECT dor_kod, name, sname FROM railways_last
"""

MERGE_LINKS_SQL = SNAPSHOT_RECORDS_STEPS_SQL + _entity_steps(LINKS, day_filter=False) + """
SELECT DISTINCT pred_v_id, pred_n_id FROM links_typed WHERE reject_reason IS NULL
"""

_ALL_SPECS = (RAILWAYS, POSITIONS, ENTERPRISES, CREWS, PERSONNEL, LINKS)

SNAPSHOT_PAGE_HEALTH_SQL = SNAPSHOT_RECORDS_STEPS_SQL + f""",
per_record AS (
    SELECT seq, form_id, snapshot_day,
           CASE {" ".join(f"WHEN form_id = {s.form_id} THEN {_reject(s)}" for s in _ALL_SPECS)} END AS reason
    FROM records),
per_page AS (
    SELECT seq, form_id, snapshot_day, count(*) AS n, count(reason) AS bad FROM per_record
    GROUP BY seq, form_id, snapshot_day)
SELECT p.form_id, p.snapshot_day, count(*) AS pages, count(*) FILTER (WHERE r.n IS NULL) AS empty_pages,
       count(*) FILTER (WHERE p.received_ts >= CAST(p.snapshot_day + 1 AS TIMESTAMP)) AS late_pages,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS records, CAST(coalesce(sum(r.bad), 0) AS BIGINT) AS rejected
FROM pages p LEFT JOIN per_page r USING (seq, form_id, snapshot_day)
GROUP BY p.form_id, p.snapshot_day
"""


def _sync_counts(spec: EntitySpec, target: str | None) -> str:
    """inserted, updated for one entity of the master sync."""
    key = list(spec.key)
    if spec is LINKS:
        return f"""(SELECT count(*) FROM (SELECT DISTINCT pred_v_id, pred_n_id FROM links_last)) AS inserted,
            0 AS updated"""
    if target is None:
        return f"(SELECT count(*) FROM {spec.name}_last) AS inserted, 0 AS updated"
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    same = " AND ".join([f"t.{c} IS NOT DISTINCT FROM s.{c}" for c in spec.compared]
                        + ["(t.deleted IS NOT NULL) = s.is_delete"])
    return f"""(SELECT count(*) FROM {spec.name}_last s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {on})) AS inserted,
            (SELECT count(*) FROM {spec.name}_last s JOIN {target} t ON {on} WHERE NOT ({same})) AS updated"""


_TARGETS = {"railways": None, "positions": None, "enterprises": "enterprise_mirror", "crews": "crew_mirror",
            "personnel": "staff_mirror", "links": None}

MASTER_SYNC_SQL = SNAPSHOT_RECORDS_STEPS_SQL + "".join(_entity_steps(s) for s in _ALL_SPECS) + "\n" + \
    "\nUNION ALL\n".join(
        f"""SELECT '{s.name}' AS entity, {_sync_counts(s, _TARGETS[s.name])},
            (SELECT count(*) FROM records WHERE form_id = {s.form_id} AND snapshot_day = {DAY_SQL}) AS total,
            (SELECT count(*) FROM records WHERE form_id = {s.form_id} AND snapshot_day = {DAY_SQL}) = 0 AS failed"""
        for s in _ALL_SPECS)


def _login_base_sql(alias: str) -> str:
    from crewbrief.functions.sql_fragments import transliterate_sql
    return (f"regexp_replace({transliterate_sql(f'coalesce({alias}.name, {chr(39)}{chr(39)})')} || '_' || "
            f"{transliterate_sql(f'substr(coalesce({alias}.first_name, {chr(39)}{chr(39)}), 1, 1)')} || "
            f"{transliterate_sql(f'substr(coalesce({alias}.last_name, {chr(39)}{chr(39)}), 1, 1)')}, "
            "'[0-9]', '', 'g')")


# The i-th new person of a stem (from 0) takes suffix i + #{taken suffixes whose
# count of free suffixes below them is at most i}; suffix 0 is the bare stem.
LOGIN_STEPS_SQL = f""",
new_people AS (
    SELECT s.pred_id, s.sotr_id, s.seq, s.pos, {_login_base_sql("s")} AS base
    FROM personnel_last s
    WHERE NOT EXISTS (SELECT 1 FROM staff_mirror t WHERE t.pred_id = s.pred_id AND t.sotr_id = s.sotr_id)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY base ORDER BY seq, pos) - 1 AS i FROM new_people),
taken AS (
    SELECT DISTINCT base, k FROM (
        SELECT login AS base, 0 AS k FROM staff_mirror WHERE login IS NOT NULL
        UNION ALL
        SELECT regexp_extract(login, '^(.*)_([1-9][0-9]{{0,17}})$', 1) AS base,
               CAST(regexp_extract(login, '^(.*)_([1-9][0-9]{{0,17}})$', 2) AS BIGINT) AS k
        FROM staff_mirror WHERE regexp_full_match(login, '(.*)_([1-9][0-9]{{0,17}})'))
    WHERE base IN (SELECT base FROM new_people)),
free_below AS (
    SELECT base, k - row_number() OVER (PARTITION BY base ORDER BY k) + 1 AS c FROM taken),
chosen AS (
    SELECT n.pred_id, n.sotr_id,
           n.i + (SELECT count(*) FROM free_below f WHERE f.base = n.base AND f.c <= n.i) AS f, n.base
    FROM numbered n),
logins AS (
    SELECT pred_id, sotr_id, CASE WHEN f = 0 THEN base ELSE base || '_' || f END AS login FROM chosen)"""

ALLOCATE_LOGINS_SQL = SNAPSHOT_RECORDS_STEPS_SQL + _entity_steps(PERSONNEL) + LOGIN_STEPS_SQL + """
SELECT pred_id, sotr_id, login FROM logins
"""

UPSERT_PERSONNEL_SQL = SNAPSHOT_RECORDS_STEPS_SQL + _entity_steps(PERSONNEL) + LOGIN_STEPS_SQL + "," + \
    _merge_select(PERSONNEL, "staff_mirror").replace(
        "s.is_delete, t.deleted AS t_deleted",
        "s.is_delete, t.login AS t_login, t.tpperson AS t_tpperson, t.email AS t_email, t.deleted AS t_deleted"
    ) + """
SELECT v.pred_id, v.sotr_id, v.podr_id, v.dol_id, v.name, v.first_name, v.last_name, v.personid,
       CASE WHEN v.action = 'insert' THEN l.login ELSE m.t_login END AS login,
       CASE WHEN v.action = 'insert' THEN NULL ELSE m.t_tpperson END AS tpperson,
       CASE WHEN v.action = 'insert' THEN NULL ELSE m.t_email END AS email,
       v.deleted, v.added, v.modified
FROM next_version v
JOIN merged m ON m.pred_id = v.pred_id AND m.sotr_id = v.sotr_id
LEFT JOIN logins l ON l.pred_id = v.pred_id AND l.sotr_id = v.sotr_id
"""
