"""DuckDB statements of what the transliteration and login stem jobs return."""

from __future__ import annotations

from crewbrief.functions.sql_fragments import transliterate_sql

TRANSLITERATE_SQL = f"""
SELECT pred_id, sotr_id, name, {transliterate_sql("name")} AS name_latin FROM staff_mirror
"""

LOGIN_BASE_SQL = f"""
SELECT pred_id, sotr_id,
       regexp_replace({transliterate_sql("coalesce(name, '')")} || '_'
                      || {transliterate_sql("substr(coalesce(first_name, ''), 1, 1)")}
                      || {transliterate_sql("substr(coalesce(last_name, ''), 1, 1)")}, '[0-9]', '', 'g') AS base
FROM staff_mirror
"""
