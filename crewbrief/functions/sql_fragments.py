"""DuckDB fragments shared by the check SQL that states what several jobs
compute. They mirror the column expressions of this package in plain SQL."""

from __future__ import annotations

from crewbrief.functions.text import (TRANSLIT_EXPANDING, TRANSLIT_REMOVED, TRANSLIT_SINGLE_FROM,
                                      TRANSLIT_SINGLE_TO)

RUN_TS_SQL = "TIMESTAMP '2024-01-30 20:30:00'"
RUN_DATE_SQL = "DATE '2024-01-30'"


def strict_long_sql(expr: str) -> str:
    """Text as a 64-bit integer after trimming spaces (sign and digits only), else NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({expr}, ' '), '-?[0-9]+') "
            f"THEN try_cast(trim({expr}, ' ') AS BIGINT) END)")


def transliterate_sql(expr: str) -> str:
    """Cyrillic to Latin with the same table as :func:`crewbrief.functions.text.transliterate`."""
    out = expr
    for cyrillic, latin in TRANSLIT_EXPANDING:
        out = f"replace({out}, '{cyrillic}', '{latin}')"
    return f"translate({out}, '{TRANSLIT_SINGLE_FROM + TRANSLIT_REMOVED}', '{TRANSLIT_SINGLE_TO}')"


def wire_timestamp_sql(expr: str) -> str:
    """'yyyy-MM-ddTHH:mm:ss' or with a space as a timestamp, else NULL."""
    return (f"(CASE WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime(replace({expr}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END)")
