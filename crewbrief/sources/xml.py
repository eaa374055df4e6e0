"""One strict check for landed XML: a single root element and nothing else around it.

``from_xml`` alone stops reading at the end of the first element, so text or a second
element after the root would pass. Here a body is parsed inside an element of our own:
the parser then reads all of it, and stray text and further roots show up beside the root.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
# ``xs_any`` takes the inner XML of each root that the schema does not name, ``_VALUE`` the text around roots.
_AROUND = "_VALUE string, xs_any array<string>, _corrupt_record string"
# The element of our own; a body that closes it would end the parse early.
_WRAPPER = "landed-xml-document"
_PROLOG = "^﻿?(<\\?xml\\s[^>]*\\?>)?"


def without_prolog(body: Column) -> Column:
    """XML text without byte order mark and declaration, which may only stand at its very start."""
    return F.regexp_replace(body, _PROLOG, "")


def parse_document(body: Column, root: str | None = None, content: str = "string", options: dict[str, str] | None = None) -> Column:
    """The body parsed for :func:`well_formed`; with ``root``, its element of that name as type ``content`` is in field ``root``."""
    whole = F.when(~F.contains(body, F.lit(f"</{_WRAPPER}")), without_prolog(body))
    wrapped = F.concat(F.lit(f"<{_WRAPPER}>"), whole, F.lit(f"</{_WRAPPER}>"))
    schema = f"{root} array<{content}>, {_AROUND}" if root else _AROUND
    return F.from_xml(wrapped, schema, XML_OPTIONS | (options or {}))


def well_formed(parsed: Column, root: str | None = None) -> Column:
    """Whether a body parsed by :func:`parse_document` is one element, with white space and comments at most around it.

    A null body is not well-formed, nor is one with a document type declaration.
    """
    count = lambda field: F.greatest(F.lit(0), F.coalesce(F.size(parsed[field]), F.lit(0)))
    roots = count("xs_any") + count(root) if root else count("xs_any")
    stray = F.coalesce(parsed["_VALUE"].rlike(r"\S"), F.lit(False))
    return parsed.isNotNull() & parsed["_corrupt_record"].isNull() & (roots == 1) & ~stray
