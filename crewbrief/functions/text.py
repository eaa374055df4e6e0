"""Text expressions: strict integer parsing, transliteration and login stems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and ASCII digits.
_INTEGER_TEXT = r"^-?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """Text read as a 64-bit integer after trimming spaces, else NULL.

    Only an optional minus sign followed by ASCII digits is accepted (no plus
    sign, decimals or exponents); values outside the 64-bit range give NULL.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))


def nonblank(text: Column) -> Column:
    """True when the text is neither NULL nor ''."""
    return F.coalesce(text != F.lit(""), F.lit(False))


# Cyrillic to Latin transliteration that stored logins were generated with.
# Multi-letter outputs, in upper and lower case. Ч/ч both give "ch".
TRANSLIT_EXPANDING = [
    ("Ж", "Zh"), ("ж", "zh"),
    ("Ц", "Ts"), ("ц", "ts"),
    ("Ш", "Sh"), ("ш", "sh"),
    ("Щ", "Shh"), ("щ", "shh"),
    ("Ю", "Yu"), ("ю", "yu"),
    ("Я", "Ya"), ("я", "ya"),
    ("Ё", "Yo"), ("ё", "yo"),
    ("Ч", "ch"), ("ч", "ch"),
]
# One letter to one letter; Є and є both give "E".
TRANSLIT_SINGLE_FROM = "АБВГҐДЕЗИЙКЛМНОПРСТУФХЫЭЄабвгґдезийклмнопрстуфхыэє"
TRANSLIT_SINGLE_TO = "ABVGGDEZIJKLMNOPRSTUFHYEEabvggdezijklmnoprstufhyeE"
# Letters that are dropped.
TRANSLIT_REMOVED = "ЬьЪъ"


def transliterate(text: Column) -> Column:
    """Cyrillic to Latin, letter by letter; other characters pass through, NULL stays NULL."""
    out = text
    for cyrillic, latin in TRANSLIT_EXPANDING:
        out = F.replace(out, F.lit(cyrillic), F.lit(latin))
    # translate() deletes characters of the source set that have no counterpart.
    return F.translate(out, TRANSLIT_SINGLE_FROM + TRANSLIT_REMOVED, TRANSLIT_SINGLE_TO)


def login_base(name: Column, first_name: Column, last_name: Column) -> Column:
    """Login stem: surname, '_', initials of given name and patronymic, all
    transliterated, with ASCII digits removed. NULL parts count as ''."""
    def initial(part: Column) -> Column:
        return transliterate(F.substring(F.coalesce(part, F.lit("")), 1, 1))

    stem = F.concat(
        transliterate(F.coalesce(name, F.lit(""))),
        F.lit("_"),
        initial(first_name),
        initial(last_name),
    )
    return F.regexp_replace(stem, "[0-9]", "")
