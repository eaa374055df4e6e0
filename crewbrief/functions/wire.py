"""Wire formats of outbound messages and signed LMS requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time layouts of the work-order service.
WIRE_DATE = "dd.MM.yyyy"
WIRE_DATETIME = "dd.MM.yyyy HH:mm:ss"
# Session titles start with the work date in this layout.
TITLE_DATE = "yyyy.MM.dd"
# Times sent to the LMS when a session is created.
LMS_DATETIME = "yyyy-MM-dd HH:mm:ss.000"


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 text, keeping letters, digits, ``-._~`` and ``/:?=&``.

    ``url_encode`` follows HTML form rules, so its output is adjusted: a space
    becomes %20, ``*`` is escaped, ``~`` is kept, and the URL delimiters are
    restored. A literal '%' or '+' in the input is escaped first, so none of the
    replacements can touch input text.
    """
    out = F.url_encode(text)
    for encoded, plain in [("+", "%20"), ("*", "%2A"), ("%7E", "~"), ("%2F", "/"),
                           ("%3A", ":"), ("%3F", "?"), ("%3D", "="), ("%26", "&")]:
        out = F.replace(out, F.lit(encoded), F.lit(plain))
    return out


def signed_url(plain_prefix: Column, app_id: str, secret: str) -> Column:
    """URL of a signed LMS request.

    The signature is the upper-case MD5 of the unencoded URL ending in
    ``appid=..&secretkey=..``; the encoded URL then carries ``sign=<digest>``
    in place of the secret. ``plain_prefix`` ends just before ``appid=``
    (with its '?' or '&').
    """
    plain = F.concat(plain_prefix, F.lit(f"appid={app_id}&secretkey={secret}"))
    sign = F.upper(F.md5(plain))
    encoded_secret = F.concat(F.lit("&secretkey="), percent_encode(F.lit(secret)))
    return F.replace(percent_encode(plain), encoded_secret, F.concat(F.lit("&sign="), sign))
