"""JSON string literals and URL percent-encoding built from Spark expressions.

``to_json`` writes compact JSON and escapes non-ASCII characters differently, so
texts that are hashed or compared byte for byte are assembled here instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short escapes of JSON strings, keyed by the UTF-16 code unit in upper-case hex.
_SHORT_ESCAPES = {
    "0022": '\\"',
    "005C": "\\\\",
    "0008": "\\b",
    "000C": "\\f",
    "000A": "\\n",
    "000D": "\\r",
    "0009": "\\t",
}


def _escape_unit(unit: Column) -> Column:
    out = None
    for code, text in _SHORT_ESCAPES.items():
        out = F.when(unit == code, F.lit(text)) if out is None else out.when(unit == code, F.lit(text))
    printable = (unit >= F.lit("0020")) & (unit <= F.lit("007E"))
    return out.when(printable, F.chr(F.conv(unit, 16, 10).cast("bigint"))).otherwise(
        F.concat(F.lit("\\u"), F.lower(unit))
    )


def json_string(c: Column) -> Column:
    """JSON literal of a text: quoted, with ``\\"`` ``\\\\`` ``\\n`` ``\\r`` ``\\t`` ``\\b`` ``\\f``,
    every other character outside U+0020..U+007E as lower-case ``\\uXXXX`` (UTF-16
    pairs above U+FFFF); ``/`` unescaped.  NULL gives the text ``null``."""
    units = F.regexp_extract_all(F.hex(F.encode(c, "UTF-16BE")), F.lit("(.{4})"), 1)
    body = F.array_join(F.transform(units, _escape_unit), "")
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def percent_encode(c: Column) -> Column:
    """Percent-encode every byte except ``A-Z a-z 0-9 _ . - ~ /`` with upper-case hex.

    ``url_encode`` follows HTML form rules; four fix-ups turn it into path encoding.
    """
    enc = F.url_encode(c)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    enc = F.replace(enc, F.lit("%7E"), F.lit("~"))
    return F.replace(enc, F.lit("%2F"), F.lit("/"))
