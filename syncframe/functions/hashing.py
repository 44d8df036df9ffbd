"""Fingerprints that decide whether a record or a user changed since the last run.

Both must be byte-exact: one wrong byte marks every row as changed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncframe.functions.dates import format_iso
from syncframe.functions.jsontext import json_string
from syncframe.functions.text import blank_if_null


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``text``."""
    return F.sha2(text, 256)


# The 18 texts of a nested record that the fingerprint covers, in hashing order:
# job fields, then the site, then the administrator (the certified e-mail list
# always hashes as '').
RECORD_HASH_FIELDS = [
    "job_number", "site_code", "opened_on", "finished_on", "job_status", "billing_status", "note",
    "site.name", "site.street", "site.location", "site.postcode", "site.town", "site.province",
    "admin.name", "admin.phone", "admin.mobile", "admin.emails", "",
]
_DATE_FIELDS = ("opened_on", "finished_on")


def record_fingerprint_text(rec: Column | None = None, fields: list[str] = RECORD_HASH_FIELDS) -> Column:
    """The record texts named by ``fields`` joined by ``_`` (``''`` names an empty text).

    Dates enter as ``yyyy-MM-ddT00:00:00`` or ``''``; NULL as ``''``; ``_`` is not
    escaped.  Changing ``fields`` changes every fingerprint, so an existing state
    table stays valid only with the fields it was built with.
    """
    def c(path: str) -> Column:
        if not path:
            return F.lit("")
        head, *rest = path.split(".")
        col = F.col(head) if rec is None else rec.getField(head)
        for part in rest:
            col = col.getField(part)
        return format_iso(col) if path in _DATE_FIELDS else col

    return F.concat_ws("_", *[blank_if_null(c(f)) for f in fields])


def record_fingerprint(rec: Column | None = None, fields: list[str] = RECORD_HASH_FIELDS) -> Column:
    """SHA-256 fingerprint of a nested record (see :func:`record_fingerprint_text`)."""
    return sha256_hex(record_fingerprint_text(rec, fields))


def user_json(is_active: Column, email: Column, first_name: Column, last_name: Column, phone: Column) -> Column:
    """The user's five synced fields as JSON text with sorted keys, ``", "`` and ``": "``
    separators and ASCII-only escapes (the form the user fingerprint is taken over)."""
    active = F.when(is_active.isNull(), F.lit("null")).when(is_active, F.lit("true")).otherwise(F.lit("false"))
    return F.concat(
        F.lit('{"active": '), active,
        F.lit(', "email": '), json_string(email),
        F.lit(', "firstname": '), json_string(first_name),
        F.lit(', "lastname": '), json_string(last_name),
        F.lit(', "phone": '), json_string(phone),
        F.lit("}"),
    )


def user_fingerprint(is_active: Column, email: Column, first_name: Column, last_name: Column, phone: Column) -> Column:
    """SHA-256 of :func:`user_json`; user id and timestamps do not enter."""
    return sha256_hex(user_json(is_active, email, first_name, last_name, phone))
