"""Declared schemas of every table the sync engine reads or writes.

Sources are always read with these schemas, never inferred, so a changed export
fails loudly instead of silently shifting types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


JOBS = _schema(
    ("job_id", L), ("prefix", S), ("serial_no", L), ("opened_at", TS), ("finished_at", TS),
    ("description", S), ("doc_state", I), ("invoiced", I), ("note", S), ("job_year", I),
    ("company_id", I), ("exported_at", TS),
)
JOB_SITES = _schema(("job_id", L), ("site_code", S))
SITES = _schema(
    ("site_code", S), ("site_name", S), ("street_prefix", S), ("street", S), ("location", S),
    ("postcode", S), ("town", S), ("province", S), ("admin_id", L),
)
ADMINS = _schema(("admin_id", L), ("admin_name", S), ("external_name", S), ("office_phone", S), ("mobile", S))
EMAILS = _schema(("owner_kind", I), ("owner_id", L), ("certified", I), ("address", S))
INVOICES = _schema(("invoice_id", L), ("job_id", L), ("taxable_amount", T.DecimalType(18, 2)))

STATE = _schema(
    ("sync_key", S), ("target_id", L), ("current_hash", S), ("last_sync_hash", S), ("sync_status", S),
    ("last_sync_at", TS), ("updated_at", TS), ("created_at", TS),
)
USER_STATE = _schema(
    ("sync_key", S), ("target_id", L), ("email", S), ("current_hash", S), ("last_sync_hash", S),
    ("sync_status", S), ("sync_attempts", I), ("last_error", S), ("last_sync_at", TS), ("updated_at", TS),
    ("created_at", TS),
)
TARGETS = _schema(
    ("target_id", L), ("identifier", S), ("name", S), ("active", B), ("public", B), ("site_code", S),
    ("address", S), ("opened", S), ("finished", S), ("note", S), ("billing_status", S),
    ("administrator", S), ("status", S), ("created_at", TS), ("updated_at", TS),
)
FIELD_SCHEMAS = _schema(("schema_id", L), ("fetched_at", TS), ("instance", S), ("doc", S))
RESPONSES = _schema(
    ("request_id", S), ("sync_key", S), ("kind", S), ("http_status", I), ("content_type", S), ("body", S),
    ("transport_error", S), ("received_at", TS),
)
USERS = _schema(
    ("user_id", S), ("email", S), ("first_name", S), ("last_name", S), ("phone", S), ("is_active", B),
    ("created_at", TS), ("updated_at", TS),
)

REQUESTS = _schema(
    ("request_id", S), ("sync_key", S), ("kind", S), ("phase", I), ("method", S), ("path", S), ("body", S),
)

# The log of sent requests, kept beside the log of their replies.
REQUEST_LOG = _schema(
    ("request_id", S), ("sync_key", S), ("kind", S), ("method", S), ("path", S), ("body", S), ("created_at", TS),
)

STATE_VERSIONS = _schema(
    ("sync_key", S), ("committed_at", TS), *[(f.name, f.dataType) for f in STATE.fields[1:]],
)
RUN_STATS = _schema(
    ("state_version", L), ("run_ts", TS), ("total", L), ("created", L), ("updated", L), ("failed", L),
    ("processed", L), ("skipped", L),
)

SOURCE_TABLES = {
    "jobs": JOBS,
    "job_sites": JOB_SITES,
    "sites": SITES,
    "admins": ADMINS,
    "emails": EMAILS,
    "invoices": INVOICES,
}

ALL_TABLES = {
    **SOURCE_TABLES,
    "sync_state": STATE,
    "user_state": USER_STATE,
    "targets": TARGETS,
    "field_schemas": FIELD_SCHEMAS,
    "responses": RESPONSES,
    "requests": REQUEST_LOG,
    "users": USERS,
    "user_responses": RESPONSES,
    "state_versions": STATE_VERSIONS,
}

STATE_COLUMNS = [f.name for f in STATE.fields]
USER_STATE_COLUMNS = [f.name for f in USER_STATE.fields]
