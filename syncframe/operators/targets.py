"""Mapping records to tracker projects: target rows, payloads, lookups and routing.

The tracker names custom fields by per-instance keys (``customFieldN``) that are
only known from its schema documents.  :func:`custom_field_map` turns those
documents into a ``(schema_id, field_name, field_key)`` table; payload builders
then resolve the seven synced names of one schema.  That lookup holds at most
seven rows by construction (one per required name), so it is the only data
collected to the driver, where it becomes column aliases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.functions import dates, jsontext, text
from syncframe.operators.changes import CREATE, MAX_KEY_LENGTH, PENDING, RECORD_FIELDS, SYNCED, UPDATE

# Tracker custom fields filled by the sync, in payload order.
FIELD_SITE_CODE = "Numero Impianto"
FIELD_ADDRESS = "Indirizzo Impianto"
FIELD_OPENED = "Apertura Commessa"
FIELD_FINISHED = "Fine Lavori"
FIELD_NOTE = "Note"
FIELD_BILLING = "Stato Fatturazione"
FIELD_ADMINISTRATOR = "Administrator"
PROJECT_FIELDS = [
    FIELD_SITE_CODE, FIELD_ADDRESS, FIELD_OPENED, FIELD_FINISHED, FIELD_NOTE, FIELD_BILLING, FIELD_ADMINISTRATOR,
]

# Tracker project status codes and their display titles.
STATUS_TITLES = {
    "on_track": "On track",
    "at_risk": "At risk",
    "off_track": "Off track",
    "not_started": "Not started",
    "finished": "Finished",
    "discontinued": "Discontinued",
}
STATUS_PATH = "/api/v3/project_statuses/"
PROJECTS_PATH = "/api/v3/projects"
USERS_PATH = "/api/v3/users"
DESCRIPTION_PREFIX = "Progetto per commessa "
# Job status whose projects go out as discontinued; the extract spells suspended
# jobs differently, so suspended jobs are sent as on track.
DISCONTINUED_STATUS = "Sospeso"


def is_mappable() -> Column:
    """Whether a record can become a project: open jobs need an opening date."""
    return ~((F.col("job_status") == text.OPEN) & F.col("opened_on").isNull())


def target_fields(as_of: str | dt.datetime, discontinued_status: str = DISCONTINUED_STATUS) -> list[Column]:
    """The fields of the tracker project that a record should become.

    Status: closed → finished (inactive); open and opened strictly after ``as_of``
    → not_started; ``discontinued_status`` → discontinued; anything else on_track.
    """
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    st = F.col("job_status")
    opened_ts = F.col("opened_on").cast("timestamp_ntz")
    status = (
        F.when(st == text.OPEN, F.when(opened_ts > as_of_ts, F.lit("not_started")).otherwise(F.lit("on_track")))
        .when(st == text.CLOSED, F.lit("finished"))
        .when(st == discontinued_status, F.lit("discontinued"))
        .otherwise(F.lit("on_track"))
    )
    site, admin = F.col("site"), F.col("admin")
    return [
        F.col("sync_key").alias("identifier"),
        F.col("job_number").alias("name"),
        status.alias("status"),
        (st != text.CLOSED).alias("active"),
        F.col("site_code"),
        text.address_block(*[site.getField(f) for f in ("name", "street", "postcode", "province")]).alias("address"),
        dates.format_iso(F.col("opened_on")).alias("opened"),
        dates.format_iso(F.col("finished_on")).alias("finished"),
        F.col("note"),
        F.col("billing_status"),
        text.contact_block(*[admin.getField(f) for f in ("name", "phone", "mobile", "emails")]).alias("administrator"),
    ]


def map_to_target(records: DataFrame, as_of: str | dt.datetime,
                  discontinued_status: str = DISCONTINUED_STATUS, keep: tuple[str, ...] = ()) -> DataFrame:
    """The tracker project each record should become (see :func:`target_fields`); unmappable records give no row.

    The columns ``keep`` of the records follow at the end.
    """
    return records.where(is_mappable()).select(*target_fields(as_of, discontinued_status), *keep)


TARGET_COLUMNS = [
    "identifier", "name", "status", "active", "site_code", "address", "opened", "finished", "note",
    "billing_status", "administrator",
]


def custom_field_map(field_schemas: DataFrame) -> DataFrame:
    """``(schema_id, field_name, field_key)`` from tracker schema documents.

    Members whose key starts with ``customField`` and whose value is an object with
    a text ``name``; for a repeated name the last member in document order wins.
    Unparseable or non-object documents give nothing.  ``from_json`` into a map
    keeps document order (a variant would sort the keys).
    """
    members = field_schemas.select(
        "schema_id", F.posexplode(F.from_json("doc", "map<string,string>")).alias("pos", "key", "value")
    ).where(F.col("key").startswith("customField"))
    v = F.try_parse_json(F.col("value"))
    named = members.select(
        "schema_id", "pos", "key",
        F.schema_of_variant(v).alias("vtype"),
        F.schema_of_variant(F.try_variant_get(v, "$.name", "variant")).alias("ntype"),
        F.try_variant_get(v, "$.name", "string").alias("name"),
    ).where(F.col("vtype").startswith("OBJECT") & (F.col("ntype") == "STRING"))
    return named.groupBy("schema_id", F.col("name").alias("field_name")).agg(
        F.max_by("key", "pos").alias("field_key")
    )


def resolve_fields(field_map: DataFrame, schema_id: int, names: list[str]) -> dict[str, str]:
    """Field keys of ``names`` in one schema, collected (at most ``len(names)`` rows)."""
    rows = (
        field_map.where((F.col("schema_id") == schema_id) & F.col("field_name").isin(*names))
        .select("field_name", "field_key")
        .collect()
    )
    return {r.field_name: r.field_key for r in rows}


def missing_fields(found: dict[str, str], names: list[str] = PROJECT_FIELDS) -> list[str]:
    return [n for n in names if n not in found]


def status_link(status: Column) -> Column:
    """``{href: /api/v3/project_statuses/<code>, title}`` of a status code."""
    titles = F.create_map(*[x for k, v in STATUS_TITLES.items() for x in (F.lit(k), F.lit(v))])
    return F.struct(
        F.concat(F.lit(STATUS_PATH), status).alias("href"),
        F.try_element_at(titles, status).alias("title"),
    )


def _field_values(keys: dict[str, str]) -> list[Column]:
    values = {
        FIELD_SITE_CODE: F.col("site_code"),
        FIELD_ADDRESS: F.col("address"),
        FIELD_OPENED: F.col("opened"),
        FIELD_FINISHED: F.col("finished"),
        FIELD_NOTE: F.struct(F.lit("markdown").alias("format"), F.col("note").alias("raw"), F.lit("").alias("html")),
        FIELD_BILLING: F.col("billing_status"),
        FIELD_ADMINISTRATOR: F.col("administrator"),
    }
    return [values[name].alias(keys[name]) for name in PROJECT_FIELDS]


_JSON_OPTS = {"ignoreNullFields": "false"}


def update_body(keys: dict[str, str], *first: Column) -> Column:
    """Patch body: status, active and the seven custom fields (name, identifier,
    description and public are left alone), after the members ``first``."""
    return F.to_json(
        F.struct(*first, status_link(F.col("status")).alias("status"), F.col("active"), *_field_values(keys)), _JSON_OPTS
    )


# Members that only a create body has; an update leaves them alone.
CREATE_ONLY = ["identifier", "name", "description", "public"]


def create_body(keys: dict[str, str]) -> Column:
    """Create body: identifier, name, description, public, then the patch members."""
    return F.to_json(
        F.struct(
            F.col("identifier"),
            F.col("name"),
            F.concat(F.lit(DESCRIPTION_PREFIX), F.col("name")).alias("description"),
            F.lit(True).alias("public"),
            status_link(F.col("status")).alias("status"),
            F.col("active"),
            *_field_values(keys),
        ),
        _JSON_OPTS,
    )


def planned_targets(plan: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Target rows of the planned creates and updates, mapped straight from the plan
    (the plan carries each key's record, so no join is needed)."""
    return map_to_target(plan.where(F.col("action").isin(CREATE, UPDATE)), as_of)


def payloads(mapped: DataFrame, keys: dict[str, str], create: bool) -> DataFrame:
    """``(sync_key, body)`` for every target row in ``mapped``, then its columns that are no target fields.

    With a schema that lacks any synced field there is nothing valid to send, so
    the result is empty (see :func:`valid_operations` for the per-row report).
    """
    kept = [c for c in mapped.columns if c not in TARGET_COLUMNS]
    if missing_fields(keys):
        return mapped.where(F.lit(False)).select(
            F.col("identifier").alias("sync_key"), F.lit(None).cast("string").alias("body"), *kept
        )
    body = create_body(keys) if create else update_body(keys)
    return mapped.select(F.col("identifier").alias("sync_key"), body.alias("body"), *kept)


def target_matches(targets: DataFrame) -> DataFrame:
    """Per identifier, the smallest project id and the number of projects holding it."""
    return targets.groupBy("identifier").agg(
        F.min("target_id").alias("found_id"), F.count(F.lit(1)).cast("bigint").alias("hits")
    )


def needs_lookup(plan: DataFrame) -> DataFrame:
    """Planned creates, and updates whose state holds no project id."""
    return plan.where(
        (F.col("action") == CREATE) | ((F.col("action") == UPDATE) & F.col("target_id").isNull())
    )


def with_matches(plan: DataFrame, targets: DataFrame) -> DataFrame:
    """``plan`` with the project that each key identifies: ``found_id`` and ``hits`` (NULL if there is none).

    A plan with these columns can be routed without a join.  Any rows with a ``sync_key`` will
    do, so the columns can be added before the records are complete.
    """
    return plan.join(target_matches(targets).withColumnRenamed("identifier", "sync_key"), "sync_key", "left")


def target_lookup(plan: DataFrame, targets: DataFrame) -> DataFrame:
    """``(sync_key, found_id, hits)`` for every key that needs a project id."""
    return with_matches(needs_lookup(plan).select("sync_key"), targets).select(
        "sync_key", "found_id", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")
    )


# Routes of a planned operation.
ROUTE_CREATE = "create"
ROUTE_ADOPT = "adopt"
ROUTE_UPDATE = "update"


def create_or_adopt(plan: DataFrame, lookup: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Route each planned create or update: patch the known project (``update``),
    adopt one found by identifier (``adopt``), or ``create`` a new one.

    Without ``lookup``, the plan must come from :func:`with_matches`.  The columns
    ``keep`` of the plan follow at the end.
    """
    j = plan.where(F.col("action").isin(CREATE, UPDATE))
    if lookup is not None:
        j = j.select("sync_key", "action", "target_id", *keep).join(lookup.select("sync_key", "found_id"), "sync_key", "left")
    route = (
        F.when(F.col("target_id").isNotNull(), F.lit(ROUTE_UPDATE))
        .when(F.col("found_id").isNotNull(), F.lit(ROUTE_ADOPT))
        .otherwise(F.lit(ROUTE_CREATE))
    )
    return j.select(
        "sync_key",
        F.col("action").alias("planned"),
        route.alias("route"),
        F.coalesce("target_id", "found_id").alias("target_id"),
        *keep,
    )


def routed_targets(plan: DataFrame, as_of: str | dt.datetime, lookup: DataFrame | None = None) -> DataFrame:
    """:func:`planned_targets` with the ``route`` and ``target_id`` of :func:`create_or_adopt`."""
    return map_to_target(create_or_adopt(plan, lookup, tuple(RECORD_FIELDS)), as_of, keep=("route", "target_id"))


def lookup_path(key: Column) -> Column:
    """Tracker path that searches projects by identifier, percent-encoded."""
    filt = F.concat(
        F.lit('[{"name_and_identifier": {"operator": "=", "values": ['), jsontext.json_string(key), F.lit("]}}]")
    )
    return F.concat(F.lit(PROJECTS_PATH + "?filters="), jsontext.percent_encode(filt))


def task_lookup_path(tasks_path: Column, subject: Column) -> Column:
    """Tracker path that searches a project's tasks by subject, percent-encoded."""
    filt = F.concat(F.lit('[{"subject": {"operator": "~", "values": ['), jsontext.json_string(subject), F.lit("]}}]"))
    return F.concat(tasks_path, F.lit("?filters="), jsontext.percent_encode(filt))


def user_lookup_path(login: Column) -> Column:
    """Tracker path that searches users by login, percent-encoded."""
    filt = F.concat(F.lit('[{"login": {"operator": "=", "values": ['), jsontext.json_string(login), F.lit("]}}]"))
    return F.concat(F.lit(USERS_PATH + "?filters="), jsontext.percent_encode(filt))


def lookup_requests(plan: DataFrame) -> DataFrame:
    """Lookup paths for planned creates, when no tracker snapshot is at hand."""
    return plan.where(F.col("action") == CREATE).select("sync_key", lookup_path(F.col("sync_key")).alias("path"))


DRIFT_FIELDS = ["status", "active", "site_code", "address", "opened", "finished", "note", "billing_status",
                "administrator"]


def target_drift(mapped: DataFrame, state: DataFrame, targets: DataFrame) -> DataFrame:
    """Fields where the tracker project differs from what the source record maps to.

    Pairs: target rows whose state row holds a project id present in the snapshot.
    One output row per differing field (NULL equals only NULL), values as text.
    """
    ids = state.where(F.col("target_id").isNotNull()).select(F.col("sync_key").alias("identifier"), "target_id")
    src = mapped.join(ids, "identifier", "inner")
    tgt = targets.select("target_id", *[F.col(c).alias(f"t_{c}") for c in DRIFT_FIELDS])
    pairs = src.join(tgt, "target_id", "inner")

    def as_text(c: Column) -> Column:
        return c.cast("string")

    cells = F.array(*[
        F.struct(F.lit(f).alias("field"), as_text(F.col(f"t_{f}")).alias("target_value"),
                 as_text(F.col(f)).alias("source_value"))
        for f in DRIFT_FIELDS
    ])
    exploded = pairs.select(F.col("identifier").alias("sync_key"), "target_id", F.explode(cells).alias("c"))
    return exploded.where(~F.col("c.target_value").eqNullSafe(F.col("c.source_value"))).select(
        "sync_key", "target_id", "c.field", "c.target_value", "c.source_value"
    )


def rebuild_state(records: DataFrame, targets: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The sync state that the tracker's projects imply, for when the stored one is lost.

    One row per record whose key identifies a project (of several, the one with the
    smallest id).  Where the project holds what the record maps to, the record counts as
    synced with its fingerprint; otherwise the hashes are unknown and the key is pending.
    So the next run creates no project that exists and sends only what differs.
    """
    held = targets.groupBy(F.col("identifier").alias("sync_key")).agg(
        F.min(F.struct("target_id", "updated_at", "created_at", *DRIFT_FIELDS)).alias("held"))
    fields = records.where(F.length("sync_key") <= MAX_KEY_LENGTH).select(
        "sync_key", "fingerprint", is_mappable().alias("mappable"), F.struct(*target_fields(as_of)).alias("wanted"))
    same = F.col("mappable")
    for name in DRIFT_FIELDS:
        same = same & F.col(f"wanted.{name}").eqNullSafe(F.col(f"held.{name}"))
    in_step = fields.join(held, "sync_key").withColumn("in_step", same)
    synced = F.col("in_step")
    return in_step.select(
        "sync_key", "held.target_id",
        F.when(synced, F.col("fingerprint")).alias("current_hash"),
        F.when(synced, F.col("fingerprint")).alias("last_sync_hash"),
        F.when(synced, F.lit(SYNCED)).otherwise(F.lit(PENDING)).alias("sync_status"),
        F.when(synced, F.col("held.updated_at")).alias("last_sync_at"),
        "held.updated_at", "held.created_at",
    )


def target_reconcile(state: DataFrame, targets: DataFrame) -> DataFrame:
    """Findings between state and tracker snapshot: ``missing_in_target``,
    ``identifier_mismatch`` and ``unmanaged``, from one full outer join on the id."""
    s = state.where(F.col("target_id").isNotNull()).select("sync_key", "target_id", F.lit(True).alias("_s"))
    t = targets.select("target_id", "identifier", F.lit(True).alias("_t"))
    j = s.join(t, "target_id", "full_outer")
    issue = (
        F.when(F.col("_t").isNull(), F.lit("missing_in_target"))
        .when(F.col("_s").isNull(), F.lit("unmanaged"))
        .when(~F.col("identifier").eqNullSafe(F.col("sync_key")), F.lit("identifier_mismatch"))
    )
    return j.select(issue.alias("issue"), "target_id", "sync_key", "identifier").where(F.col("issue").isNotNull())


def valid_operations(plan: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Per planned create or update: the missing custom fields of the chosen schema.

    The same schema applies to every row, so the error list is a literal.
    """
    errors = [f"missing custom field: {n}" for n in missing_fields(keys)]
    arr = F.array(*[F.lit(e) for e in errors]) if errors else F.array().cast("array<string>")
    return plan.where(F.col("action").isin(CREATE, UPDATE)).select(
        "sync_key", "action", F.lit(not errors).alias("valid"), arr.alias("errors"),
        F.lit(", ".join(errors)).alias("error_text"),
    )
