"""Requests to the tracker, their delivery and the decoding of its replies.

Requests are built as a table and written before anything is sent.  Delivery is
the only step where rows leave the JVM: each partition hands its requests to a
caller-supplied send function and yields one reply row per request.  The replies
are written once and read back, so later actions never re-send.

Spark runs a task again when its executor is lost, and a stopped run is started
again, so any request may be sent twice.  Patches can be repeated.  Before a project,
task or user is created, the tracker is asked for it, and what an earlier attempt made is
used instead of made again.  A repeated relation is refused by the tracker.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.functions.dates import utc_wall_clock
from syncframe.operators.targets import (CREATE_ONLY, PROJECTS_PATH, ROUTE_ADOPT, ROUTE_CREATE, ROUTE_UPDATE,
                                         USERS_PATH, lookup_path, task_lookup_path, user_lookup_path)

# Request kinds, as logged with the replies.
KIND_CREATE = "create"
KIND_PATCH = "patch"
KIND_LOOKUP = "lookup"
KIND_TASK = "task"
KIND_RELATION = "relation"

# Delivery phases: new projects and adoptions first, then updates, then the
# template tasks of new projects, then the links between those tasks.
PHASE_CREATE = 1
PHASE_UPDATE = 2
PHASE_TASKS = 3
PHASE_LINKS = 4


def request_id(kind: str, *parts: Column) -> Column:
    """Deterministic request id: kind plus a digest of what identifies the request."""
    return F.concat(F.lit(kind + "-"), F.substring(F.sha2(F.concat_ws("\u0001", *parts), 256), 1, 24))


def create_requests(create_bodies: DataFrame) -> DataFrame:
    """``POST /api/v3/projects`` for every key routed ``create`` (phase 1).

    ``create_bodies`` holds each key's ``body``, ``route`` and ``target_id``, as the
    payloads of :func:`~syncframe.operators.targets.routed_targets` do.
    """
    return create_bodies.where(F.col("route") == ROUTE_CREATE).select(
        request_id(KIND_CREATE, F.col("sync_key"), F.col("body")).alias("request_id"),
        "sync_key",
        F.lit(KIND_CREATE).alias("kind"),
        F.lit(PHASE_CREATE).alias("phase"),
        F.lit("POST").alias("method"),
        F.lit(PROJECTS_PATH).alias("path"),
        "body",
        "route",
        "target_id",
    )


def patch_requests(update_bodies: DataFrame) -> DataFrame:
    """``PATCH /api/v3/projects/{id}`` for keys routed ``adopt`` (phase 1) or ``update`` (phase 2).

    ``update_bodies`` has the columns that :func:`create_requests` takes.
    """
    rows = update_bodies.where(F.col("route").isin(ROUTE_ADOPT, ROUTE_UPDATE))
    path = F.concat(F.lit(PROJECTS_PATH + "/"), F.col("target_id").cast("string"))
    return rows.select(
        request_id(KIND_PATCH, F.col("sync_key"), path, F.col("body")).alias("request_id"),
        "sync_key",
        F.lit(KIND_PATCH).alias("kind"),
        F.when(F.col("route") == ROUTE_ADOPT, PHASE_CREATE).otherwise(PHASE_UPDATE).cast("int").alias("phase"),
        F.lit("PATCH").alias("method"),
        path.alias("path"),
        "body",
        "route",
        "target_id",
    )


REPLY_COLUMNS = ["request_id", "sync_key", "kind", "http_status", "content_type", "body", "transport_error",
                 "received_at"]
REPLY_SCHEMA = (
    "request_id string, sync_key string, kind string, http_status int, content_type string, body string, "
    "transport_error string, received_at timestamp_ntz"
)

# A send function takes (method, path, body, request_id) and returns
# (http_status, content_type, body); it may raise on transport failure.
SendFn = Callable[[str, str, str, str], tuple[int, str, str]]


class LookupFailed(RuntimeError):
    """The tracker did not say whether what a request creates exists, so it was not created."""


# Members of a create body that an update of the same thing leaves alone, by the member that identifies it.
# None: a thing that exists is left as it is.
UPDATE_LEAVES = {"identifier": CREATE_ONLY, "login": ["password"], "subject": None}


def _made_before(send: SendFn, req) -> dict | None:
    """What the tracker holds already of the thing that ``req`` creates.

    The tracker's searches also find other names and longer texts, so only an equal
    identifying member counts; of several such things it is the one with the lowest id.
    """
    status, _, body = send("GET", req.lookup, None, f"{KIND_LOOKUP}-{req.request_id}")
    if not 200 <= int(status) < 300:
        raise LookupFailed(f"HTTP {status}")
    wanted = json.loads(req.body)[req.identified_by]
    found = [e for e in json.loads(body)["_embedded"]["elements"] if e.get(req.identified_by) == wanted]
    return min(found, key=lambda e: e["id"], default=None)


def _exchange(send: SendFn, req) -> tuple[int, str, str]:
    """Send ``req``; what exists already is brought up to date instead of made again."""
    known = _made_before(send, req) if req.lookup else None
    if known is None:
        return send(req.method, req.path, req.body, req.request_id)
    left_alone = UPDATE_LEAVES[req.identified_by]
    if left_alone is None:
        return 200, "application/json", json.dumps(known)
    body = {k: v for k, v in json.loads(req.body).items() if k not in left_alone}
    return send("PATCH", f"{req.path}/{known['id']}", json.dumps(body), req.request_id)


def _send_one(send: SendFn, req) -> tuple:
    try:
        status, ctype, body = _exchange(send, req)
        reply = (int(status), ctype, body, None)
    except Exception as exc:  # one failed request must not stop the others
        reply = (None, None, None, f"{type(exc).__name__}: {exc}")
    return (req.request_id, req.sync_key, req.kind, *reply, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))


def _sender(send: SendFn, in_flight: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool = ThreadPoolExecutor(max_workers=in_flight) if in_flight > 1 else None
        try:
            for pdf in batches:
                reqs = list(pdf.itertuples(index=False))
                if pool is None:
                    out = [_send_one(send, r) for r in reqs]
                else:
                    out = list(pool.map(lambda r: _send_one(send, r), reqs))
                yield pd.DataFrame(out, columns=REPLY_COLUMNS).astype(
                    {"http_status": "Int32", "received_at": "datetime64[us]"})
        finally:
            if pool is not None:
                pool.shutdown()
    return run


def deliver_requests(requests: DataFrame, send: SendFn, parallelism: int, in_flight: int = 1) -> DataFrame:
    """Send every request through ``send`` and return one reply row per request.

    Each project, task and user is looked up just before it is created, so that a task
    that Spark repeats creates nothing twice.  Two copies of a task at the same time
    would defeat that, so speculative execution is refused.

    ``parallelism`` partitions (hashed by key) times ``in_flight`` requests per
    partition bound the concurrent load on the tracker; requests of one key stay
    in one partition.  ``received_at`` is the UTC time of each reply.  The caller must
    write the result before using it, so that it is computed, and sent, once:
    :class:`~syncframe.plans.outbox.Outbox` does.
    """
    if requests.sparkSession.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        raise RuntimeError("turn spark.speculation off to deliver requests: it runs tasks twice at the same time")
    creates, path = F.col("kind") == KIND_CREATE, F.col("path")

    def member(name: str) -> Column:
        return F.get_json_object("body", f"$.{name}")

    identified_by = F.when(creates & (path == PROJECTS_PATH), F.lit("identifier")).when(
        creates & (path == USERS_PATH) & member("login").isNotNull(), F.lit("login")).when(F.col("kind") == KIND_TASK, F.lit("subject"))
    lookup = F.when(identified_by == "identifier", lookup_path(member("identifier"))).when(
        identified_by == "login", user_lookup_path(member("login"))).when(
        identified_by == "subject", task_lookup_path(path, member("subject")))
    parts = requests.repartition(parallelism, "sync_key")
    return parts.select("request_id", "sync_key", "kind", "method", "path", "body", identified_by.alias("identified_by"),
                        lookup.alias("lookup")).mapInPandas(_sender(send, in_flight), REPLY_SCHEMA)


def found_projects(replies: DataFrame) -> DataFrame:
    """``(sync_key, found_id, hits)`` from the replies to lookups by identifier.

    A search also finds projects that are only named like the key; those don't count.
    """
    elements = F.from_json("body", "_embedded struct<elements array<struct<id bigint, identifier string>>>")
    exact = F.filter(elements["_embedded"]["elements"], lambda e: e["identifier"] == F.col("sync_key"))
    return replies.where(F.col("http_status").between(200, 299)).select(
        "sync_key", F.explode(exact).alias("e")).groupBy("sync_key").agg(
        F.min("e.id").alias("found_id"), F.count(F.lit(1)).cast("bigint").alias("hits"))


def undelivered_requests(requests: DataFrame, decoded: DataFrame) -> DataFrame:
    """The logged requests that never succeeded, for resuming a delivery.

    ``decoded`` holds the replies (:func:`decode_responses`); replies to other requests
    are ignored.  ``attempts`` counts a request's replies, the ``last_`` columns describe
    the newest.  ``superseded``: a later create or patch of the same key exists, so that
    sending this one again would bring back old values.
    """
    replies = decoded.groupBy("request_id").agg(
        F.max("ok").alias("_ok"),
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.max("received_at").alias("last_attempt_at"),
        F.max_by("message", "received_at").alias("last_message"),
    )
    writes = F.col("kind").isin(KIND_CREATE, KIND_PATCH)
    newest = requests.where(writes).groupBy("sync_key").agg(F.max("created_at").alias("_newest"))
    left = requests.join(replies, "request_id", "left").where(~F.coalesce("_ok", F.lit(False)))
    return left.join(newest, "sync_key", "left").select(
        "request_id", "sync_key", "kind", "method", "path", "body", "created_at",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        "last_attempt_at", "last_message",
        (writes & F.coalesce(F.col("_newest") > F.col("created_at"), F.lit(False))).alias("superseded"),
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """One outcome per distinct ``(request_id, received_at)``; exact repeats collapse.

    ``ok`` needs no transport error, HTTP 2xx, a JSON object body and ``_type`` other
    than ``Error``.  Success gives the project id (a lookup: the first element's id,
    NULL when nothing matched) and the tracker's timestamps as UTC wall-clock time;
    failure gives the error identifier and a message.  Bodies are parsed once as
    variants; HTML or truncated bodies parse to NULL and count as failures.
    """
    r = responses.dropDuplicates(["request_id", "received_at"])
    v = F.try_parse_json(F.col("body"))
    parsed = r.select("*", v.alias("v"))
    is_object = F.coalesce(F.schema_of_variant(F.col("v")).startswith("OBJECT"), F.lit(False))

    def get(path: str, typ: str) -> Column:
        return F.try_variant_get(F.col("v"), path, typ)

    not_error = F.coalesce(get("$._type", "string") != "Error", F.lit(True))
    ok = F.coalesce(
        F.col("transport_error").isNull() & F.col("http_status").between(200, 299) & is_object & not_error,
        F.lit(False),
    )
    nothing_found = F.coalesce((get("$.total", "bigint") == 0) & (get("$.count", "bigint") == 0), F.lit(False))
    found = F.when(nothing_found, F.lit(None).cast("bigint")).otherwise(get("$._embedded.elements[0].id", "bigint"))
    tid = F.when(F.col("kind") == KIND_LOOKUP, found).otherwise(get("$.id", "bigint"))
    message = F.coalesce(
        F.when(is_object, get("$.message", "string")),
        F.col("transport_error"),
        F.concat(F.lit("HTTP "), F.col("http_status").cast("string")),
    )
    return parsed.select(
        "request_id",
        "received_at",
        "sync_key",
        "kind",
        ok.alias("ok"),
        F.when(ok, tid).alias("target_id"),
        F.when(ok, utc_wall_clock(get("$.createdAt", "string"))).alias("created_at"),
        F.when(ok, utc_wall_clock(get("$.updatedAt", "string"))).alias("updated_at"),
        F.when(~ok & is_object, get("$.errorIdentifier", "string")).alias("error_identifier"),
        F.when(~ok, message).alias("message"),
    )
