"""Users run through the same change-detection core as projects: fingerprint,
compare with user state, insert or update state, and build tracker payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncframe.functions.hashing import user_fingerprint as _user_fp
from syncframe.operators import state as st
from syncframe.operators.changes import CREATE, ERROR, PENDING, SYNCED, UNCHANGED, UPDATE
from syncframe.operators.delivery import KIND_CREATE, KIND_PATCH, PHASE_CREATE, PHASE_UPDATE, request_id
from syncframe.operators.metrics import ERROR_MESSAGE_LIMIT, NO_RESPONSE
from syncframe.operators.targets import USERS_PATH
from syncframe.schemas import USER_STATE_COLUMNS

# Name of the tracker custom field that carries a user's phone number.
PHONE_FIELD = "Numero"
USER_STATUS_ACTIVE = "active"
USER_STATUS_LOCKED = "locked"


def _fingerprint() -> Column:
    return _user_fp(F.col("is_active"), F.col("email"), F.col("first_name"), F.col("last_name"), F.col("phone"))


def user_fingerprints(users: DataFrame) -> DataFrame:
    """``(user_id, fingerprint)``: SHA-256 over the five synced fields only."""
    return users.select("user_id", _fingerprint().alias("fingerprint"))


def plan_user_sync(users: DataFrame, user_state: DataFrame) -> DataFrame:
    """Per user: create (unknown id), update (fingerprint differs) or unchanged."""
    fps = user_fingerprints(users)
    s = user_state.select(F.col("sync_key").alias("user_id"), "target_id", "current_hash", "sync_status",
                          F.lit(True).alias("_known"))
    j = fps.join(s, "user_id", "left")
    known = F.col("_known").isNotNull()
    same = F.coalesce(F.col("fingerprint") == F.col("current_hash"), F.lit(False))
    action = F.when(~known, F.lit(CREATE)).when(~same, F.lit(UPDATE)).otherwise(F.lit(UNCHANGED))
    return j.select("user_id", action.alias("action"), "fingerprint", "target_id", "sync_status")


def user_first_rows(users: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """First user state row of every user: fingerprint, ``pending``, no tracker id."""
    now = F.lit(str(run_ts)).cast("timestamp_ntz")
    return users.select(
        F.col("user_id").alias("sync_key"),
        F.lit(None).cast("bigint").alias("target_id"),
        "email",
        _fingerprint().alias("current_hash"),
        F.lit(None).cast("string").alias("last_sync_hash"),
        F.lit(PENDING).alias("sync_status"),
        F.lit(0).alias("sync_attempts"),
        F.lit(None).cast("string").alias("last_error"),
        F.lit(None).cast("timestamp_ntz").alias("last_sync_at"),
        now.alias("updated_at"),
        now.alias("created_at"),
    )


def user_state_insert(users: DataFrame, user_state: DataFrame, run_ts: str | dt.datetime):
    """Insert first rows for new users; existing keys are reported as conflicts."""
    return st.state_insert(user_state, user_first_rows(users, run_ts))


def user_state_update(users: DataFrame, user_state: DataFrame, run_ts: str | dt.datetime) -> DataFrame:
    """Every user state row; rows of known users get the fresh fingerprint and ``updated_at``."""
    now = F.lit(str(run_ts)).cast("timestamp_ntz")
    inc = user_fingerprints(users).select(
        F.col("user_id").alias("sync_key"), F.col("fingerprint").alias("current_hash"), now.alias("updated_at")
    )
    return st.state_update(user_state, inc, columns=["current_hash", "updated_at"])


def _body(password: str | None, phone_key: str | None) -> Column:
    """Tracker body of a user, without ``password`` if there is none.  The phone goes
    under ``phone_key`` only when it is non-empty."""
    base = [
        F.col("email").alias("login"),
        *([] if password is None else [F.lit(password).alias("password")]),
        F.col("first_name").alias("firstName"),
        F.col("last_name").alias("lastName"),
        F.col("email"),
        F.lit(False).alias("admin"),
        F.lit(USER_STATUS_ACTIVE).alias("status"),
    ]
    opts = {"ignoreNullFields": "false"}
    plain = F.to_json(F.struct(*base), opts)
    if phone_key is None:
        return plain
    has_phone = F.coalesce(F.col("phone") != "", F.lit(False))
    return F.when(has_phone, F.to_json(F.struct(*base, F.col("phone").alias(phone_key)), opts)).otherwise(plain)


def user_payload(users: DataFrame, password: str, phone_key: str | None) -> DataFrame:
    """Tracker user creation body.  ``password`` is the caller's value (there is no default)."""
    return users.select("user_id", _body(password, phone_key).alias("body"))


def user_requests(users: DataFrame, user_state: DataFrame, password: str, phone_key: str | None) -> DataFrame:
    """One request per user to create or update: first ``POST`` of users without a
    tracker id, then ``PATCH`` of the others, which never resets a password."""
    known = user_state.select(F.col("sync_key").alias("user_id"), "target_id", "current_hash", F.lit(True).alias("_known"))
    j = users.join(known, "user_id", "left")
    due = F.col("_known").isNull() | ~F.coalesce(_fingerprint() == F.col("current_hash"), F.lit(False))
    patch = F.col("target_id").isNotNull()
    path = F.when(patch, F.concat(F.lit(USERS_PATH + "/"), F.col("target_id").cast("string"))).otherwise(USERS_PATH)
    kind = F.when(patch, F.lit(KIND_PATCH)).otherwise(KIND_CREATE)
    return j.where(due).select(
        F.concat(kind, F.lit("-user-"), F.sha2(F.concat_ws("\u0001", "user_id", _fingerprint()), 256)).alias("request_id"),
        F.col("user_id").alias("sync_key"),
        kind.alias("kind"),
        F.when(patch, PHASE_UPDATE).otherwise(PHASE_CREATE).cast("int").alias("phase"),
        F.when(patch, F.lit("PATCH")).otherwise("POST").alias("method"),
        path.alias("path"),
        F.when(patch, _body(None, phone_key)).otherwise(_body(password, phone_key)).alias("body"),
    )


def fold_user_outcomes(users: DataFrame, user_state: DataFrame, requests: DataFrame, outcomes: DataFrame,
                       run_ts: str | dt.datetime) -> DataFrame:
    """The user state after a run: every row, and one for each user it did not hold.

    ``outcomes`` holds the latest outcome of a user; a request without one failed.
    Users without a request keep their row as it is.
    """
    now = F.lit(str(run_ts)).cast("timestamp_ntz")
    sent = requests.select(F.col("sync_key").alias("user_id")).join(
        users.select("user_id", F.col("email").alias("n_email"), _fingerprint().alias("n_hash")), "user_id")
    replies = outcomes.select(F.col("sync_key").alias("user_id"), "ok", F.col("target_id").alias("n_target"),
                              F.col("updated_at").alias("n_updated"), "message")
    sent = sent.join(replies, "user_id", "left").withColumn("ok", F.coalesce("ok", F.lit(False)))
    j = user_state.join(sent, F.col("sync_key") == F.col("user_id"), "full_outer")
    is_sent = F.col("user_id").isNotNull()
    ok, failed = is_sent & F.col("ok"), is_sent & ~F.col("ok")
    error = F.substring(F.coalesce("message", F.lit(NO_RESPONSE)), 1, ERROR_MESSAGE_LIMIT)
    new_values = {
        "sync_key": F.coalesce("sync_key", "user_id"),
        "target_id": F.when(ok, F.col("n_target")).otherwise(F.col("target_id")),
        "email": F.when(is_sent, F.col("n_email")).otherwise(F.col("email")),
        "current_hash": F.when(is_sent, F.col("n_hash")).otherwise(F.col("current_hash")),
        "last_sync_hash": F.when(ok, F.col("n_hash")).otherwise(F.col("last_sync_hash")),
        "sync_status": F.when(ok, F.lit(SYNCED)).when(failed, F.lit(ERROR)).otherwise(F.col("sync_status")),
        "sync_attempts": F.when(ok, 0).when(failed, F.coalesce("sync_attempts", F.lit(0)) + 1)
                          .otherwise(F.col("sync_attempts")).cast("int"),
        "last_error": F.when(failed, error).when(~is_sent, F.col("last_error")),
        "last_sync_at": F.when(ok, now).otherwise(F.col("last_sync_at")),
        "updated_at": F.when(ok, F.col("n_updated")).when(failed, now).otherwise(F.col("updated_at")),
        "created_at": F.when(F.col("sync_key").isNull(), now).otherwise(F.col("created_at")),
    }
    return j.select(*[new_values[c].alias(c) for c in USER_STATE_COLUMNS])


def lock_leavers(users: DataFrame, user_state: DataFrame) -> DataFrame:
    """One request per tracker account that no active user holds, to lock it.

    ``reason``: the account's user is ``inactive`` in the source or ``gone`` from it.
    Several state rows may hold one account; it stays open while any of them is active,
    and is reported under the smallest key otherwise.
    """
    people = users.select(F.col("user_id").alias("sync_key"), "is_active", F.lit(True).alias("_known"))
    held = user_state.where(F.col("target_id").isNotNull()).select("sync_key", "target_id").join(people, "sync_key", "left")
    accounts = held.groupBy("target_id").agg(
        F.max(F.coalesce("is_active", F.lit(False))).alias("_active"),
        F.min(F.struct("sync_key", F.col("_known").isNotNull().alias("known"))).alias("holder"),
    ).where(~F.col("_active"))
    path = F.concat(F.lit(USERS_PATH + "/"), F.col("target_id").cast("string"))
    return accounts.select(
        request_id(KIND_PATCH, path, F.lit(USER_STATUS_LOCKED)).alias("request_id"),
        "holder.sync_key",
        F.lit(KIND_PATCH).alias("kind"),
        F.lit(PHASE_UPDATE).alias("phase"),
        F.lit("PATCH").alias("method"),
        path.alias("path"),
        F.to_json(F.struct(F.lit(USER_STATUS_LOCKED).alias("status"))).alias("body"),
        "target_id",
        F.when(F.col("holder.known"), F.lit("inactive")).otherwise(F.lit("gone")).alias("reason"),
    )
