"""Shared building blocks of the jobs: loading inputs with declared schemas and the
chain extract → records → deduplicated records → plan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.operators import changes, extract, targets
from syncframe.sources.tables import read_optional_table, read_table


@dataclass(frozen=True)
class RunParams:
    """Parameters of one sync run.

    ``as_of`` decides which open jobs have not started yet, ``run_ts`` stamps state
    changes.  Both are explicit so that a rerun reproduces the same output; the
    defaults are the fixed values of the reproducible standard run.  ``retry`` plans
    keys again whose last delivery failed; ``templates`` sends the standard tasks of
    new projects.
    """

    as_of: str = "2026-07-01 00:00:00"
    run_ts: str = "2027-01-01 00:00:00"
    company: int = 1
    schema_id: int = 6
    min_date: str = "2024-01-01"
    max_attempts: int = 3
    retry: bool = False
    templates: bool = True

    @staticmethod
    def now(**overrides) -> "RunParams":
        """Parameters of a live run: ``as_of`` and ``run_ts`` are the current UTC time."""
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S")
        return RunParams(**{"as_of": stamp, "run_ts": stamp, **overrides})


STANDARD = RunParams()


@dataclass
class Sources:
    """The six source exports, read with their declared schemas."""

    jobs: DataFrame
    job_sites: DataFrame
    sites: DataFrame
    admins: DataFrame
    emails: DataFrame
    invoices: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in ("jobs", "job_sites", "sites", "admins", "emails", "invoices")}

    @staticmethod
    def load(spark: SparkSession, root: str) -> "Sources":
        return Sources(*(read_table(spark, root, n) for n in
                         ("jobs", "job_sites", "sites", "admins", "emails", "invoices")))


def load_state(spark: SparkSession, root: str) -> DataFrame:
    """The sync state of earlier runs; a missing table counts as empty."""
    return read_optional_table(spark, root, "sync_state")


def extract_of(src: Sources, company: int, with_description: bool = True) -> DataFrame:
    return extract.extract_projects(
        src.jobs, src.job_sites, src.sites, src.admins, src.emails, src.invoices,
        company=company, with_description=with_description,
    )


def keyed_records_of(src: Sources, company: int, jobs: DataFrame | None = None) -> DataFrame:
    """Nested records with sync key and fingerprint (description never read).

    A repeated link is one record, with the number of its ``link_copies``.  ``jobs``
    takes the place of the newest export of every job.
    """
    if jobs is None:
        jobs = extract.current_jobs(src.jobs, [c for c in extract.JOB_COLUMNS if c != "description"])
    flat = extract.flat_records(extract.filter_scope(jobs, company), src.job_sites, src.sites, src.admins, src.emails,
                                src.invoices)
    return changes.fingerprint_records(extract.nest_record(flat))


def deduped_of(src: Sources, company: int, fields: list[str] = changes.RECORD_FIELDS,
               add: Callable[[DataFrame], DataFrame] = lambda keys: keys) -> DataFrame:
    """One record per sync key, with those ``fields`` that later steps need.

    ``add`` joins columns by ``sync_key`` before the records are complete, when that moves the least data.
    """
    jobs = extract.current_jobs(src.jobs, [c for c in extract.JOB_COLUMNS if c != "description"])
    key = changes.sync_key(F.col("job_id"), F.col("link_code"))
    flat = extract.flat_keys(extract.filter_scope(jobs, company), src.job_sites, src.sites, src.admins, src.emails,
                             src.invoices, lambda rows: add(rows.withColumn("sync_key", key)))
    return changes.dedupe_keys(changes.fingerprint_sites(extract.nest_record(flat)), fields=fields)


def plan_of(src: Sources, state: DataFrame, company: int, fields: list[str] = changes.RECORD_FIELDS,
            retry: bool = False, projects: DataFrame | None = None) -> DataFrame:
    """The plan, with those ``fields`` of each record that later steps need.

    With a table of the tracker's ``projects``, also the one that each key identifies
    (:func:`~syncframe.operators.targets.with_matches`).
    """
    def add(keys: DataFrame) -> DataFrame:
        known = changes.with_state(keys, state)
        return known if projects is None else targets.with_matches(known, projects)

    return changes.plan_sync(deduped_of(src, company, fields, add), retry=retry)
