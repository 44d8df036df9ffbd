"""Jobs that run one step of the extract, or one column rule, over whole tables.

The full jobs in :mod:`syncframe.plans.queries` compose these steps; running a
step on its own shows what it contributes (which links a job keeps, which site a
code matches, how a rule renders every value in the data) and lets each be
checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncframe.functions import dates, text
from syncframe.operators import changes, extract, skew, targets
from syncframe.plans.common import STANDARD, RunParams, Sources, deduped_of, extract_of, load_state
from syncframe.sources.tables import read_table

_SITE_TEXT = ["site_name", "location", "postcode", "town", "province"]


def _current(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return extract.current_jobs(read_table(spark, root, "jobs"), columns)


def state_scan(spark: SparkSession, root: str) -> DataFrame:
    """The sync state as typed rows (an empty typed table when there is none yet)."""
    return load_state(spark, root)


def join_job_sites(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Every scoped job with each of its links (code as stored); NULL code without links."""
    scoped = extract.filter_scope(_current(spark, root, ["doc_state", "job_year", "company_id"]), p.company)
    links = read_table(spark, root, "job_sites")
    (hot,) = skew.hot_keys((links, F.col("job_id")))
    joined = extract.jobs_with_links(scoped.select("job_id"), extract.counted_links(links), hot)
    return skew.repeat_rows(joined, "link_copies").select("job_id", F.col("link_code").alias("site_code"))


def join_sites(spark: SparkSession, root: str) -> DataFrame:
    """Every link with the site its code matches (trailing spaces ignored, case kept);
    ``''`` fields and a lone-space street when it matches none.

    A link that is stored many times is joined once.
    """
    links = read_table(spark, root, "job_sites")
    sites = read_table(spark, root, "sites").select(
        F.rtrim("site_code").alias("match_code"), *_SITE_TEXT, "street_prefix", "street")
    code = F.rtrim("site_code")
    (hot,) = skew.hot_keys((links, code))
    counted = links.groupBy("job_id", "site_code").agg(F.count(F.lit(1)).alias("link_copies"))
    j = skew.repeat_rows(skew.salted_left_join(counted, sites, code, "match_code", hot), "link_copies")
    return j.select(
        "job_id", "site_code",
        *[text.blank_if_null(F.col(c)).alias(c) for c in ["site_name"]],
        text.street_line(F.col("street_prefix"), F.col("street")).alias("street"),
        *[text.blank_if_null(F.col(c)).alias(c) for c in _SITE_TEXT[1:]],
    )


def join_admins(spark: SparkSession, root: str) -> DataFrame:
    """Every site with its administrator's name, phones and e-mail lists (``''`` when unknown)."""
    admins = read_table(spark, root, "admins")
    rows = admins.select(
        "admin_id", text.admin_name(F.col("admin_name"), F.col("external_name")).alias("admin_name"),
        text.blank_if_null(F.col("office_phone")).alias("office_phone"),
        text.blank_if_null(F.col("mobile")).alias("mobile"),
    ).join(extract.admin_email_lists(admins, read_table(spark, root, "emails")), "admin_id", "left")
    sites = read_table(spark, root, "sites").select("site_code", F.col("admin_id").alias("site_admin_id"))
    admin = F.col("site_admin_id")
    (hot,) = skew.hot_keys((sites, admin))
    j = skew.salted_left_join(sites, rows, admin, "admin_id", hot)
    return j.select(
        "site_code", F.col("site_admin_id").alias("admin_id"),
        *[text.blank_if_null(F.col(c)).alias(c)
          for c in ["admin_name", "office_phone", "mobile", "emails", "certified_emails"]],
    )


def job_number(spark: SparkSession, root: str) -> DataFrame:
    """Job number of every current job: ``prefix/serial`` or the serial alone."""
    cur = _current(spark, root, ["prefix", "serial_no"])
    return cur.select("job_id", "prefix", "serial_no",
                      text.job_number(F.col("prefix"), F.col("serial_no")).alias("job_number"))


def job_status(spark: SparkSession, root: str) -> DataFrame:
    """Job status label of every current job from its document state."""
    cur = _current(spark, root, ["doc_state"])
    return cur.select("job_id", "doc_state", text.job_status(F.col("doc_state")).alias("job_status"))


def billing_status(spark: SparkSession, root: str) -> DataFrame:
    """Billing status of every current job from its invoiced flag and invoice total."""
    return extract.job_billing(_current(spark, root, ["invoiced"]), read_table(spark, root, "invoices"))


def format_dmy(spark: SparkSession, root: str) -> DataFrame:
    """Opening (NULL when absent) and end (``''`` when absent) dates of every current job as dd/MM/yyyy."""
    cur = _current(spark, root, ["opened_at", "finished_at"])
    return cur.select("job_id", dates.format_dmy(F.col("opened_at")).alias("opened"),
                      text.blank_if_null(dates.format_dmy(F.col("finished_at"))).alias("finished"))


def parse_dmy(spark: SparkSession, root: str) -> DataFrame:
    """The dd/MM/yyyy texts of every current job parsed back to dates (blank gives NULL)."""
    return format_dmy(spark, root).select(
        "job_id", dates.parse_dmy(F.col("opened")).alias("opened_on"),
        dates.parse_dmy(F.col("finished")).alias("finished_on"))


def format_iso(spark: SparkSession, root: str) -> DataFrame:
    """The dates of every current job as ``yyyy-MM-ddT00:00:00`` (``''`` when absent)."""
    return parse_dmy(spark, root).select(
        "job_id", dates.format_iso(F.col("opened_on")).alias("opened"),
        dates.format_iso(F.col("finished_on")).alias("finished"))


def null_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Site texts with NULL as ``''``, as the extract carries them."""
    sites = read_table(spark, root, "sites")
    return sites.select("site_code", *[text.blank_if_null(F.col(c)).alias(c) for c in _SITE_TEXT])


def street_line(spark: SparkSession, root: str) -> DataFrame:
    """Street line of every site: prefix, one space, street."""
    sites = read_table(spark, root, "sites")
    return sites.select("site_code", text.street_line(F.col("street_prefix"), F.col("street")).alias("street"))


def admin_name(spark: SparkSession, root: str) -> DataFrame:
    """Administrator names without trailing spaces, ``''`` when absent."""
    admins = read_table(spark, root, "admins")
    return admins.select("admin_id", text.admin_name(F.col("admin_name"), F.col("external_name")).alias("admin_name"))


def address_block(spark: SparkSession, root: str) -> DataFrame:
    """The address text sent for every site: name, then street, postcode and province."""
    name, postcode, province = (text.blank_if_null(F.col(c)) for c in ("site_name", "postcode", "province"))
    street = text.street_line(F.col("street_prefix"), F.col("street"))
    return read_table(spark, root, "sites").select(
        "site_code", text.address_block(name, street, postcode, province).alias("address"))


def contact_block(spark: SparkSession, root: str) -> DataFrame:
    """The administrator text sent for every administrator: name, phone, mobile, e-mails."""
    admins = read_table(spark, root, "admins")
    rows = admins.select("admin_id", "admin_name", "external_name", "office_phone", "mobile").join(
        extract.admin_email_lists(admins, read_table(spark, root, "emails")), "admin_id", "left")
    block = text.contact_block(text.admin_name(F.col("admin_name"), F.col("external_name")),
                               F.col("office_phone"), F.col("mobile"), F.col("emails"))
    return rows.select("admin_id", block.alias("administrator"))


def sync_key(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Sync key of every extract row: ``{job_id}-{site_code}``."""
    ex = extract_of(Sources.load(spark, root), p.company, with_description=False)
    return ex.select("job_id", "site_code", changes.sync_key(F.col("job_id"), F.col("site_code")).alias("sync_key"))


def target_status(spark: SparkSession, root: str, p: RunParams = STANDARD) -> DataFrame:
    """Tracker status code and active flag of every mappable deduplicated record."""
    mapped = targets.map_to_target(deduped_of(Sources.load(spark, root), p.company), p.as_of)
    return mapped.select(F.col("identifier").alias("sync_key"), "status", "active")


def status_link(spark: SparkSession, root: str) -> DataFrame:
    """The status link (href and title) of every tracker project's status."""
    tg = read_table(spark, root, "targets")
    link = targets.status_link(F.col("status"))
    return tg.select("target_id", "status", link.getField("href").alias("href"), link.getField("title").alias("title"))
