"""Source extract: from raw job exports to one flat record per job and site.

Plan shape (see ``extract_projects``): the job side is keyed by ``job_id``
(current snapshot, invoice totals and links all join on it), while sites,
administrators and e-mail lists are first folded into one site directory keyed by
the site code.  The large link-level rows therefore take part in a single join
against the directory.  Site codes and administrators that hold a large share of
the rows are salted in their joins (``skew.salted_left_join``).  No explicit
broadcast hints: every table here grows with the data, so Spark/AQE broadcast
only what they measure under the threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from syncframe.functions import dates, text
from syncframe.operators import skew

JOB_COLUMNS = [
    "job_id", "prefix", "serial_no", "opened_at", "finished_at", "description", "doc_state",
    "invoiced", "note", "job_year", "company_id", "exported_at",
]

# The administrator owner kind in the e-mail table.
ADMIN_OWNER_KIND = 3
# E-mail lists are cut to this many characters.
EMAIL_LIST_LIMIT = 1000
# Every address after the first adds at least the two-character separator, so the
# first LIMIT characters never depend on more than LIMIT // 2 + 1 addresses.
EMAIL_LIST_KEEP = EMAIL_LIST_LIMIT // 2 + 1
EMAIL_SEPARATOR = "; "
# Order of addresses in a list: code point order unless a collation is chosen
# (for instance "UTF8_LCASE" or "UNICODE_CI" to match a case-insensitive source).
BINARY = "UTF8_BINARY"


def _address_order(collation: str) -> list[Column]:
    if collation == BINARY:
        return [F.col("address")]
    return [F.collate(F.col("address"), collation), F.col("address")]


def current_jobs(jobs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest export of every job: one row per ``job_id`` with the greatest ``exported_at``.

    A ``max`` over a struct led by ``exported_at`` is an aggregate with map-side
    partial aggregation (sort-based, as the buffer holds strings), so even a job
    exported millions of times reduces to one row per map partition before the
    shuffle.  Exact repeats share
    ``exported_at`` and are identical, so ties cannot change the result.
    """
    wanted = [c for c in (columns or JOB_COLUMNS) if c not in ("job_id", "exported_at")]
    newest = F.max(F.struct("exported_at", *wanted)).alias("newest")
    out = jobs.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(newest)
    keep = [c for c in JOB_COLUMNS if c in wanted or c in ("job_id", "exported_at")]
    return out.select(*[F.col("job_id") if c == "job_id" else F.col(f"newest.{c}").alias(c) for c in keep])


def filter_scope(current: DataFrame, company: int = 1) -> DataFrame:
    """Jobs in sync scope: a real year (not 0), document state up to 5, the given company.

    A NULL in any of the three drops the job.  Apply to current versions only: a job
    whose newest export left the scope must leave it.
    """
    return current.where((F.col("job_year") != 0) & (F.col("doc_state") <= 5) & (F.col("company_id") == company))


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """``(job_id, total)``: exact decimal sum of taxable amounts; NULL when only NULL amounts."""
    return (
        invoices.where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(F.sum("taxable_amount").alias("total"))
    )


def job_billing(current: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every current job with its invoice total and the billing status they imply."""
    totals = invoice_totals(invoices)
    return current.select("job_id", "invoiced").join(totals, "job_id", "left").select(
        "job_id", "invoiced", "total", text.billing_status(F.col("invoiced"), F.col("total")).alias("billing_status")
    )


def _admin_addresses(emails: DataFrame) -> DataFrame:
    return emails.where(
        (F.col("owner_kind") == ADMIN_OWNER_KIND)
        & F.col("certified").isin(0, 1)
        & F.col("address").isNotNull()
        & F.col("owner_id").isNotNull()
    ).select(F.col("owner_id").alias("admin_id"), "certified", "address")


def email_lists(emails: DataFrame, collation: str = BINARY) -> DataFrame:
    """``(admin_id, emails, certified_emails)`` for every administrator owning addresses.

    Each list: the addresses sorted by code point, XML-escaped, joined by ``'; '`` and
    cut to 1000 characters.  Only the first 501 addresses of a list can reach the
    cut, so a bounded ``row_number`` keeps exactly those; Spark runs that limit on
    the map side too (``WindowGroupLimit``), which keeps a hot administrator from
    shipping all of its addresses to one task.  Each kept address is also cut to
    1000 characters before escaping, which cannot change the cut list.
    """
    pos = F.row_number().over(Window.partitionBy("admin_id", "certified").orderBy(*_address_order(collation)))
    kept = _admin_addresses(emails).withColumn("pos", pos).where(F.col("pos") <= EMAIL_LIST_KEEP)
    item = F.struct("pos", text.xml_escape(F.substring("address", 1, EMAIL_LIST_LIMIT)).alias("text"))

    def joined(flag: int) -> Column:
        items = F.array_sort(F.collect_list(F.when(F.col("certified") == flag, item)))
        whole = F.array_join(F.transform(items, lambda x: x.getField("text")), EMAIL_SEPARATOR)
        return F.substring(whole, 1, EMAIL_LIST_LIMIT)

    return kept.groupBy("admin_id").agg(joined(0).alias("emails"), joined(1).alias("certified_emails"))


def admin_email_lists(admins: DataFrame, emails: DataFrame, collation: str = BINARY) -> DataFrame:
    """One row per administrator with both lists (``''`` when it owns no addresses)."""
    lists = email_lists(emails, collation)
    return admins.select("admin_id").join(lists, "admin_id", "left").select(
        "admin_id",
        F.coalesce("emails", F.lit("")).alias("emails"),
        F.coalesce("certified_emails", F.lit("")).alias("certified_emails"),
    )


def email_list_truncation(admins: DataFrame, emails: DataFrame, collation: str = BINARY) -> DataFrame:
    """Administrators whose uncut ordinary or certified list exceeds 1000 characters.

    ``full_length`` and ``addresses`` are plain aggregates over all addresses; the
    number kept whole only depends on the first 501 addresses, as in :func:`email_lists`.
    Only the long lists are looked up among the administrators, never single addresses.
    """
    addr = _admin_addresses(emails)
    esc_len = F.length(text.xml_escape(F.col("address")))
    sep = len(EMAIL_SEPARATOR)
    totals = addr.groupBy("admin_id", "certified").agg(
        (F.sum(esc_len) + F.lit(sep) * (F.count(F.lit(1)) - 1)).alias("full_length"),
        F.count(F.lit(1)).alias("addresses"),
    ).where(F.col("full_length") > EMAIL_LIST_LIMIT).join(admins.select("admin_id"), "admin_id", "left_semi")
    w = Window.partitionBy("admin_id", "certified").orderBy(*_address_order(collation))
    ranked = addr.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= EMAIL_LIST_KEEP)
    running = Window.partitionBy("admin_id", "certified").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    ends = ranked.withColumn("end", F.sum(esc_len + sep).over(running) - sep)
    whole = ends.groupBy("admin_id", "certified").agg(
        F.count_if(F.col("end") <= EMAIL_LIST_LIMIT).alias("whole")
    )
    return totals.join(whole, ["admin_id", "certified"], "left").select(
        "admin_id",
        F.when(F.col("certified") == 1, F.lit("certified")).otherwise(F.lit("ordinary")).alias("list"),
        F.col("full_length").cast("bigint").alias("full_length"),
        F.col("addresses").cast("bigint"),
        (F.col("addresses") - F.coalesce("whole", F.lit(0))).cast("bigint").alias("lost"),
    )


def site_directory(sites: DataFrame, admins: DataFrame, emails: DataFrame, hot_admins: dict,
                   use_external_name: bool = False, collation: str = BINARY) -> DataFrame:
    """Sites with their administrator's contact data and e-mail lists, keyed by the
    site code without trailing spaces (``match_code``).

    Sites, administrators and lists are joined at site grain, before the much larger
    link rows see them, so a hot administrator only repeats across its sites (and
    is salted there when it holds a large share of them).
    """
    admin_rows = admins.select(
        "admin_id",
        text.admin_name(F.col("admin_name"), F.col("external_name"), use_external_name).alias("admin_name"),
        text.blank_if_null(F.col("office_phone")).alias("office_phone"),
        text.blank_if_null(F.col("mobile")).alias("mobile"),
    ).join(email_lists(emails, collation), "admin_id", "left")
    s = sites.select(
        F.rtrim("site_code").alias("match_code"),
        text.blank_if_null(F.col("site_name")).alias("site_name"),
        text.street_line(F.col("street_prefix"), F.col("street")).alias("street"),
        text.blank_if_null(F.col("location")).alias("location"),
        text.blank_if_null(F.col("postcode")).alias("postcode"),
        text.blank_if_null(F.col("town")).alias("town"),
        text.blank_if_null(F.col("province")).alias("province"),
        F.col("admin_id").alias("site_admin_id"),
    ).where(F.col("match_code").isNotNull())
    joined = skew.salted_left_join(s, admin_rows, F.col("site_admin_id"), "admin_id", hot_admins)
    return joined.select(
        "match_code", "site_name", "street", "location", "postcode", "town", "province",
        text.blank_if_null(F.col("admin_name")).alias("admin_name"),
        text.blank_if_null(F.col("office_phone")).alias("office_phone"),
        text.blank_if_null(F.col("mobile")).alias("mobile"),
        text.blank_if_null(F.col("emails")).alias("emails"),
        text.blank_if_null(F.col("certified_emails")).alias("certified_emails"),
    )


def counted_links(job_sites: DataFrame) -> DataFrame:
    """Each different link of a job once, with the number of its ``link_copies``."""
    return job_sites.where(F.col("job_id").isNotNull()).groupBy("job_id", F.col("site_code").alias("link_code")).agg(
        F.count(F.lit(1)).alias("link_copies"))


def jobs_with_links(job_side: DataFrame, links: DataFrame, hot_jobs: dict) -> DataFrame:
    """``job_side ⟕ links`` on ``job_id``, safe when one job holds many links.

    ``links`` comes from :func:`counted_links`; a job without links has one copy.
    Written as links ⋈ jobs (the links are the large side, salted for hot job ids,
    so only the few job rows are copied) plus the jobs without any link, found by
    an anti-join against the *distinct* linked job ids, which has no hot key left.
    """
    jobs_r = job_side.withColumnRenamed("job_id", "_job_id")
    with_links = skew.salted_left_join(links, jobs_r, F.col("job_id"), "_job_id", hot_jobs, how="inner").drop("_job_id")
    linked_ids = links.select("job_id").distinct()
    without = job_side.join(linked_ids, "job_id", "left_anti").withColumns(
        {"link_code": F.lit(None).cast("string"), "link_copies": F.lit(1).cast("bigint")})
    return with_links.unionByName(without, allowMissingColumns=True)


# What the site directory adds to a row.
SITE_COLUMNS = [
    "site_name", "street", "location", "postcode", "town", "province", "admin_name", "office_phone", "mobile", "emails",
    "certified_emails",
]

EXTRACT_COLUMNS = [
    "job_id", "job_number", "opened", "site_code", "site_name", "street", "location", "postcode", "town",
    "province", "admin_name", "office_phone", "mobile", "emails", "certified_emails", "description",
    "finished", "job_status", "billing_status", "note",
]


def extract_projects(
    jobs: DataFrame,
    job_sites: DataFrame,
    sites: DataFrame,
    admins: DataFrame,
    emails: DataFrame,
    invoices: DataFrame,
    company: int = 1,
    with_description: bool = True,
    hot_parts: int | None = None,
    use_external_name: bool = False,
    collation: str = BINARY,
) -> DataFrame:
    """The whole source extract: one flat row per scoped job and each of its links.

    Repeated links repeat rows; a job without links gives one row with site code
    ``''``.  Sites match on codes equal after removing trailing spaces (case
    counts) and the output keeps the link's code as stored.
    """
    cols = JOB_COLUMNS if with_description else [c for c in JOB_COLUMNS if c != "description"]
    scoped = filter_scope(current_jobs(jobs, cols), company)
    return skew.repeat_rows(flat_records(
        scoped, job_sites, sites, admins, emails, invoices, hot_parts, use_external_name, collation), "link_copies")


def flat_records(
    scoped: DataFrame,
    job_sites: DataFrame,
    sites: DataFrame,
    admins: DataFrame,
    emails: DataFrame,
    invoices: DataFrame,
    hot_parts: int | None = None,
    use_external_name: bool = False,
    collation: str = BINARY,
) -> DataFrame:
    """One flat row for each row of ``scoped`` and each different link of its job.

    ``link_copies`` says how often the link is stored.  A job may have several rows in
    ``scoped``; columns that are no job columns are kept at the end.
    """
    carried = [c for c in scoped.columns if c not in JOB_COLUMNS]
    hot_jobs, hot_codes, hot_admins = skew.hot_keys(
        (job_sites, F.col("job_id")), (job_sites, F.rtrim("site_code")), (sites, F.col("admin_id")), parts=hot_parts)
    job_side = scoped.join(invoice_totals(invoices), "job_id", "left")
    linked = jobs_with_links(job_side, counted_links(job_sites), hot_jobs)
    directory = site_directory(sites, admins, emails, hot_admins, use_external_name, collation)
    rows = skew.salted_left_join(linked, directory, F.rtrim(F.col("link_code")), "match_code", hot_codes)
    return _flat(rows, ["link_copies", *carried])


def _flat(rows: DataFrame, kept: list[str]) -> DataFrame:
    """The columns of the extract from joined rows, then those ``kept``."""
    with_description = "description" in rows.columns
    none = F.lit(" ")  # street of a row without a site: prefix '' + ' ' + street ''
    return rows.select(
        "job_id",
        text.job_number(F.col("prefix"), F.col("serial_no")).alias("job_number"),
        dates.format_dmy(F.col("opened_at")).alias("opened"),
        text.blank_if_null(F.col("link_code")).alias("site_code"),
        text.blank_if_null(F.col("site_name")).alias("site_name"),
        F.coalesce(F.col("street"), none).alias("street"),
        text.blank_if_null(F.col("location")).alias("location"),
        text.blank_if_null(F.col("postcode")).alias("postcode"),
        text.blank_if_null(F.col("town")).alias("town"),
        text.blank_if_null(F.col("province")).alias("province"),
        text.blank_if_null(F.col("admin_name")).alias("admin_name"),
        text.blank_if_null(F.col("office_phone")).alias("office_phone"),
        text.blank_if_null(F.col("mobile")).alias("mobile"),
        text.blank_if_null(F.col("emails")).alias("emails"),
        text.blank_if_null(F.col("certified_emails")).alias("certified_emails"),
        (F.col("description") if with_description else F.lit(None).cast("string")).alias("description"),
        text.blank_if_null(dates.format_dmy(F.col("finished_at"))).alias("finished"),
        text.job_status(F.col("doc_state")).alias("job_status"),
        text.billing_status(F.col("invoiced"), F.col("total")).alias("billing_status"),
        "note",
        *kept,
    )


def sites_by_code(directory: DataFrame) -> DataFrame:
    """``(match_code, named)``: the different sites that a code names, as records hold them, with their ``copies``.

    Codes that differ in trailing spaces only, and repeated administrators, give a code several.
    """
    rows = directory.select("match_code", _site().alias("site"), _admin().alias("admin")).repartition("match_code")
    counted = rows.groupBy("match_code", "site", "admin").agg(F.count(F.lit(1)).alias("copies"))
    return counted.groupBy("match_code").agg(F.collect_list(F.struct("site", "admin", "copies")).alias("named"))


def flat_keys(
    scoped: DataFrame,
    job_sites: DataFrame,
    sites: DataFrame,
    admins: DataFrame,
    emails: DataFrame,
    invoices: DataFrame,
    add: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """One flat row for each job and each different site code of its links, as a row without a site.

    The sites that the code names follow in ``named`` (see :func:`sites_by_code`; NULL if
    there are none).  ``coded_copies`` of the ``link_copies`` hold the code, the others NULL,
    which gives the same key as ``''``.  A row is all there is of its key, and it meets its site
    last: ``add`` joins what else is known of a key (``job_id``, ``link_code``) to the rows
    while they are small, so that whole records are neither shuffled nor sorted.
    """
    hot_jobs, hot_codes, hot_admins = skew.hot_keys(
        (job_sites, F.col("job_id")), (job_sites, F.rtrim("site_code")), (sites, F.col("admin_id")))
    job_side = scoped.join(invoice_totals(invoices), "job_id", "left")
    links = job_sites.where(F.col("job_id").isNotNull()).groupBy(
        "job_id", text.blank_if_null(F.col("site_code")).alias("link_code")).agg(
        F.count(F.lit(1)).alias("link_copies"), F.count("site_code").alias("coded_copies"))
    linked = jobs_with_links(job_side, links, hot_jobs).withColumns({
        "link_code": text.blank_if_null(F.col("link_code")), "coded_copies": F.coalesce("coded_copies", F.lit(0))})
    known = add(linked)
    named = sites_by_code(site_directory(sites, admins, emails, hot_admins))
    code = F.when(F.col("coded_copies") > 0, F.rtrim("link_code"))
    rows = skew.salted_left_join(known, named, code, "match_code", hot_codes)
    added = [c for c in known.columns if c not in linked.columns]
    no_site = {c: F.lit(None).cast("string") for c in SITE_COLUMNS}
    return _flat(rows.withColumns(no_site), ["link_copies", "coded_copies", "named", *added])


def _site() -> Column:
    """The site of a record, from the extract's columns."""
    return F.struct(F.col("site_name").alias("name"), "street", "location", "postcode", "town", "province")


def _admin() -> Column:
    """The administrator of a record, from the extract's columns."""
    return F.struct(
        F.col("admin_name").alias("name"),
        F.col("office_phone").alias("phone"),
        "mobile",
        "emails",
        F.lit("").alias("certified_emails"),
    )


def nest_record(extract: DataFrame) -> DataFrame:
    """Typed nested record of every extract row (repeats kept).

    Dates are parsed back from their ``dd/MM/yyyy`` text, NULL texts become ``''``,
    a NULL job number becomes the text ``None``, the certified e-mail list is always
    ``''`` and the description is dropped.  Columns beyond those of the extract are kept.
    """
    return extract.select(
        F.col("job_id").cast("string").alias("job_id"),
        F.coalesce(F.col("job_number"), F.lit("None")).alias("job_number"),
        "site_code",
        dates.parse_dmy(F.col("opened")).alias("opened_on"),
        dates.parse_dmy(F.col("finished")).alias("finished_on"),
        "job_status",
        "billing_status",
        text.blank_if_null(F.col("note")).alias("note"),
        _site().alias("site"),
        _admin().alias("admin"),
        *[c for c in extract.columns if c not in EXTRACT_COLUMNS],
    )


def reference_integrity(
    jobs: DataFrame, job_sites: DataFrame, sites: DataFrame, admins: DataFrame, emails: DataFrame,
    invoices: DataFrame,
) -> DataFrame:
    """Six counts of dangling references between the source tables (repeats counted).

    References are counted per value first, so a value that many rows hold is one row
    of the anti-join against the keys of the table it refers to.
    """
    def dangling(name: str, rows: DataFrame, ref: Column, keys: Column | None = None,
                 known: DataFrame | None = None) -> DataFrame:
        counted = rows.groupBy(ref.alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        if known is not None:
            counted = counted.join(known.select(keys.alias("ref")).distinct(), "ref", "left_anti")
        return counted.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("dangling")).select(
            F.lit(name).alias("check"), "dangling")

    job_id, admin_id, owner_id = F.col("job_id"), F.col("admin_id"), F.col("owner_id")
    code = F.rtrim("site_code")
    admin_emails = emails.where((F.col("owner_kind") == ADMIN_OWNER_KIND) & owner_id.isNotNull())
    parts = [
        dangling("link_unknown_job", job_sites, job_id, job_id, jobs),
        dangling("link_null_code", job_sites.where(F.col("site_code").isNull()), code),
        dangling("link_unknown_site", job_sites.where(F.col("site_code").isNotNull()), code, code, sites),
        dangling("site_unknown_admin", sites.where(admin_id.isNotNull()), admin_id, admin_id, admins),
        dangling("invoice_unknown_job", invoices.where(job_id.isNotNull()), job_id, job_id, jobs),
        dangling("email_unknown_admin", admin_emails, owner_id, admin_id, admins),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
