"""DuckDB SQL stating what jobs of ``syncframe.plans.queries`` return, over the raw
tables registered as views under their own names.

The SQL is written independently of the Spark jobs: correlated subqueries and
window functions instead of the jobs' aggregate-then-join shapes, and no
bounded top-k for the e-mail lists.  The tests run each job and its SQL on the
same tables and compare the rows.  Standard run parameters: company 1,
``as_of`` 2026-07-01, ``run_ts`` 2027-01-01, ``min_date`` 2024-01-01.
"""

from __future__ import annotations

# Newest export per job.
CURRENT = """
cur AS (
  SELECT job_id, prefix, serial_no, opened_at, finished_at, description, doc_state, invoiced, note,
         job_year, company_id, exported_at
  FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY exported_at DESC) AS rn
        FROM jobs WHERE job_id IS NOT NULL)
  WHERE rn = 1
),
scoped AS (SELECT * FROM cur WHERE job_year <> 0 AND doc_state <= 5 AND company_id = 1)"""

# E-mail lists of every administrator, one correlated aggregate per list.
LISTS = """
admin_lists AS (
  SELECT a.admin_id,
    coalesce(substr((SELECT string_agg(replace(replace(replace(e.address, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                                      '; ' ORDER BY e.address)
                     FROM emails e WHERE e.owner_kind = 3 AND e.certified = 0 AND e.owner_id = a.admin_id
                       AND e.address IS NOT NULL), 1, 1000), '') AS emails,
    coalesce(substr((SELECT string_agg(replace(replace(replace(e.address, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
                                      '; ' ORDER BY e.address)
                     FROM emails e WHERE e.owner_kind = 3 AND e.certified = 1 AND e.owner_id = a.admin_id
                       AND e.address IS NOT NULL), 1, 1000), '') AS certified_emails
  FROM admins a
)"""

EXTRACT = """
extract AS (
  SELECT j.job_id,
    CASE WHEN length(rtrim(j.prefix, ' ')) > 0
         THEN j.prefix || '/' || coalesce(CAST(j.serial_no AS VARCHAR), '')
         ELSE CAST(j.serial_no AS VARCHAR) END AS job_number,
    strftime(j.opened_at, '%d/%m/%Y') AS opened,
    coalesce(l.site_code, '') AS site_code,
    coalesce(s.site_name, '') AS site_name,
    coalesce(s.street_prefix, '') || ' ' || coalesce(s.street, '') AS street,
    coalesce(s.location, '') AS location,
    coalesce(s.postcode, '') AS postcode,
    coalesce(s.town, '') AS town,
    coalesce(s.province, '') AS province,
    coalesce(rtrim(ad.admin_name, ' '), '') AS admin_name,
    coalesce(ad.office_phone, '') AS office_phone,
    coalesce(ad.mobile, '') AS mobile,
    coalesce(al.emails, '') AS emails,
    coalesce(al.certified_emails, '') AS certified_emails,
    j.description,
    coalesce(strftime(j.finished_at, '%d/%m/%Y'), '') AS finished,
    CASE j.doc_state WHEN 4 THEN 'Chiusa' WHEN 5 THEN 'Sospesa' ELSE 'Aperta' END AS job_status,
    CASE WHEN j.invoiced = 1 THEN 'Fatturato'
         WHEN (SELECT sum(i.taxable_amount) FROM invoices i WHERE i.job_id = j.job_id) > 0 THEN 'Acconto'
         ELSE 'Da fatturare' END AS billing_status,
    j.note
  FROM scoped j
  LEFT JOIN job_sites l ON l.job_id = j.job_id
  LEFT JOIN sites s ON rtrim(s.site_code, ' ') = rtrim(l.site_code, ' ')
  LEFT JOIN admins ad ON ad.admin_id = s.admin_id
  LEFT JOIN admin_lists al ON al.admin_id = ad.admin_id
)"""

# Nested-record fields (flattened) with key and fingerprint.
RECORDS = """
rec AS (
  SELECT job_id, coalesce(job_number, 'None') AS job_number, site_code,
    CAST(strptime(opened, '%d/%m/%Y') AS DATE) AS opened_on,
    CASE WHEN finished = '' THEN NULL ELSE CAST(strptime(finished, '%d/%m/%Y') AS DATE) END AS finished_on,
    job_status, billing_status, coalesce(note, '') AS note, site_name, street, location, postcode, town,
    province, admin_name, office_phone, mobile, emails
  FROM extract
),
fp AS (
  SELECT CAST(job_id AS VARCHAR) || '-' || site_code AS sync_key, *,
    sha256(concat_ws('_', job_number, site_code,
      coalesce(strftime(opened_on, '%Y-%m-%dT%H:%M:%S'), ''), coalesce(strftime(finished_on, '%Y-%m-%dT%H:%M:%S'), ''),
      job_status, billing_status, note, site_name, street, location, postcode, town, province,
      admin_name, office_phone, mobile, emails, '')) AS fingerprint
  FROM rec
),
dd AS (
  SELECT k.*, c.copies, c.versions
  FROM (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY sync_key ORDER BY fingerprint DESC) AS rn FROM fp)
        WHERE rn = 1) k
  JOIN (SELECT sync_key, count(*) AS copies, count(DISTINCT fingerprint) AS versions FROM fp GROUP BY sync_key) c
    ON c.sync_key = k.sync_key
),
plan AS (
  SELECT d.*,
    CASE WHEN length(d.sync_key) > 20 THEN 'reject'
         WHEN s.sync_key IS NOT NULL AND d.fingerprint = s.current_hash THEN 'unchanged'
         WHEN s.sync_key IS NULL AND d.job_status = 'Chiusa' THEN 'skip_closed'
         WHEN d.job_status = 'Aperta' AND d.opened_on IS NULL THEN 'reject'
         WHEN s.sync_key IS NULL THEN 'create'
         ELSE 'update' END AS action,
    s.target_id, s.sync_status, s.sync_key IS NOT NULL AS known
  FROM dd d LEFT JOIN sync_state s ON s.sync_key = d.sync_key
)"""

PLAN_CTES = "WITH " + ",".join([CURRENT, LISTS, EXTRACT, RECORDS])

TARGETS = """,
mapped AS (
  SELECT sync_key AS identifier, job_number AS name,
    CASE WHEN job_status = 'Chiusa' THEN 'finished'
         WHEN job_status = 'Aperta' AND CAST(opened_on AS TIMESTAMP) > TIMESTAMP '2026-07-01 00:00:00'
           THEN 'not_started'
         ELSE 'on_track' END AS status,
    job_status <> 'Chiusa' AS active, site_code,
    site_name || chr(10) || street || ', ' || postcode || ', ' || province AS address,
    coalesce(strftime(opened_on, '%Y-%m-%dT%H:%M:%S'), '') AS opened,
    coalesce(strftime(finished_on, '%Y-%m-%dT%H:%M:%S'), '') AS finished,
    note, billing_status,
    admin_name || chr(10) || office_phone || chr(10) || mobile || chr(10) || emails AS administrator
  FROM dd WHERE NOT (job_status = 'Aperta' AND opened_on IS NULL)
),
lookup AS (
  SELECT p.sync_key,
    (SELECT min(t.target_id) FROM targets t WHERE t.identifier = p.sync_key) AS found_id,
    (SELECT count(*) FROM targets t WHERE t.identifier = p.sync_key) AS hits
  FROM plan p WHERE p.action = 'create' OR (p.action = 'update' AND p.target_id IS NULL)
),
routes AS (
  SELECT p.sync_key, p.action AS planned,
    CASE WHEN p.target_id IS NOT NULL THEN 'update' WHEN l.found_id IS NOT NULL THEN 'adopt' ELSE 'create' END
      AS route,
    coalesce(p.target_id, l.found_id) AS target_id
  FROM plan p LEFT JOIN lookup l ON l.sync_key = p.sync_key
  WHERE p.action IN ('create', 'update')
)"""

ORPHANS = """,
orphans AS (
  SELECT s.sync_key, s.target_id, s.sync_status,
    CASE WHEN EXISTS (SELECT 1 FROM scoped j WHERE CAST(j.job_id AS VARCHAR) = split_part(s.sync_key, '-', 1))
         THEN 'site_changed' ELSE 'job_absent' END AS reason
  FROM sync_state s WHERE s.sync_key NOT IN (SELECT sync_key FROM dd)
)"""

STATE_CHANGES = """,
changed AS (
  SELECT s.sync_key, s.target_id, p.fingerprint AS current_hash, s.last_sync_hash,
    CASE WHEN s.sync_status = 'error' THEN 'error' ELSE 'pending' END AS sync_status,
    s.last_sync_at, TIMESTAMP '2027-01-01 00:00:00' AS updated_at, s.created_at
  FROM sync_state s JOIN plan p ON p.sync_key = s.sync_key AND p.action = 'update'
),
first_rows AS (
  SELECT sync_key, CAST(NULL AS BIGINT) AS target_id, fingerprint AS current_hash,
    CAST(NULL AS VARCHAR) AS last_sync_hash, 'pending' AS sync_status, CAST(NULL AS TIMESTAMP) AS last_sync_at,
    TIMESTAMP '2027-01-01 00:00:00' AS updated_at, TIMESTAMP '2027-01-01 00:00:00' AS created_at
  FROM plan WHERE action = 'create'
)"""

STATE_COLS = "sync_key, target_id, current_hash, last_sync_hash, sync_status, last_sync_at, updated_at, created_at"

# Custom-field keys per schema document (document order from json_keys).
FIELD_MAP = """
cfm AS (
  SELECT schema_id, name AS field_name, arg_max(key, pos) AS field_key
  FROM (
    SELECT schema_id, pos, key, json_extract_string(v, '$.name') AS name
    FROM (
      SELECT schema_id, pos, key, json_extract(doc, '$."' || key || '"') AS v
      FROM (
        SELECT schema_id, doc, unnest(json_keys(doc)) AS key, generate_subscripts(json_keys(doc), 1) AS pos
        FROM field_schemas WHERE doc IS NOT NULL AND json_valid(doc) AND json_type(doc) = 'OBJECT'
      )
      WHERE starts_with(key, 'customField')
    )
    WHERE json_type(v) = 'OBJECT' AND json_type(v, '$.name') = 'VARCHAR'
  )
  GROUP BY schema_id, name
)"""

# Decoded replies and the latest create/patch outcome per key.
DECODED = """
r AS (SELECT DISTINCT * FROM responses),
rp AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM r
),
rk AS (
  SELECT *, coalesce(transport_error IS NULL AND http_status BETWEEN 200 AND 299 AND doc IS NOT NULL
                     AND coalesce(json_extract_string(doc, '$._type') <> 'Error', true), false) AS ok
  FROM rp
),
decoded AS (
  SELECT request_id, received_at, sync_key, kind, ok,
    CASE WHEN ok THEN
      CASE WHEN kind = 'lookup' THEN
        CASE WHEN coalesce(TRY_CAST(json_extract(doc, '$.total') AS BIGINT) = 0
                           AND TRY_CAST(json_extract(doc, '$.count') AS BIGINT) = 0, false) THEN NULL
             ELSE TRY_CAST(json_extract(doc, '$._embedded.elements[0].id') AS BIGINT) END
      ELSE TRY_CAST(json_extract(doc, '$.id') AS BIGINT) END
    END AS target_id,
    CASE WHEN ok THEN TRY_CAST(replace(json_extract_string(doc, '$.createdAt'), 'Z', '') AS TIMESTAMP) END
      AS created_at,
    CASE WHEN ok THEN TRY_CAST(replace(json_extract_string(doc, '$.updatedAt'), 'Z', '') AS TIMESTAMP) END
      AS updated_at,
    CASE WHEN NOT ok AND doc IS NOT NULL THEN json_extract_string(doc, '$.errorIdentifier') END AS error_identifier,
    CASE WHEN NOT ok THEN coalesce(json_extract_string(doc, '$.message'), transport_error,
                                   'HTTP ' || CAST(http_status AS VARCHAR)) END AS message
  FROM rk
),
outcome AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sync_key ORDER BY received_at DESC, request_id DESC) AS rn
    FROM decoded WHERE kind IN ('create', 'patch'))
  WHERE rn = 1
),
created AS (
  SELECT DISTINCT sync_key, target_id FROM decoded WHERE kind = 'create' AND ok AND target_id IS NOT NULL
),
folded AS (
  SELECT s.sync_key,
    CASE WHEN o.ok THEN o.target_id ELSE s.target_id END AS target_id,
    s.current_hash,
    CASE WHEN o.ok THEN s.current_hash ELSE s.last_sync_hash END AS last_sync_hash,
    CASE WHEN o.ok THEN 'synced' WHEN NOT o.ok THEN 'error' ELSE s.sync_status END AS sync_status,
    CASE WHEN o.ok THEN TIMESTAMP '2027-01-01 00:00:00' ELSE s.last_sync_at END AS last_sync_at,
    CASE WHEN o.ok THEN o.updated_at WHEN NOT o.ok THEN TIMESTAMP '2027-01-01 00:00:00' ELSE s.updated_at END
      AS updated_at,
    s.created_at, o.ok AS outcome_ok
  FROM sync_state s LEFT JOIN outcome o ON o.sync_key = s.sync_key
)"""


def _body(schema_id: int, create: bool) -> str:
    """JSON body of a target row (``mapped`` CTE) with the field keys of one schema."""
    def key(name: str) -> str:
        return f"(SELECT field_key FROM cfm WHERE schema_id = {schema_id} AND field_name = '{name}')"

    head = ("'identifier', identifier, 'name', name, 'description', 'Progetto per commessa ' || name, "
            "'public', true, " if create else "")
    return (
        "json_object(" + head
        + "'status', json_object('href', '/api/v3/project_statuses/' || status, 'title', "
        + "CASE status WHEN 'on_track' THEN 'On track' WHEN 'not_started' THEN 'Not started' "
        + "WHEN 'finished' THEN 'Finished' END), 'active', active, "
        + f"{key('Numero Impianto')}, site_code, {key('Indirizzo Impianto')}, address, "
        + f"{key('Apertura Commessa')}, opened, {key('Fine Lavori')}, finished, "
        + f"{key('Note')}, json_object('format', 'markdown', 'raw', note, 'html', ''), "
        + f"{key('Stato Fatturazione')}, billing_status, {key('Administrator')}, administrator)"
    )


_FIELDS_OK = """(SELECT count(*) FROM cfm WHERE schema_id = {sid} AND field_name IN ('Numero Impianto',
  'Indirizzo Impianto', 'Apertura Commessa', 'Fine Lavori', 'Note', 'Stato Fatturazione', 'Administrator')) = 7"""

# What current_jobs returns.
CURRENT_JOBS_SQL = (
    "WITH " + CURRENT + " SELECT * FROM cur"
)

# What filter_scope returns.
FILTER_SCOPE_SQL = (
    "WITH " + CURRENT + " SELECT job_id, doc_state, job_year, company_id FROM scoped"
)

# What agg_emails returns.
AGG_EMAILS_SQL = (
    "WITH " + LISTS + " SELECT admin_id, emails FROM admin_lists"
)

# What agg_certified_emails returns.
AGG_CERTIFIED_EMAILS_SQL = (
    "WITH " + LISTS + " SELECT admin_id, certified_emails FROM admin_lists"
)

# What agg_invoice_total returns.
AGG_INVOICE_TOTAL_SQL = (
    "WITH " + CURRENT + """
        SELECT j.job_id, CAST(t.total AS DECIMAL(28, 2)) AS total,
          CASE WHEN j.invoiced = 1 THEN 'Fatturato' WHEN t.total > 0 THEN 'Acconto' ELSE 'Da fatturare' END
            AS billing_status
        FROM cur j LEFT JOIN (SELECT job_id, sum(taxable_amount) AS total FROM invoices GROUP BY job_id) t
          ON t.job_id = j.job_id"""
)

# What extract_projects returns.
EXTRACT_PROJECTS_SQL = (
    PLAN_CTES + " SELECT * FROM extract"
)

# What record_fingerprint returns.
RECORD_FINGERPRINT_SQL = (
    PLAN_CTES + " SELECT DISTINCT sync_key, job_id, fingerprint FROM fp"
)

# What dedupe_keys returns.
DEDUPE_KEYS_SQL = (
    PLAN_CTES
    + " SELECT sync_key, job_id, fingerprint, job_status, copies, versions FROM dd"
)

# What plan_sync returns.
PLAN_SYNC_SQL = (
    PLAN_CTES
    + " SELECT sync_key, job_id, action, fingerprint, job_status, billing_status, target_id, sync_status FROM plan"
)

# What status_summary returns.
STATUS_SUMMARY_SQL = (
    PLAN_CTES
    + " SELECT job_status, billing_status, action, count(*) AS records FROM plan GROUP BY ALL"
)

# What new_open_records returns.
NEW_OPEN_RECORDS_SQL = (
    PLAN_CTES
    + " SELECT sync_key, job_id, fingerprint, job_status FROM plan WHERE NOT known AND job_status <> 'Chiusa'"
)

# What quarantine_rows returns.
QUARANTINE_ROWS_SQL = (
    PLAN_CTES + """
        SELECT sync_key, job_id, job_number,
          CASE WHEN length(sync_key) > 20 THEN 'sync key longer than 20 characters'
               ELSE 'open job without opening date' END AS reason
        FROM plan WHERE action = 'reject'"""
)

# What split_operations returns.
SPLIT_OPERATIONS_SQL = (
    PLAN_CTES + """
        SELECT sync_key, action, CAST(CASE WHEN action = 'create' THEN 1 ELSE 2 END AS INTEGER) AS phase
        FROM plan WHERE action IN ('create', 'update')"""
)

# What filter_active_since returns.
FILTER_ACTIVE_SINCE_SQL = (
    PLAN_CTES + """
        SELECT sync_key, job_id, opened_on, job_status FROM dd
        WHERE job_status <> 'Chiusa' AND opened_on >= DATE '2024-01-01'"""
)

# What state_lookup returns.
STATE_LOOKUP_SQL = (
    PLAN_CTES
    + " SELECT * FROM sync_state WHERE sync_key IN (SELECT sync_key FROM dd)"
)

# What detect_change returns.
DETECT_CHANGE_SQL = (
    PLAN_CTES + STATE_CHANGES + " SELECT * FROM changed"
)

# What state_init returns.
STATE_INIT_SQL = (
    PLAN_CTES + STATE_CHANGES + " SELECT * FROM first_rows"
)

# What state_union returns.
STATE_UNION_SQL = (
    PLAN_CTES + STATE_CHANGES + f"""
        SELECT {STATE_COLS} FROM sync_state WHERE sync_key NOT IN (SELECT sync_key FROM changed)
        UNION ALL SELECT {STATE_COLS} FROM changed
        UNION ALL SELECT {STATE_COLS} FROM first_rows"""
)

# What map_to_target returns.
MAP_TO_TARGET_SQL = (
    PLAN_CTES + TARGETS + " SELECT * FROM mapped"
)

# What target_lookup returns.
TARGET_LOOKUP_SQL = (
    PLAN_CTES + TARGETS + " SELECT * FROM lookup"
)

# What create_or_adopt returns.
CREATE_OR_ADOPT_SQL = (
    PLAN_CTES + TARGETS + " SELECT * FROM routes"
)

# What orphan_state returns.
ORPHAN_STATE_SQL = (
    "WITH " + ",".join([CURRENT, LISTS, EXTRACT, RECORDS]) + ORPHANS + " SELECT * FROM orphans"
)

# What rekeyed_jobs returns.
REKEYED_JOBS_SQL = (
    PLAN_CTES + ORPHANS + """
        SELECT d.job_id, o.sync_key AS old_key, d.sync_key AS new_key, o.target_id AS old_target_id
        FROM orphans o JOIN dd d ON split_part(d.sync_key, '-', 1) = split_part(o.sync_key, '-', 1)
        WHERE o.reason = 'site_changed' AND d.sync_key NOT IN (SELECT sync_key FROM sync_state)"""
)

# What needs_sync returns.
NEEDS_SYNC_SQL = (
    """
        SELECT sync_key, target_id, current_hash, last_sync_hash, sync_status FROM sync_state
        WHERE current_hash IS DISTINCT FROM last_sync_hash OR sync_status = 'error' OR target_id IS NULL"""
)

# What retry_exhausted returns.
RETRY_EXHAUSTED_SQL = (
    """
        SELECT sync_key, sync_attempts, last_error FROM user_state
        WHERE sync_attempts >= 3 AND sync_status = 'error'"""
)

# What target_reconcile returns.
TARGET_RECONCILE_SQL = (
    """
        SELECT 'missing_in_target' AS issue, s.target_id, s.sync_key, CAST(NULL AS VARCHAR) AS identifier
        FROM sync_state s WHERE s.target_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM targets t WHERE t.target_id = s.target_id)
        UNION ALL
        SELECT 'identifier_mismatch', s.target_id, s.sync_key, t.identifier
        FROM sync_state s JOIN targets t ON t.target_id = s.target_id WHERE t.identifier <> s.sync_key
        UNION ALL
        SELECT 'unmanaged', t.target_id, CAST(NULL AS VARCHAR), t.identifier
        FROM targets t WHERE NOT EXISTS (SELECT 1 FROM sync_state s WHERE s.target_id = t.target_id)"""
)

# What reference_integrity returns.
REFERENCE_INTEGRITY_SQL = (
    """
        SELECT 'link_unknown_job' AS "check", count(*) AS dangling FROM job_sites l
          WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = l.job_id)
        UNION ALL SELECT 'link_null_code', count(*) FROM job_sites WHERE site_code IS NULL
        UNION ALL SELECT 'link_unknown_site', count(*) FROM job_sites l WHERE l.site_code IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM sites s WHERE rtrim(s.site_code, ' ') = rtrim(l.site_code, ' '))
        UNION ALL SELECT 'site_unknown_admin', count(*) FROM sites s WHERE s.admin_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM admins a WHERE a.admin_id = s.admin_id)
        UNION ALL SELECT 'invoice_unknown_job', count(*) FROM invoices i WHERE i.job_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = i.job_id)
        UNION ALL SELECT 'email_unknown_admin', count(*) FROM emails e WHERE e.owner_kind = 3
          AND e.owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM admins a WHERE a.admin_id = e.owner_id)"""
)

# What email_list_truncation returns.
EMAIL_LIST_TRUNCATION_SQL = (
    """
        WITH addr AS (
          SELECT a.admin_id, e.certified, replace(replace(replace(e.address, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
                   AS esc, e.address
          FROM admins a JOIN emails e ON e.owner_id = a.admin_id
          WHERE e.owner_kind = 3 AND e.certified IN (0, 1) AND e.address IS NOT NULL
        ),
        ends AS (
          SELECT admin_id, certified,
            sum(length(esc) + 2) OVER (PARTITION BY admin_id, certified ORDER BY address
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2 AS e
          FROM addr
        ),
        per AS (
          SELECT admin_id, certified, sum(length(esc)) + 2 * (count(*) - 1) AS full_length, count(*) AS addresses
          FROM addr GROUP BY admin_id, certified
        )
        SELECT p.admin_id, CASE WHEN p.certified = 1 THEN 'certified' ELSE 'ordinary' END AS list,
          CAST(p.full_length AS BIGINT) AS full_length, p.addresses,
          p.addresses - (SELECT count(*) FROM ends x WHERE x.admin_id = p.admin_id AND x.certified = p.certified
                           AND x.e <= 1000) AS lost
        FROM per p WHERE p.full_length > 1000"""
)

# What custom_field_map returns.
CUSTOM_FIELD_MAP_SQL = (
    "WITH " + FIELD_MAP + " SELECT * FROM cfm"
)

# What decode_responses returns.
DECODE_RESPONSES_SQL = (
    "WITH " + DECODED + " SELECT * FROM decoded"
)

# What apply_outcomes returns.
APPLY_OUTCOMES_SQL = (
    "WITH " + DECODED + f" SELECT {STATE_COLS} FROM folded"
)

# What mark_success returns.
MARK_SUCCESS_SQL = (
    "WITH " + DECODED + f" SELECT {STATE_COLS} FROM folded WHERE outcome_ok"
)

# What mark_failed returns.
MARK_FAILED_SQL = (
    "WITH " + DECODED + f" SELECT {STATE_COLS} FROM folded WHERE NOT outcome_ok"
)

# What template_tasks returns.
TEMPLATE_TASKS_SQL = (
    "WITH " + DECODED + """
        SELECT c.target_id, CAST(t.pos AS INTEGER) AS position, t.subject, 'POST' AS method,
          '/api/v3/projects/' || CAST(c.target_id AS VARCHAR) || '/work_packages' AS path,
          CAST(json_object('subject', t.subject) AS VARCHAR) AS body
        FROM (SELECT DISTINCT target_id FROM created) c,
          (VALUES (1, 'O.M.'), (2, 'STRUTTURA'), (3, 'PROGETTO MECCANICO'), (4, 'POGETTO ELETTRICO')) t(pos, subject)"""
)

# What template_links returns.
TEMPLATE_LINKS_SQL = (
    "WITH " + DECODED + """
        SELECT c.target_id, CAST(t.p AS INTEGER) AS task_position, CAST(t.p - 1 AS INTEGER) AS follows_position,
          'follows' AS relation
        FROM (SELECT DISTINCT target_id FROM created) c, (VALUES (2), (3), (4)) t(p)"""
)

# What template_milestone returns.
TEMPLATE_MILESTONE_SQL = (
    PLAN_CTES + "," + DECODED + """
        SELECT c.sync_key, c.target_id, '/api/v3/projects/' || CAST(c.target_id AS VARCHAR) || '/work_packages' AS path,
          CAST(json_object('subject', 'Fine Lavori', 'dueDate', strftime(d.finished_on, '%Y-%m-%dT%H:%M:%S'),
                           '_links', json_object('type', json_object('href', '/api/v3/types/2'))) AS VARCHAR) AS body
        FROM created c JOIN dd d ON d.sync_key = c.sync_key WHERE d.finished_on IS NOT NULL"""
)

# What run_stats returns.
RUN_STATS_SQL = (
    PLAN_CTES + TARGETS + "," + DECODED + """,
        ops AS (SELECT r.planned, o.ok FROM routes r LEFT JOIN outcome o ON o.sync_key = r.sync_key),
        c AS (SELECT (SELECT count(*) FROM extract) AS total,
                count(*) FILTER (WHERE ok AND planned = 'create') AS created,
                count(*) FILTER (WHERE ok AND planned = 'update') AS updated,
                count(*) FILTER (WHERE ok IS NULL OR NOT ok) AS failed FROM ops)
        SELECT total, created, updated, failed, created + updated + failed AS processed,
          total - (created + updated + failed) AS skipped FROM c"""
)

# What error_report returns.
ERROR_REPORT_SQL = (
    PLAN_CTES + TARGETS + "," + DECODED + """
        SELECT r.sync_key,
          'Utente ' || r.sync_key || ': ' || substr(coalesce(o.message, 'no response'), 1, 500) AS entry
        FROM routes r LEFT JOIN outcome o ON o.sync_key = r.sync_key WHERE o.ok IS NULL OR NOT o.ok"""
)

# What undelivered_requests returns.
UNDELIVERED_REQUESTS_SQL = (
    "WITH " + DECODED + """,
        newest AS (
          SELECT request_id, received_at, message,
            row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC) AS rn,
            count(*) OVER (PARTITION BY request_id) AS attempts
          FROM decoded)
        SELECT q.request_id, q.sync_key, q.kind, q.method, q.path, q.body, q.created_at,
          coalesce(n.attempts, 0) AS attempts, n.received_at AS last_attempt_at, n.message AS last_message,
          q.kind IN ('create', 'patch') AND EXISTS (
            SELECT 1 FROM requests l WHERE l.sync_key = q.sync_key AND l.kind IN ('create', 'patch')
              AND l.created_at > q.created_at) AS superseded
        FROM requests q LEFT JOIN newest n ON n.request_id = q.request_id AND n.rn = 1
        WHERE q.request_id NOT IN (SELECT request_id FROM decoded WHERE ok)"""
)

# What complete_templates returns.
COMPLETE_TEMPLATES_SQL = (
    "WITH " + DECODED + """,
        done AS (
          SELECT q.kind, q.path, q.body, min(d.target_id) AS made_id
          FROM requests q JOIN decoded d ON d.request_id = q.request_id AND d.ok AND d.target_id IS NOT NULL
          WHERE q.kind IN ('task', 'relation') AND json_valid(q.body)
          GROUP BY q.kind, q.path, q.body),
        wanted AS (
          SELECT c.target_id, t.pos AS position, t.subject,
            '/api/v3/projects/' || CAST(c.target_id AS VARCHAR) || '/work_packages' AS path
          FROM (SELECT DISTINCT target_id FROM created) c,
            (VALUES (1, 'O.M.'), (2, 'STRUTTURA'), (3, 'PROGETTO MECCANICO'), (4, 'POGETTO ELETTRICO')) t(pos, subject)),
        tasks AS (
          SELECT w.*, (SELECT min(d.made_id) FROM done d WHERE d.kind = 'task' AND d.path = w.path
                         AND json_extract_string(d.body, '$.subject') = w.subject) AS task_id
          FROM wanted w),
        links AS (
          SELECT l.target_id, l.position, '/api/v3/work_packages/' || CAST(l.task_id AS VARCHAR) || '/relations' AS path,
            '/api/v3/work_packages/' || CAST(e.task_id AS VARCHAR) AS href
          FROM tasks l JOIN tasks e ON e.target_id = l.target_id AND e.position = l.position - 1
          WHERE l.task_id IS NOT NULL AND e.task_id IS NOT NULL)
        SELECT target_id, 'task' AS item, CAST(position AS INTEGER) AS position, 'POST' AS method, path,
          CAST(json_object('subject', subject) AS VARCHAR) AS body
        FROM tasks WHERE task_id IS NULL
        UNION ALL
        SELECT target_id, 'link', CAST(position AS INTEGER), 'POST', path,
          CAST(json_object('type', 'follows', '_links', json_object('to', json_object('href', href))) AS VARCHAR)
        FROM links l WHERE NOT EXISTS (
          SELECT 1 FROM done d WHERE d.kind = 'relation' AND d.path = l.path
            AND json_extract_string(d.body, '$.type') = 'follows' AND len(json_keys(d.body)) = 2
            AND CAST(json_extract(d.body, '$._links') AS VARCHAR)
              = CAST(json_object('to', json_object('href', l.href)) AS VARCHAR))"""
)

# What rebuild_state returns.
REBUILD_STATE_SQL = (
    PLAN_CTES + TARGETS + """,
        held AS (SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY identifier ORDER BY target_id) AS rn FROM targets) WHERE rn = 1),
        matched AS (
          SELECT d.sync_key, d.fingerprint, t.target_id, t.updated_at, t.created_at, EXISTS (
              SELECT 1 FROM mapped m WHERE m.identifier = d.sync_key
                AND (m.status, m.active, m.site_code, m.address, m.opened, m.finished, m.note, m.billing_status,
                     m.administrator) IS NOT DISTINCT FROM
                    (t.status, t.active, t.site_code, t.address, t.opened, t.finished, t.note, t.billing_status,
                     t.administrator)) AS in_step
          FROM dd d JOIN held t ON t.identifier = d.sync_key WHERE length(d.sync_key) <= 20)
        SELECT sync_key, target_id, CASE WHEN in_step THEN fingerprint END AS current_hash,
          CASE WHEN in_step THEN fingerprint END AS last_sync_hash,
          CASE WHEN in_step THEN 'synced' ELSE 'pending' END AS sync_status,
          CASE WHEN in_step THEN updated_at END AS last_sync_at, updated_at, created_at
        FROM matched"""
)

# What run_rates returns.
RUN_RATES_SQL = (
    PLAN_CTES + TARGETS + "," + DECODED + """,
        ops AS (SELECT r.planned, o.ok FROM routes r LEFT JOIN outcome o ON o.sync_key = r.sync_key),
        c AS (SELECT (SELECT count(*) FROM extract) AS total,
                count(*) FILTER (WHERE ok AND planned IN ('create', 'update')) AS good, count(*) AS processed FROM ops)
        SELECT CASE WHEN total = 0 THEN 0.0 ELSE processed * 100.0 / total END AS progress_pct,
          CASE WHEN processed = 0 THEN 0.0 ELSE good * 100.0 / processed END AS success_pct FROM c"""
)

# What target_drift returns.
TARGET_DRIFT_SQL = (
    PLAN_CTES + TARGETS + """,
        pairs AS (
          SELECT m.*, t.target_id, t.status AS t_status, t.active AS t_active, t.site_code AS t_site_code,
            t.address AS t_address, t.opened AS t_opened, t.finished AS t_finished, t.note AS t_note,
            t.billing_status AS t_billing_status, t.administrator AS t_administrator
          FROM mapped m JOIN sync_state s ON s.sync_key = m.identifier AND s.target_id IS NOT NULL
          JOIN targets t ON t.target_id = s.target_id
        ),
        cells AS (
          SELECT identifier, target_id, 'status' AS field, t_status AS tv, status AS sv FROM pairs
          UNION ALL SELECT identifier, target_id, 'active', CAST(t_active AS VARCHAR), CAST(active AS VARCHAR) FROM pairs
          UNION ALL SELECT identifier, target_id, 'site_code', t_site_code, site_code FROM pairs
          UNION ALL SELECT identifier, target_id, 'address', t_address, address FROM pairs
          UNION ALL SELECT identifier, target_id, 'opened', t_opened, opened FROM pairs
          UNION ALL SELECT identifier, target_id, 'finished', t_finished, finished FROM pairs
          UNION ALL SELECT identifier, target_id, 'note', t_note, note FROM pairs
          UNION ALL SELECT identifier, target_id, 'billing_status', t_billing_status, billing_status FROM pairs
          UNION ALL SELECT identifier, target_id, 'administrator', t_administrator, administrator FROM pairs
        )
        SELECT identifier AS sync_key, target_id, field, tv AS target_value, sv AS source_value
        FROM cells WHERE tv IS DISTINCT FROM sv"""
)

# What state_insert returns.
STATE_INSERT_SQL = (
    """
        SELECT u.user_id AS sync_key,
          CASE WHEN EXISTS (SELECT 1 FROM user_state s WHERE s.sync_key = u.user_id) THEN 'conflict'
               ELSE 'inserted' END AS outcome
        FROM users u"""
)

# What state_upsert returns.
STATE_UPSERT_SQL = (
    PLAN_CTES + STATE_CHANGES + f"""
        SELECT {STATE_COLS} FROM sync_state WHERE sync_key NOT IN (SELECT sync_key FROM changed)
        UNION ALL SELECT {STATE_COLS} FROM changed
        UNION ALL SELECT {STATE_COLS} FROM first_rows"""
)

# What state_constraints returns.
STATE_CONSTRAINTS_SQL = (
    PLAN_CTES + TARGETS + """,
        cand AS (
          SELECT sync_key, target_id, sync_status FROM sync_state
          UNION ALL
          SELECT p.sync_key, CASE WHEN r.route = 'adopt' THEN r.target_id END, 'pending'
          FROM plan p LEFT JOIN routes r ON r.sync_key = p.sync_key
          WHERE NOT p.known AND p.job_status <> 'Chiusa'
        )
        SELECT sync_key, 'key_too_long' AS rule FROM cand WHERE length(sync_key) > 20
        UNION ALL SELECT sync_key, 'duplicate_target_id' FROM cand c WHERE target_id IS NOT NULL
          AND (SELECT count(*) FROM cand d WHERE d.target_id = c.target_id) > 1
        UNION ALL SELECT sync_key, 'null_status' FROM cand WHERE sync_status IS NULL"""
)

# What valid_operations returns.
VALID_OPERATIONS_SQL = (
    PLAN_CTES + "," + FIELD_MAP + """,
        missing AS (
          SELECT coalesce(list('missing custom field: ' || n ORDER BY ord), []) AS errors
          FROM (VALUES (1, 'Numero Impianto'), (2, 'Indirizzo Impianto'), (3, 'Apertura Commessa'),
                       (4, 'Fine Lavori'), (5, 'Note'), (6, 'Stato Fatturazione'), (7, 'Administrator')) t(ord, n)
          WHERE n NOT IN (SELECT field_name FROM cfm WHERE schema_id = 4)
        )
        SELECT p.sync_key, p.action, len(m.errors) = 0 AS valid, m.errors, array_to_string(m.errors, ', ') AS error_text
        FROM plan p, missing m WHERE p.action IN ('create', 'update')"""
)

# What create_payload returns.
CREATE_PAYLOAD_SQL = (
    PLAN_CTES + TARGETS + "," + FIELD_MAP + """
        SELECT identifier AS sync_key, CAST(""" + _body(6, True) + """ AS VARCHAR) AS body
        FROM (SELECT m.* FROM mapped m JOIN plan p ON p.sync_key = m.identifier
              WHERE p.action IN ('create', 'update'))
        WHERE """ + _FIELDS_OK.format(sid=6)
)

# What update_payload returns.
UPDATE_PAYLOAD_SQL = (
    PLAN_CTES + TARGETS + "," + FIELD_MAP + """
        SELECT identifier AS sync_key, CAST(""" + _body(6, False) + """ AS VARCHAR) AS body
        FROM (SELECT m.* FROM mapped m JOIN plan p ON p.sync_key = m.identifier
              WHERE p.action IN ('create', 'update'))
        WHERE """ + _FIELDS_OK.format(sid=6)
)

# What full_sync returns.
FULL_SYNC_SQL = (
    PLAN_CTES + TARGETS + "," + FIELD_MAP + """
        SELECT r.sync_key, r.route AS action, CASE WHEN r.route = 'create' THEN 'POST' ELSE 'PATCH' END AS method,
          CASE WHEN r.route = 'create' THEN '/api/v3/projects'
               ELSE '/api/v3/projects/' || CAST(r.target_id AS VARCHAR) END AS path,
          CASE WHEN r.route = 'create' THEN NULL ELSE r.target_id END AS target_id,
          CASE WHEN r.route = 'create' THEN CAST(""" + _body(6, True) + """ AS VARCHAR)
               ELSE CAST(""" + _body(6, False) + """ AS VARCHAR) END AS body
        FROM routes r JOIN mapped m ON m.identifier = r.sync_key WHERE """ + _FIELDS_OK.format(sid=6)
)

# What delivery_backlog returns.
DELIVERY_BACKLOG_SQL = (
    "WITH " + DECODED + """
        SELECT s.sync_key, s.target_id, s.sync_status,
          (SELECT count(*) FROM decoded d WHERE d.sync_key = s.sync_key AND d.kind IN ('create', 'patch')) AS attempts,
          (SELECT max(received_at) FROM decoded d WHERE d.sync_key = s.sync_key AND d.kind IN ('create', 'patch'))
            AS last_attempt_at,
          o.message AS last_message
        FROM sync_state s LEFT JOIN outcome o ON o.sync_key = s.sync_key
        WHERE s.current_hash IS DISTINCT FROM s.last_sync_hash OR s.sync_status = 'error' OR s.target_id IS NULL"""
)

# What state_scan returns.
STATE_SCAN_SQL = "SELECT * FROM sync_state"

# What join_job_sites returns.
JOIN_JOB_SITES_SQL = (
    "WITH " + CURRENT + " SELECT j.job_id, l.site_code FROM scoped j LEFT JOIN job_sites l ON l.job_id = j.job_id"
)

# What join_sites returns.
JOIN_SITES_SQL = """
    SELECT l.job_id, l.site_code, coalesce(s.site_name, '') AS site_name,
      coalesce(s.street_prefix, '') || ' ' || coalesce(s.street, '') AS street,
      coalesce(s.location, '') AS location, coalesce(s.postcode, '') AS postcode, coalesce(s.town, '') AS town,
      coalesce(s.province, '') AS province
    FROM job_sites l LEFT JOIN sites s ON rtrim(s.site_code, ' ') = rtrim(l.site_code, ' ')"""

# What join_admins returns.
JOIN_ADMINS_SQL = "WITH " + LISTS + """
    SELECT s.site_code, s.admin_id, coalesce(rtrim(a.admin_name, ' '), '') AS admin_name,
      coalesce(a.office_phone, '') AS office_phone, coalesce(a.mobile, '') AS mobile,
      coalesce(al.emails, '') AS emails, coalesce(al.certified_emails, '') AS certified_emails
    FROM sites s LEFT JOIN admins a ON a.admin_id = s.admin_id LEFT JOIN admin_lists al ON al.admin_id = a.admin_id"""

# What job_number returns.
JOB_NUMBER_SQL = "WITH " + CURRENT + """
    SELECT job_id, prefix, serial_no,
      CASE WHEN length(rtrim(prefix, ' ')) > 0 THEN prefix || '/' || coalesce(CAST(serial_no AS VARCHAR), '')
           ELSE CAST(serial_no AS VARCHAR) END AS job_number
    FROM cur"""

# What null_defaults returns.
NULL_DEFAULTS_SQL = """
    SELECT site_code, coalesce(site_name, '') AS site_name, coalesce(location, '') AS location,
      coalesce(postcode, '') AS postcode, coalesce(town, '') AS town, coalesce(province, '') AS province
    FROM sites"""

# What street_line returns.
STREET_LINE_SQL = "SELECT site_code, coalesce(street_prefix, '') || ' ' || coalesce(street, '') AS street FROM sites"

# What admin_name returns.
ADMIN_NAME_SQL = "SELECT admin_id, coalesce(rtrim(admin_name, ' '), '') AS admin_name FROM admins"

# What job_status returns.
JOB_STATUS_SQL = "WITH " + CURRENT + """
    SELECT job_id, doc_state, CASE doc_state WHEN 4 THEN 'Chiusa' WHEN 5 THEN 'Sospesa' ELSE 'Aperta' END AS job_status
    FROM cur"""

# What billing_status returns.
BILLING_STATUS_SQL = "WITH " + CURRENT + """
    SELECT j.job_id, j.invoiced, CAST(t.total AS DECIMAL(28, 2)) AS total,
      CASE WHEN j.invoiced = 1 THEN 'Fatturato' WHEN t.total > 0 THEN 'Acconto' ELSE 'Da fatturare' END
        AS billing_status
    FROM cur j LEFT JOIN (SELECT job_id, sum(taxable_amount) AS total FROM invoices GROUP BY job_id) t
      ON t.job_id = j.job_id"""

# What sync_key returns.
SYNC_KEY_SQL = PLAN_CTES + " SELECT job_id, site_code, CAST(job_id AS VARCHAR) || '-' || site_code AS sync_key FROM extract"

# What address_block returns.
ADDRESS_BLOCK_SQL = """
    SELECT site_code, coalesce(site_name, '') || chr(10) || coalesce(street_prefix, '') || ' ' || coalesce(street, '')
      || ', ' || coalesce(postcode, '') || ', ' || coalesce(province, '') AS address
    FROM sites"""

# What contact_block returns.
CONTACT_BLOCK_SQL = "WITH " + LISTS + """
    SELECT a.admin_id, coalesce(rtrim(a.admin_name, ' '), '') || chr(10) || coalesce(a.office_phone, '') || chr(10)
      || coalesce(a.mobile, '') || chr(10) || al.emails AS administrator
    FROM admins a JOIN admin_lists al ON al.admin_id = a.admin_id"""

# What target_status returns.
TARGET_STATUS_SQL = PLAN_CTES + TARGETS + " SELECT identifier AS sync_key, status, active FROM mapped"

# What format_dmy returns.
FORMAT_DMY_SQL = "WITH " + CURRENT + """
    SELECT job_id, strftime(opened_at, '%d/%m/%Y') AS opened, coalesce(strftime(finished_at, '%d/%m/%Y'), '') AS finished
    FROM cur"""

# What parse_dmy returns.
PARSE_DMY_SQL = "WITH " + CURRENT + """
    SELECT job_id, CAST(opened_at AS DATE) AS opened_on, CAST(finished_at AS DATE) AS finished_on FROM cur"""

# What format_iso returns.
FORMAT_ISO_SQL = "WITH " + CURRENT + """
    SELECT job_id, coalesce(strftime(CAST(opened_at AS DATE), '%Y-%m-%dT%H:%M:%S'), '') AS opened,
      coalesce(strftime(CAST(finished_at AS DATE), '%Y-%m-%dT%H:%M:%S'), '') AS finished
    FROM cur"""

# What status_link returns.
STATUS_LINK_SQL = """
    SELECT target_id, status, '/api/v3/project_statuses/' || status AS href,
      CASE status WHEN 'on_track' THEN 'On track' WHEN 'at_risk' THEN 'At risk' WHEN 'off_track' THEN 'Off track'
        WHEN 'not_started' THEN 'Not started' WHEN 'finished' THEN 'Finished' WHEN 'discontinued' THEN 'Discontinued'
      END AS title
    FROM targets"""

STATE_HISTORY_SQL = """
    WITH v AS (SELECT DISTINCT * FROM state_versions),
    pairs AS (
      SELECT v.*, o.sync_key IS NULL AS first_row, o.target_id AS o_target, o.current_hash AS o_hash,
        o.last_sync_hash AS o_last_hash, o.sync_status AS o_status, o.last_sync_at AS o_sync_at,
        o.updated_at AS o_updated, o.created_at AS o_created
      FROM v LEFT JOIN v o ON o.sync_key = v.sync_key AND o.committed_at = (
        SELECT max(e.committed_at) FROM v e WHERE e.sync_key = v.sync_key AND e.committed_at < v.committed_at)),
    named AS (
      SELECT *, list_filter([
          CASE WHEN target_id IS DISTINCT FROM o_target THEN 'target_id' END,
          CASE WHEN current_hash IS DISTINCT FROM o_hash THEN 'current_hash' END,
          CASE WHEN last_sync_hash IS DISTINCT FROM o_last_hash THEN 'last_sync_hash' END,
          CASE WHEN sync_status IS DISTINCT FROM o_status THEN 'sync_status' END,
          CASE WHEN last_sync_at IS DISTINCT FROM o_sync_at THEN 'last_sync_at' END,
          CASE WHEN updated_at IS DISTINCT FROM o_updated THEN 'updated_at' END,
          CASE WHEN created_at IS DISTINCT FROM o_created THEN 'created_at' END], lambda x: x IS NOT NULL) AS changed,
        (last_sync_at IS NOT NULL AND last_sync_at IS DISTINCT FROM o_sync_at)
          OR (sync_status IS NOT DISTINCT FROM 'error' AND updated_at IS DISTINCT FROM o_updated) AS sent
      FROM pairs)
    SELECT sync_key, committed_at, changed, sent,
      CASE WHEN NOT sent THEN NULL WHEN first_row THEN 'new'
        WHEN current_hash IS DISTINCT FROM o_hash THEN 'source_changed' ELSE 'retry' END AS reason,
      target_id, sync_status
    FROM named WHERE len(changed) > 0"""

# What lock_leavers returns.
LOCK_LEAVERS_SQL = """
    WITH held AS (SELECT s.target_id, s.sync_key, u.user_id, u.is_active
                  FROM user_state s LEFT JOIN users u ON u.user_id = s.sync_key WHERE s.target_id IS NOT NULL)
    SELECT target_id, min(sync_key) AS sync_key,
      CASE WHEN min(sync_key) IN (SELECT user_id FROM users) THEN 'inactive' ELSE 'gone' END AS reason,
      '/api/v3/users/' || CAST(target_id AS VARCHAR) AS path, '{"status": "locked"}' AS body
    FROM held GROUP BY target_id HAVING NOT bool_or(coalesce(is_active, false))"""

# What restore_state returns.
RESTORE_STATE_SQL = "WITH " + DECODED + """,
    saved AS (SELECT DISTINCT ON (sync_key) * FROM state_versions
              WHERE committed_at = (SELECT max(committed_at) FROM state_versions)),
    since AS (SELECT * FROM decoded WHERE kind IN ('create', 'patch')
              AND received_at > coalesce((SELECT max(committed_at) FROM state_versions), TIMESTAMP '0001-01-01')),
    newest AS (SELECT DISTINCT ON (sync_key) * FROM since ORDER BY sync_key, received_at DESC, request_id DESC),
    good AS (SELECT sync_key, max(received_at) AS at FROM since WHERE ok GROUP BY sync_key),
    made AS (SELECT DISTINCT ON (sync_key) * FROM since WHERE ok AND target_id IS NOT NULL
             ORDER BY sync_key, received_at DESC, request_id DESC)
    SELECT sync_key, target_id, current_hash, last_sync_hash, sync_status, last_sync_at, updated_at, created_at
    FROM saved WHERE sync_key NOT IN (SELECT sync_key FROM newest)
    UNION ALL
    SELECT n.sync_key, coalesce(m.target_id, s.target_id), NULL, NULL, CASE WHEN n.ok THEN 'pending' ELSE 'error' END,
      coalesce(g.at, s.last_sync_at), n.received_at, CASE WHEN s.sync_key IS NULL THEN m.created_at ELSE s.created_at END
    FROM newest n LEFT JOIN saved s ON s.sync_key = n.sync_key LEFT JOIN good g ON g.sync_key = n.sync_key
    LEFT JOIN made m ON m.sync_key = n.sync_key WHERE s.sync_key IS NOT NULL OR m.sync_key IS NOT NULL"""


def _custom(name: str) -> str:
    """Path in a body of the custom field ``name`` of schema 6."""
    return f"'$.' || (SELECT field_key FROM cfm WHERE schema_id = 6 AND field_name = '{name}')"


def _edited(field: str, sent: str) -> str:
    return (f"SELECT sync_key, target_id, '{field}' AS field, {sent} AS sent_value, CAST(t.{field} AS VARCHAR) AS tv, "
            f"CAST(m.{field} AS VARCHAR) AS sv FROM sent JOIN mapped m ON m.identifier = sync_key JOIN targets t USING (target_id)")


def _text(path: str) -> str:
    return f"CASE WHEN json_type(body, {path}) = 'VARCHAR' THEN json_extract_string(body, {path}) END"


# What overwritten_edits returns.
OVERWRITTEN_EDITS_SQL = PLAN_CTES + TARGETS + "," + FIELD_MAP + "," + DECODED + """,
    delivered AS (
      SELECT DISTINCT ON (q.sync_key) q.sync_key, q.body FROM requests q JOIN decoded d ON d.request_id = q.request_id AND d.ok
      WHERE q.kind IN ('create', 'patch') ORDER BY q.sync_key, d.received_at DESC, q.request_id DESC),
    sent AS (SELECT r.sync_key, r.target_id, d.body FROM routes r JOIN delivered d ON d.sync_key = r.sync_key
             WHERE r.route IN ('update', 'adopt')),
    cells AS (""" + " UNION ALL ".join([
        _edited("status", "nullif(regexp_extract(body->>'$.status.href', '^/api/v3/project_statuses/(.*)$', 1), '')"),
        _edited("active", "CASE WHEN json_type(body, '$.active') = 'BOOLEAN' THEN body->>'$.active' END"),
        _edited("site_code", _text(_custom("Numero Impianto"))),
        _edited("address", _text(_custom("Indirizzo Impianto"))),
        _edited("opened", _text(_custom("Apertura Commessa"))),
        _edited("finished", _text(_custom("Fine Lavori"))),
        _edited("note", _text(_custom("Note") + " || '.raw'")),
        _edited("billing_status", _text(_custom("Stato Fatturazione"))),
        _edited("administrator", _text(_custom("Administrator"))),
    ]) + """)
    SELECT sync_key, target_id, field, sent_value, tv AS target_value, sv AS source_value,
      sv IS DISTINCT FROM sent_value AS conflict
    FROM cells WHERE sent_value IS NOT NULL AND tv IS DISTINCT FROM sent_value AND tv IS DISTINCT FROM sv"""

# What settle_orphans returns.  In each group the projects and keys of equal rank belong together.
SETTLE_ORPHANS_SQL = PLAN_CTES + TARGETS + "," + FIELD_MAP + """,
    gone AS (SELECT target_id, min(sync_key) AS old_key FROM sync_state
             WHERE target_id IS NOT NULL AND sync_key NOT IN (SELECT sync_key FROM dd) GROUP BY target_id),
    project AS (
      SELECT t.target_id, t.address, g.old_key, split_part(g.old_key, '-', 1) AS job FROM targets t JOIN gone g USING (target_id)
      WHERE NOT EXISTS (SELECT 1 FROM sync_state s JOIN dd USING (sync_key) WHERE s.target_id = t.target_id)
        AND NOT EXISTS (SELECT 1 FROM routes r WHERE r.target_id = t.target_id)),
    fresh AS (SELECT r.sync_key AS new_key, m.address, split_part(r.sync_key, '-', 1) AS job
              FROM routes r JOIN mapped m ON m.identifier = r.sync_key WHERE r.route = 'create'),
    same_place AS (
      SELECT p.target_id, f.new_key
      FROM (SELECT *, row_number() OVER (PARTITION BY job, address ORDER BY target_id) AS n FROM project) p
      JOIN (SELECT *, row_number() OVER (PARTITION BY job, address ORDER BY new_key) AS n FROM fresh) f
        ON f.job = p.job AND f.address = p.address AND f.n = p.n),
    pair AS (
      SELECT * FROM same_place UNION ALL
      SELECT p.target_id, f.new_key
      FROM (SELECT *, row_number() OVER (PARTITION BY job ORDER BY target_id) AS n FROM project
            WHERE target_id NOT IN (SELECT target_id FROM same_place)) p
      JOIN (SELECT *, row_number() OVER (PARTITION BY job ORDER BY new_key) AS n FROM fresh
            WHERE new_key NOT IN (SELECT new_key FROM same_place)) f ON f.job = p.job AND f.n = p.n),
    moved AS (SELECT identifier AS new_key, CAST(json_merge_patch(""" + _body(6, False) + """,
                json_object('identifier', identifier)) AS VARCHAR) AS body FROM mapped)
    SELECT p.target_id, p.old_key, CASE WHEN x.new_key IS NULL THEN 'archive' ELSE 'move' END AS action, x.new_key,
      '/api/v3/projects/' || CAST(p.target_id AS VARCHAR) AS path,
      CASE WHEN x.new_key IS NULL THEN '{"active": false}' ELSE m.body END AS body
    FROM project p LEFT JOIN pair x ON x.target_id = p.target_id LEFT JOIN moved m ON m.new_key = x.new_key"""

# Every job with SQL, by job name.
ORACLES: dict[str, str] = {
    "lock_leavers": LOCK_LEAVERS_SQL,
    "settle_orphans": SETTLE_ORPHANS_SQL,
    "state_history": STATE_HISTORY_SQL,
    "current_jobs": CURRENT_JOBS_SQL,
    "filter_scope": FILTER_SCOPE_SQL,
    "agg_emails": AGG_EMAILS_SQL,
    "agg_certified_emails": AGG_CERTIFIED_EMAILS_SQL,
    "agg_invoice_total": AGG_INVOICE_TOTAL_SQL,
    "extract_projects": EXTRACT_PROJECTS_SQL,
    "record_fingerprint": RECORD_FINGERPRINT_SQL,
    "dedupe_keys": DEDUPE_KEYS_SQL,
    "plan_sync": PLAN_SYNC_SQL,
    "status_summary": STATUS_SUMMARY_SQL,
    "new_open_records": NEW_OPEN_RECORDS_SQL,
    "quarantine_rows": QUARANTINE_ROWS_SQL,
    "split_operations": SPLIT_OPERATIONS_SQL,
    "filter_active_since": FILTER_ACTIVE_SINCE_SQL,
    "state_lookup": STATE_LOOKUP_SQL,
    "detect_change": DETECT_CHANGE_SQL,
    "state_init": STATE_INIT_SQL,
    "state_union": STATE_UNION_SQL,
    "map_to_target": MAP_TO_TARGET_SQL,
    "target_lookup": TARGET_LOOKUP_SQL,
    "create_or_adopt": CREATE_OR_ADOPT_SQL,
    "orphan_state": ORPHAN_STATE_SQL,
    "rekeyed_jobs": REKEYED_JOBS_SQL,
    "needs_sync": NEEDS_SYNC_SQL,
    "retry_exhausted": RETRY_EXHAUSTED_SQL,
    "target_reconcile": TARGET_RECONCILE_SQL,
    "reference_integrity": REFERENCE_INTEGRITY_SQL,
    "email_list_truncation": EMAIL_LIST_TRUNCATION_SQL,
    "custom_field_map": CUSTOM_FIELD_MAP_SQL,
    "decode_responses": DECODE_RESPONSES_SQL,
    "mark_success": MARK_SUCCESS_SQL,
    "mark_failed": MARK_FAILED_SQL,
    "target_drift": TARGET_DRIFT_SQL,
    "state_insert": STATE_INSERT_SQL,
    "state_constraints": STATE_CONSTRAINTS_SQL,
    "undelivered_requests": UNDELIVERED_REQUESTS_SQL,
    "valid_operations": VALID_OPERATIONS_SQL,
    "create_payload": CREATE_PAYLOAD_SQL,
    "update_payload": UPDATE_PAYLOAD_SQL,
    "delivery_backlog": DELIVERY_BACKLOG_SQL,
    "state_scan": STATE_SCAN_SQL,
    "join_job_sites": JOIN_JOB_SITES_SQL,
    "join_sites": JOIN_SITES_SQL,
    "join_admins": JOIN_ADMINS_SQL,
    "job_number": JOB_NUMBER_SQL,
    "null_defaults": NULL_DEFAULTS_SQL,
    "street_line": STREET_LINE_SQL,
    "admin_name": ADMIN_NAME_SQL,
    "job_status": JOB_STATUS_SQL,
    "billing_status": BILLING_STATUS_SQL,
    "sync_key": SYNC_KEY_SQL,
    "address_block": ADDRESS_BLOCK_SQL,
    "contact_block": CONTACT_BLOCK_SQL,
    "target_status": TARGET_STATUS_SQL,
    "format_dmy": FORMAT_DMY_SQL,
    "parse_dmy": PARSE_DMY_SQL,
    "format_iso": FORMAT_ISO_SQL,
    "status_link": STATUS_LINK_SQL,
}
