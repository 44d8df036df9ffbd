-- The standard source extract: one row per scoped job (company 1) and linked site.
-- Replaceable: any SQL over the views jobs, job_sites, sites, admins, emails and
-- invoices can take its place.
WITH cur AS (
  SELECT job_id, newest.*
  FROM (
    SELECT job_id,
           max(struct(exported_at, prefix, serial_no, opened_at, finished_at, description,
                      doc_state, invoiced, note, job_year, company_id)) AS newest
    FROM jobs WHERE job_id IS NOT NULL GROUP BY job_id
  )
),
scoped AS (
  SELECT * FROM cur WHERE job_year <> 0 AND doc_state <= 5 AND company_id = 1
),
totals AS (
  SELECT job_id, sum(taxable_amount) AS total FROM invoices WHERE job_id IS NOT NULL GROUP BY job_id
),
addr AS (
  -- Only the first 501 addresses of a list can reach its 1000-character cut.
  SELECT owner_id, certified, address,
         row_number() OVER (PARTITION BY owner_id, certified ORDER BY address) AS pos
  FROM emails
  WHERE owner_kind = 3 AND certified IN (0, 1) AND address IS NOT NULL AND owner_id IS NOT NULL
),
lists AS (
  SELECT owner_id AS admin_id,
         substr(listagg(CASE WHEN certified = 0 THEN
                  replace(replace(replace(substr(address, 1, 1000), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') END,
                '; ') WITHIN GROUP (ORDER BY pos), 1, 1000) AS emails,
         substr(listagg(CASE WHEN certified = 1 THEN
                  replace(replace(replace(substr(address, 1, 1000), '&', '&amp;'), '<', '&lt;'), '>', '&gt;') END,
                '; ') WITHIN GROUP (ORDER BY pos), 1, 1000) AS certified_emails
  FROM addr WHERE pos <= 501 GROUP BY owner_id
),
directory AS (
  SELECT rtrim(s.site_code) AS match_code, s.site_name, s.street_prefix, s.street, s.location, s.postcode,
         s.town, s.province, a.admin_name, a.office_phone, a.mobile,
         CASE WHEN a.admin_id IS NOT NULL THEN coalesce(l.emails, '') END AS emails,
         CASE WHEN a.admin_id IS NOT NULL THEN coalesce(l.certified_emails, '') END AS certified_emails
  FROM sites s
  LEFT JOIN admins a ON a.admin_id = s.admin_id
  LEFT JOIN lists l ON l.admin_id = a.admin_id
  WHERE s.site_code IS NOT NULL
)
SELECT j.job_id,
       CASE WHEN length(rtrim(j.prefix)) > 0
            THEN concat(j.prefix, '/', coalesce(CAST(j.serial_no AS STRING), ''))
            ELSE CAST(j.serial_no AS STRING) END AS job_number,
       date_format(j.opened_at, 'dd/MM/yyyy') AS opened,
       coalesce(l.site_code, '') AS site_code,
       coalesce(d.site_name, '') AS site_name,
       concat(coalesce(d.street_prefix, ''), ' ', coalesce(d.street, '')) AS street,
       coalesce(d.location, '') AS location,
       coalesce(d.postcode, '') AS postcode,
       coalesce(d.town, '') AS town,
       coalesce(d.province, '') AS province,
       coalesce(rtrim(d.admin_name), '') AS admin_name,
       coalesce(d.office_phone, '') AS office_phone,
       coalesce(d.mobile, '') AS mobile,
       coalesce(d.emails, '') AS emails,
       coalesce(d.certified_emails, '') AS certified_emails,
       j.description,
       coalesce(date_format(j.finished_at, 'dd/MM/yyyy'), '') AS finished,
       CASE j.doc_state WHEN 4 THEN 'Chiusa' WHEN 5 THEN 'Sospesa' ELSE 'Aperta' END AS job_status,
       CASE WHEN j.invoiced = 1 THEN 'Fatturato' WHEN t.total > 0 THEN 'Acconto' ELSE 'Da fatturare' END
         AS billing_status,
       j.note
FROM scoped j
LEFT JOIN totals t ON t.job_id = j.job_id
LEFT JOIN job_sites l ON l.job_id = j.job_id
LEFT JOIN directory d ON rtrim(l.site_code) = d.match_code
