-- One label per reported seq present in account_txns, reason from the earliest report.
WITH per AS (
    SELECT seq, count(*) AS reports, min(reported_at) AS first_reported_at,
           first(reason ORDER BY reported_at, case_id) AS reason
    FROM chargebacks GROUP BY seq
), known AS (SELECT DISTINCT ON (seq) seq, account_id FROM account_txns ORDER BY seq)
SELECT per.seq, known.account_id, per.reports, per.first_reported_at,
       nullif(lower(regexp_replace(per.reason, '^\s+|\s+$', '', 'g')), '') AS reason
FROM per JOIN known ON per.seq = known.seq
