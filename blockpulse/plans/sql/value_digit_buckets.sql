, ut AS (
    SELECT hash, first(value ORDER BY received_at, chunk_id, event_no) AS v FROM txns GROUP BY hash
)
SELECT CAST(length(ltrim(v, '0')) AS INTEGER) AS digits, count(*) AS txn_count,
       CAST(sum(TRY_CAST(v AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_value
FROM ut WHERE regexp_full_match(v, '[0-9]{1,38}') GROUP BY 1
