, ut AS (
    SELECT hash, min(received_at) AS first_at, first(value ORDER BY received_at, chunk_id, event_no) AS v
    FROM txns GROUP BY hash
)
SELECT to_timestamp(floor(epoch_us(first_at) / 3600000000) * 3600) AS hour_start, count(*) AS txn_count,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(v, '[0-9]{1,38}') THEN TRY_CAST(v AS DECIMAL(38,0)) END), 0) AS DECIMAL(38,0)) AS total_value
FROM ut GROUP BY 1
