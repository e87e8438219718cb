, hd AS (
    SELECT hash, first(number ORDER BY received_at, chunk_id, event_no) AS number FROM heads GROUP BY hash
), td AS (
    SELECT hash, block_hash, first(value ORDER BY received_at, chunk_id, event_no) AS value
    FROM txns WHERE regexp_full_match(value, '[0-9]{1,38}') GROUP BY hash, block_hash
)
SELECT hd.hash, hd.number, count(*) AS txn_count, CAST(sum(TRY_CAST(td.value AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_value
FROM td JOIN hd ON td.block_hash = hd.hash
GROUP BY hd.hash, hd.number
