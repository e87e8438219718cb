, cr AS (
    SELECT * FROM typed
    WHERE feed = 'txn' AND strict AND coalesce(has_to, false) AND (r_to IS NULL OR json_type(r_to) = 'NULL')
      AND s_hash IS NOT NULL AND s_block IS NOT NULL AND s_from IS NOT NULL AND s_value IS NOT NULL
)
SELECT s_hash AS hash, first(s_block ORDER BY received_at, chunk_id, event_no) AS block_hash,
       first(s_from ORDER BY received_at, chunk_id, event_no) AS from_address,
       first(s_value ORDER BY received_at, chunk_id, event_no) AS value,
       min(received_at) AS first_received_at, count(*) AS deliveries
FROM cr GROUP BY s_hash
