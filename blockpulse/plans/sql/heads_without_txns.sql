SELECT hash, first(number ORDER BY received_at, chunk_id, event_no) AS number
FROM heads h WHERE NOT EXISTS (SELECT 1 FROM txns t WHERE t.block_hash = h.hash)
GROUP BY hash
