SELECT hash, block_hash, count(*) AS deliveries, min(received_at) AS first_received_at
FROM txns t WHERE NOT EXISTS (SELECT 1 FROM heads h WHERE h.hash = t.block_hash)
GROUP BY hash, block_hash
