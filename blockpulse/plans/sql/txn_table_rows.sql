SELECT hash, block_hash,
       first(from_address ORDER BY received_at, chunk_id, event_no) AS from_address,
       first(to_address ORDER BY received_at, chunk_id, event_no) AS to_address,
       first(value ORDER BY received_at, chunk_id, event_no) AS value,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS deliveries
FROM txns GROUP BY hash, block_hash
