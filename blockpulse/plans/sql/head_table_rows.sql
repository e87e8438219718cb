SELECT hash, first(number ORDER BY received_at, chunk_id, event_no) AS number,
       first(miner ORDER BY received_at, chunk_id, event_no) AS miner,
       first(parent_hash ORDER BY received_at, chunk_id, event_no) AS parent_hash,
       min(received_at) AS first_received_at, count(*) AS deliveries
FROM heads GROUP BY hash
