, hd AS (
    SELECT hash, first(number ORDER BY received_at, chunk_id, event_no) AS number, min(received_at) AS head_received_at
    FROM heads GROUP BY hash
)
SELECT hd.hash, hd.number, hd.head_received_at, min(t.received_at) AS first_txn_at, max(t.received_at) AS last_txn_at,
       count(*) AS txn_rows, count(*) FILTER (WHERE t.received_at < hd.head_received_at) AS txns_before_head
FROM hd JOIN txns t ON t.block_hash = hd.hash
GROUP BY hd.hash, hd.number, hd.head_received_at
