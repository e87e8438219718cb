SELECT feed, chunk_id, event_no, received_at, payload AS raw, error FROM decoded WHERE error IS NOT NULL
UNION ALL
SELECT feed, chunk_id, event_no, received_at, event AS raw, 'oversize' AS error FROM events WHERE oversize IS NOT NULL
