SELECT t.chunk_id AS txn_chunk_id, t.event_no AS txn_event_no, h.chunk_id AS head_chunk_id, h.event_no AS head_event_no,
       t.hash, t.value, h.number
FROM txns t JOIN heads h ON t.block_hash = h.hash
