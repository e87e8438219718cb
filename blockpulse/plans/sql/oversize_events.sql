SELECT feed, chunk_id, event_no, oversize AS reason, event_bytes, max_line_bytes FROM events WHERE oversize IS NOT NULL
