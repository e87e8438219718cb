SELECT feed, chunk_id, event_no, conn_id, received_at, payload FROM payloads
