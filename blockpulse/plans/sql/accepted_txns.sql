SELECT chunk_id, event_no, received_at, hash, block_hash, from_address, to_address, value FROM txns
