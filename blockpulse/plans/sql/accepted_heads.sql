SELECT chunk_id, event_no, received_at, hash, miner, number, parent_hash FROM heads
