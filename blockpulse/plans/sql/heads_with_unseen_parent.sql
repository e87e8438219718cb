, hd AS (
    SELECT hash, first(number ORDER BY received_at, chunk_id, event_no) AS number,
           first(parent_hash ORDER BY received_at, chunk_id, event_no) AS parent_hash
    FROM heads GROUP BY hash
)
SELECT hash, number, parent_hash FROM hd WHERE NOT EXISTS (SELECT 1 FROM heads h WHERE h.hash = hd.parent_hash)
