, hd AS (
    SELECT hash, first(number ORDER BY received_at, chunk_id, event_no) AS number,
           first(parent_hash ORDER BY received_at, chunk_id, event_no) AS parent_hash
    FROM heads GROUP BY hash
)
SELECT h.hash, h.number, (SELECT count(*) FROM hd c WHERE c.number = h.number) > 1 AS has_competitor
FROM hd h
WHERE NOT EXISTS (SELECT 1 FROM hd c WHERE c.parent_hash = h.hash) AND h.number < (SELECT max(number) FROM hd)
