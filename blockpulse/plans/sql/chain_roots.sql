, hd AS (
    SELECT hash, first(number ORDER BY received_at, chunk_id, event_no) AS number,
           first(parent_hash ORDER BY received_at, chunk_id, event_no) AS parent_hash
    FROM heads GROUP BY hash
), walk AS (
    WITH RECURSIVE w(start, cur, hops) AS (
        SELECT hash, hash, CAST(0 AS BIGINT) FROM hd
        UNION ALL
        SELECT w.start, p.hash, w.hops + 1
        FROM w JOIN hd c ON c.hash = w.cur JOIN hd p ON p.hash = c.parent_hash
        WHERE w.hops < (SELECT count(*) FROM hd)
    )
    SELECT * FROM w
), ends AS (
    SELECT w.start, w.cur, w.hops FROM walk w JOIN hd c ON c.hash = w.cur
    WHERE NOT EXISTS (SELECT 1 FROM hd p WHERE p.hash = c.parent_hash)
)
SELECT h.hash, h.number, e.cur AS root_hash, r.number AS root_number, e.hops
FROM hd h LEFT JOIN ends e ON e.start = h.hash LEFT JOIN hd r ON r.hash = e.cur
