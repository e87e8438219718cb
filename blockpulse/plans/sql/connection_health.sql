, rd AS (
    SELECT feed, conn_id, count(*) AS reads, min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM frames GROUP BY feed, conn_id
), ev AS (
    SELECT feed, conn_id, count(*) AS events, count(*) FILTER (WHERE error IS NULL) AS accepted,
           count(*) FILTER (WHERE error IS NOT NULL) AS rej
    FROM decoded GROUP BY feed, conn_id
), ov AS (
    SELECT feed, conn_id, count(*) AS ov FROM events WHERE oversize IS NOT NULL GROUP BY feed, conn_id
)
SELECT rd.feed, rd.conn_id, rd.reads, coalesce(ev.events, 0) AS events, coalesce(ev.accepted, 0) AS accepted,
       coalesce(ev.rej, 0) + coalesce(ov.ov, 0) AS rejected, rd.first_received_at, rd.last_received_at
FROM rd LEFT JOIN ev USING (feed, conn_id) LEFT JOIN ov USING (feed, conn_id)
