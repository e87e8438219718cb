, hd AS (
    SELECT hash, translate(first(miner ORDER BY received_at, chunk_id, event_no), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS miner
    FROM heads GROUP BY hash
)
SELECT miner, count(*) AS blocks, count(*) / (SELECT count(*) FROM hd) AS share FROM hd GROUP BY miner
