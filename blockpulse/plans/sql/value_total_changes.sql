, jr AS (
    SELECT h.number, greatest(t.received_at, h.received_at) AS arrival,
           t.chunk_id AS tc, t.event_no AS te, h.chunk_id AS hc, h.event_no AS he,
           TRY_CAST(t.value AS DECIMAL(38,0)) AS v
    FROM txns t JOIN heads h ON t.block_hash = h.hash
    WHERE regexp_full_match(t.value, '[0-9]{1,38}')
), st AS (
    SELECT number, v, CAST(sum(v) OVER w AS DECIMAL(38,0)) AS running, row_number() OVER w AS rn
    FROM jr WINDOW w AS (PARTITION BY number ORDER BY arrival, tc, te, hc, he ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), em AS (
    SELECT number, v, running, rn, CAST(row_number() OVER (PARTITION BY number ORDER BY rn) AS INTEGER) AS version
    FROM st WHERE rn = 1 OR v <> 0
), ch AS (
    SELECT number, version, '+I' AS op, running AS total_value FROM em WHERE rn = 1
    UNION ALL SELECT number, version, '-U', CAST(running - v AS DECIMAL(38,0)) FROM em WHERE rn > 1
    UNION ALL SELECT number, version, '+U', running FROM em WHERE rn > 1
)
SELECT number, version, op, total_value,
       'SUM Txn Value> ' || op || '[' || CAST(number AS VARCHAR) || ', ' || CAST(total_value AS VARCHAR) || ']' AS line
FROM ch
