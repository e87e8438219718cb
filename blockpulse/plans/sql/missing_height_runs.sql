, ns AS (SELECT DISTINCT number FROM heads),
nx AS (SELECT number, lead(number) OVER (ORDER BY number) AS nxt FROM ns)
SELECT number + 1 AS gap_start, nxt - 1 AS gap_end, nxt - number - 1 AS gap_size FROM nx WHERE nxt > number + 1
