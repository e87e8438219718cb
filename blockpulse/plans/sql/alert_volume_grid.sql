-- Alerts of the any-timer rule for every small x large x timeout combination.
WITH d AS (
    SELECT DISTINCT ON (seq) account_id, ts, seq, amount FROM account_txns ORDER BY seq
), s AS (SELECT *, epoch_us(ts) AS us FROM d),
x1 AS (SELECT *, min(us) OVER (PARTITION BY account_id ORDER BY us RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) + 60000000 AS ex FROM s),
x2 AS (SELECT *, min(us) OVER (PARTITION BY account_id ORDER BY us RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) + 600000000 AS ex FROM s),
x3 AS (SELECT *, min(us) OVER (PARTITION BY account_id ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) + 86400000000 AS ex FROM s),
px AS (
    SELECT account_id, us, amount, 60 AS t, lag(amount) OVER w AS pa, lag(ex) OVER w AS pe FROM x1 WINDOW w AS (PARTITION BY account_id ORDER BY us, seq)
    UNION ALL
    SELECT account_id, us, amount, 600, lag(amount) OVER w, lag(ex) OVER w FROM x2 WINDOW w AS (PARTITION BY account_id ORDER BY us, seq)
    UNION ALL
    SELECT account_id, us, amount, 86400, lag(amount) OVER w, lag(ex) OVER w FROM x3 WINDOW w AS (PARTITION BY account_id ORDER BY us, seq)
), grid AS (
    SELECT CAST(a.small AS DOUBLE) AS small, CAST(b.large AS DOUBLE) AS large, c.t
    FROM (VALUES (1), (5), (10)) a(small), (VALUES (100), (500), (1000)) b(large), (VALUES (60), (600), (86400)) c(t)
)
SELECT g.small, g.large, CAST(g.t AS BIGINT) AS timeout_seconds, count(p.account_id) AS alerts,
       count(DISTINCT p.account_id) AS accounts
FROM grid g LEFT JOIN px p
  ON p.t = g.t AND p.pa < g.small AND NOT isnan(p.pa) AND p.amount > g.large AND NOT isnan(p.amount) AND p.us < p.pe
GROUP BY g.small, g.large, g.t
