, scored AS (
    SELECT 'any_timer' AS policy, a.seq, l.seq IS NOT NULL AS hit FROM alerts a LEFT JOIN labels l USING (seq)
    UNION ALL
    SELECT 'own_timer', o.seq, l.seq IS NOT NULL FROM own_alerts o LEFT JOIN labels l USING (seq)
), policies AS (SELECT * FROM (VALUES ('any_timer'), ('own_timer')) p(policy))
SELECT p.policy, count(s.seq) AS alerts, count(s.seq) FILTER (WHERE s.hit) AS confirmed,
       CASE WHEN count(s.seq) > 0 THEN (count(s.seq) FILTER (WHERE s.hit)) / count(s.seq) END AS precision,
       CASE WHEN (SELECT count(*) FROM labels) > 0
            THEN (count(s.seq) FILTER (WHERE s.hit)) / (SELECT count(*) FROM labels) END AS recall
FROM policies p LEFT JOIN scored s USING (policy) GROUP BY p.policy
