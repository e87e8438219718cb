, ut AS (
    SELECT hash, first(from_address ORDER BY received_at, chunk_id, event_no) AS f,
           first(to_address ORDER BY received_at, chunk_id, event_no) AS t,
           first(value ORDER BY received_at, chunk_id, event_no) AS v
    FROM txns GROUP BY hash
), legs AS (
    SELECT translate(f, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address, true AS sent,
           CASE WHEN regexp_full_match(v, '[0-9]{1,38}') THEN TRY_CAST(v AS DECIMAL(38,0)) END AS wei FROM ut
    UNION ALL
    SELECT translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), false,
           CASE WHEN regexp_full_match(v, '[0-9]{1,38}') THEN TRY_CAST(v AS DECIMAL(38,0)) END FROM ut
)
SELECT address, count(*) FILTER (WHERE sent) AS sent_count,
       CAST(coalesce(sum(wei) FILTER (WHERE sent), 0) AS DECIMAL(38,0)) AS sent_value,
       count(*) FILTER (WHERE NOT sent) AS received_count,
       CAST(coalesce(sum(wei) FILTER (WHERE NOT sent), 0) AS DECIMAL(38,0)) AS received_value
FROM legs GROUP BY address
