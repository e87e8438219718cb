SELECT feed, payload, count(*) AS copies, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT conn_id) AS conn_count
FROM payloads GROUP BY feed, payload HAVING count(*) >= 2
