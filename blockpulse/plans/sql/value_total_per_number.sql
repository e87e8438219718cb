SELECT h.number, CAST(sum(TRY_CAST(t.value AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_value
FROM txns t JOIN heads h ON t.block_hash = h.hash
WHERE regexp_full_match(t.value, '[0-9]{1,38}')
GROUP BY h.number
