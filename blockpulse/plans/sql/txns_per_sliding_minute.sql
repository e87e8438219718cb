SELECT to_timestamp(k * 15) AS window_start, to_timestamp(k * 15 + 60) AS window_end, count(*) AS txn_count
FROM (
    SELECT unnest(range(CAST(floor(epoch_us(received_at) / 15000000) AS BIGINT) - 3,
                        CAST(floor(epoch_us(received_at) / 15000000) AS BIGINT) + 1)) AS k
    FROM txns
)
GROUP BY k
