SELECT to_timestamp(w * 16) AS window_start, to_timestamp(w * 16 + 16) AS window_end, count(*) AS txn_count
FROM (SELECT CAST(floor(epoch_us(received_at) / 16000000) AS BIGINT) AS w FROM txns)
GROUP BY w
