SELECT to_timestamp(floor(epoch_us(ts) / 3600000000) * 3600) AS hour_start, count(*) AS alerts,
       count(DISTINCT account_id) AS accounts
FROM alerts GROUP BY 1
