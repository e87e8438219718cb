SELECT chunk_id, event_no, value,
       CASE WHEN regexp_full_match(value, '[0-9]{1,38}') THEN TRY_CAST(value AS DECIMAL(38,0)) END AS value_wei,
       regexp_full_match(value, '[0-9]{1,38}') AS valid
FROM txns
