-- Shared start of the ledger reference SQL: every event of both feeds, framed
-- and strictly decoded.  Ends inside a WITH list; each query's SQL continues it.
WITH frames AS (
    SELECT 'head' AS feed, chunk_id, conn_id, received_at,
           replace(body, chr(13) || chr(10), chr(10)) AS b FROM head_frames
    UNION ALL
    SELECT 'txn' AS feed, chunk_id, conn_id, received_at,
           replace(body, chr(13) || chr(10), chr(10)) AS b FROM txn_frames
), split_events AS (
    SELECT feed, chunk_id, conn_id, received_at,
           string_split(b, chr(10) || chr(10)) AS evs FROM frames
), raw_events AS (
    SELECT feed, chunk_id, conn_id, received_at,
           CAST(generate_subscripts(evs, 1) AS INTEGER) AS event_no,
           unnest(evs) AS event
    FROM split_events
), lined AS (
    SELECT *, string_split(event, chr(10)) AS lines FROM raw_events
), events AS (
    SELECT feed, chunk_id, conn_id, received_at, event_no, event,
           CAST(strlen(event) AS BIGINT) AS event_bytes,
           CAST(list_max(list_transform(lines, lambda x: strlen(x))) AS BIGINT) AS max_line_bytes,
           CASE WHEN list_max(list_transform(lines, lambda x: strlen(x))) > 262144 THEN 'line'
                WHEN strlen(event) > 524288 THEN 'event' END AS oversize,
           list_transform(list_filter(lines, lambda x: starts_with(x, 'data:')),
                          lambda x: CASE WHEN starts_with(substr(x, 6), ' ') THEN substr(x, 7) ELSE substr(x, 6) END) AS data
    FROM lined
), payloads AS (
    SELECT feed, chunk_id, event_no, conn_id, received_at, array_to_string(data, chr(10)) AS payload
    FROM events
    WHERE oversize IS NULL AND len(data) > 0 AND array_to_string(data, chr(10)) <> ''
), parsed AS (
    SELECT *,
           CASE WHEN json_valid(payload) THEN
             json_type(payload) = 'OBJECT'
             AND NOT regexp_matches(
                   regexp_replace(regexp_replace(payload, '"([^"\\]|\\.)*"', '', 'g'), 'true|false|null', '', 'g'),
                   '[A-DF-Za-df-z]')
           ELSE false END AS strict
    FROM payloads
), fielded AS (
    SELECT *,
           CASE WHEN strict THEN json_keys(payload) END AS k,
           CASE WHEN strict THEN json_extract(payload, '$.*') END AS v
    FROM parsed
), picked AS (
    SELECT *,
           v[len(k) - list_position(list_reverse(k), 'hash') + 1] AS r_hash,
           v[len(k) - list_position(list_reverse(k), 'miner') + 1] AS r_miner,
           v[len(k) - list_position(list_reverse(k), 'number') + 1] AS r_number,
           v[len(k) - list_position(list_reverse(k), 'parentHash') + 1] AS r_parent,
           v[len(k) - list_position(list_reverse(k), 'blockHash') + 1] AS r_block,
           v[len(k) - list_position(list_reverse(k), 'from') + 1] AS r_from,
           v[len(k) - list_position(list_reverse(k), 'to') + 1] AS r_to,
           v[len(k) - list_position(list_reverse(k), 'value') + 1] AS r_value,
           list_position(k, 'hash') > 0 AS has_hash,
           list_position(k, 'miner') > 0 AS has_miner,
           list_position(k, 'number') > 0 AS has_number,
           list_position(k, 'parentHash') > 0 AS has_parent,
           list_position(k, 'blockHash') > 0 AS has_block,
           list_position(k, 'from') > 0 AS has_from,
           list_position(k, 'to') > 0 AS has_to,
           list_position(k, 'value') > 0 AS has_value
    FROM fielded
), typed AS (
    SELECT *,
           CASE WHEN json_type(r_hash) = 'VARCHAR' THEN r_hash ->> '$' END AS s_hash,
           CASE WHEN json_type(r_miner) = 'VARCHAR' THEN r_miner ->> '$' END AS s_miner,
           CASE WHEN json_type(r_parent) = 'VARCHAR' THEN r_parent ->> '$' END AS s_parent,
           CASE WHEN json_type(r_block) = 'VARCHAR' THEN r_block ->> '$' END AS s_block,
           CASE WHEN json_type(r_from) = 'VARCHAR' THEN r_from ->> '$' END AS s_from,
           CASE WHEN json_type(r_to) = 'VARCHAR' THEN r_to ->> '$' END AS s_to,
           CASE WHEN json_type(r_value) = 'VARCHAR' THEN r_value ->> '$' END AS s_value,
           CASE
             WHEN json_type(r_number) = 'VARCHAR' THEN
               CASE WHEN regexp_full_match(r_number ->> '$', '-?[0-9]+') THEN TRY_CAST(r_number ->> '$' AS BIGINT) END
             WHEN json_type(r_number) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN
               CASE WHEN regexp_full_match(CAST(r_number AS VARCHAR), '-?[0-9]+') THEN TRY_CAST(CAST(r_number AS VARCHAR) AS BIGINT)
                    WHEN TRY_CAST(CAST(r_number AS VARCHAR) AS DOUBLE) = floor(TRY_CAST(CAST(r_number AS VARCHAR) AS DOUBLE))
                         AND abs(TRY_CAST(CAST(r_number AS VARCHAR) AS DOUBLE)) < 9.223372036854775e18
                    THEN CAST(TRY_CAST(CAST(r_number AS VARCHAR) AS DOUBLE) AS BIGINT) END
           END AS n_number
    FROM picked
), decoded AS (
    SELECT feed, chunk_id, event_no, conn_id, received_at, payload,
           CASE
             WHEN NOT strict THEN 'not_json'
             WHEN feed = 'head' AND (NOT coalesce(has_hash, false) OR NOT coalesce(has_miner, false) OR NOT coalesce(has_number, false) OR NOT coalesce(has_parent, false)
                                     OR (r_hash IS NULL OR json_type(r_hash) = 'NULL') OR (r_miner IS NULL OR json_type(r_miner) = 'NULL') OR (r_number IS NULL OR json_type(r_number) = 'NULL') OR (r_parent IS NULL OR json_type(r_parent) = 'NULL')) THEN 'missing'
             WHEN feed = 'txn' AND (NOT coalesce(has_hash, false) OR NOT coalesce(has_block, false) OR NOT coalesce(has_from, false) OR NOT coalesce(has_to, false) OR NOT coalesce(has_value, false)
                                    OR (r_hash IS NULL OR json_type(r_hash) = 'NULL') OR (r_block IS NULL OR json_type(r_block) = 'NULL') OR (r_from IS NULL OR json_type(r_from) = 'NULL') OR (r_to IS NULL OR json_type(r_to) = 'NULL') OR (r_value IS NULL OR json_type(r_value) = 'NULL')) THEN 'missing'
             WHEN feed = 'head' AND (s_hash IS NULL OR s_miner IS NULL OR n_number IS NULL OR s_parent IS NULL) THEN 'bad_type'
             WHEN feed = 'txn' AND (s_hash IS NULL OR s_block IS NULL OR s_from IS NULL OR s_to IS NULL OR s_value IS NULL) THEN 'bad_type'
           END AS error,
           s_hash AS hash, s_miner AS miner, n_number AS number, s_parent AS parent_hash,
           s_block AS block_hash, s_from AS from_address, s_to AS to_address, s_value AS value,
           strict, has_to, r_to
    FROM typed
), heads AS (
    SELECT chunk_id, event_no, received_at, hash, miner, number, parent_hash
    FROM decoded WHERE feed = 'head' AND error IS NULL
), txns AS (
    SELECT chunk_id, event_no, received_at, hash, block_hash, from_address, to_address, value
    FROM decoded WHERE feed = 'txn' AND error IS NULL
)
