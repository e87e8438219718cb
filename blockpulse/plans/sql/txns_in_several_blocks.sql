SELECT hash, count(DISTINCT block_hash) AS block_count, list_sort(list_distinct(list(block_hash))) AS block_hashes
FROM txns GROUP BY hash HAVING count(DISTINCT block_hash) >= 2
