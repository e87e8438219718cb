SELECT number, count(DISTINCT hash) AS block_count, list_sort(list_distinct(list(hash))) AS hashes
FROM heads GROUP BY number HAVING count(DISTINCT hash) >= 2
