-- Non-empty bodies held by at least two files outside state folders.
SELECT sha256(body) AS body_sha256, count(*) AS n_files, list(path ORDER BY path) AS paths
FROM landed_files
WHERE path NOT LIKE '%/last_modified/%' AND strlen(body) > 0
GROUP BY body
HAVING count(*) >= 2
