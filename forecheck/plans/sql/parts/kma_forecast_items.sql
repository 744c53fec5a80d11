-- KMA forecast rows of the documents in a CTE candidates(path, body); defines kma_rows.
docs AS (
  SELECT path, j AS body FROM (SELECT path, CASE WHEN json_valid(body) THEN body END AS j FROM candidates)
  WHERE json_type(body) = 'OBJECT'
    AND json_type(body, '$.response.body.items.item') = 'ARRAY'),
items AS (
  SELECT path, unnest(CAST(json_extract(body, '$.response.body.items.item') AS JSON[])) AS item FROM docs),
fields AS (
  SELECT path, item, item->>'baseDate' AS bd, item->>'baseTime' AS bt, item->>'fcstDate' AS fd,
         item->>'fcstTime' AS ft
  FROM items),
checked AS (
  SELECT *,
    coalesce(regexp_full_match(bd, '[0-9]{8}') AND regexp_full_match(bt, '[0-9]{4}')
             AND try_strptime(bd || bt, '%Y%m%d%H%M') IS NOT NULL
             AND regexp_full_match(fd, '[0-9]{8}') AND regexp_full_match(ft, '[0-9]{4}')
             AND try_strptime(fd || ft, '%Y%m%d%H%M') IS NOT NULL, false) AS ok
  FROM fields),
bad AS (SELECT DISTINCT path FROM checked WHERE NOT ok),
kma_rows AS (
SELECT item->>'category' AS category, item->>'fcstValue' AS fcstValue,
       CAST(item->>'nx' AS BIGINT) AS nx, CAST(item->>'ny' AS BIGINT) AS ny,
       try_strptime(bd || bt, '%Y%m%d%H%M') - INTERVAL 9 HOUR AS baseTimestamp,
       try_strptime(fd || ft, '%Y%m%d%H%M') - INTERVAL 9 HOUR AS fcstTimestamp
FROM checked
WHERE path NOT IN (SELECT path FROM bad))
