-- One row per item of each valid KMA current-observation document not yet in the ledger.
WITH docs AS (
  SELECT path, j AS body FROM (SELECT path, CASE WHEN json_valid(body) THEN body END AS j FROM landed_files)
  WHERE regexp_matches(path, '^[^/]+/kma/current/[^/]+$')
    AND path NOT IN (SELECT path FROM load_ledger)
    AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.response.body.items.item') = 'ARRAY'),
items AS (
  SELECT path, unnest(CAST(json_extract(body, '$.response.body.items.item') AS JSON[])) AS item FROM docs),
checked AS (
  SELECT path, item, item->>'baseDate' AS bd, item->>'baseTime' AS bt,
    coalesce(regexp_full_match(item->>'baseDate', '[0-9]{8}') AND regexp_full_match(item->>'baseTime', '[0-9]{4}')
             AND try_strptime((item->>'baseDate') || (item->>'baseTime'), '%Y%m%d%H%M') IS NOT NULL, false) AS ok
  FROM items),
bad AS (SELECT DISTINCT path FROM checked WHERE NOT ok)
SELECT item->>'category' AS category, item->>'obsrValue' AS obsrValue,
       CAST(item->>'nx' AS BIGINT) AS nx, CAST(item->>'ny' AS BIGINT) AS ny,
       try_strptime(bd || bt, '%Y%m%d%H%M') - INTERVAL 9 HOUR AS observed_at
FROM checked
WHERE path NOT IN (SELECT path FROM bad)
