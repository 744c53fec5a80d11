-- Zones with tidy city lists (levels trimmed, blank as null, duplicates removed, sorted nulls first),
-- one row per city entry; a zone without entries gives one row of nulls.
WITH u AS (
  SELECT DISTINCT id, continent, country, geography_bq,
    NULLIF(regexp_replace(c.level1, '^\s+|\s+$', '', 'g'), '') AS level1,
    NULLIF(regexp_replace(c.level2, '^\s+|\s+$', '', 'g'), '') AS level2,
    NULLIF(regexp_replace(c.level3, '^\s+|\s+$', '', 'g'), '') AS level3,
    NULLIF(regexp_replace(c.extra_levels, '^\s+|\s+$', '', 'g'), '') AS extra_levels
  FROM (SELECT id, continent, country, geography_bq, unnest(cities) AS c FROM forecast_zones))
SELECT id AS zone_id, continent, country, geography_bq,
       CAST(row_number() OVER (PARTITION BY id ORDER BY level1 NULLS FIRST, level2 NULLS FIRST,
                                                      level3 NULLS FIRST, extra_levels NULLS FIRST) - 1 AS BIGINT)
         AS city_pos,
       level1, level2, level3, extra_levels
FROM u
UNION ALL
SELECT id, continent, country, geography_bq, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
       CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM forecast_zones WHERE cities IS NULL OR len(cities) = 0
