-- Wind from u/v components against the forecast's own speed and direction.
WITH w AS (
  SELECT baseTimestamp, fcstTimestamp, nx, ny,
         max(CASE WHEN category = 'UUU' THEN CAST(fcstValue AS DOUBLE) END) AS u,
         max(CASE WHEN category = 'VVV' THEN CAST(fcstValue AS DOUBLE) END) AS v,
         max(CASE WHEN category = 'WSD' THEN CAST(fcstValue AS BIGINT) END) AS wsd,
         max(CASE WHEN category = 'VEC' THEN CAST(fcstValue AS BIGINT) END) AS vec
  FROM kma_fc_long GROUP BY baseTimestamp, fcstTimestamp, nx, ny),
d AS (
  SELECT *, sqrt(u * u + v * v) AS speed_uv,
         CASE WHEN u = 0 AND v = 0 THEN 0.0
              ELSE (((270 - degrees(atan2(v, u))) % 360) + 360) % 360 END AS dir_uv
  FROM w
  WHERE u IS NOT NULL AND v IS NOT NULL AND wsd IS NOT NULL AND vec IS NOT NULL
    AND u <> -999 AND v <> -999 AND wsd <> -999 AND vec <> -999)
SELECT timezone('UTC', baseTimestamp) AS baseTimestamp, timezone('UTC', fcstTimestamp) AS fcstTimestamp, nx, ny,
       speed_uv, dir_uv, wsd - speed_uv AS speed_diff,
       abs(((((vec - dir_uv + 180) % 360) + 360) % 360) - 180) AS angle_diff
FROM d
