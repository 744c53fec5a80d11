-- Raw KMA rows with the UTC calendar year of the target.
SELECT category, fcstValue, nx, ny, timezone('UTC', baseTimestamp) AS baseTimestamp,
       timezone('UTC', fcstTimestamp) AS fcstTimestamp,
       CAST(year(timezone('UTC', fcstTimestamp)) AS INTEGER) AS fcst_year
FROM kma_fc_long
